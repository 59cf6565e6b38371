"""Type-strict extraction from JSON payloads.

Payload bodies are parsed once into Spark's VARIANT (``try_parse_json``),
which keeps the JSON type of every value.  A field counts as a number only
when its JSON value is a number: text such as "5" or "NaN", booleans,
objects, lists and nulls give NULL.  (A cast would quietly accept "5".)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(body: Column) -> Column:
    """VARIANT of a JSON text; NULL for text that is not JSON."""
    return F.try_parse_json(body)


def node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_number(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).rlike(NUMERIC_TYPE), F.lit(False))


def number(v: Column, path: str = "$") -> Column:
    """The JSON number at ``path`` as a double, else NULL."""
    x = node(v, path) if path != "$" else v
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def is_object(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).startswith("ARRAY"), F.lit(False))


def text(v: Column, path: str) -> Column:
    """The JSON string at ``path``, else NULL."""
    x = node(v, path)
    return F.when(F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)),
                  F.try_variant_get(x, "$", "string"))


def items(v: Column, path: str) -> Column:
    """The JSON list at ``path`` as array<variant> (NULL if not a list)."""
    return F.try_variant_get(v, path, "array<variant>")


def fields(v: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as map<string, variant> (NULL if not an object)."""
    return F.try_variant_get(v, path, "map<string,variant>")
