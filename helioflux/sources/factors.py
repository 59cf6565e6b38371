"""Lifecycle emission-factor documents.

Each landed document holds ``emissionFactors.lifecycle.<fuel>``: a record
with a numeric ``value``, or a list of such records (the last entry is the
newest), or some unusable shape.  Only the newest document per key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfns as J


def newest_documents(docs: DataFrame) -> DataFrame:
    """The document with the greatest fetched_at per doc_key (repeats count once)."""
    return (docs.groupBy("doc_key")
            .agg(F.max_by("doc", F.struct("fetched_at", "doc")).alias("doc")))


def latest_emission_factors(docs: DataFrame) -> DataFrame:
    """(doc_key, fuel, g_per_kwh) from the newest document of each key."""
    entries = newest_documents(docs).select(
        "doc_key", F.explode(J.fields(J.parse(F.col("doc")), "$.emissionFactors.lifecycle")).alias("fuel", "x"))
    last = F.try_element_at(J.items(F.col("x"), "$"), F.lit(-1))
    value = (F.when(J.is_object(F.col("x")), J.number(F.col("x"), "$.value"))
             .when(J.is_array(F.col("x")), J.number(last, "$.value")))
    return entries.select("doc_key", "fuel", value.alias("g_per_kwh")).filter(F.col("g_per_kwh").isNotNull())


def resolve_emission_factors(zones: DataFrame, fuel_map: DataFrame, factors: DataFrame) -> DataFrame:
    """Factor per (zone, production type): the zone's own lifecycle value, else the default.

    The key of a zone's document is its ``factor_key``, else the zone code.
    Zones are independent; all inputs are dimension tables.
    """
    z = zones.select("zone", F.coalesce(F.col("factor_key"), F.col("zone")).alias("doc_key"))
    types = fuel_map.filter(F.col("fuel").isNotNull()).select(
        "production_type", "fuel", F.col("g_per_kwh").alias("default_g"))
    own = factors.select("doc_key", "fuel", F.col("g_per_kwh").alias("own_g"))
    # fuel_map is a fixed lookup (it does not grow with the data): it is
    # gathered into one array value, attached to every zone and exploded.
    type_list = types.agg(F.collect_list(F.struct("production_type", "fuel", "default_g")).alias("_types"))
    pairs = (z.join(type_list, how="inner")
             .select("zone", "doc_key", F.inline("_types")))
    return (pairs.join(own, ["doc_key", "fuel"], "left")
            .select("zone", "production_type", "fuel",
                    F.coalesce("own_g", "default_g").alias("g_per_kwh"),
                    F.col("own_g").isNotNull().alias("overridden")))
