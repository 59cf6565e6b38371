"""Reading the landed tables.

Each landed table is one Parquet dataset below a folder.  Readers select the
columns they need and let Catalyst push filters into the scan.  Floating
point NaN never means anything in these feeds, so dimension readers turn it
into NULL on entry.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .session import ensure_utc


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table by name from the folder ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def pv_sites(spark: SparkSession, base: str) -> DataFrame:
    return clean_doubles(read_table(spark, base, "pv_sites"))


def pv_arrays(spark: SparkSession, base: str) -> DataFrame:
    return clean_doubles(read_table(spark, base, "pv_arrays"))
