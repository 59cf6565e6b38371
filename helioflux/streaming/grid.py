"""Grid metric revisions as a stream.

Each grid issue restates the past 24 hours.  Per-issue metric rows arrive
as a stream; each micro-batch keeps only the fields an issue may still set
(period_end at or after issue_time - 24 h) and merges them into the
latest-value view, rewriting only the touched partitions.  Merging keeps
the newest non-NULL value per (zone, period_end, field), so a replayed
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefns import add_seconds
from ..operators import store
from ..operators.co2 import METRIC_FIELDS

METRIC_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("issue_time", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()), T.StructField("step_s", T.LongType()),
    *[T.StructField(f, T.DoubleType()) for f in ["load", "price", "co2", "pct_generated_day_ahead",
                                                  "pct_generated_intraday", "pct_load_day_ahead",
                                                  "pct_load_intraday", "co2_forecast"]],
    T.StructField("model_fitted", T.BooleanType()),
])


def restating_rows(metrics: DataFrame, restate_hours: int = 24) -> DataFrame:
    """Long (source, entity, issue_time, period_end, field, value) rows an issue may still set."""
    allowed = metrics.filter(F.col("period_end") >= add_seconds(F.col("issue_time"), -restate_hours * 3600))
    rows = allowed.select(F.lit("grid").alias("source"), F.col("zone").alias("entity"), "issue_time", "period_end",
                          *METRIC_FIELDS)
    return store.to_long(rows, None, "entity", METRIC_FIELDS)


def stream_revisions(spark: SparkSession, landing: str, view: str, checkpoint: str, max_files_per_trigger: int = 1):
    """Merge landed per-issue metric files into the view at ``view``, then stop."""
    source = (spark.readStream.schema(METRIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(landing))
    query = (source.writeStream
             .foreachBatch(lambda batch, _: store.upsert_current(restating_rows(batch), view))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_revisions(spark: SparkSession, view: str) -> DataFrame:
    """The view in the stream's output shape."""
    return store.read_view(spark, view).select(F.col("entity").alias("zone"), "period_end", "field", "value",
                                               "issue_time")
