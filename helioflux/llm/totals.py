"""Running totals over all rows of a table, without a task that sees them all.

Rows are dealt out by ranges of the order columns.  Each range sums its own
rows; one short table of range totals says what lies before each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored


def running_totals(rows: DataFrame, order: list, values: list[str]) -> DataFrame:
    """``rows`` with ``before_rows`` and, for each value, ``before_<value>`` and ``total_<value>``.

    The first two are totals of all earlier rows, the last that of all rows.

    ``order`` lists column names or sort expressions.  Rows that tie follow
    in the order in which they were read, so a key that very many rows share
    spreads over many ranges.  Null values count as 0.  The rows are written
    once below the shared checkpoint folder, so the order holds if tasks run
    again.
    """
    numbered = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    ranged = stored(numbered.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"),
                                        *(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
                       *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values),
                       *(F.sum(f"_{v}").over(Window.partitionBy()).alias(f"total_{v}") for v in values))
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.repartitionByRange("_range")
    out = out.withColumns({"before_rows": F.count(F.lit(1)).over(within)}
                          | {f"before_{v}": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    out = out.join(sums, "_range")
    added = {"before_rows": F.col("before_rows") + F.col("_n")}
    added |= {f"before_{v}": F.col(f"before_{v}") + F.col(f"_{v}") for v in values}
    return out.withColumns(added).select(*rows.columns, *added, *(f"total_{v}" for v in values))
