"""Which reports every grid zone delivers, how finely, and what can be computed from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import micros
from ..operators import co2 as co2ops
from ..operators import grid as g
from ..session import checkpointed
from .grid import ISSUE, grid_co2_forecast, kept_report_rows, load_grid_inputs

RESULTS = ["co2", *co2ops.SHARE_COLUMNS, "co2_forecast"]


def least_gaps(values: DataFrame) -> DataFrame:
    """Per issue and item, the least distance between two times in microseconds, NULL if there is one time only."""
    times = values.select(*ISSUE, "item", "at").distinct()
    before = F.lag("at").over(Window.partitionBy(*ISSUE, "item").orderBy("at"))
    return times.withColumn("gap", micros(F.col("at")) - micros(before)).groupBy(*ISSUE, "item").agg(
        F.min("gap").alias("gap"))


def coverage(values: DataFrame, issues: DataFrame, zones: DataFrame, items: list[str], *others: DataFrame) -> DataFrame:
    """One row per zone and item: issues, present (those with a value) and resolution_min.

    ``values`` has zone, issue_time, item and ``at``, the time of a value; rows
    may repeat.  ``others`` are the same for other items: each is reduced to
    one row per issue and item where its rows lie, before they come together.
    The resolution is the least distance between two times of one issue in
    whole minutes, NULL if no issue has two.
    """
    gaps = reduce(DataFrame.unionByName, map(least_gaps, (values, *others)))
    found = gaps.groupBy("zone", "item").agg(
        F.count_distinct("issue_time").alias("present"), F.floor(F.min("gap") / 60_000_000).alias("resolution_min"))
    counts = issues.groupBy("zone").agg(F.count_distinct("issue_time").alias("issues"))
    wanted = zones.select("zone", F.explode(F.array(*map(F.lit, items))).alias("item"))
    return wanted.join(counts, "zone", "left").join(found, ["zone", "item"], "left").select(
        "zone", "item", F.coalesce("issues", F.lit(0)).alias("issues"), F.coalesce("present", F.lit(0)).alias("present"),
        F.col("resolution_min").cast("long").alias("resolution_min"))


def zone_data_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For every zone and each report and result: in how many issues it has values, and at what resolution.

    Issues are those that the throttle keeps, also where CO2 cannot be
    computed.  Prices are those that a zone uses, borrowed ones included.
    """
    raw, zones, _, _ = load_grid_inputs(spark, base)
    landed = g.read_grid_reports(raw)
    issues = checkpointed(kept_report_rows(landed.select(*ISSUE).distinct()))
    # laid together by issue with no more than their times, which then need no further shuffle
    reports = g.read_grid_reports(raw.repartition("zone", "fetched_at")).filter(
        "report != 'prices' and value is not null").select(
        *ISSUE, F.col("report").alias("item"), F.col("period_start").alias("at")).distinct().join(issues, ISSUE, "left_semi")
    prices = g.attach_prices(issues, landed).filter("price is not null").select(
        *ISSUE, F.lit("prices").alias("item"), F.col("period_start").alias("at"))
    results = grid_co2_forecast(spark, base).withColumn("co2_forecast", F.when(F.col("model_fitted"), F.col("co2_forecast")))
    present = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), c) for c in RESULTS]))
    results = results.select(*ISSUE, F.explode(present).alias("item"), F.col("period_end").alias("at"))
    return coverage(reports, issues, zones, [*g.REPORTS, *RESULTS], prices, results)
