"""Queries whose rows follow from a rule that is easy to state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from helioflux.catalog import read_table
from helioflux.operators.store import scan_history
from helioflux.plans import grid, power, weather


def test_every_issue_is_screened(spark, small):
    issues = read_table(spark, small, "grid_reports").select("zone", F.col("fetched_at").alias("issue_time")).distinct()
    screened = grid.screen_intraday(spark, small)
    assert screened.filter("dropped is null").count() == 0
    assert issues.exceptAll(screened.select("zone", "issue_time")).count() == 0


def test_dropped_batch_columns_have_their_own_names(spark, small):
    dropped = weather.schema_conform(spark, small).dropped_columns
    assert "RRad1" in dropped and "kt" not in dropped


def test_array_rows_are_those_with_pvwatts_power(spark, small):
    arrays = power.combine_arrays(spark, small, "individual")
    assert arrays.count() == power.power_pvwatts(spark, small).count()


def test_history_without_a_start_is_whole(spark):
    rows = [("z", datetime(1985, 1, 1), "co2", 1.0), ("z", datetime(2025, 1, 1), "co2", 2.0)]
    view = spark.createDataFrame(rows, "entity string, period_end timestamp, field string, value double")
    assert scan_history(view, None, ["co2"]).count() == 2
    assert scan_history(view, "2000-01-01", ["co2"]).count() == 1
