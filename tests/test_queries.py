"""Whole queries on the smallest landed tables: keys, physical laws, brute-force checks."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helioflux import catalog
from helioflux.plans import grid, power, weather
from helioflux.operators.arrays import resolve_arrays


def unique(df, key):
    return df.groupBy(*key).count().filter("count > 1").count() == 0


def test_fleet_power_laws(spark, small):
    fc = power.fleet_power_forecast(spark, small).cache()
    assert fc.count() > 0
    assert unique(fc, ["site_id", "issue_time", "period_end"])
    night = fc.filter("ghi = 0").filter("dc != 0 or ac != 0").count()
    assert night == 0
    for r in fc.filter("ghi is not null").collect():
        assert r.ghi == pytest.approx(r.dhi + r.dni * math.cos(math.radians(r.zenith)), abs=1e-6)
    cap = (resolve_arrays(catalog.pv_arrays(spark, small), catalog.pv_sites(spark, small))
           .groupBy("site_id").agg(F.sum(F.col("nominal_efficiency") * F.col("inverter_power")).alias("cap")))
    over = fc.join(cap, "site_id").filter(F.col("ac") > F.col("cap") + 1e-6).count()
    assert over == 0
    assert fc.filter("ghi is null and dc is not null").count() == 0


def test_fleet_power_independent_of_partitioning(spark, small):
    key = ["site_id", "issue_time", "period_end"]
    a = power.fleet_power_forecast(spark, small).orderBy(*key).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = power.fleet_power_forecast(spark, small).orderBy(*key).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_archive_built_by_days_equals_ingest(spark, small):
    ingest = weather.mosmix_weather_ingest(spark, small)
    archived = weather.issue_archive_append(spark, small)
    assert sorted(archived.collect()) == sorted(ingest.collect())


def test_owm_ingest_keeps_throttled_issues(spark, small):
    out = weather.owm_weather_ingest(spark, small)
    assert unique(out, ["site_id", "issue_time", "period_end"])
    issues = sorted((r.site_id, r.issue_time) for r in out.select("site_id", "issue_time").distinct().collect())
    by_site = {}
    for site, t in issues:
        by_site.setdefault(site, []).append(t)
    for times in by_site.values():
        for a, b in zip(times, times[1:]):
            assert round((b - a).total_seconds() / 60.0) > 58


def test_grid_forecast_shape_and_bounds(spark, small):
    fc = grid.grid_co2_forecast(spark, small).cache()
    assert unique(fc, ["zone", "issue_time", "period_end"])
    fuel = catalog.read_table(spark, small, "fuel_map").agg(F.min("g_per_kwh"), F.max("g_per_kwh")).first()
    bad = fc.filter((F.col("co2") < fuel[0] * 0.0) | (F.col("co2") > 5000.0)).count()
    assert bad == 0
    assert fc.filter("not model_fitted and co2_forecast is not null").filter(
        "abs(co2_forecast - coalesce(pct_generated_intraday, pct_generated_day_ahead)) > 1e-9 "
        "and abs(co2_forecast - pct_generated_day_ahead) > 1e-9").count() == 0
