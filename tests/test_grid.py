"""Grid report cleaning, alignment, fills, CO2 intensity, shares and the CO2 model."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helioflux.operators import co2 as co2ops
from helioflux.operators import grid as g
from helioflux.operators.throttle import throttle_issues
from helioflux.plans import grid
from helioflux.sources import factors as fx
from tests.conftest import ts

ISSUE_T = ts("2025-03-24T09:00:00")
REPORT_SCHEMA = ("zone string, issue_time timestamp, report string, series string, series_pos int, flow string, "
                 "period_start timestamp, value double")


def rows(spark, data):
    return spark.createDataFrame(data, REPORT_SCHEMA)


def at(minutes):
    return ts("2025-03-24T00:00:00") + timedelta(minutes=minutes)


def test_clean_generation_consumption_only_is_zero(spark):
    df = rows(spark, [
        ("Z", ISSUE_T, "genActual", "Hydro Pumped Storage", 1, "Actual Aggregated", at(0), None),
        ("Z", ISSUE_T, "genActual", "Hydro Pumped Storage", 1, "Actual Consumption", at(0), 30.0),
        ("Z", ISSUE_T, "genActual", "Hydro Pumped Storage", 1, "Actual Consumption", at(15), 20.0),
        ("Z", ISSUE_T, "genActual", "Solar", 2, None, at(0), 5.0),
        ("Z", ISSUE_T, "genActual", "Solar", 2, "Actual Aggregated", at(15), None),
    ])
    got = {(r.series, r.period_start): r.value for r in g.clean_generation(df).collect()}
    assert got[("Hydro Pumped Storage", at(0))] == 0.0
    assert got[("Hydro Pumped Storage", at(15))] == 0.0
    assert got[("Solar", at(0))] == 5.0
    assert got[("Solar", at(15))] is None


def test_fill_generation_forward_then_backward(spark):
    df = spark.createDataFrame(
        [("Z", ISSUE_T, "Wind", 1, at(15 * i), v) for i, v in enumerate([None, 3.0, None, None, 7.0, None])]
        + [("Z", ISSUE_T, "Coal", 2, at(0), None)],
        "zone string, issue_time timestamp, series string, series_pos int, period_start timestamp, value double")
    got = [r.value for r in g.fill_generation(df).filter("series = 'Wind'").orderBy("period_start").collect()]
    assert got == [3.0, 3.0, 3.0, 3.0, 7.0, 7.0]
    assert g.fill_generation(df).filter("series = 'Coal'").first().value is None


SERIES = [None, 0.0, None, None, None, None, None, 6.0]


def labelled(spark, values, report="load", extra=()):
    data = [("Z", ISSUE_T, report, "S", 1, at(15 * (i + 1)), 900, v) for i, v in enumerate(values)]
    data += list(extra)
    return spark.createDataFrame(
        data, "zone string, issue_time timestamp, report string, series string, series_pos int, "
              "period_end timestamp, step_s long, value double")


def test_fill_prices_example(spark):
    df = labelled(spark, SERIES, "prices").withColumnRenamed("value", "price")
    got = [r.price for r in g.fill_prices(df).orderBy("period_end").collect()]
    assert got == [None, 0.0, 0.0, 0.0, 0.0, None, None, 6.0]


def test_fill_prices_stops_at_last_observation(spark):
    df = labelled(spark, [1.0, None, None, None], "prices").withColumnRenamed("value", "price")
    assert [r.price for r in g.fill_prices(df).orderBy("period_end").collect()] == [1.0, None, None, None]


def test_interpolate_example(spark):
    got = [r.value for r in g.interpolate_series(labelled(spark, SERIES)).orderBy("period_end").collect()]
    assert got == pytest.approx([None, 0.0, 1.0, 2.0, 3.0, None, None, 6.0], nan_ok=False) or got[0] is None
    assert got[0] is None and got[5] is None and got[6] is None
    assert got[1:5] == pytest.approx([0.0, 1.0, 2.0, 3.0])


def test_interpolate_holds_series_ending_early(spark):
    # series S stops at row 2; another series of the same report goes on to row 6
    other = [("Z", ISSUE_T, "load", "T", 2, at(15 * (i + 1)), 900, 1.0) for i in range(6)]
    df = labelled(spark, [4.0, 5.0, None, None, None, None], extra=other)
    got = [r.value for r in g.interpolate_series(df).filter("series = 'S'").orderBy("period_end").collect()]
    assert got[:5] == [4.0, 5.0, 5.0, 5.0, 5.0] and got[5] is None


def test_align_puts_hourly_series_on_quarter_grid(spark):
    df = rows(spark, [("Z", ISSUE_T, "load", "L", 1, None, at(m), 1.0) for m in (0, 15, 30, 45, 60)]
              + [("Z", ISSUE_T, "prices", "P", 1, None, at(m), 2.0) for m in (0, 60)])
    out = g.align_reports(df)
    assert out.count() == 10
    prices = [r.value for r in out.filter("report = 'prices'").orderBy("period_start").collect()]
    assert prices == [2.0, None, None, None, 2.0]


def test_period_end_smallest_step(spark):
    df = rows(spark, [("Z", ISSUE_T, "load", "L", 1, None, at(m), 1.0) for m in (0, 60, 75)])
    aligned = g.align_reports(df)
    out = g.to_period_end(aligned)
    assert {r.step_s for r in out.collect()} == {900}
    single = g.to_period_end(g.align_reports(rows(spark, [("Z", ISSUE_T, "load", "L", 1, None, at(0), 1.0)])))
    assert single.count() == 0


def test_trim_common_start(spark):
    df = rows(spark, [("Z", ISSUE_T, "load", "L", 1, None, at(m), 1.0) for m in (0, 15, 30)]
              + [("Z", ISSUE_T, "genForecast", "G", 1, None, at(m), 1.0) for m in (15, 30)])
    out = g.trim_to_common_start(g.align_reports(df), df)
    assert {r.period_start for r in out.collect()} == {at(15), at(30)}


def test_match_renewable_series(spark):
    df = rows(spark, [
        ("Z", ISSUE_T, "renewDayAhead", "Solar", 1, None, at(0), 1.0),
        ("Z", ISSUE_T, "renewDayAhead", "Wind Onshore", 2, None, at(0), 1.0),
        ("Z", ISSUE_T, "renewIntraday", "Solar", 1, None, at(0), 1.0),
        ("Y", ISSUE_T, "renewDayAhead", "Solar", 1, None, at(0), 1.0),
        ("Y", ISSUE_T, "renewIntraday", "Solar", 1, None, at(0), 1.0),
        ("X", ISSUE_T, "renewDayAhead", "Solar", 1, None, at(0), 1.0),
    ])
    got = {r.zone: r.dropped for r in g.match_renewable_series(df).collect()}
    assert got == {"Z": True, "Y": False}


@pytest.mark.parametrize("zeros,dropped", [(3, False), (4, True)])
def test_screen_intraday(spark, zeros, dropped):
    data = []
    for i in range(10):
        t = ts("2025-03-24T10:00:00") + timedelta(minutes=15 * i)
        data.append(("Z", ISSUE_T, "renewDayAhead", "Solar", 1, None, t, 50.0))
        data.append(("Z", ISSUE_T, "renewIntraday", "Solar", 1, None, t, 0.0 if i < zeros else 40.0))
    zones = spark.createDataFrame([("Z", "Europe/Berlin")], "zone string, tz string")
    assert g.screen_intraday(rows(spark, data), zones).first().dropped is dropped


def test_clip_window_rounds_to_quarter_hours(spark):
    issue = ts("2025-03-24T09:07:31")
    df = rows(spark, [("Z", issue, "load", "L", 1, None, t, 1.0) for t in
                      (ts("2025-03-23T09:00:00"), ts("2025-03-23T09:15:00"), ts("2025-03-25T23:45:00"),
                       ts("2025-03-26T00:00:00"))])
    kept = {r.period_start for r in g.clip_report_window(df).collect()}
    # 09:07:31 less a day rounds to 09:15; the window ends at UTC midnight plus two days
    assert kept == {ts("2025-03-23T09:15:00"), ts("2025-03-25T23:45:00")}


def test_attach_prices_coupled_zone(spark):
    df = rows(spark, [
        ("DE_LU", ts("2025-03-24T08:00:00"), "prices", "Price", 1, None, at(60), 10.0),
        ("DE_LU", ts("2025-03-24T10:00:00"), "prices", "Price", 1, None, at(60), 20.0),
        ("DE_LU", ts("2025-03-24T10:00:00"), "prices", "Price", 1, None, at(75), 21.0),
        ("DE_X", ts("2025-03-24T09:00:00"), "load", "L", 1, None, at(60), 1.0),
        ("FR", ts("2025-03-24T09:00:00"), "prices", "Price", 1, None, at(60), 30.0),
    ])
    got = {(r.zone, r.issue_time, r.period_start): r.price for r in
           g.attach_prices(df.select("zone", "issue_time").distinct(), df).collect()}
    assert got[("DE_X", ts("2025-03-24T09:00:00"), at(60))] == 10.0
    assert got[("FR", ts("2025-03-24T09:00:00"), at(60))] == 30.0
    assert ("DE_LU", ts("2025-03-24T10:00:00"), at(75)) not in got


def test_co2_intensity_and_shares(spark):
    t = at(15)
    filled = spark.createDataFrame([
        ("Z", ISSUE_T, t, 900, "genActual", "Coal", 1, 100.0),
        ("Z", ISSUE_T, t, 900, "genActual", "Gas", 2, 50.0),
        ("Z", ISSUE_T, t, 900, "genActual", "Wind", 3, 250.0),
        ("Z", ISSUE_T, t, 900, "genActual", "Solar", 4, 100.0),
        ("Z", ISSUE_T, t, 900, "renewDayAhead", "Solar", 1, 150.0),
        ("Z", ISSUE_T, t, 900, "renewDayAhead", "Wind", 2, 200.0),
        ("Z", ISSUE_T, t, 900, "genForecast", "Scheduled", 1, 500.0),
        ("Z", ISSUE_T, t, 900, "genForecast", "Other", 2, 9.0),
        ("Z", ISSUE_T, t, 900, "load", "Forecasted Load", 1, 700.0),
    ], "zone string, issue_time timestamp, period_end timestamp, step_s long, report string, series string, "
       "series_pos int, value double")
    factors = spark.createDataFrame([("Z", "Coal", 820.0), ("Z", "Gas", 490.0), ("Z", "Wind", 11.0),
                                     ("Z", "Solar", 45.0)], "zone string, production_type string, g_per_kwh double")
    r = co2ops.period_metrics(filled, factors).first()
    assert r.co2 == pytest.approx(227.5)
    assert r.pct_generated_day_ahead == pytest.approx(0.3)
    assert r.pct_load_day_ahead == pytest.approx(0.5)
    assert r.pct_generated_intraday is None
    nulled = filled.withColumn("value", F.when(F.col("series") == "Gas", None).otherwise(F.col("value")))
    assert co2ops.period_metrics(nulled, factors).first().co2 is None


def test_best_share_modes(spark):
    df = spark.createDataFrame([
        ("Z", ts("2025-01-15T06:15:00"), 900, 0.4, 0.6),
        ("Z", ts("2025-07-15T06:15:00"), 900, 0.4, 0.6),
        ("Z", ts("2025-01-15T04:15:00"), 900, None, 0.6),
    ], "zone string, period_end timestamp, step_s long, pct_generated_day_ahead double, "
       "pct_generated_intraday double")
    got = [(r.share_training, r.share_scoring) for r in co2ops.best_share(df).orderBy("period_end").collect()]
    assert got[0] == (None, 0.6)       # starts 05:00 Brussels, day-ahead missing
    assert got[1] == (0.4, 0.4)        # starts 07:00 Brussels in January: day-ahead
    assert got[2] == (0.6, 0.6)        # starts 08:00 Brussels in July: intraday


@pytest.mark.parametrize("n,fitted", [(100, False), (101, True)])
def test_fit_needs_more_than_100_pairs(spark, n, fitted):
    base = ts("2025-03-20T12:00:00")
    view = spark.createDataFrame(
        [("Z", base + timedelta(minutes=15 * i), 900, 700.0 * (0.3 + 0.001 * i) + 50.0, 0.3 + 0.001 * i, None)
         for i in range(n)],
        "zone string, period_end timestamp, step_s long, co2 double, pct_generated_day_ahead double, "
        "pct_generated_intraday double")
    fits = co2ops.fits_by_date(view, 7).filter(F.col("fit_date") == F.lit("2025-03-23").cast("date")).collect()
    if not fitted:
        assert fits == []
    else:
        assert fits[0].slope == pytest.approx(700.0) and fits[0].intercept == pytest.approx(50.0)
        assert fits[0].n == n


def test_apply_model_falls_back_to_share(spark):
    df = spark.createDataFrame([("Z", ISSUE_T, at(15), 900, 0.5, 0.5)],
                               "zone string, issue_time timestamp, period_end timestamp, step_s long, "
                               "pct_generated_day_ahead double, pct_generated_intraday double")
    none = spark.createDataFrame([], "zone string, issue_time timestamp, slope double, intercept double")
    r = co2ops.apply_co2_model(df, none, ["zone", "issue_time"]).first()
    assert (r.co2_forecast, r.model_fitted) == (0.5, False)


def test_quarantine_reasons(spark):
    df = rows(spark, [
        ("A", ISSUE_T, "load", "L", 1, None, at(0), 1.0),
        ("B", ISSUE_T, "genActual", "Mystery", 1, None, at(0), 1.0),
        ("C", ISSUE_T, "genActual", "Solar", 1, None, at(0), 1.0),
        ("D", ISSUE_T, "genActual", "Solar", 1, None, at(0), None),
    ])
    fuel = spark.createDataFrame([("Solar", "solar", 45.0), ("Other", None, None)],
                                 "production_type string, fuel string, g_per_kwh double")
    got = {r.zone: r.reason for r in co2ops.quarantine_grid_issues(df, fuel).collect()}
    assert got == {"A": "no_actuals", "B": "unknown_type", "D": "no_actuals"}


def test_emission_factor_documents_and_zone_independence(spark):
    docs = spark.createDataFrame([
        ("A", ts("2025-01-01T00:00:00"), '{"emissionFactors":{"lifecycle":{"coal":{"value":900}}}}'),
        ("A", ts("2025-02-01T00:00:00"),
         '{"emissionFactors":{"lifecycle":{"coal":[{"value":1},{"value":700}],"gas":[],"oil":"n/a"}}}'),
        ("A", ts("2025-02-01T00:00:00"),
         '{"emissionFactors":{"lifecycle":{"coal":[{"value":1},{"value":700}],"gas":[],"oil":"n/a"}}}'),
    ], "doc_key string, fetched_at timestamp, doc string")
    latest = fx.latest_emission_factors(docs)
    assert [(r.doc_key, r.fuel, r.g_per_kwh) for r in latest.collect()] == [("A", "coal", 700.0)]
    zones = spark.createDataFrame([("A", "Europe/Paris", None), ("B", "Europe/Paris", None)],
                                  "zone string, tz string, factor_key string")
    fuel = spark.createDataFrame([("Hard coal", "coal", 820.0), ("Nuclear", None, None)],
                                 "production_type string, fuel string, g_per_kwh double")
    got = {(r.zone, r.production_type): (r.g_per_kwh, r.overridden)
           for r in fx.resolve_emission_factors(zones, fuel, latest).collect()}
    assert got == {("A", "Hard coal"): (700.0, True), ("B", "Hard coal"): (820.0, False)}


def minutes_after(m):
    return ts("2025-03-24T00:00:00") + timedelta(seconds=m)


@pytest.mark.parametrize("limit,times,kept", [
    (58, [0, 1800, 3540, 5400, 7020, 7080], [0, 3540, 7080]),
    (58, [0, 3510], [0]),
    (58, [0, 3511], [0, 3511]),
    (13, [0, 809], [0]),
    (13, [0, 810], [0, 810]),
])
def test_throttle_compares_with_last_kept(spark, limit, times, kept):
    df = spark.createDataFrame([("e", minutes_after(s)) for s in times] + [("e", minutes_after(times[0]))],
                               "entity string, issue_time timestamp")
    got = sorted(r.issue_time for r in throttle_issues(df, limit).filter("kept").collect())
    assert got == [minutes_after(s) for s in kept]


def test_throttle_matches_a_sequential_loop(spark):
    import random
    rnd = random.Random(7)
    times = sorted({rnd.randrange(0, 20 * 3600, 60) + rnd.randrange(0, 60) for _ in range(150)})
    df = spark.createDataFrame([("e", minutes_after(s)) for s in times], "entity string, issue_time timestamp")
    got = sorted(r.issue_time for r in throttle_issues(df, 13).filter("kept").collect())
    expect, last = [], None
    for s in times:
        if last is None or round((s - last) / 60.0) > 13:
            expect.append(minutes_after(s))
            last = s
    assert got == expect


def test_throttle_dense_polling_keeps_hourly_chain(spark):
    # issues every 15 minutes for two days: all closer than the limit to their predecessor
    times = [s * 900 for s in range(192)]
    df = spark.createDataFrame([("e", minutes_after(s)) for s in times] + [("f", minutes_after(s + 7)) for s in times],
                               "entity string, issue_time timestamp")
    got = throttle_issues(df, 58)
    kept_e = sorted(r.issue_time for r in got.filter("kept and entity = 'e'").collect())
    assert kept_e == [minutes_after(s) for s in range(0, 192 * 900, 3600)]
    assert got.count() == 2 * len(times)


def test_rows_of_a_task_are_bounded(spark, monkeypatch):
    """More issues give more tasks, not larger ones."""
    monkeypatch.setattr(g, "ROWS_PER_TASK", 10)
    reports = spark.range(80).select(
        F.concat(F.lit("Z"), F.floor(F.col("id") / 4)).alias("zone"), F.lit("2025-03-24 10:00:00").cast("timestamp").alias("issue_time"),
        F.lit("load").alias("report"), F.lit("Load").alias("series"), F.lit(1).alias("series_pos"),
        F.timestamp_seconds(1742810400 + F.col("id") % 4 * 900).alias("period_start"), F.col("id").cast("double").alias("value"))
    filled = grid.filled_long(grid.labelled_long(reports))
    sizes = [len(part) for part in filled.rdd.glom().collect()]
    assert sum(sizes) == 80
    assert len(sizes) == 9 and max(sizes) < 40
