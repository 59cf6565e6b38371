"""Comparisons of forecasts with later knowledge, on hand-made rows."""

from __future__ import annotations

import pytest

from helioflux.plans.all_feeds import rank_forecasts
from helioflux.plans.grid import restatements
from tests.conftest import ts


def test_restatements_compare_with_the_newest_issue(spark):
    end = ts("2025-03-24T00:00:00")
    rows = [("Z", ts(f"2025-03-24T{h:02d}:00:00"), end, v) for h, v in ((1, 300.0), (9, 310.0), (20, 305.0), (21, None))]
    rows.append(("Z", ts("2025-03-24T01:00:00"), ts("2025-03-24T05:00:00"), 100.0))  # seen once
    df = spark.createDataFrame(rows, "zone string, issue_time timestamp, period_end timestamp, co2 double")
    got = {r.age_h: (r.n, r.bias, r.mean_change, r.max_change) for r in restatements(df).collect()}
    assert got == {1: (1, 5.0, 5.0, 5.0), 9: (1, -5.0, 5.0, 5.0)}


def test_rank_by_error_over_fully_measured_periods(spark):
    issue, old = ts("2025-03-24T06:00:00"), ts("2025-03-24T03:00:00")
    noon, one, two = (ts(f"2025-03-24T{h}:00:00") for h in (12, 13, 14))
    forecasts = spark.createDataFrame(
        [(1, "a", "m", old, noon, 3600, 999.0, ["x", "y"]), (1, "a", "m", issue, noon, 3600, 110.0, ["x", "y"]),
         (1, "a", "m", issue, one, 3600, 500.0, ["x", "y"]), (1, "b", "m", issue, noon, 3600, 150.0, ["x", "y"]),
         (1, "c", "m", issue, two, 3600, 1.0, ["x"])],
        "site_id long, source string, model string, issue_time timestamp, period_end timestamp, period_s int, "
        "forecast double, array_ids array<string>")
    measured = spark.createDataFrame(
        [(1, "x", noon, 60.0, 3600), (1, "y", noon, 40.0, 3600), (1, "x", one, 60.0, 3600), (1, "x", two, 0.0, 3600)],
        "site_id long, array_id string, period_end timestamp, measured double, period_s int")
    got = {r.source: (r.horizon, r.n, r.bias, r.error, r["rank"]) for r in rank_forecasts(forecasts, measured).collect()}
    assert got == {"a": ("today", 1, 10.0, pytest.approx(0.1), 1), "b": ("today", 1, 50.0, pytest.approx(0.5), 2),
                   "c": ("today", 1, 1.0, None, None)}
