"""Jobs that fill the stores: every store is written, and a second run adds nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from helioflux.operators import store
from helioflux.plans import grid


def counts(spark, out, names):
    read = {n: spark.read.parquet(f"{out}/{n}").count() for n in names if n != "csv"}
    files = sum(f.endswith(".csv.gz") for _, _, fs in os.walk(f"{out}/csv") for f in fs)
    return read | ({"csv": files} if "csv" in names else {})


def test_a_failed_load_is_made_up_for(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    rows = spark.createDataFrame([("s", "e", datetime(2025, 1, 1), datetime(2025, 1, 2), 1.0)],
                                 "source string, entity string, issue_time timestamp, period_end timestamp, v double")
    with monkeypatch.context() as m:
        m.setattr(store, "log_ingest", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_issues(rows, out, ["v"])
    store.load_issues(rows, out, ["v"])
    assert counts(spark, out, ["archive", "current", "ingest_log"]) == {"archive": 1, "current": 1, "ingest_log": 1}


def test_fits_are_stored_once(spark, small, tmp_path):
    fits = grid.fit_co2_model(spark, small, out=str(tmp_path)).count()
    grid.co2_rolling_backfill(spark, small, out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/fits").count() == fits > 0


def test_range_backfill(spark, small, tmp_path):
    with pytest.raises(ValueError):
        grid.grid_range_backfill(spark, small, datetime(2025, 4, 2), datetime(2025, 4, 1))
    rows = grid.grid_range_backfill(spark, small, out=str(tmp_path))
    zones = rows.select("zone").distinct().count()
    assert zones > 0 and rows.count() == rows.select("zone", "period_end").distinct().count()
    assert counts(spark, str(tmp_path), ["csv"]) == {"csv": zones}
    span = rows.selectExpr("min(period_end)", "max(period_end)").first()
    assert datetime(2025, 3, 26) <= span[0] and span[1] <= datetime(2025, 4, 3)


def test_last_issue_with_a_value_counts(spark):
    at = [datetime(2025, 3, 27, h) for h in range(4)]
    rows = [("Z", at[i], "load", "Forecasted Load", 1, None, at[0], v) for i, v in ((2, None), (0, 1.0), (1, 2.0))]
    schema = ("zone string, issue_time timestamp, report string, series string, series_pos int, flow string, "
              "period_start timestamp, value double")
    got = grid.rows_of_range(spark.createDataFrame(rows, schema), datetime(2025, 3, 27), datetime(2025, 3, 28)).collect()
    assert [(r.value, r.issue_time) for r in got] == [(2.0, datetime(2025, 3, 28))]
