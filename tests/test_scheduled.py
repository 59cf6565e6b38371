"""Scheduled runs leave the stores of one run over everything, and model only new issues."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helioflux.operators import store

KEY = ["entity", "issue_time", "period_end"]


@pytest.fixture(scope="module")
def two_days(spark, small, tmp_path_factory) -> str:
    """The tables with what landed on two days only."""
    base = str(tmp_path_factory.mktemp("two-days"))
    for name in os.listdir(small):
        rows = spark.read.parquet(f"{small}/{name}") if name.split(".")[0] in ("mosmix_forecasts", "grid_reports") else None
        if rows is None:
            os.symlink(f"{small}/{name}", f"{base}/{name}")
        else:
            rows.filter(F.to_date("fetched_at").between("2025-03-24", "2025-03-25")).write.parquet(f"{base}/{name}")
    return base


def differences(a, b) -> int:
    """Rows of two archives that are not alike."""
    values = [c for c in a.columns if c not in KEY and dict(a.dtypes)[c] == "double"]
    both = a.alias("a").join(b.alias("b"), KEY, "full")
    alike = F.lit(True)
    for c in values:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        alike = alike & F.coalesce(F.abs(x - y) <= 1e-9 * (1 + F.abs(y)), x.isNull() & y.isNull())
    return both.filter(~alike | F.col("a.source").isNull() | F.col("b.source").isNull()).count()


def test_unstored_keys(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.unstored(rows, f"{tmp_path}/t", ["k"]).count() == 2
    rows.filter("k = 1").write.parquet(f"{tmp_path}/t")
    assert [r.k for r in store.unstored(rows, f"{tmp_path}/t", ["k"]).collect()] == [2]
