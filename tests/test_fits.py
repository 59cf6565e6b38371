"""CO2 fits per issue against a plain loop, on made-up metrics with restated periods."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest

from helioflux.operators.co2 import fits_per_issue
from tests.conftest import ts

START = ts("2025-03-20T00:00:00")
SCHEMA = ("zone string, issue_time timestamp, period_end timestamp, step_s long, co2 double, "
          "pct_generated_day_ahead double, pct_generated_intraday double")


def made_up_metrics(seed: int = 5) -> list[tuple]:
    pick, rows = random.Random(seed), []
    for half_day in range(22):
        issue = START + timedelta(hours=12 * half_day + 5)
        for hour in range(-30, 40):  # older periods than 24 h set nothing
            end = issue.replace(minute=0) + timedelta(hours=hour)
            value = lambda low, high: None if pick.random() < 0.15 else pick.uniform(low, high)
            rows.append(("Z", issue, end, 3600, value(100, 500) if hour <= 0 else None, value(0, 1), value(0, 1)))
    return rows


def fit_of(rows: list[tuple], issue) -> tuple | None:
    day = issue.replace(hour=0)
    view: dict = {}
    for _, at, end, _, *values in sorted(rows, key=lambda r: r[1]):
        if at < issue and end >= at - timedelta(days=1) and day - timedelta(days=7) <= end < day:
            old = view.get(end, [None] * 3)
            view[end] = [o if v is None else v for o, v in zip(old, values)]
    pairs = []
    for end, (co2, day_ahead, intraday) in view.items():
        late = (end - timedelta(hours=1) + timedelta(hours=1 if end < ts("2025-03-30T02:00:00") else 2)).hour >= 8
        share = intraday if intraday is not None and late else day_ahead
        if None not in (co2, day_ahead, share):
            pairs.append((share, co2))
    return (len(pairs), *np.polyfit(*zip(*pairs), 1)) if len(pairs) > 100 else None


def test_fits_equal_a_plain_loop(spark):
    rows = made_up_metrics()
    got = {r.issue_time: (r.n, r.slope, r.intercept) for r in fits_per_issue(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {i: f for i in {r[1] for r in rows} if (f := fit_of(rows, i))}
    assert len(expected) > 5 and got.keys() == expected.keys()
    for issue, fit in expected.items():
        assert got[issue] == pytest.approx(fit, rel=1e-7)
