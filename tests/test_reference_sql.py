"""Queries against their plain-SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from helioflux.plans import  weather
TABLES = ["mosmix_forecasts", "pv_sites", "pv_arrays", "meter_readings", "grid_reports", "fuel_map", "factor_docs",
          "carbon_payloads", "grid_zones", "weather_payloads", "pv_estimate_payloads"]


def normal(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    return ("v", v)


def sort_key(row):
    """Order rows by their exact fields first, floats (rounded) last."""
    exact = tuple(x for x in row if x[0] != "f")
    approx = tuple(None if x[1] is None else round(x[1], 3) for x in row if x[0] == "f")
    return repr((exact, approx))


def as_rows(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=sort_key)


def same_row(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f" and x[1] is not None and y[1] is not None:
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


SECOND_FEED = [
    ("visualcrossing_parse", weather.visualcrossing_parse, weather.VISUALCROSSING_PARSE_SQL),
    ("visualcrossing_normalize", weather.visualcrossing_normalize, weather.VISUALCROSSING_NORMALIZE_SQL),
    ("numeric_extras", weather.numeric_extras, weather.NUMERIC_EXTRAS_SQL),
    ("visualcrossing_weather_ingest", weather.visualcrossing_weather_ingest,
     weather.VISUALCROSSING_WEATHER_INGEST_SQL),
    ("current_view_upsert", weather.current_view_upsert, weather.CURRENT_VIEW_UPSERT_SQL),
]


@pytest.mark.parametrize("name,query,sql", SECOND_FEED, ids=[c[0] for c in SECOND_FEED])
def test_second_feed_matches_reference_sql(spark, data_root, name, query, sql):
    # only the largest table set carries second-feed payloads
    folder = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = as_rows(query(spark, folder).collect())
    expect = as_rows(con.execute(sql).fetchall())
    assert len(got) == len(expect) > 0
    bad = [(a, b) for a, b in zip(got, expect) if not same_row(a, b)]
    assert not bad, bad[:3]
