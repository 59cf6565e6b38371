"""Station bulletin parsing: screening, tokens, repeated deliveries, units."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from helioflux.sources import mosmix
from tests.conftest import ts

LANDED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("archive_members", T.IntegerType()),
    T.StructField("issue_time", T.StringType()),
    T.StructField("time_steps", T.ArrayType(T.StringType())),
    T.StructField("station", T.StringType()),
    T.StructField("forecasts", T.ArrayType(T.StructType([T.StructField("element", T.StringType()),
                                                          T.StructField("values", T.StringType())]))),
])
STEPS = ["2025-03-24T04:00:00.000Z", "2025-03-24T05:00:00.000Z", "2025-03-24T06:00:00.000Z"]


def block(file_name, fetched, station="01001", members=None, elements=None, steps=STEPS,
          issue="2025-03-24T03:00:00.000Z"):
    elements = elements or [("TTT", "280.1 - -3.5"), ("Rad1h", "1800  0 -")]
    return (file_name, ts(fetched), members, issue, steps, station, [{"element": e, "values": v} for e, v in elements])


@pytest.fixture
def landed(spark):
    rows = [
        block("a.kml", "2025-03-24T05:00:00"),
        # the same issue delivered again days later, inside a different file
        block("b.kml.gz", "2025-03-27T05:00:00", elements=[("TTT", "1 2 3")]),
        block("c.kmz", "2025-03-24T05:00:00", station="01002", members=1),
        block("d.zip", "2025-03-24T05:00:00", station="01003", members=2),
        block("e.kml.bak", "2025-03-24T05:00:00", station="01004"),
        block("F.XML", "2025-03-24T05:00:00", station="01005", members=None),
        block("g.zip", "2025-03-24T05:00:00", station="01006", members=None),
        # token count differs from the time steps: rejected
        block("h.kml", "2025-03-24T05:00:00", station="01007", elements=[("TTT", "1 2")]),
        # whole row repeated
        block("a.kml", "2025-03-24T05:00:00"),
    ]
    return spark.createDataFrame(rows, LANDED)


def test_screen_reasons(landed):
    got = {r.file_name: (r.accepted, r.reason) for r in mosmix.screen_bulletin_files(landed).collect()}
    assert got["a.kml"] == (True, None)
    assert got["c.kmz"] == (True, None)
    assert got["F.XML"] == (True, None)
    assert got["d.zip"] == (False, "members")
    assert got["g.zip"] == (False, "members")
    assert got["e.kml.bak"] == (False, "extension")
    assert len(got) == 8


def test_tokens_and_missing_values(landed):
    rows = mosmix.parse_mosmix(landed).filter("station = '01001' and element = 'TTT'").orderBy("period_end").collect()
    assert [r.value for r in rows] == [280.1, None, -3.5]


def test_first_delivery_wins_and_bad_blocks_vanish(landed):
    wx = mosmix.mosmix_weather(landed)
    assert {r.station for r in wx.select("station").distinct().collect()} == {"01001", "01002", "01005"}
    first = wx.filter("station = '01001'").orderBy("period_end").collect()
    assert [r.temp_air for r in first] == [280.1, None, -3.5]


def test_units(spark):
    df = spark.createDataFrame([block("x.kml", "2025-03-24T05:00:00", elements=[("Rad1h", "1800 0 -"),
                                                                                ("RRad1", "55 0 -")])], LANDED)
    r = mosmix.mosmix_weather(df).orderBy("period_end").first()
    assert r.ghi == pytest.approx(500.00004, abs=1e-9)
    assert r.kt == pytest.approx(0.55)
    assert r.temp_air is None


def test_repeated_time_step_counts_once(spark):
    steps = ["2025-03-24T04:00:00.000Z", "2025-03-24T04:00:00.000Z", "2025-03-24T05:00:00.000Z"]
    df = spark.createDataFrame([block("x.kml", "2025-03-24T05:00:00", steps=steps, elements=[("TTT", "1 2 3")])],
                               LANDED)
    assert mosmix.mosmix_weather(df).count() == 2
    assert mosmix.parse_mosmix(df).count() == 2


def test_station_extract_reports_missing(spark, landed):
    sites = spark.createDataFrame([(1, "01001"), (2, "09999"), (3, None)], "site_id long, station_id string")
    got = {(r.station, r.found) for r in mosmix.extract_stations(landed, sites).collect()}
    assert got == {("01001", True), ("09999", False)}


def test_long_to_wide_equals_in_place_wide(landed):
    wide = mosmix.normalize_mosmix(mosmix.parse_mosmix(landed))
    direct = mosmix.mosmix_weather(landed).select(*wide.columns)
    assert sorted(wide.collect()) == sorted(direct.collect())
