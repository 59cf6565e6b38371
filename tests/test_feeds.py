"""JSON payload feeds: type-strict fields, issue times, repeats and error bodies.

All payload bodies below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from helioflux.sources import feeds
from tests.conftest import ts

PAYLOADS = "payload_id long, site_id long, provider string, fetched_at timestamp, body string"


def owm_body(issue, hours):
    return json.dumps({"current": {"dt": issue}, "hourly": hours})


def test_owm_parse_strict_numbers_and_repeats(spark):
    h = [{"dt": 1742778000, "temp": 280.0, "dew_point": 275.0, "pressure": 1013, "wind_speed": 3.0, "clouds": 40},
         {"dt": 1742781600, "temp": "NaN", "dew_point": None, "pressure": 1012, "wind_speed": "5", "clouds": 50}]
    rows = [(1, 7, "owm", ts("2025-03-24T01:00:00"), owm_body(1742776789, h)),
            (1, 7, "owm", ts("2025-03-24T01:00:00"), owm_body(1742776789, h)),
            (2, 7, "owm", ts("2025-03-24T01:05:00"), '{"cod": 429, "message": "limit"}'),
            (3, 7, "owm", ts("2025-03-24T01:06:00"), "not json")]
    df = spark.createDataFrame(rows, PAYLOADS)
    out = feeds.parse_owm(df).orderBy("period_end").collect()
    assert len(out) == 2
    assert out[0].issue_time == ts("2025-03-24T00:39:49")
    assert out[0].temp == 280.0 and out[0].pressure == 1013.0
    assert out[1].temp is None and out[1].dew_point is None and out[1].wind_speed is None
    norm = feeds.normalize_owm(feeds.parse_owm(df)).orderBy("period_end").first()
    assert norm.pressure == pytest.approx(101300.0) and norm.ghi is None
    bad = {r.payload_id: r.reason for r in feeds.weather_error_payloads(df, "owm").collect()}
    assert bad == {2: "error body", 3: "unparseable"}


def vc_hour(epoch, source, **fields):
    return {"datetimeEpoch": epoch, "source": source, **fields}


def test_visualcrossing_issue_and_periods(spark):
    t9 = 1742806800  # 2025-03-24 09:00 UTC
    body = json.dumps({"days": [{"hours": [
        vc_hour(t9, "obs", temp=10.0),
        vc_hour(t9 + 3600, "fcst", temp=11.0, dew=5.0, pressure=1010.0, windspeed=36.0, cloudcover=20.0,
                solarradiation=300.0, uvindex=4, conditions="Clear", snow="5"),
        vc_hour(t9 + 7200, "fcst", temp=12.0),
        vc_hour(t9 + 7200, "fcst", temp=13.0),
    ]}]})
    df = spark.createDataFrame([(1, 7, "visualcrossing", ts("2025-03-24T09:10:00"), body)], PAYLOADS)
    parsed = feeds.parse_visualcrossing(df).orderBy("period_end").collect()
    assert [r.period_end for r in parsed] == [ts("2025-03-24T10:30:00"), ts("2025-03-24T11:30:00")]
    assert {r.issue_time for r in parsed} == {ts("2025-03-24T09:30:00")}
    assert parsed[1].temp == 13.0
    norm = feeds.normalize_visualcrossing(feeds.parse_visualcrossing(df)).orderBy("period_end").first()
    assert norm.temp_air == pytest.approx(284.15) and norm.wind_speed == pytest.approx(10.0)
    assert norm.pressure == pytest.approx(101000.0) and norm.ghi == 300.0
    extras = {(r.field, r.value) for r in feeds.numeric_extras(df).collect()}
    assert extras == {("uvindex", 4.0)}


def test_pv_estimate_issue_time(spark):
    def body(first_end):
        return json.dumps({"forecasts": [
            {"pv_estimate": 1.5, "pv_estimate10": 1.0, "pv_estimate90": 2.0, "period_end": first_end,
             "period": "PT30M"},
            {"pv_estimate": 2.5, "pv_estimate10": 2.0, "pv_estimate90": 3.0,
             "period_end": "2025-03-24T11:00:00.0000000Z", "period": "PT30M"}]})
    df = spark.createDataFrame([
        (1, 7, "a", ts("2025-03-24T10:08:00"), body("2025-03-24T10:30:00.0000000Z")),
        (2, 7, "a", ts("2025-03-24T10:08:01"), body("2025-03-24T10:30:00.0000000Z")),
        (3, 7, "a", ts("2025-03-24T10:08:01"), '{"response_status": {"error_code": "TooManyRequests"}}'),
    ], "payload_id long, site_id long, array_id string, fetched_at timestamp, body string")
    got = {r.payload_id: r.issue_time for r in feeds.parse_pv_estimates(df).collect()}
    assert got == {1: ts("2025-03-24T10:00:00"), 2: ts("2025-03-24T10:15:00")}
    r = feeds.parse_pv_estimates(df).filter("payload_id = 1").orderBy("period_end").first()
    assert (r.pv_estimate, r.pv_estimate10, r.pv_estimate90, r.period_s) == (1500.0, 1000.0, 2000.0, 1800)
    assert [x.payload_id for x in feeds.pv_estimate_error_payloads(df).collect()] == [3]


def test_carbon_snapshots(spark):
    ok = json.dumps({"status": "ok", "data": {"datetime": "2025-03-24T00:00:00.000Z", "carbonIntensity": 580,
                                              "fossilFuelPercentage": "n/a"}})
    df = spark.createDataFrame([
        (1, "DE_LU", ts("2025-03-24T00:21:08.750000"), ok),
        (1, "DE_LU", ts("2025-03-24T00:21:08.750000"), ok),
        (2, "DE_LU", ts("2025-03-24T01:21:00"), '{"status": "error", "message": "no data"}'),
    ], "payload_id long, zone string, fetched_at timestamp, body string")
    rows = feeds.parse_carbon_snapshots(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.issue_time == ts("2025-03-24T00:21:08") and r.period_end == ts("2025-03-24T00:00:00")
    assert r.carbon_intensity == 580.0 and r.fossil_fuel_percentage is None
