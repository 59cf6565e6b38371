"""Coverage of zones, counted by hand on made-up values."""

from __future__ import annotations

from helioflux.plans import coverage
from tests.conftest import ts


def test_counts_and_resolution(spark):
    a, b = ts("2025-03-24T00:00:00"), ts("2025-03-24T12:00:00")
    issues = spark.createDataFrame([("FR", a), ("FR", b), ("FR", b)], "zone string, issue_time timestamp")
    values = [("FR", a, "load", ts(f"2025-03-24T{t}")) for t in ("01:00:00", "02:00:00", "02:00:00", "02:15:30")]
    # a time of another issue is no neighbour
    values += [("FR", b, "load", ts("2025-03-24T02:16:00")), ("FR", b, "co2", a)]
    values = spark.createDataFrame(values, "zone string, issue_time timestamp, item string, at timestamp")
    zones = spark.createDataFrame([("FR",), ("ES",)], "zone string")
    got = {(r.zone, r.item): (r.issues, r.present, r.resolution_min)
           for r in coverage.coverage(values, issues, zones, ["load", "co2", "prices"]).collect()}
    assert got == {("FR", "load"): (2, 2, 15), ("FR", "co2"): (2, 1, None), ("FR", "prices"): (2, 0, None),
                   **{("ES", i): (0, 0, None) for i in ("load", "co2", "prices")}}


def test_values_are_reduced_where_they_lie(spark):
    a = ts("2025-03-24T00:00:00")
    made = [spark.createDataFrame([("FR", a, item, ts(f"2025-03-24T{t}:00:00")) for t in hours],
                                  "zone string, issue_time timestamp, item string, at timestamp").repartition("zone", "issue_time")
            for item, hours in (("load", ("01", "02", "02")), ("co2", ("05", "08")))]
    assert "ENSURE_REQUIREMENTS" not in coverage.least_gaps(made[0])._jdf.queryExecution().executedPlan().toString()
    issues, zones = spark.createDataFrame([("FR", a)], "zone string, issue_time timestamp"), spark.createDataFrame([("FR",)], "zone string")
    got = coverage.coverage(made[0], issues, zones, ["load", "co2"], made[1]).collect()
    assert {(r.item, r.issues, r.present, r.resolution_min) for r in got} == {("load", 1, 1, 60), ("co2", 1, 1, 180)}


def test_every_zone_and_item_has_a_row(spark, small):
    rows = coverage.zone_data_coverage(spark, small).collect()
    zones = {r.zone for r in spark.read.parquet(f"{small}/grid_zones.parquet").select("zone").collect()}
    assert {(r.zone, r.item) for r in rows} == {(z, i) for z in zones for i in [*coverage.g.REPORTS, *coverage.RESULTS]}
    assert len(rows) == 12 * len(zones) and all(0 <= r.present <= r.issues for r in rows)
    assert any(r.item == "co2_forecast" and r.present for r in rows)
    by_zone = {(r.zone, r.item): r for r in rows}
    assert all(by_zone[z, "load"].resolution_min in (None, 15, 60) for z in zones)
