"""Archive, latest-value view, ingest log, schema conformance and CSV export."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioflux.operators import store
from tests.conftest import ts

BATCH = "source string, entity string, issue_time timestamp, period_end timestamp, v double"


def fresh(prefix):
    return os.path.join(tempfile.mkdtemp(prefix=prefix), "t")


def test_archive_skips_stored_issue_even_with_extra_periods(spark):
    path = fresh("archive-")
    i1 = ts("2025-03-24T03:00:00")
    first = spark.createDataFrame([("s", "e", i1, ts("2025-03-24T04:00:00"), 1.0),
                                   ("s", "e", i1, ts("2025-03-24T04:00:00"), 1.0)], BATCH)
    store.append_issues(first, path)
    again = spark.createDataFrame([("s", "e", i1, ts("2025-03-24T04:00:00"), 9.0),
                                   ("s", "e", i1, ts("2025-03-24T05:00:00"), 9.0),
                                   ("s", "e", ts("2025-03-24T09:00:00"), ts("2025-03-24T10:00:00"), 2.0)], BATCH)
    store.append_issues(again, path)
    store.append_issues(again, path)
    rows = sorted((r.issue_time, r.period_end, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [(i1, ts("2025-03-24T04:00:00"), 1.0),
                    (ts("2025-03-24T09:00:00"), ts("2025-03-24T10:00:00"), 2.0)]


def test_view_newest_issue_wins_in_any_order(spark):
    t1, t2, t3 = ts("2025-03-24T01:00:00"), ts("2025-03-24T02:00:00"), ts("2025-03-24T03:00:00")
    issue1 = spark.createDataFrame([("s", "e", ts("2025-03-24T00:00:00"), t1, 1.0),
                                    ("s", "e", ts("2025-03-24T00:00:00"), t2, 1.0)], BATCH)
    issue2 = spark.createDataFrame([("s", "e", ts("2025-03-24T01:00:00"), t2, 2.0),
                                    ("s", "e", ts("2025-03-24T01:00:00"), t3, None)], BATCH)
    for order in ([issue1, issue2], [issue2, issue1]):
        path = fresh("view-")
        for b in order:
            store.upsert_current(store.to_long(b, None, "entity", ["v"]), path)
            store.upsert_current(store.to_long(b, None, "entity", ["v"]), path)
        got = {r.period_end: (r.value, r.issue_time) for r in store.read_view(spark, path).collect()}
        assert got == {t1: (1.0, ts("2025-03-24T00:00:00")), t2: (2.0, ts("2025-03-24T01:00:00"))}


def test_latest_fields_equal_latest_values_and_need_no_sort(spark, capsys):
    i1, i2, t = ts("2025-03-24T00:00:00"), ts("2025-03-24T01:00:00"), ts("2025-03-24T02:00:00")
    rows = spark.createDataFrame([("s", "e", i1, t, 1.0, 5.0), ("s", "e", i2, t, 2.0, None), ("s", "f", i1, t, None, None),
                                  (None, "e", i1, t, 3.0, None)], f"{BATCH}, w double")
    latest = store.latest_values(store.to_long(rows, None, "entity", ["v", "w"]))
    got = {(r.source, r.entity, r.field): (r.value, r.issue_time) for r in store.latest_fields(rows, ["v", "w"]).collect()}
    assert got == {(r.source, r.entity, r.field): (r.value, r.issue_time) for r in latest.collect()}
    assert got == {("s", "e", "v"): (2.0, i2), ("s", "e", "w"): (5.0, i1), (None, "e", "v"): (3.0, i1)}
    capsys.readouterr()
    latest.explain()
    assert "Sort" not in capsys.readouterr().out


def test_ingest_log_once_per_issue(spark):
    path = fresh("log-")
    b = spark.createDataFrame([("s", "e", ts("2025-03-24T01:00:00"), ts("2025-03-24T02:00:00"), 1.0),
                               ("s", "e", ts("2025-03-24T01:00:00"), ts("2025-03-24T03:00:00"), 1.0)], BATCH)
    store.log_ingest(b, path)
    store.log_ingest(b, path)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 1 and rows[0].issue_epoch == 1742778000


def test_conform_drops_and_fills(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])
    df = spark.createDataFrame([(1, "x")], "a long, extra string")
    out, dropped = store.conform_to_table(df, schema)
    assert out.columns == ["a", "b"] and dropped == ["extra"]
    assert out.first().b is None


def test_last_issue_default_and_newest_issue(spark):
    archive = spark.createDataFrame([("s", "e", ts("2025-03-24T09:00:00"), ts("2025-03-24T10:00:00"), 1.0),
                                     ("s", "e", ts("2025-03-24T03:00:00"), ts("2025-03-24T10:00:00"), 1.0)], BATCH)
    wanted = spark.createDataFrame([("e",), ("f",)], "entity string")
    got = {r.entity: r.last_issue for r in store.last_issue_time(archive, wanted).collect()}
    assert got == {"e": ts("2025-03-24T09:00:00"), "f": ts("1990-01-01T00:00:00")}
    assert {r.issue_time for r in store.newest_issue(archive).collect()} == {ts("2025-03-24T09:00:00")}


def test_csv_export_round_trip(spark):
    path = fresh("csv-")
    df = spark.createDataFrame([(7, ts("2025-03-24T09:00:00"), ts("2025-03-24T10:00:00"), 1.5),
                                (7, ts("2025-03-24T09:00:00"), ts("2025-03-24T11:00:00"), None)],
                               "site_id long, issue_time timestamp, period_end timestamp, v double")
    store.export_csv(df, path, "owm", "site_id")
    store.export_csv(df, path, "owm", "site_id")
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".csv.gz")]
    assert len(files) == 1
    back = store.read_export(spark, path, df.schema, "site_id")
    assert sorted(back.select("site_id", "issue_time", "period_end", "v").collect()) == sorted(df.collect())
    assert {r.issue_label for r in back.select("issue_label").collect()} == {"2025-03-24_09-00"}


def test_csv_export_writes_each_issue_in_place(spark):
    path = fresh("csv-")
    hours = [ts(f"2025-03-24T{h:02}:00:00") for h in range(24)]
    rows = [(e, hours[i], hours[h], t) for e in ("a/b=%1", "ü {x}", "", None) for i in range(3)
            for h, t in ((23, 'say "x", y'), (22, None), (21, "line\nbreak"))]
    df = spark.createDataFrame(rows, "zone string, issue_time timestamp, period_end timestamp, note string")
    store.export_csv(df, path, "grid", "zone")
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs]
    assert len(files) == 9 and {os.path.basename(f) for f in files} == {"issue.csv.gz"}
    back = spark.read.schema("issue_time timestamp, period_end timestamp, note string, source string, zone string, issue_label string") \
        .option("header", True).option("multiLine", True).option("escape", "\\").csv(path)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, back.select(*df.columns).collect()), key=key) == sorted(
        ((e or None, *rest) for e, *rest in rows), key=key)


def test_csv_export_of_no_rows_can_be_read(spark):
    path = fresh("csv-")
    df = spark.createDataFrame([], "site_id long, issue_time timestamp, period_end timestamp, v double")
    store.export_csv(df, path, "owm", "site_id")
    assert store.read_export(spark, path, df.schema, "site_id").count() == 0
