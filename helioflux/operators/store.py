"""Forecast stores on Parquet: an append-only archive of every issue, a
latest-value view, an ingest log and CSV exports.

* The archive is partitioned by ``source`` and ``issue_date``.  An incoming
  issue (source, entity, issue_time) already stored is skipped whole, so
  replaying a batch changes nothing.  The check reads only the key columns
  of the archive (column pruning) through a left anti join.
* The latest-value view holds long rows (source, entity, period_end, field,
  value, issue_time) partitioned by ``source`` and ``period_date``.  An
  upsert merges the batch with the touched partitions only (partition
  pruning on the read, dynamic partition overwrite on the write); the merged
  result is checkpointed to the shared checkpoint folder first, so the
  write never reads the files it replaces.  A NULL never erases a value and
  the greatest issue_time wins whatever the arrival order.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefns import add_seconds
from ..session import checkpoint_root, fresh_dir

__all__ = ["append_issues", "append_missing", "append_quarantine", "conform_to_table", "export_csv", "fresh_dir", "last_issue_time",
           "latest_values", "load_issues", "log_ingest", "new_issues", "newest_issue", "read_archive", "read_export", "read_view", "scan_history", "to_long",
           "unstored", "upsert_current"]

ISSUE_KEY = ["source", "entity", "issue_time"]
VIEW_KEY = ["source", "entity", "period_end", "field"]
EARLIEST_ISSUE = "1990-01-01 00:00:00"
CSV_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
UNSAFE = re.compile(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException:
        return None


def new_issues(batch: DataFrame, path: str, row_key: list[str] | None = None) -> DataFrame:
    """The rows of ``batch`` whose issues are not yet in the archive at ``path``.

    ``batch`` carries source, entity, issue_time and its measures; rows
    repeating ``row_key`` within the batch count once.
    """
    spark = batch.sparkSession
    row_key = row_key or [*ISSUE_KEY, "period_end"]
    batch = batch.dropDuplicates(row_key).withColumn("issue_date", F.to_date("issue_time"))
    existing = read_if_exists(spark, path)
    if existing is not None:
        # Only archive partitions of the batch's issue dates can hold its
        # issues; the semi join lets dynamic partition pruning skip the rest.
        dates = batch.select("issue_date").distinct()
        stored = existing.join(dates, "issue_date", "left_semi").select(*ISSUE_KEY).distinct()
        new_rows = batch.join(stored, ISSUE_KEY, "left_anti")
    else:
        new_rows = batch
    checkpoint_root(spark)
    return new_rows.checkpoint(eager=True)


def append_issues(batch: DataFrame, path: str, row_key: list[str] | None = None) -> DataFrame:
    """Append the new issues of ``batch`` to the archive at ``path`` and return their rows.

    Creates the archive on first use.
    """
    new_rows = new_issues(batch, path, row_key)
    new_rows.write.mode("append").partitionBy("source", "issue_date").parquet(path)
    return new_rows


def load_issues(batch: DataFrame, out: str, fields: list[str], export: bool = False,
                restate_hours: int | None = None) -> DataFrame:
    """Bring the new issues of ``batch`` into all stores below ``out`` and return their rows.

    ``fields`` go to the latest-value view ``current``, one row per issue to
    ``ingest_log`` and, with ``export``, one gzip CSV per issue to ``csv``.
    With ``restate_hours`` an issue sets no value of the view that is older.
    The archive is written last: it says which issues are done, so a run that
    fails before is made up for by the next one.
    """
    rows = new_issues(batch, f"{out}/archive")
    current = rows if restate_hours is None else rows.filter(
        F.col("period_end") >= add_seconds(F.col("issue_time"), -restate_hours * 3600))
    upsert_current(latest_fields(current, fields), f"{out}/current")
    log_ingest(rows, f"{out}/ingest_log")
    if export:
        export_csv(rows.drop("issue_date"), f"{out}/csv", None, "entity")
    rows.write.mode("append").partitionBy("source", "issue_date").parquet(f"{out}/archive")
    return rows


def unstored(keys: DataFrame, path: str, on: list[str]) -> DataFrame:
    """The rows of ``keys`` whose ``on`` the table at ``path`` does not hold; all of them if there is no table yet."""
    existing = read_if_exists(keys.sparkSession, path)
    return keys if existing is None else keys.join(existing.select(*on).distinct(), on, "left_anti")


def read_archive(out: str, like: DataFrame, source: str) -> DataFrame:
    """All stored rows of a source, in the shape of ``like``, rows as they were loaded."""
    return like.sparkSession.read.schema(like.schema).parquet(f"{out}/archive").filter(F.col("source") == source)


def append_missing(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet, one for each key."""
    spark = rows.sparkSession
    rows = rows.dropDuplicates(key)
    existing = read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*key), key, "left_anti")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    rows.write.mode("append").parquet(path)
    return rows


def append_quarantine(rejected: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append rejected inputs (with a ``reason`` column) not yet set aside at ``path``."""
    return append_missing(rejected, path, key)


def conform_to_table(batch: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Fit a batch to a frozen schema: extra columns dropped, missing ones NULL.

    Returns the conformed batch (frozen columns in frozen order) and the
    names of the dropped columns (schema metadata, not data).
    """
    present = set(batch.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    frozen = {f.name for f in schema.fields}
    dropped = [c for c in batch.columns if c not in frozen]
    return batch.select(*cols), dropped


def to_long(df: DataFrame, source: str | None, entity: str, fields: list[str]) -> DataFrame:
    """Wide measures -> long (source, entity, period_end, field, value, issue_time)."""
    src = F.lit(source) if source is not None else F.col("source")
    base = df.select(src.alias("source"), F.col(entity).cast("string").alias("entity"), "issue_time", "period_end",
                     *[F.col(f).cast("double").alias(f) for f in fields])
    return base.unpivot(["source", "entity", "issue_time", "period_end"], fields, "field", "value")


def latest_values(long_rows: DataFrame) -> DataFrame:
    """Per (source, entity, period_end, field): the newest non-NULL value."""
    nn = long_rows.filter(F.col("value").isNotNull())
    # plain numbers, unlike a struct of them, are folded in a hash table and need no sort
    return nn.groupBy(*VIEW_KEY).agg(F.max_by("value", "issue_time").alias("value"), F.max("issue_time").alias("issue_time"))


def latest_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """``latest_values`` of wide measures, folded side by side before each field gets a row of its own."""
    given = {f: F.when(F.col(f).isNotNull(), F.col("issue_time")) for f in fields}
    wide = df.groupBy("source", F.col("entity").cast("string").alias("entity"), "period_end").agg(
        *(F.max_by(F.col(f).cast("double"), at).alias(f"value_{f}") for f, at in given.items()),
        *(F.max(at).alias(f"issue_{f}") for f, at in given.items()))
    newest = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"value_{f}").alias("value"),
                                          F.col(f"issue_{f}").alias("issue_time")) for f in fields))).alias("_n")
    return wide.select("source", "entity", "period_end", newest).select("source", "entity", "period_end", "_n.*").filter(
        "value is not null")


def upsert_current(batch_long: DataFrame, path: str) -> DataFrame:
    """Merge long rows into the latest-value view at ``path``; rewrite touched partitions.

    Returns the merged rows of the touched partitions.
    """
    spark = batch_long.sparkSession
    batch = latest_values(batch_long).withColumn("period_date", F.to_date("period_end"))
    existing = read_if_exists(spark, path)
    if existing is not None:
        touched = batch.select("source", "period_date").distinct()
        old = existing.join(touched, ["source", "period_date"], "left_semi").select(*VIEW_KEY, "value", "issue_time")
        merged = latest_values(old.unionByName(batch.drop("period_date"))).withColumn(
            "period_date", F.to_date("period_end"))
    else:
        merged = batch
    checkpoint_root(spark)
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "period_date").parquet(path))
    return merged


def log_ingest(stored: DataFrame, path: str, loaded_at=None) -> DataFrame:
    """Append one log row per (source, entity, issue_time) not yet logged."""
    spark = stored.sparkSession
    ts = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    rows = stored.select(*ISSUE_KEY).distinct().select(
        *ISSUE_KEY, F.unix_seconds("issue_time").alias("issue_epoch"), ts.alias("loaded_at"))
    existing = read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*ISSUE_KEY), ISSUE_KEY, "left_anti")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    rows.write.mode("append").parquet(path)
    return rows


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The latest-value view at ``path`` in long form."""
    return spark.read.parquet(path).select(*VIEW_KEY, "value", "issue_time")


def issue_label(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd_HH-mm")


def folder_name(column: str, value: str | None) -> str:
    """The name of a partition folder as Spark reads it: unsafe characters as %XX, NULL and '' by their own name."""
    return f"{column}=" + (UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__")


def export_csv(df: DataFrame, path: str, source: str | None, entity: str) -> None:
    """One gzip CSV with header per (source, entity, issue), labelled to the minute.

    Rows of one issue are hash-partitioned into one task, which writes the
    issue's file in its partition folder.  The tasks write the files in place,
    as a commit that moves each folder would take them one by one.  A file's
    name is fixed and its rows are in order, so exporting an issue again
    leaves one file, not two.  Without ``source`` the rows name their own.
    """
    keys = ["source", entity, "issue_label"]
    out = df.withColumns({"source": F.col("source") if source is None else F.lit(source), "issue_label": issue_label(F.col("issue_time"))})
    data = [c for c in out.columns if c not in keys]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(data)
    line = F.to_csv(F.struct(*data), {"timestampFormat": CSV_TIMES})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(path)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        files = 0
        for key, lines in groupby(rows, itemgetter(0, 1, 2)):
            folder = "/".join([root, *map(folder_name, keys, key)])
            system.create_dir(folder, recursive=True)
            with (system.open_output_stream(f"{folder}/issue.csv.gz", compression=None) as raw,
                  gzip.GzipFile("", "wb", 6, raw, mtime=0) as packed):
                packed.write(header.getvalue().encode())
                while some := [row[3] or "" for row in islice(lines, 10_000)]:
                    packed.write(("\n".join(some) + "\n").encode())
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    # NULL and '' share a folder
    lines = out.select(*(F.nullif(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys), line.alias("line"))
    written = lines.repartition(*keys).sortWithinPartitions(*keys, "line").mapInArrow(write, "files long")
    if not written.agg(F.sum("files")).first()[0]:
        out.select(*data).limit(0).write.mode("append").csv(path)  # readers find the folder


def read_export(spark: SparkSession, path: str, schema: T.StructType, entity: str) -> DataFrame:
    """Read back CSV exports written by ``export_csv`` (partition folders included)."""
    data = [f for f in schema.fields if f.name != entity]
    full = T.StructType(data + [T.StructField("source", T.StringType()), schema[entity],
                                T.StructField("issue_label", T.StringType())])
    return (spark.read.schema(full).option("header", True)
            .option("timestampFormat", CSV_TIMES).csv(path))


def last_issue_time(archive: DataFrame | None, entities: DataFrame, source: str | None = None) -> DataFrame:
    """(entity, last_issue): newest stored issue per entity, or 1990-01-01 UTC."""
    if archive is None:
        last = entities.select("entity").distinct().withColumn("last_issue", F.lit(None).cast("timestamp"))
    else:
        a = archive if source is None else archive.filter(F.col("source") == source)
        last = entities.select("entity").distinct().join(
            a.groupBy("entity").agg(F.max("issue_time").alias("last_issue")), "entity", "left")
    return last.select("entity", F.coalesce("last_issue", F.to_timestamp(F.lit(EARLIEST_ISSUE))).alias("last_issue"))


def newest_issue(archive: DataFrame, entity: str = "entity") -> DataFrame:
    """All rows of the newest issue per entity: max per entity, then a semi join."""
    newest = archive.groupBy(entity).agg(F.max("issue_time").alias("issue_time"))
    return archive.join(newest, [entity, "issue_time"], "left_semi")


def scan_history(view: DataFrame | None, start, fields: list[str], entity_name: str = "entity") -> DataFrame:
    """Stored latest values at or after ``start`` (None: all), one double column per field."""
    if view is None:
        spark = SparkSession.getActiveSession()
        schema = T.StructType([T.StructField(entity_name, T.StringType()), T.StructField("period_end", T.TimestampType())]
                              + [T.StructField(f, T.DoubleType()) for f in fields])
        return spark.createDataFrame([], schema)
    rows = view.filter(F.col("field").isin(fields))
    if start is not None:
        rows = rows.filter(F.col("period_end") >= F.lit(start).cast("timestamp"))
    wide = rows.groupBy("entity", "period_end").pivot("field", fields).agg(F.first("value"))
    return wide.select(F.col("entity").alias(entity_name), "period_end",
                       *[F.col(f).cast("double").alias(f) for f in fields])
