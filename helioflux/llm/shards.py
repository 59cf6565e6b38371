"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import prepare
from .totals import running_totals

#: Bytes that each document takes in a shard besides its text: its length and its id's share of an index.
ROW_BYTES = 8


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Cut documents, in order of doc_id, into ``shards`` runs of nearly equal bytes.

    One row per input row: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32, law (``bytes``), shard, slot (place in the shard, from 0) and
    grown_shard (null: shard limits move when the input grows).  Other columns
    are ignored.  A null text has no bytes.  Rows without a doc_id come first;
    equal ids lie next to each other.  A document lies in the shard that holds
    the middle of its bytes, so a shard differs from the equal share by at
    most one document at each end.  Shards can be empty if documents are few.
    """
    prepare(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = running_totals(rows, ["doc_id"], ["size"])
    middle = F.col("before_size") + F.col("size") / 2
    placed = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / F.col("total_size")), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("before_rows").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before_rows") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
