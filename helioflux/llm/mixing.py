"""Mix sources to target shares by drawing fixed-length blocks of words.

The words of a source lie in one row, in order of doc_id, cut into blocks of
equal length.  Each output shard draws how many of its slots go to each
source.  A source's slots, numbered over all shards, run through its blocks in
a pseudorandom order, pass after pass, and each pass has an order of its own.
Blocks join slots by number, so a large source spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import prepare, stored
from .totals import running_totals
from .words import mix, word_slices

#: Words in a block, and slots in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 128, 4096
#: A source is taken at most so many times.
MOST_PASSES = 3
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Split the sum of all sizes by weight; what a source cannot take goes to the others by weight."""
    full: set[int] = {i for i, n in enumerate(sizes) if n == 0}
    while True:
        rest = sum(sizes) - most * sum(sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * n if i in full else rest * w / weight for i, (n, w) in enumerate(zip(sizes, weights))]
        over = {i for i, n in enumerate(sizes) if i not in full and target[i] > most * n}
        if not over:
            return [float(t) for t in target]
        full |= over


def permuted(i: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. n - 1 moves the numbers ``i``.

    A four-round Feistel network permutes the next power of four; numbers
    that leave the range go through it again until they are back.
    """
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key * 4 % 2**64))
    x = i.astype(np.uint64)
    out = np.arange(len(x))
    while len(out):
        left, right = x[out] >> shift, x[out] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        x[out] = left << shift | right
        out = out[x[out] >= n]
    return x.astype(np.int64)


def _sized(docs: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Documents in order of source and doc_id with the words before them; sources in code-point order, null last."""
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       *((c.alias(k) for k, c in (extra or {}).items())))
    return running_totals(rows, [F.col("source").asc_nulls_last(), "doc_id"], ["size"])


def source_plan(sized: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: its number, size, target, blocks and expected slots.

    The driver holds one short row per source while it shares out the targets.
    """
    found = sized.groupBy("source").agg(F.sum("size"), F.min("before_size")).collect()
    found.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in found]
    targets = share_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))]) if found else []
    rows = []
    for i, (r, target) in enumerate(zip(found, targets)):
        blocks = -(-r[1] // block_words)
        rows.append((i, r[0], r[1], r[2], target, blocks, target / r[1] * blocks if r[1] else 0.0))
    return sized.sparkSession.createDataFrame(
        rows, "number int, source string, source_size long, first_word long, target double, blocks long, slots double")


def draw_slots(plan: DataFrame, seed: int = 0) -> DataFrame:
    """The blocks of the mix: shard, number (of the source), pass, block.

    Of a shard's expected slots per source the whole ones are given and the
    rest is a multinomial draw, so sources stay close to their targets at any
    number of shards.  A source never gets more than the allowed passes; slots
    drawn beyond them stay empty.
    """
    spark = plan.sparkSession
    rows = [r for r in plan.select("number", "blocks", "slots").orderBy("number").collect() if r["slots"] > 0]
    slots, numbers = np.array([r["slots"] for r in rows]), [r["number"] for r in rows]
    blocks = {r["number"]: r["blocks"] for r in rows}
    total = round(float(slots.sum()))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for shard in batch.column("id").to_pylist():
                n = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                expected = n * slots / slots.sum()
                count = np.floor(expected + 1e-9).astype(np.int64)
                left = np.maximum(expected - count, 0)
                if (more := n - int(count.sum())) > 0:
                    count += np.random.default_rng([seed, shard]).multinomial(more, left / left.sum())
                for column, values in zip(out, ([shard] * len(count), numbers, count.tolist())):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.int64())], ["shard", "number", "count"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, number, count, first in zip(*(c.to_pylist() for c in batch.columns)):
                at, n = np.arange(first, first + count), blocks[number]
                at = at[at < MOST_PASSES * n]
                turn, block = at // n, at % n
                for k in np.unique(turn):
                    own = turn == k
                    block[own] = permuted(block[own], n, (seed * 1_000_003 + number) * MOST_PASSES + int(k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard)), pa.array(np.full(len(at), number, np.int32)),
                     pa.array(turn.astype(np.int32)), pa.array(block)], ["shard", "number", "pass", "block"])

    counts = spark.range(-(-total // SHARD_SLOTS)).mapInArrow(draw, "shard long, number int, count long")
    placed = running_totals(counts, ["number", "shard"], ["count"])
    first = placed.groupBy("number").agg(F.min("before_count").alias("first"))
    placed = placed.join(first, "number").select("shard", "number", "count", F.col("before_count") - F.col("first"))
    return placed.repartition(tasks, "shard", "number").mapInArrow(place, "shard long, number int, pass int, block long")


def _parts(sized: DataFrame, plan: DataFrame, block_words: int) -> DataFrame:
    """Each document's share of each block: the words from ``start`` to ``stop`` of the document."""
    known = plan.select("number", F.col("source").alias("_source"), "first_word", "source_size", "target")
    docs = sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
    docs = docs.withColumn("at", F.col("before_size") - F.col("first_word"))
    last = F.floor((F.col("at") + F.col("size") - 1) / block_words)
    span = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("at") / block_words), last))
    docs = docs.withColumn("block", F.explode_outer(span))
    return docs.withColumns({
        "start": F.greatest(F.lit(0), F.col("block") * block_words - F.col("at")),
        "stop": F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("at"))})


def mix_shares(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    Reads doc_id, text and source; other columns are ignored.  A null text
    has no words, and nothing is taken of it.  A null source is a source of
    its own.  Rows that share a doc_id are taken each by itself.  The same
    input gives the same mix.
    """
    prepare(docs.sparkSession)
    sized = stored(_sized(docs), "sized")
    plan = source_plan(sized, block_words)
    times = draw_slots(plan, seed).groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
    times = times.hint("merge")  # far more rows than Spark expects of the short list of draws
    parts = _parts(sized, plan, block_words).join(times, ["number", "block"], "left")
    words = F.coalesce((F.col("stop") - F.col("start")) * F.col("times"), F.lit(0))
    return parts.groupBy("before_rows", "doc_id", "size", "source_size", "target").agg(
        F.sum(words).alias("taken")).drop("before_rows")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts reduced to the word ranges in ``spans``; a null list leaves the text whole."""
    for batch in batches:
        column = batch.column("text")
        spans, out = batch.column("spans").to_pylist(), column.to_pylist()
        if any(s is not None for s in spans):
            for start, stop, words in word_slices(column):
                for i in range(start, stop):
                    if spans[i] is not None:
                        own = slice(words.first[i - start], words.first[i - start + 1])
                        a, b = words.start[own], words.end[own]
                        out[i] = "\n".join(words.data[a[s["start"]]: b[s["stop"] - 1]].tobytes().decode()
                                           for s in spans[i])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], ["row", "text"])


def mixed_documents(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row per document and pass that takes words of it.

    A pass that takes only some of a document's blocks keeps these words, in
    order, and joins the runs by a line break.  ``n_chars``, if there, is
    counted anew.  Texts without words are never taken.
    """
    prepare(docs.sparkSession)
    text_key = F.xxhash64(F.col("text").cast("string"), F.lit(0), F.col("source").cast("string"))
    sized = stored(_sized(docs, {"text_key": text_key}), "sized")
    plan = source_plan(sized, block_words)
    parts = _parts(sized, plan, block_words).join(draw_slots(plan, seed).hint("merge"), ["number", "block"])
    taken = parts.groupBy("before_rows", "pass", "doc_id", "text_key", "size").agg(
        F.sum(F.col("stop") - F.col("start")).alias("words"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    joined = F.aggregate(  # runs that touch become one
        "spans", F.array().cast("array<struct<start:bigint,stop:bigint>>"),
        lambda all_, s: F.when((F.size(all_) > 0) & (F.element_at(all_, -1)["stop"] == s["start"]), F.concat(
            F.slice(all_, 1, F.size(all_) - 1),
            F.array(F.struct(F.element_at(all_, -1)["start"].alias("start"), s["stop"].alias("stop"))))
        ).otherwise(F.concat(all_, F.array(s))))
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                         F.when(F.col("words") < F.col("size"), joined).alias("spans"))
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"),
                        F.col("doc_id").cast("long").alias("_id"), text_key.alias("_key"))
    # rows of one id, text and source serve alike
    texts = texts.dropDuplicates(["_id", "_key"]) if _has_repeats(sized) else texts
    rows = texts.join(taken, texts["_id"].eqNullSafe(taken["_id"]) & (texts["_key"] == taken["_key"]))
    rows = rows.select("row", "text", "spans")
    out = rows.mapInArrow(_cut, T.StructType([f for f in rows.schema.fields if f.name != "spans"]))
    counted = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return out.select(*(F.col("text") if c == "text" else counted.alias(c) if c == "n_chars"
                        else F.col("row")[c].alias(c) for c in docs.columns))


def _has_repeats(sized: DataFrame) -> bool:
    return not sized.groupBy("doc_id", "text_key").count().filter("count > 1").isEmpty()
