"""Exact self-join of texts by the Jaccard similarity of their word shingles.

Two texts link when their sets of five-word shingles overlap by 80 percent or
more.  The join returns the connected groups that the links form.

1. Equal sets form one class.  Each shingle is counted over all texts, and a
   text of which fewer than 80 percent of the shingles occur elsewhere can
   link with nothing: most texts leave here.
2. The rest are posted in index lists under the rarest shingles of their set,
   as many as a partner cannot avoid.  A list is cut into blocks of similar
   set size; a posting enters a block only if its position in the set still
   allows a partner of that size.  All other blocks are skipped.
3. The smallest set of a block is its leader.  A set is compared with its
   leader once, and the answers for two sets of the same leader derive from
   that: they share what both share with the leader, less what both lack,
   plus what both add.  So each set travels once per leader, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, prepare, stored
from .words import mix, shingle_sets, word_slices

SHINGLE_WORDS = 5
#: A link needs 100 * intersection >= 80 * union.
NEED, OF = 4, 5
#: Shingles and texts that a map task gathers before it hands them on.
PART_SHINGLES, PART_TEXTS = 1 << 20, (1 << 16) - 1
#: Stands for the text of a shingle that several texts of a run have.
SEVERAL = (1 << 16) - 1
#: Sets that are compared in one task at a time; larger groups are cut.
BLOCK_SETS = 512
#: Columns of the overlap matrix held at a time.
MATRIX_COLUMNS = 4096

_SHINGLES = "bucket int, part long, counted boolean, texts binary, shingles binary"
_ROWS = "doc_id long, n_shingles long, set_id long, shared binary"


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length one after the other, headed by that length."""
    return b"".join([np.int64(len(arrays[0])).tobytes(), *(a.tobytes() for a in arrays)])


def _unpack(blob: bytes, *types: type) -> list[np.ndarray]:
    n, at, out = int(np.frombuffer(blob, np.int64, 1)[0]), 8, []
    for t in types:
        out.append(np.frombuffer(blob, t, n, at))
        at += n * np.dtype(t).itemsize
    return out


def _short(h: np.ndarray) -> bytes:
    """The upper 48 bits of each fingerprint, all that is ever compared."""
    return (h >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(blob: bytes) -> np.ndarray:
    h = np.zeros((len(blob) // 6, 8), np.uint8)
    h[:, :6] = np.frombuffer(blob, np.uint8).reshape(-1, 6)
    return h.view(np.uint64).ravel()


def _frame(schema: pa.Schema, *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


_SHINGLES_ARROW = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("counted", pa.bool_()),
                             ("texts", pa.binary()), ("shingles", pa.binary())])
_ROWS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                         ("shared", pa.binary())])


def _deal(buckets: int):
    """Deal the shingles of each run of texts out over buckets, one row per run and bucket.

    Equal sets of a run are sent once, and so is each shingle, with the number
    of texts that have it: a passage that much of a corpus shares takes one
    entry per run.  A row of its own describes the texts, and which of them have
    the shingles that occur in several.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        ids, sizes, names, sets, held = [], [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal part, ids, sizes, names, sets, held
            kept = {k: i for i, k in reversed(list(enumerate(names)))}
            slots = [i for i in sorted(kept.values()) if sizes[i]]
            h = np.concatenate([sets[i] for i in slots]) if slots else np.zeros(0, np.uint64)
            h = h >> np.uint64(16) << np.uint64(16)  # as compared later
            text = np.repeat(np.array(slots, np.uint16), [sizes[i] for i in slots])
            order = np.argsort(h)
            h, text = h[order], text[order]
            heads = np.flatnonzero(np.diff(h, prepend=~h[:1]))
            times = np.diff(np.r_[heads, len(h)])
            several = times > 1
            owners = text[np.repeat(several, times)]
            h, text = h[heads], np.where(several, SEVERAL, text[heads]).astype(np.uint16)
            often = np.minimum(times, SEVERAL).astype(np.uint16)
            # the highest bits choose the bucket, so each bucket is one run of the sorted shingles
            edges = np.array([((b << 64) + buckets - 1) // buckets for b in range(1, buckets)], dtype=np.uint64)
            cuts = np.r_[0, np.searchsorted(h, edges), len(h)]
            full = [b for b in range(buckets) if cuts[b + 1] > cuts[b]]
            has_id = np.array([i is not None for i in ids], np.int8)
            about = _pack(np.array([i or 0 for i in ids], np.int64), has_id, np.array(sizes, np.int64),
                          np.array(names, np.int64))
            n = len(full)
            out = _frame(_SHINGLES_ARROW, [*full, part % buckets], [part] * (n + 1), [True] * n + [False],
                         [text[cuts[b]: cuts[b + 1]].tobytes() + often[cuts[b]: cuts[b + 1]][several[cuts[b]: cuts[b + 1]]].tobytes()
                          for b in full] + [about],
                         [_short(h[cuts[b]: cuts[b + 1]]) for b in full]
                         + [_pack(times[several].astype(np.uint32)) + owners.tobytes()])
            part, ids, sizes, names, sets, held = part + 1, [], [], [], [], 0
            return out

        for batch in batches:
            own = batch.column("doc_id").to_pylist()
            for start, _, words in word_slices(batch.column("text"), lower=True):
                for i, s in enumerate(shingle_sets(words, SHINGLE_WORDS)):
                    ids.append(own[start + i])
                    sizes.append(len(s))
                    name = mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(s))
                    names.append(int(np.uint64(name).view(np.int64)))
                    sets.append(s)
                    held += len(s)
                    if held >= PART_SHINGLES or len(ids) == PART_TEXTS:
                        yield flush()
        if ids:
            yield flush()
    return run


def _weights(texts: bytes, n: int) -> np.ndarray:
    """In how many texts of a run each of its ``n`` shingles occurs."""
    text = np.frombuffer(texts, np.uint16)
    weight = np.ones(n, np.int64)
    weight[text[:n] == SEVERAL] = text[n:]
    return weight


def _count(table: pa.Table) -> pa.Table:
    """Per bucket: which shingles occur in several texts, and in how many."""
    rows = table.to_pylist()
    passed = [r for r in rows if not r["counted"]]
    rows = [r for r in rows if r["counted"]]
    out = [[r["bucket"] for r in passed], [r["part"] for r in passed], [False] * len(passed),
           [r["texts"] for r in passed], [r["shingles"] for r in passed]]
    if rows:
        h = np.concatenate([_long(r["shingles"]) for r in rows])
        weight = np.concatenate([_weights(r["texts"], len(r["shingles"]) // 6) for r in rows])
        order = np.argsort(h, kind="stable")
        s = h[order]
        heads = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
        total = np.minimum(np.add.reduceat(weight[order], heads), 2**32 - 1)
        seen = np.empty(len(h), np.uint32)
        seen[order] = np.repeat(total, np.diff(np.r_[heads, len(s)]))
        at = 0
        for r in rows:
            own = _long(r["shingles"])
            text = np.frombuffer(r["texts"], np.uint16, len(own))
            c = seen[at: at + len(own)]
            at += len(own)
            if (keep := c > 1).any():
                for column, value in zip(out, (r["bucket"], r["part"], True, text[keep].tobytes(),
                                               _pack(own[keep], c[keep]))):
                    column.append(value)
    return pa.Table.from_batches([_frame(_SHINGLES_ARROW, *out)])


def _gather(table: pa.Table) -> pa.Table:
    """Per run of texts: its documents, with the shared shingles of those that can link.

    Shared shingles are in order of rising frequency, the order of all index lists.
    """
    rows = table.to_pylist()
    about = next(r for r in rows if not r["counted"])
    ids, has_id, sizes, names = _unpack(about["texts"], np.int64, np.int8, np.int64, np.int64)
    shared: dict[int, bytes] = {}
    rows = [r for r in rows if r["counted"]]
    if rows:
        text = np.concatenate([np.frombuffer(r["texts"], np.uint16) for r in rows])
        h, seen = (np.concatenate(x) for x in zip(*(_unpack(r["shingles"], np.uint64, np.uint32) for r in rows)))
        # a shingle of several texts came back once: deal it out to them, in order of the shingles
        times = _unpack(about["shingles"], np.uint32)[0]
        owners = np.frombuffer(about["shingles"], np.uint16, offset=8 + times.nbytes)
        once, several = np.flatnonzero(text != SEVERAL), np.flatnonzero(text == SEVERAL)
        pick = np.r_[once, np.repeat(several[np.argsort(h[several])], times)]
        text, h, seen = np.r_[text[once], owners], h[pick], seen[pick]
        order = np.lexsort((h, seen, text))
        text, h = text[order], h[order]
        cuts = np.searchsorted(text, np.arange(len(ids) + 1))
        for i in np.flatnonzero((np.diff(cuts) * OF >= sizes * NEED) & (sizes > 0)):
            shared[int(names[i])] = h[cuts[i]: cuts[i + 1]].tobytes()
    return pa.Table.from_batches([_frame(
        _ROWS_ARROW, [int(i) if ok else None for i, ok in zip(ids, has_id)], sizes.tolist(),
        [int(k) if n else None for k, n in zip(names, sizes)], [shared.get(int(k)) for k in names])])


def shingle_classes(docs: DataFrame) -> DataFrame:
    """One row per text: doc_id, n_shingles, set_id (equal for equal sets) and ``shared``.

    ``shared`` holds the shingles that other texts have too, the rarest
    first, as 64-bit integers; it is null where the text cannot link.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = dealt.mapInArrow(_deal(buckets), _SHINGLES)
    return dealt.groupBy("bucket").applyInArrow(_count, _SHINGLES).groupBy("part").applyInArrow(_gather, _ROWS)


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index postings of each set: shingle, block of set sizes, set and its size."""
    schema = pa.schema([("shingle", pa.int64()), ("block", pa.int32()), ("size", pa.int64()), ("set_id", pa.int64())])
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], [], []]
        for name, n, blob in zip(*(batch.column(c).to_pylist() for c in ("set_id", "n_shingles", "shared"))):
            least = -(-NEED * n // OF)
            h = np.frombuffer(blob, np.int64)
            h = h[: len(h) - least + 1]
            # no partner shares the rarer shingles, which no other text has: they fill the first positions
            position = n - len(np.frombuffer(blob, np.int64)) + np.arange(len(h))
            own = _size_block(n)
            # overlap is at most n - position, so a partner has at most this many shingles
            most = (n - position) * (NEED + OF) // NEED - n
            further = h[most >= _block_start(own + 1)]
            for column, a, b in zip(out, (h, np.full(len(h), own), np.full(len(h), n), np.full(len(h), name)),
                                    (further, np.full(len(further), own + 1), np.full(len(further), n),
                                     np.full(len(further), name))):
                column += [a, b]
        if out[0]:
            yield _frame(schema, *(np.concatenate(c) for c in out))


def _block_start(block: int) -> int:
    """Least set size of a block; a size and its largest partner's are at most one block apart."""
    return int(np.ceil((OF / NEED) ** block - 1e-9))


def _size_block(n: int) -> int:
    block = int(np.log(n) / np.log(OF / NEED))
    while _block_start(block + 1) <= n:
        block += 1
    while _block_start(block) > n:
        block -= 1
    return block


def _spanning(left: np.ndarray, right: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Links that join what the links (left, right) join, at most n - 1 of them."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in zip(left.tolist(), right.tolist()):
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            yield a, b


def _derive(table: pa.Table) -> pa.Table:
    """Links among the sets of one leader, from each set's difference to the leader.

    The rows are the leader and one or two blocks of sets; two blocks are
    compared with each other only.
    """
    rows = table.select(["set_id", "n_shingles", "shared", "half", "is_leader"]).to_pylist()
    leader = np.sort(np.frombuffer(next(r["shared"] for r in rows if r["is_leader"]), np.uint64))
    rows = sorted((r for r in rows if r["half"] is not None), key=lambda r: (r["half"], r["n_shingles"], r["set_id"]))
    size = np.array([r["n_shingles"] for r in rows], np.int64)
    half = np.array([r["half"] for r in rows])
    both, change = np.empty(len(rows), np.int64), []
    for i, r in enumerate(rows):
        own = np.sort(np.frombuffer(r["shared"], np.uint64))
        differ = np.setxor1d(own, leader, assume_unique=True)
        change.append(differ)
        both[i] = (len(own) + len(leader) - len(differ)) // 2
    # what two sets share: common to both and the leader, less the leader's total, plus equal differences
    overlap = (both[:, None] + both[None, :] - len(leader)).astype(np.float32)
    column = np.concatenate(change) if change else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(rows)), [len(c) for c in change])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    heads = np.r_[True, column[1:] != column[:-1]] if len(column) else np.zeros(0, bool)
    number = np.cumsum(heads) - 1
    often = np.bincount(number) > 1 if len(number) else np.zeros(0, bool)
    keep = often[number] if len(number) else heads
    number, row = (np.cumsum(often) - 1)[number[keep]] if len(number) else number, row[keep]
    for at in range(0, int(often.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(number, [at, at + MATRIX_COLUMNS])
        ones = np.zeros((len(rows), min(MATRIX_COLUMNS, int(often.sum()) - at)), np.float32)
        ones[row[a:b], number[a:b] - at] = 1
        overlap += ones @ ones.T
    total = size[:, None] + size[None, :]
    linked = np.triu(overlap.astype(np.float64) * (NEED + OF) >= total * NEED, 1)
    if len(np.unique(half)) > 1:
        linked &= half[:, None] != half[None, :]
    pairs = list(_spanning(*np.nonzero(linked), len(rows)))
    names = [r["set_id"] for r in rows]
    return pa.table({"a": pa.array([names[i] for i, _ in pairs], pa.int64()),
                     "b": pa.array([names[j] for _, j in pairs], pa.int64())})


def set_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets which similar pairs join.

    ``sets`` has one row per class of equal sets: set_id, n_shingles, shared.
    """
    posts = stored(sets.mapInArrow(_post, "shingle long, block int, size long, set_id long"), "postings")
    lists = posts.groupBy("shingle", "block").agg(F.min(F.struct("size", "set_id")).alias("first"),
                                                  F.max(F.struct("size", "set_id")).alias("last"))
    lists = lists.filter("first != last").select("shingle", "block", F.col("first.set_id").alias("leader"))
    members = stored(posts.join(lists, ["shingle", "block"]).select("leader", "set_id").distinct(), "members")
    # a large group is cut into blocks, and every two blocks of it meet once
    blocks = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    members = members.join(blocks, "leader")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = members.select("leader", "set_id", F.least("block", "other").alias("low"),
                            F.greatest("block", "other").alias("high"), F.col("block").alias("half"))
    leaders = members.select("leader", F.col("leader").alias("set_id"), "blocks").distinct()
    low = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    leaders = leaders.withColumn("low", low).withColumn("high", F.explode(F.sequence(F.col("low"), F.col("blocks") - 1)))
    placed = placed.withColumn("is_leader", F.lit(False)).unionByName(
        leaders.select("leader", "set_id", "low", "high", F.lit(None).cast("int").alias("half"),
                       F.lit(True).alias("is_leader")))
    return placed.join(sets, "set_id").groupBy("leader", "low", "high").applyInArrow(_derive, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group texts that word-shingle similarity of 0.8 or more links, directly or in steps.

    Input: ``doc_id`` and ``text``; other columns are ignored.  One row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, itself included).  Equal texts always link.  A null or blank
    text has no shingles and links with nothing.  A text of fewer than five
    words links only with equal word sequences.  A row without a doc_id still
    takes part; its component_id is null if its whole group lacks ids.  The
    input must return its rows in the same order when it is read again, as a
    table does.
    """
    prepare(docs.sparkSession)
    texts = stored(shingle_classes(docs), "shingle-classes")
    sets = texts.filter("shared is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"))
    sets = stored(sets, "shingle-sets")
    roots = connected_components(set_links(sets))
    classes = texts.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots, F.col("set_id") == F.col("node"), "left")
    classes = classes.withColumn("root", F.coalesce("root", "set_id")).select("set_id", "root", "least")
    groups = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = classes.join(groups, "root").select("set_id", "component_id")
    out = texts.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar texts, its smallest doc_id.

    Different texts with the same doc_id are different documents; rows that
    repeat doc_id and text keep one.  Blank texts are in no group and stay.
    Rows without a doc_id stay only where no row of their group has one, one
    row per text.
    """
    text = F.col("row.text").cast("string")
    # a row is told by its text and its id, since either may occur again
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.xxhash64(text).alias("_text"), F.col("row.doc_id").isNotNull().alias("_named"),
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit(0)).alias("_id"))
    row = ["_text", "_named", "_id"]
    blank = ~F.coalesce(text, F.lit("")).rlike(r"[^\t-\r ]")
    groups = similar_groups(rows.filter(~blank).select(F.col("_text").alias("doc_id"), text.alias("text"))).groupBy(
        F.col("doc_id").alias("_text")).agg(F.min("component_id").alias("_group"))
    least = rows.filter(~blank).groupBy("_text").agg(F.min(F.when(F.col("_named"), F.col("_id"))).alias("_id"))
    texts = stored(least.join(groups, "_text"), "grouped-texts")
    first = texts.filter("_id is not null").groupBy("_group").agg(F.min(F.struct("_id", "_text")).alias("first"))
    nameless = texts.filter("_id is null").join(first, "_group", "left_anti")
    kept = first.select("first._text", F.lit(True).alias("_named"), "first._id").unionByName(
        nameless.select("_text", F.lit(False).alias("_named"), F.lit(0).cast("long").alias("_id")))
    return rows.filter(~blank).dropDuplicates(row).join(kept, row, "left_semi").unionByName(
        rows.filter(blank).dropDuplicates(row)).select("row.*")
