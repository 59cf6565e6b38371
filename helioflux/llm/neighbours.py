"""Nearest vectors by binary codes in many indexes.

Learned rotations turn a vector into bits that mostly agree for near vectors.
A code is split into bytes and each byte is an index of its own.  Two codes
that differ in at most r of the bits differ in at most r // bytes bits of some
byte, so looking up the values around each byte of a query finds every code
within the radius.  What lies within it is ranked by the exact distance.

Rows and queries are dealt into blocks of bounded size.  Each task indexes one
block of rows, answers one block of queries from it and returns the nearest
few, and Spark merges these by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import prepare

#: Bits of a code, in 16 bytes.
BITS = 128
#: Vectors that the rotations and the radius are learnt from, about.
SAMPLE = 4096
#: Share of the sample's true neighbours that lie within the radius.
WITHIN = 0.98
#: Blocks of rows, at least, and bytes of vectors in a block of rows and of queries, about.
BLOCKS, ROW_BYTES, QUERY_BYTES = 16, 1 << 25, 1 << 22
#: Bits by which the radius grows for a query with too few rows within it.
STEP = 16
#: Pairs of a query and a row that are looked at together.
PAIRS = 1 << 22

_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, bits: int = BITS, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(centre, directions) of a code: bit i is set if (x - centre) @ directions[:, i] > 0.

    Each rotation starts at random in the space of the main components and is
    turned, round by round, so that the sample lies close to the corners of the
    cube (iterative quantization).  Short vectors get several rotations.
    """
    rng = np.random.default_rng(1)
    centre = sample.mean(0)
    centred = sample - centre
    main = np.linalg.svd(centred.T @ centred)[0]
    found = []
    while (left := bits - sum(f.shape[1] for f in found)) > 0:
        axes = main[:, : min(left, sample.shape[1])]
        flat = centred @ axes
        turn = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        found.append(axes @ turn)
    return centre, np.hstack(found)


def codes(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of bytes per vector."""
    return np.packbits((vectors - model[0]) @ model[1] > 0, axis=1)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.ascontiguousarray(a).view(np.uint64) ^ np.ascontiguousarray(b).view(np.uint64)).sum(
        1, dtype=np.int64)


def learn_radius(sample: np.ndarray, model: tuple[np.ndarray, np.ndarray], k: int, within: float = WITHIN) -> int:
    """The least radius that holds a share ``within`` of the k nearest rows of up to 512 of the sample's rows."""
    asked = sample[:512]
    apart = (asked**2).sum(1)[:, None] - 2 * asked @ sample.T + (sample**2).sum(1)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, : min(k, len(sample) - 1)]
    if not near.size:
        return BITS
    own = codes(sample, model)
    bits = differing_bits(np.repeat(own[:512], near.shape[1], axis=0), own[near.ravel()])
    return int(np.quantile(bits, within, method="higher"))


class Index:
    """The codes of some rows, listed by the value of each byte."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.listed = [np.argsort(column, kind="stable") for column in rows.T]
        self.first = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(rows.T, self.listed)]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) for every pair of codes that differ in at most ``radius`` bits."""
        found = np.zeros((len(queries), len(self.rows)), bool)
        least, rest = divmod(radius, self.rows.shape[1])
        for k, (order, first) in enumerate(zip(self.listed, self.first)):
            # if the first rest + 1 bytes all differ by more than this and the others by least or more, so does the sum
            reach = least if k <= rest else least - 1
            for value in np.unique(queries[:, k]) if reach >= 0 else ():
                near = np.flatnonzero(_APART[value] <= reach)
                rows = np.concatenate([order[first[v]: first[v + 1]] for v in near])
                found[np.ix_(queries[:, k] == value, rows)] = True
        query, row = np.nonzero(found)
        close = differing_bits(queries[query], self.rows[row]) <= radius
        return query[close], row[close]


def _nearest(query: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best pairs of each query, ties to the smaller id."""
    order = np.lexsort((ids[row], score, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[place < k]


def search(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           model: tuple[np.ndarray, np.ndarray], radius: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the k nearest rows found for each query, other than those of its own id.

    A query with fewer rows within the radius is asked again with a larger one.
    """
    index, coded = Index(codes(rows, model)), codes(queries, model)
    out = []
    step = max(1, PAIRS // max(1, len(rows)))
    for start in range(0, len(queries), step):
        open_, reach = np.arange(start, min(start + step, len(queries))), radius
        while len(open_):
            query, row = index.within(coded[open_], reach)
            query = open_[query]
            other = query_ids[query] != row_ids[row]
            query, row = query[other], row[other]
            score = np.concatenate([np.zeros(0), *(
                np.sqrt(((queries[query[i: i + 65536]] - rows[row[i: i + 65536]]) ** 2).sum(1))
                for i in range(0, len(query), 65536))])
            enough = np.bincount(query, minlength=len(queries))[open_] >= k if reach < BITS else np.ones(len(open_), bool)
            done = np.isin(query, open_[enough])
            query, row, score = query[done], row[done], score[done]
            best = _nearest(query, row, score, row_ids, k)
            out.append((query[best], row[best], score[best]))
            open_, reach = open_[~enough], min(BITS, reach + STEP)
    return tuple(np.concatenate(part) for part in zip(*out)) if out else (np.zeros(0, int),) * 2 + (np.zeros(0),)


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id and score, the Euclidean distance.

    Reads ``vec_id`` and ``embedding``; queries are the rows for which
    ``is_query`` holds, and every row but those of a query's own id may answer.
    Ties go to the smaller id.  A query with fewer than ``k`` other rows gets
    them all.  Null vectors, zero vectors and vectors with a null or non-finite
    component take no part, nor do those of another length than the most
    common one, or without an id.  Rows that are repeated answer once each; a
    repeated query id is asked once, with its smallest vector.

    Rotations and radius are learnt from about ``SAMPLE`` vectors, picked by
    the hash of their ids; all rows are indexed and searched.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.sum(
        F.col("asks").cast("long")).alias("queries")).orderBy(F.desc("rows"), "size").first()
    size, count, asked = (max(1, n) for n in sizes) if sizes else (1, 1, 1)
    rows = rows.filter(F.size("vector") == size)
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE / count))
    sample = _matrix(rows.filter(picked).select("vec_id", "vector").toArrow().sort_by("vec_id"), size)
    if len(sample) < 2:  # of very few rows, all codes may be alike
        sample = np.zeros((2, size))
    model = learn_rotations(sample)
    radius = learn_radius(sample, model, k)
    row_blocks = max(BLOCKS, -(-count * size * 4 // ROW_BYTES))
    query_blocks = -(-asked * size * 4 // QUERY_BYTES)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, id_: str) -> DataFrame:
        return df.select(F.col("vec_id").alias(id_), "vector", F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(
            own_blocks)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    queries = rows.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = dealt(queries, "query_block", query_blocks, "row_block", row_blocks, "query_id")
    index = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, "vec_id")

    def answer(have: pa.Table, asks: pa.Table) -> pa.Table:
        ids, query_ids = (t.column(c).to_numpy() for t, c in ((have, "vec_id"), (asks, "query_id")))
        if not len(ids) or not len(query_ids):
            query, row, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        else:
            query, row, score = search(_matrix(have, size), ids, _matrix(asks, size), query_ids, model, radius, k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score})

    queries = queries.select("query_id", "vector", F.col("row_block").alias("to_row"), F.col("query_block").alias("to_query"))
    found = index.groupBy("row_block", "query_block").cogroup(queries.groupBy("to_row", "to_query")).applyInArrow(
        answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
