"""How the tokens of two tokenizers overlap, text by text and over a whole corpus.

Both tokenizers cut the same bytes.  With A the matrix of the first one's
tokens by the bytes that they cover, and B that of the second one's, row i of
the product A x B^T holds the tokens of B that overlap token i, and how many
bytes they share.  The matrices are sparse, in compressed rows, and multiplied
row by row.  Cuts that both tokenizers make part a text into groups.

Between two solid characters a space begins a token in both vocabularies, so
texts are parted there.  Each part is tokenized and multiplied once for a run
of documents; what a document needs is the sum over its parts.

Spark counts in how many documents a pair of ids is linked.  A run sends each
of its pairs once with its count, and gets the corpus-wide count back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .components import prepare, stored
from .token_files import BYTE_SYMBOLS

#: Parts of texts that a run of documents holds, at least; its last document may go beyond.
RUN_PARTS = 1 << 20
#: Bytes of text whose products are held at once, or one longer part.
PRODUCT_BYTES = 1 << 21
#: Characters of parts that are tokenized as one text.
LINE = 4000
JOINT = re.compile(r" (?<=\S )(?=\S)")
LONGS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
#: A row per document, with the numbers of its parts, and one per run, with the links of each part.
STORED = pa.schema([("run", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in LONGS),
                    ("groups_sha256", pa.string()), ("parts", pa.binary()), ("links", pa.binary()),
                    ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])
RESULT = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in (*LONGS, "n_best", "count_sum")),
                    ("groups_sha256", pa.string())])


@dataclass
class Rows:
    """A sparse matrix of ones or counts in compressed rows: row i has columns at[first[i]:first[i + 1]]."""

    first: np.ndarray
    at: np.ndarray
    count: np.ndarray | None = None

    @property
    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def turned(self, columns: int) -> Rows:
        """The transpose."""
        order = np.argsort(self.at, kind="stable")
        return Rows(np.r_[0, np.cumsum(np.bincount(self.at, minlength=columns))], self.row[order])


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (size[0] of them), then those from first[1], and so on."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(first - before, size)


def product(a: Rows, b: Rows) -> Rows:
    """a x b, row by row: each entry of a row of ``a`` adds the row of ``b`` that it points to."""
    size = np.diff(b.first)[a.at]
    row, at = np.repeat(a.row, size), b.at[spans(b.first[a.at], size)]
    if len(row):
        width = int(at.max()) + 1
        key = row * width + at
        if np.any(key[1:] < key[:-1]):
            key = np.sort(key)
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        row, at, count = key[new] // width, key[new] % width, np.diff(np.r_[new, len(key)])
    else:
        count = at
    return Rows(np.searchsorted(row, np.arange(len(a.first))), at, count)


def covered(end: np.ndarray) -> Rows:
    """The bytes that each token covers, for tokens that follow each other and end at ``end``."""
    return Rows(np.r_[0, end], np.arange(int(end[-1]) if len(end) else 0))


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.a.encode_special_tokens = True
        symbols = {ord(c): b for b, c in BYTE_SYMBOLS.items()}
        self.a_bytes = [self.a.id_to_token(i).translate(symbols).encode("latin-1")
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]

        size = max(len(self.a_bytes), len(self.b_bytes))
        self.size, self.written = size, np.array([f"{i}{end}" for end in ",|;" for i in range(size)], object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of a space and each text, by A and by B."""
        return [e.ids for e in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], \
            self.b.encode(texts, num_threads=1)

    def restores(self, text: str, a_ids: list[int], b_ids: list[int]) -> bool:
        """Whether both give the bytes of a space and the text."""
        own = f" {text}".encode()
        return b"".join(map(self.a_bytes.__getitem__, a_ids)) == own \
            and b"".join(map(self.b_bytes.__getitem__, b_ids)) == own

    def encode_parts(self, parts: list[str]) -> tuple[list[int], list[int], np.ndarray]:
        """The ids of all parts in a row, and which parts fit; the others have no ids."""
        lines, line, size = [], [], 0
        for part in parts:
            # parts with solid ends are tokenized alike alone and side by side
            if line and (size > LINE or part[:1].isspace() or line[-1][-1:].isspace()):
                lines.append(" ".join(line))
                line, size = [], 0
            line.append(part)
            size += len(part)
        both = [[i for ids in found for i in ids] for found in self.encode([*lines, " ".join(line)])]
        if self.restores(" ".join(parts), *both):
            return *both, np.ones(len(parts), bool)
        found = [*zip(parts, *self.encode(parts))]
        fits = np.array([self.restores(*each) for each in found])
        return [i for (_, ids, _), fit in zip(found, fits) if fit for i in ids], \
            [i for (_, _, ids), fit in zip(found, fits) if fit for i in ids], fits


@dataclass
class Aligned:
    """Parts of texts side by side, one entry or compressed row per part.

    ``fits`` is false where the tokens don't give the part's own bytes; such a
    part has no tokens.  ``groups`` are written as ``a1,a2|b1;a3|b2,b3;``.
    """

    fits: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_shared: np.ndarray
    groups: list[str]
    links: Rows


def align(parts: list[str], tokenizers: Tokenizers) -> Aligned:
    """Tokens, groups and linked id pairs (a << 32 | b) of each part."""
    a, b, fits = tokenizers.encode_parts(parts)
    a_end, b_end = (np.cumsum([*map(len, map(known.__getitem__, ids))], dtype=np.int64)
                    for known, ids in ((tokenizers.a_bytes, a), (tokenizers.b_bytes, b)))
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    overlap = product(covered(a_end), covered(b_end).turned(int(b_end[-1]) if len(b) else 0))
    # both tokenizers end a token at the end of each part, so groups lie within parts
    end = np.cumsum(np.where(fits, [len(p.encode()) + 1 for p in parts], 0))
    a_first, b_first = (np.r_[0, np.searchsorted(ends, end, side="right")] for ends in (a_end, b_end))
    cut = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(cut, a_end), np.searchsorted(cut, b_end)
    a_in, b_in = np.bincount(a_group, minlength=len(cut)), np.bincount(b_group, minlength=len(cut))
    # the tokens that share a group: (A x groups) x (groups x B), applied to ones so that no group is spread into pairs
    shared = np.r_[0, np.cumsum(b_in[a_group])]
    links = Rows(overlap.first[a_first], (a[overlap.row] << 32) | b[overlap.at])

    place = np.r_[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group], np.arange(len(b)) + np.cumsum(a_in)[b_group]]
    written = np.empty(len(place), np.int64)
    written[place] = np.r_[a, b]
    written[np.cumsum(a_in + b_in) - b_in - 1] += tokenizers.size
    written[np.cumsum(a_in + b_in) - 1] += 2 * tokenizers.size
    written, stops = tokenizers.written[written].tolist(), (a_first + b_first).tolist()
    return Aligned(fits, np.diff(a_first), np.diff(b_first), np.diff(np.r_[0, np.searchsorted(cut, end, side="right")]),
                   np.diff(shared[a_first]), ["".join(written[i:j]) for i, j in zip(stops, stops[1:])], links)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def _in_slices(parts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for stop, part in enumerate(parts):
        if stop > start and size + len(part) > PRODUCT_BYTES:
            yield parts[start:stop]
            start, size = stop, 0
        size += len(part)
    if start < len(parts):
        yield parts[start:]


def _sums(value: np.ndarray, parts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``value`` over the parts of each document; its parts end at ``ends``."""
    return np.diff(np.r_[0, np.cumsum(value[parts])][np.r_[0, ends]])


def _run_rows(run: int, doc_ids: list[int | None], docs: list[np.ndarray], numbers: Numbers,
              tokenizers: Tokenizers) -> pa.RecordBatch:
    """The documents of a run, and a last row with its linked pairs and how many of its documents have each."""
    done = [align(slice_, tokenizers) for slice_ in _in_slices([*numbers])]
    fits = np.concatenate([np.zeros(0, bool), *(d.fits for d in done)])
    groups = [g for d in done for g in d.groups]
    sizes = {n: np.concatenate([np.zeros(0, np.int64), *(getattr(d, n) for d in done)])
             for n in ("n_a", "n_b", "n_groups", "n_shared")}
    sizes["n_links"] = size = np.concatenate([np.zeros(0, np.int64), *(np.diff(d.links.first) for d in done)])
    pairs, links = np.unique(np.concatenate([np.zeros(0, np.int64), *(d.links.at for d in done)]), return_inverse=True)
    first = np.cumsum(size) - size
    documents = np.zeros(len(pairs), np.int64)
    docs = [parts if fits[parts].all() else parts[:0] for parts in docs]
    digests = []
    for parts in docs:
        text = "".join(map(groups.__getitem__, parts.tolist()))[:-1]
        digests.append(hashlib.sha256(text.encode()).hexdigest() if len(parts) else "")
        own = links[spans(first[parts], size[parts])]
        documents[own] = documents[own] + 1  # once, however often the document has the pair
    flat, ends = np.concatenate([np.zeros(0, np.int64), *docs]), np.cumsum([*map(len, docs)], dtype=np.int64)
    columns = {"run": [run] * (len(docs) + 1), "doc_id": [*doc_ids, None]}
    columns |= {name: [*_sums(value, flat, ends).tolist(), None] for name, value in sizes.items()}
    columns |= {"groups_sha256": [*digests, None],
                "parts": [*(p.astype("<i4").tobytes() for p in docs), size.astype("<i4").tobytes()],
                "links": [None] * len(docs) + [links.astype("<i4").tobytes()],
                "pairs": pa.array([None] * len(docs) + [pairs], pa.list_(pa.int64())),
                "documents": pa.array([None] * len(docs) + [documents], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(map(columns.get, STORED.names), STORED)],
                                      schema=STORED)


def _measured(run: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a run with the corpus-wide counts of their links."""
    for_all = run.column("links").is_valid()
    own, docs = run.filter(for_all), run.filter(pc.invert(for_all))
    size = np.frombuffer(own.column("parts")[0].as_py(), "<i4")
    links = np.frombuffer(own.column("links")[0].as_py(), "<i4")
    parts = [np.frombuffer(p, "<i4") for p in docs.column("parts").to_pylist()]
    flat, ends = np.concatenate([np.zeros(0, np.int32), *parts]), np.cumsum([*map(len, parts)], dtype=np.int64)
    for name in ("n_best", "count_sum"):
        # a pair without a count is one of documents that don't fit their tokens
        value = np.zeros(len(links) and int(links.max()) + 1, np.int64)
        value[counts.column("place").to_numpy()] = counts.column(name).to_numpy()
        value = _sums(value, links, np.cumsum(size, dtype=np.int64))
        docs = docs.append_column(name, pa.array(_sums(value, flat, ends), pa.int64()))
    return docs.select(RESULT.names).cast(RESULT)


def token_alignment(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of a space and each whole text under two tokenizers, given by the paths of their files.

    ``first`` (A) is a byte-level vocabulary of the tokenizers library,
    ``second`` (B) a SentencePiece model that puts a space before a text.  One
    row per input row:

    * n_a, n_b: tokens; n_groups: runs of bytes between cuts that both make
    * n_links: pairs of an A and a B token that share bytes; n_shared: that share a group
    * count_sum: over the links, in how many documents of the corpus their ids are linked
    * n_best: links whose ids are linked in as many documents as any pair of that A id
    * groups_sha256: SHA-256 of the groups' ids, as ``a1,a2|b1;a3|b2,b3``

    Null and empty texts, and texts whose tokens don't give back their bytes
    (such as those with U+2581, which B takes for a space), have no tokens:
    zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    prepare(docs.sparkSession)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, numbers, doc_ids, parts, held, runs = Tokenizers(first, second), Numbers(), [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.array([*map(numbers.__getitem__, JOINT.split(text))] if text else [], np.int64))
                held += len(parts[-1])
                if held >= RUN_PARTS:
                    yield _run_rows(TaskContext.get().partitionId() << 32 | runs, doc_ids, parts, numbers, tokenizers)
                    numbers, doc_ids, parts, held, runs = Numbers(), [], [], 0, runs + 1
        if doc_ids:
            yield _run_rows(TaskContext.get().partitionId() << 32 | runs, doc_ids, parts, numbers, tokenizers)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = stored(texts.mapInArrow(tokenized, from_arrow_schema(STORED)), "tokens")
    linked = runs.filter("links is not null").select("run", F.posexplode(F.arrays_zip("pairs", "documents")).alias(
        "place", "pair")).select("run", "place", "pair.pairs", "pair.documents").filter("documents > 0")
    counts = linked.groupBy("pairs").agg(F.sum("documents").alias("count_sum"))
    counts = counts.withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("count_sum").alias("most"))
    counts = counts.join(most, "a").select("pairs", "count_sum", (F.col("count_sum") == F.col("most")).cast(
        "long").alias("n_best"))
    counts = linked.select("run", "place", "pairs").join(counts, "pairs").select(
        F.col("run").alias("of_run"), "place", "count_sum", "n_best")
    return runs.groupBy("run").cogroup(counts.groupBy("of_run")).applyInArrow(_measured, from_arrow_schema(RESULT))
