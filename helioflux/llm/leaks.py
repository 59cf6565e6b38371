"""Find benchmark passages in documents by fingerprints of item-sized windows.

Each window of a document, as long as an item, has a 64-bit SimHash of its
word pairs.  The eight bytes of the items' fingerprints are indexed each by
itself: two fingerprints that differ in at most seven bits agree in a byte,
so the index finds every such pair.  A few changed words can turn more bits
than that.  So the rarest five-word shingles of each item are looked up as
well, as many as a similar passage cannot lack all of.  What either finds is
settled by the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import prepare, stored
from .words import PLACES, Words, mix, shingle_sets, texts_of, windows, word_slices, words_of

RADIUS = 7
SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Every so many words a document window begins; items are fingerprinted at as many offsets.
STEP = 4
LEAST_WORDS, MOST_WINDOW = 8, 240
#: Items that are compared in one pass over the documents.
ITEMS_AT_ONCE = 20_000

#: Byte k of entry v is bit k of v: eight counters side by side.
_SPREAD = np.array([sum(((v >> k) & 1) << (8 * k) for k in range(8)) for v in range(256)], np.uint64)
_TOPS, _GATHER = np.uint64(0x8080808080808080), np.uint64(0x0102040810204080)


def window_sizes() -> list[int]:
    """Window lengths, each about a quarter longer than the last."""
    sizes = [LEAST_WORDS - STEP + 1]
    while (n := max(sizes[-1] + 1, sizes[-1] * 5 // 4)) <= MOST_WINDOW:
        sizes.append(n)
    return sizes


class PairSums:
    """Running sums of the bits of all word pairs, from which any window's SimHash follows."""

    def __init__(self, words: Words):
        pairs = mix(words.hashes[:-1] * PLACES[0] + words.hashes[1:] * PLACES[1])
        self.sums = np.zeros((8, len(pairs) + 1), np.uint64)
        for k in range(8):
            np.cumsum(_SPREAD[(pairs >> np.uint64(8 * k)) & np.uint64(255)], out=self.sums[k, 1:])

    def simhash(self, start: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the windows of ``size`` words at ``start``; bit i is set if most pairs have it."""
        pairs = size - 1
        lift = np.uint64(128 - (pairs // 2 + 1)) * np.uint64(0x0101010101010101)
        out = np.zeros(len(start), np.uint64)
        for k in range(8):
            count = self.sums[k][start + pairs] - self.sums[k][start]
            out |= ((((count + lift) & _TOPS) >> np.uint64(7)) * _GATHER >> np.uint64(56)) << np.uint64(8 * k)
        return out


class BlockIndex:
    """Finds all stored fingerprints within seven bits of the asked ones."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = (prints[None, :] >> (np.arange(8, dtype=np.uint64) * np.uint64(8))[:, None]) & np.uint64(255)
        self.order = np.argsort(values, axis=1, kind="stable")
        self.count = np.stack([np.bincount(v.astype(np.int64), minlength=256) for v in values])
        self.first = np.cumsum(self.count, axis=1) - self.count

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place among the asked, place among the stored) of each pair within the radius."""
        found = []
        for k in range(8):
            value = ((asked >> np.uint64(8 * k)) & np.uint64(255)).astype(np.int64)
            some = np.flatnonzero(self.count[k][value])
            n = self.count[k][value[some]]
            left = np.repeat(some, n)
            place = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            right = self.order[k][np.repeat(self.first[k][value[some]], n) + place]
            close = np.bitwise_count(asked[left] ^ self.prints[right]) <= RADIUS
            found.append(np.stack([left[close], right[close]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]


class Items:
    """The fingerprints and shingles of some benchmark items."""

    def __init__(self, texts: list[str], shared: dict[int, int] | None = None):
        """``shared`` has the shingles of several texts of the whole benchmark, with their number; else ``texts`` are all."""
        words = words_of(*texts_of(pc.utf8_lower(pa.array(texts, pa.string()))))
        self.length = np.diff(words.first)
        self.shingles = [frozenset(s.tolist()) for s in shingle_sets(words, SHINGLE_WORDS)]
        # a shingle of many items says little about each of them
        if shared is None:
            shared = Counter(h for s in set(self.shingles) for h in s)
        self.weight = {h: 1 / shared.get(h, 1) for s in self.shingles for h in s}
        self.total = [sum(self.weight[h] for h in s) for s in self.shingles]
        self.least = [min((self.weight[h] for h in s), default=1.0) for s in self.shingles]
        self.places = self._places(words)
        self._index_rare()
        # shorter items are known by their whole word sequence
        self.short = []
        for n in sorted(set(self.length[(self.length > 0) & (self.length < LEAST_WORDS)].tolist())):
            item = np.flatnonzero(self.length == n)
            run, at = windows(words, n)
            run = run[np.searchsorted(at, words.first[item])]
            order = np.argsort(run, kind="stable")
            self.short.append((n, run[order], item[order]))
        sums = PairSums(words) if len(words.hashes) > 1 else None
        classes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, n in enumerate(self.length.tolist()):
            fitting = [s for s in window_sizes() if s <= n - STEP + 1] if n >= LEAST_WORDS else []
            if fitting:
                size = fitting[-1]
                # the first windows at each offset, and the last ones
                offsets = {*range(STEP), *range(n - size - STEP + 1, n - size + 1)}
                classes[size] += [(i, o) for o in sorted(offsets) if 0 <= o <= n - size]
        self.classes = []
        for size, entries in classes.items():
            item, offset = np.array(entries).T
            self.classes.append((size, item, offset, BlockIndex(sums.simhash(words.first[item] + offset, size))))

    def _places(self, words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each item its shingles in order, with their weights and first places."""
        shingle, at = windows(words, SHINGLE_WORDS)
        cuts, out = np.searchsorted(at, words.first), []
        for i in range(len(self.length)):
            own, place = np.unique(shingle[cuts[i]: cuts[i + 1]], return_index=True)
            out.append((own, np.array([self.weight[h] for h in own.tolist()]), place))
        return out

    def _index_rare(self) -> None:
        """Index each item under its heaviest shingles, which together outweigh what a similar passage may lack."""
        rare, item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, (own, weight, _) in enumerate(self.places):
            if self.length[i] >= LEAST_WORDS:
                order = np.argsort(-weight, kind="stable")
                spare = (1 - SIMILARITY) * weight.sum() + 1e-9
                rare.append(own[order[: int(np.searchsorted(np.cumsum(weight[order]), spare, side="right")) + 1]])
                item.append(np.full(len(rare[-1]), i))
        shingle, item = np.concatenate(rare), np.concatenate(item)
        order = np.argsort(shingle, kind="stable")
        self.rare, self.rare_item = shingle[order], item[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.rare >> np.uint64(44)] = True

    def _near_rare(self, words: Words, shingle: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(text, item, places, most similarity there) wherever a text has a rare shingle of an item."""
        some = np.flatnonzero(self.maybe[shingle >> np.uint64(44)])
        low = np.searchsorted(self.rare, shingle[some])
        n = np.searchsorted(self.rare, shingle[some], side="right") - low
        hit = np.repeat(some, n)
        item = self.rare_item[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(hit))]
        text = np.searchsorted(words.first, at[hit], side="right") - 1
        order = np.lexsort((hit, item, text))
        hit, item, text = hit[order], item[order], text[order]
        heads = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (text[1:] != text[:-1])]) if len(hit) else []
        for a, b in zip(heads, [*heads[1:], len(hit)]):
            i, t = int(item[a]), int(text[a])
            own, weight, place = self.places[i]
            size, begin = int(self.length[i]), int(words.first[t])
            # all shingles of the item around the rare ones
            first, last = np.searchsorted(at, [max(begin, at[hit[a]] - size), min(int(words.first[t + 1]), at[hit[b - 1]] + size)])
            slot = np.minimum(np.searchsorted(own, shingle[first:last]), len(own) - 1)
            found = np.flatnonzero(own[slot] == shingle[first:last])
            where, slot = at[first:last][found], slot[found]
            # the best place begins at a shared shingle, or where one puts the item's first word
            starts = np.unique(np.maximum(np.r_[where, where - place[slot]], begin))
            sums = np.r_[0.0, np.cumsum(weight[slot])]
            most = sums[np.searchsorted(where, starts + size - SHINGLE_WORDS + 1)] - sums[np.searchsorted(where, starts)]
            most = np.minimum(most / weight.sum(), 1.0)
            keep = np.flatnonzero(most >= SIMILARITY - 1e-9)
            keep = keep[np.argsort(-most[keep], kind="stable")]
            yield t, i, starts[keep], most[keep]

    def _find_short(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of the first exact copy of each short item."""
        for n, known, items in self.short:
            run, at = windows(words, n)
            some = np.flatnonzero(np.isin(run, known))
            text = np.searchsorted(words.first, at[some], side="right") - 1
            _, first = np.unique(np.stack([text, np.searchsorted(known, run[some])]), axis=1, return_index=True)
            for t, h, place in zip(text[first].tolist(), run[some[first]], at[some[first]].tolist()):
                for item in items[np.searchsorted(known, h): np.searchsorted(known, h, side="right")].tolist():
                    yield t, item, place

    def similarity(self, item: int, other: frozenset[int]) -> float:
        """Weighted Jaccard similarity; shingles that the item lacks weigh as much as its lightest."""
        own, weight = self.shingles[item], self.weight
        both = own & other
        if len(both) == len(own) == len(other):
            return 1.0
        return sum(weight[h] for h in both) / (self.total[item] + self.least[item] * (len(other) - len(both)))

    def find(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """(text, item) -> best similarity, and the first word of that place as a negative number."""
        best: dict[tuple[int, int], tuple[float, int]] = {
            (own, item): (1.0, int(words.first[own]) - place) for own, item, place in self._find_short(words)}
        if len(words.hashes) < LEAST_WORDS - STEP + 1:
            return best
        sums, text = PairSums(words), words.text
        shingle, at = windows(words, SHINGLE_WORDS)
        begins = np.arange(len(text)) - words.first[text]
        begins = np.flatnonzero(begins % STEP == 0)
        tried: set[tuple[int, int]] = set()

        def settle(own: int, item: int, low: int) -> None:
            if (low, item) in tried:
                return
            tried.add((low, item))
            high = min(low + int(self.length[item]), int(words.first[own + 1])) - SHINGLE_WORDS + 1
            a, b = np.searchsorted(at, [low, high])
            score = self.similarity(item, frozenset(shingle[a:b].tolist()))
            if score >= SIMILARITY:  # of equal places the first counts
                best[own, item] = max(best.get((own, item), (0.0, 0)), (score, int(words.first[own]) - low))

        for own, item, places, most in self._near_rare(words, shingle, at):
            for low, bound in zip(places.tolist(), most.tolist()):
                if bound < best.get((own, item), (0.0, 0))[0] - 1e-9:
                    break
                settle(own, item, low)
        for size, items, offsets, index in self.classes:
            start = begins[begins + size <= len(text)]
            start = start[text[start] == text[start + size - 1]]
            left, right = index.near(sums.simhash(start, size))
            for i, item, offset in zip(start[left].tolist(), items[right].tolist(), offsets[right].tolist()):
                own = int(text[i])
                settle(own, item, max(i - offset, int(words.first[own])))
        return best


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of each item, with its part and a name that equal texts share."""
    for batch in batches:
        for start, _, words in word_slices(pc.utf8_lower(batch.column("text"))):
            sets = shingle_sets(words, SHINGLE_WORDS)
            sizes = [len(s) for s in sets]
            names = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            part = batch.column("part").to_numpy()[start: start + len(sets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part, sizes)), pa.array(np.repeat(names, sizes).view(np.int64)),
                 pa.array(np.concatenate(sets).view(np.int64))], ["part", "name", "shingle"])


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str], dict[int, int]]]:
    """The benchmark in parts of a bounded number of items: ids, texts, and shingles of several texts of all parts."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("text is not null and item_id is not null").distinct()
    parts = -(-items.count() // ITEMS_AT_ONCE)
    if not parts:
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("long"))
    shingles = stored(items.mapInArrow(_item_shingles, "part long, name long, shingle long"), "item-shingles")
    counts = shingles.select("name", "shingle").distinct().groupBy("shingle").count().filter("count > 1")
    counts = stored(counts, "shared-shingles")
    for part in range(parts):
        rows = items.filter(F.col("part") == part).collect()
        own = counts.join(shingles.filter(F.col("part") == part), "shingle", "left_semi").collect()
        yield ([r["item_id"] for r in rows], [r["text"] for r in rows],
               {r["shingle"] % 2**64: r["count"] for r in own})


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, similarity, word (where it begins).

    Reads doc_id and text of ``docs``, item_id and text of ``items``.  One
    row per document row and item, at its best place.  Case and white space
    do not count.  Null texts contain nothing; items that are null or
    blank are not searched.  Items of fewer than eight words are found where
    their exact words stand.  An empty benchmark finds nothing.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, similarity double, word long"
    out = docs.sparkSession.createDataFrame([], schema)
    for ids, texts, shared in _item_blocks(items):
        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, shared=shared) -> Iterator[pa.RecordBatch]:
            known = Items(texts, shared)
            for batch in batches:
                for start, _, words in word_slices(pc.utf8_lower(batch.column("text"))):
                    best = known.find(words)
                    if best:
                        own = [start + t for t, _ in best]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(own)), pa.array([ids[i] for _, i in best], pa.int64()),
                             pa.array([s for s, _ in best.values()]), pa.array([-w for _, w in best.values()], pa.int64())],
                            ["doc_id", "item_id", "similarity", "word"])
        out = out.unionByName(rows.mapInArrow(run, schema))
    return out.groupBy("doc_id", "item_id", "similarity", "word").agg(F.count(F.lit(1)).alias("copies")).drop("copies")


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, with the columns of ``docs``."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    for _, texts, shared in _item_blocks(items):
        def run(batches: Iterator[pa.RecordBatch], texts=texts, shared=shared) -> Iterator[pa.RecordBatch]:
            known = Items(texts, shared)
            for batch in batches:
                for start, stop, words in word_slices(pc.utf8_lower(batch.column("text"))):
                    leaking = {text for text, _ in known.find(words)}
                    yield batch.slice(start, stop - start).filter(
                        pa.array([i not in leaking for i in range(stop - start)]))
        rows = rows.mapInArrow(run, T.StructType(rows.schema.fields))
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
