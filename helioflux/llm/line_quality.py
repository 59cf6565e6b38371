"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features describe the line and its neighbours,
and the chain ties the labels of lines that follow each other.  A text's score
is the mean probability of good lines, weighted by their length.  Labels exist
for whole texts only, so in training each line has the label of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import prepare
from .rules import in_repeated_windows, lines_of
from .words import Words, word_slices

#: The model learns from at most so many labelled texts; a longer text is learnt as several runs of so many lines.
TRAINING_TEXTS, TRAINING_LINES = 8000, 64
STEPS, RATE, DECAY = 300, 0.1, 1e-3

_DIGIT = np.isin(np.arange(256), range(48, 58))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), range(97, 123))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&<>@^~_=+{}[]\\"))
_COUNTED = (_DIGIT, _LETTER, _CAPITAL, _SYMBOL, np.arange(256) == 124, np.arange(256) == 33,
            np.isin(np.arange(256), list(b".,;:?")))


def line_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length in bytes, text) of every line; a text without words counts as one empty line."""
    start, end, text = lines_of(words)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n = np.maximum(last - first, 1)
    size = np.maximum(end - start, 1)
    digits, letters, capitals, symbols, bars, shouts, stops = (
        np.diff(np.stack([t[start], t[end]]), axis=0)[0]
        for t in (np.r_[0, np.cumsum(table[words.data], dtype=np.int64)] for table in _COUNTED))

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return (total[last] - total[first]) / n

    stutter = np.r_[False, words.hashes[1:] == words.hashes[:-1]] if len(words.hashes) else np.zeros(0, bool)
    line = np.repeat(np.arange(len(start)), last - first)
    distinct = np.bincount(line, minlength=len(start))
    if len(line) > 1:
        order = np.lexsort((words.hashes, line))
        word, place = words.hashes[order], line[order]
        same = (word[1:] == word[:-1]) & (place[1:] == place[:-1])
        distinct = distinct - np.bincount(place[1:][same], minlength=len(start))
    spans = words.spans(start, end) + text.astype(np.uint64)
    _, where, times = np.unique(spans, return_inverse=True, return_counts=True)
    length = (words.end[last - 1] - words.start[first]) / n if len(n) else n
    own = np.stack([
        np.minimum(symbols / n, 2), np.minimum(bars / n, 1), np.minimum(shouts / n, 2), capitals / np.maximum(letters, 1),
        digits / size, share(in_repeated_windows(words)), share(stutter), 1 - distinct / n, times[where] > 1,
        np.minimum(stops / n, 1)], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    if len(own) > 1:
        joined = (text[1:] == text[:-1])[:, None]
        before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    alone = np.stack([np.ones(len(own)), np.minimum(np.log1p(n) / 5, 2), n < 3, np.minimum(length / 20, 3),
                      np.r_[True, text[1:] != text[:-1]] if len(text) else np.zeros(0)], axis=1).astype(np.float32)
    features = np.concatenate([alone, own, before, after, np.zeros((len(own), 1), np.float32)], axis=1)
    missing = np.setdiff1d(np.arange(len(words.offsets) - 1), text)
    blank = np.zeros((len(missing), features.shape[1]), np.float32)
    blank[:, -1] = 1  # the one feature of texts without words
    features = np.concatenate([features, blank])
    text, size = np.r_[text, missing], np.r_[size, np.ones(len(missing), np.int64)]
    order = np.argsort(text, kind="stable")
    return features[order], size[order], text[order]


@dataclass
class LineModel:
    """Weights of the features for ``good`` against ``bad``, and log weights of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability that a line is good, expected pairs of labels) by the forward-backward method.

        ``chain`` numbers the text of each line, in order.  All texts advance
        together, one line at a time.
        """
        first = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
        count = np.diff(np.r_[first, len(chain)])
        order = np.argsort(-count, kind="stable")
        first, count = first[order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
        score = np.clip(features @ self.weights, -30, 30)
        emit = np.stack([np.ones(len(score)), np.exp(score)], axis=1)
        step = np.exp(self.pairs)
        forward, backward = emit / emit.sum(1, keepdims=True), np.full((len(score), 2), 0.5)
        total = np.zeros((2, 2))
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            f = forward[at - 1] @ step * emit[at]
            forward[at] = f / f.sum(1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            ahead = emit[at] * backward[at]
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            total += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            b = ahead @ step.T
            backward[at - 1] = b / b.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1), total


def fit_lines(features: np.ndarray, chain: np.ndarray, good: np.ndarray) -> LineModel:
    """The model of highest penalised likelihood for lines with known labels (Adam on all lines at once)."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    joined = np.flatnonzero(chain[1:] == chain[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[joined].astype(int), good[joined + 1].astype(int)), 1)
    texts = max(len(np.unique(chain)), 1)
    theta = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, STEPS + 1):
        p, pairs = model.marginals(features, chain)
        slope = np.r_[features.T @ (good - p), (seen - pairs).ravel()] / texts - DECAY * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += RATE * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
        model = LineModel(theta[:-4], theta[-4:].reshape(2, 2))
    return model


def held_out(doc_id: F.Column) -> F.Column:
    """Texts kept from training: a third by the checksum of their id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def train_line_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> LineModel:
    """Fit the model on at most ``texts`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); null and contradicting labels
    are left out.  Documents are chosen by a hash of their id.  Without
    labels every text scores 0.5.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("good"), F.max("quality").alias("most")).filter("good = most").drop("most")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in word_slices(batch.column("text")):
                features, _, text = line_features(words)
                cuts = np.searchsorted(text, np.arange(stop - start + 1))
                rows = [features[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("good").slice(start, stop - start), pa.array(rows)],
                                                 ["good", "lines"])

    texts_of_known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts_of_known.join(known, "doc_id").select("text", F.col("good").cast("int").alias("good"))
    rows = sample.mapInArrow(describe, "good int, lines binary").collect()
    width = line_features(next(word_slices(pa.array(["a"])))[2])[0].shape[1]
    if not rows:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    rows.sort(key=lambda r: (r["good"], bytes(r["lines"])))  # the same model whatever the order of arrival
    lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, width) for r in rows]
    count = np.array([len(x) for x in lines])
    text = np.repeat(np.arange(len(rows)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    run = np.cumsum(place % TRAINING_LINES == 0) - 1
    return fit_lines(np.concatenate(lines).astype(np.float64), run, np.array([float(r["good"]) for r in rows])[text])


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score (0 to 1), predicted, n_lines, bad_lines.

    Reads doc_id and text only.  A null or blank text is scored as one empty
    line.  Repeated rows are scored each by itself.
    """
    prepare(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in word_slices(batch.column("text")):
                features, size, text = line_features(words)
                good, _ = model.marginals(features.astype(np.float64), text)
                n = stop - start
                mean = np.bincount(text, good * size, n) / np.bincount(text, size, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), pa.array(np.clip(mean, 0.0, 1.0)),
                     pa.array(np.bincount(text, minlength=n)),
                     pa.array(np.bincount(text, good < 0.5, n).astype(np.int64))],
                    ["doc_id", "score", "n_lines", "bad_lines"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = rows.mapInArrow(score, "doc_id long, score double, n_lines long, bad_lines long")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                      (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_lines", "bad_lines")
