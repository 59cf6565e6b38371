"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once.  The ledger
stores the measurements and one bit per failed rule.  A policy is a named
version of a set of rules: applying it, or asking what each of its rules
alone costs, is bitwise work on the ledger and reads no text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import prepare
from .words import Words, mix, windows, word_slices

#: Rules in the order of their bits; each is true where a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "2 * n_capitals > n_letters and n_letters > 0",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines and n_dup_lines > 1",
    "word_length": "word_chars > 20 * n_words or word_chars < 2 * n_words",
}

#: Rules that each policy applies.  A published version never changes; a new choice gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "1": ("few_words", "repeated_windows", "symbols"),
    "2": tuple(RULES),
}

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters")

_SOLID = ~np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
#: The first byte of each code point.
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), range(97, 123))


def _later_copies(key: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the items equal to an earlier one of it."""
    same = np.sort(mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    if len(same) == len(np.unique(same)):
        return np.zeros(texts, np.int64)
    own = np.unique(np.stack([text.astype(np.uint64), key]), axis=1)[0]
    return np.bincount(text, minlength=texts) - np.bincount(own.astype(np.int64), minlength=texts)


def in_repeated_windows(words: Words) -> np.ndarray:
    """For each word, whether it lies in a window that occurs twice or more in its text."""
    h, at = windows(words, REPEAT_WINDOW)
    text = words.text
    key = mix(h + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    s = key[order]
    equal = s[1:] == s[:-1]
    again = at[order[np.r_[False, equal] | np.r_[equal, False]]] if len(s) else at
    change = np.bincount(again, minlength=len(text) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(text) + 1)
    return np.cumsum(change[:-1]) > 0


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line that has a word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.r_[words.offsets[:-1], breaks + 1])
    end = np.sort(np.r_[breaks, words.offsets[1:]])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    return start, end, np.searchsorted(words.offsets, start, side="right") - 1


def measure(words: Words) -> dict[str, np.ndarray]:
    """The measurements of each text, by name."""
    data, offsets = words.data, words.offsets
    texts = len(offsets) - 1

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(table[data], dtype=np.int64)][offsets])

    start, end, line_text = lines_of(words)
    return {
        "n_words": np.diff(words.first), "word_chars": count(_SOLID & _CHARACTER), "n_symbols": count(_SYMBOL),
        "n_dup_lines": _later_copies(words.spans(start, end), line_text, texts),
        "n_repeat_words": np.bincount(words.text[in_repeated_windows(words)], minlength=texts), "n_lines": np.bincount(line_text, minlength=texts),
        "n_capitals": count(_CAPITAL), "n_letters": count(_LETTER),
    }


def _measured(docs: DataFrame, carried: list[str], with_text: bool) -> DataFrame:
    """``row`` with the carried columns, the text itself if asked for, and the measurements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in word_slices(batch.column("text")):
                found = measure(words)
                rows = batch.slice(start, stop - start)
                own = [rows.column("row")] + ([rows.column("text")] if with_text else [])
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                                                 [*(["row", "text"] if with_text else ["row"]), *MEASURES])

    prepare(docs.sparkSession)
    rows = docs.select(F.struct(*carried).alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([f for f in rows.schema.fields if with_text or f.name == "row"]
                          + [T.StructField(m, T.LongType()) for m in MEASURES])
    return rows.mapInArrow(run, schema)


def _judged(measured: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    bits = [f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(rules.values())]
    return measured.withColumn("failed", F.expr(" + ".join(bits)))


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per text: doc_id, its measurements, and ``failed`` with bit i set if it fails rule i.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as an empty one, which has no words and fails ``few_words``.
    Repeated rows are measured each by itself.
    """
    return _judged(_measured(docs, ["doc_id"], False), rules).select("row.doc_id", *MEASURES, "failed")


def policy_mask(policy: str, rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy applies."""
    names = list(rules)
    return sum(1 << names.index(name) for name in POLICIES[policy])


def fails(policy: str) -> F.Column:
    """True where a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str, rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of a policy does: rule, rejected (texts that fail it), only_this (texts back without it).

    The ledger folds to one count per combination of bits before anything moves.
    """
    mask = policy_mask(policy, rules)
    seen = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = list(rules)
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                               for r in POLICIES[policy]))).alias("r")
    return seen.select("bits", "n", each).groupBy("r.rule").agg(
        F.sum(F.expr("if(bits & r.bit != 0, n, 0L)")).alias("rejected"),
        F.sum(F.expr("if(bits = r.bit, n, 0L)")).alias("only_this"))


def judge_documents(docs: DataFrame, policy: str = "2") -> DataFrame:
    """The ledger of ``docs`` with base_failed and kept: the verdicts of the base policy and of ``policy``."""
    return rule_ledger(docs).withColumns({"base_failed": fails("base"), "kept": ~fails("base") & ~fails(policy)})


def keep_good_documents(docs: DataFrame, policy: str = "2") -> DataFrame:
    """The rows of ``docs`` that pass both the base policy and ``policy``, with the columns of ``docs``.

    Each row goes by its own text, whatever its doc_id; null texts go.
    """
    others = [c for c in docs.columns if c != "text"]
    judged = _judged(_measured(docs, others, True), RULES).filter(~fails("base") & ~fails(policy))
    return judged.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
