"""Token overlaps against a walk along both token lists, over small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from helioflux.llm import alignment
from helioflux.llm.alignment import Rows, Tokenizers, product, token_alignment

#: Made-up texts: nulls, blanks, odd spaces, special tokens, other scripts, a text that B changes, repeats.
TEXTS = [None, "", " ", "  a  b \n c ", "a ", "Uncharacteristically overfitted tokenizers", "x <|endoftext|> <s> <0x41> y",
         "naïve café 漢字かな 🙂🙂 ñ", "under▁score stays", "▁", "Uncharacteristically overfitted tokenizers", "aaaaaaaaaaaaaaaaaaaaaaa" * 50,
         "don't   stop\t\tnow ...", " ".join(f"word{i % 37} number {i}" for i in range(3000)), " x   y\x1cz", "a\n"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(text: str | None, known: Tokenizers) -> tuple[list, list]:
    """Links and groups of one text, from byte position to byte position."""
    if not text:
        return [], []
    a, b = known.a.encode(f" {text}", add_special_tokens=False).ids, known.b.encode(text)
    if not known.restores(text, a, b):
        return [], []
    spans = []
    for ids, sizes in ((a, known.a_bytes), (b, known.b_bytes)):
        ends = np.cumsum([len(sizes[i]) for i in ids]).tolist()
        spans.append([*zip([0, *ends], ends, ids)])
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e] if len(a) < 2000 else None
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [tuple([i for s, e, i in side if start <= s and e <= stop] for side in spans)
              for start, stop in zip([0, *cuts], cuts)] if links is not None else None
    return links, groups


def expected(texts: list, known: Tokenizers) -> list[tuple]:
    found = [walked(t, known) for t in texts]
    count = Counter(pair for links, _ in found for pair in set(links))
    best: dict = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for doc_id, (links, groups) in enumerate(found):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(len(a) * len(b) for a, b in groups), sum(count[p] == best[p[0]] for p in links),
                    sum(count[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if links else ""))
    return out


@pytest.mark.parametrize("run_parts", [alignment.RUN_PARTS, 3])
def test_alignment_equals_a_walk_along_both_token_lists(spark, files, monkeypatch, run_parts):
    monkeypatch.setattr(alignment, "RUN_PARTS", run_parts)
    texts = [t if t is None else t[:2500] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, run string, parts string").repartition(2)
    assert sorted(map(tuple, token_alignment(docs, *files).collect())) == expected(texts, Tokenizers(*files))


def test_long_text_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(1, TEXTS[13]), (1, TEXTS[13]), (None, "a b")], "doc_id long, text string")
    first, second, other = sorted(token_alignment(docs, *files).collect(), key=lambda r: -r.n_a)
    assert first == second and first.n_b > 3000 and first.count_sum == 2 * first.n_links
    assert other.doc_id is None and other.n_links == 2


def test_empty_table(spark, files):
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_sparse_product_equals_the_dense_one():
    rng = np.random.default_rng(3)
    a, b = rng.random((7, 9)) < 0.4, rng.random((9, 6)) < 0.4

    def sparse(m: np.ndarray) -> Rows:
        return Rows(np.r_[0, np.cumsum(m.sum(1))], np.nonzero(m)[1])

    got = product(sparse(a), sparse(b))
    dense = np.zeros((7, 6), int)
    dense[got.row, got.at] = got.count
    assert (dense == a.astype(int) @ b.astype(int)).all() and len(got.at) == np.count_nonzero(dense)
    turned = sparse(a).turned(9)
    assert (turned.first == sparse(a.T).first).all() and (turned.at == sparse(a.T).at).all()
