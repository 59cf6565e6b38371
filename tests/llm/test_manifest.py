"""The hash tree against one built level by level in plain Python, over small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from helioflux.llm.manifest import check_copy, document_manifest, folded, proof_digest

#: Made-up documents: 40 in one language, a lone one, null languages and fields, a repeated row and a repeated id.
ROWS = [(i, f"text {i}", "en", "web", i) for i in range(40)] + [
    (100, "ß é", "de", None, 3), (101, None, None, "web", None), (102, "", None, "", 0), (7, "text 7", "en", "web", 7),
    (8, "another text", "en", "web", 12), (None, "no id", "fr", "web", 5), (103, "x" * 50000, "fr", "web", 50000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, digest string, size int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves: list[str], fanout: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def siblings(levels: list[list[str]], place: int, fanout: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        first = place - place % fanout
        out += level[first:place] + level[place + 1:first + fanout]
        place //= fanout
    return out


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append(tree([leaf(r) for r in groups[name]], fanout))
    top = tree([t[-1][0] for t in trees], fanout)
    return [(row[0], leaf(row), trees[g][-1][0], top[-1][0],
             digest(*siblings(trees[g], i, fanout), *siblings(top, g, fanout)))
            for g, name in enumerate(names) for i, row in enumerate(groups[name])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", "clash", 1) for r in ROWS], SCHEMA)


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_tree_equals_one_built_level_by_level(docs, fanout):
    got = document_manifest(docs, fanout, carry={"place": F.col("place")})
    rows = got.select("doc_id", "leaf", "subroot", "root", proof_digest(), "place",
                      (folded("leaf") == F.col("root")).alias("holds")).collect()
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(expected(ROWS, fanout), key=str)
    assert all(r.holds and r.place == "clash" for r in rows)


def test_one_document_is_its_own_root(docs):
    row = document_manifest(docs.filter("doc_id = 100")).first()
    assert row.leaf == row.subroot == row.root == leaf(ROWS[40]) and row.proof == []


def test_empty_table(docs):
    assert document_manifest(docs.filter("false")).count() == 0


def test_copy_is_checked_row_by_row(docs):
    copy = docs.filter("doc_id is null or doc_id != 3").withColumn(
        "text", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))
    copy = copy.unionByName(docs.filter("doc_id = 100").withColumn("doc_id", F.lit(900).cast("long")))
    got = {r.doc_id: r.status for r in check_copy(copy, document_manifest(docs)).collect()}
    assert {i for i, s in got.items() if s != "intact"} == {3, 5, 900}
    assert (got[3], got[5], got[900], got[None], got[7]) == ("missing", "changed", "unknown", "intact", "intact")
