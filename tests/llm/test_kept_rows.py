"""Stages keep the columns of their rows, and rules are learnt at any size; made-up rows."""

from __future__ import annotations

from helioflux.llm import line_quality, mixing, set_join, url_filter

TEXT = " ".join(f"word{i}" for i in range(60))


def test_near_duplicates_keep_columns_of_any_name(spark):
    rows = [(1, TEXT, "a", "b", 5), (2, TEXT, "c", "d", 6), (3, "other words", "e", "f", 7), (None, None, "g", "h", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, _named string, _id int")
    assert sorted(map(tuple, set_join.keep_one_per_group(docs).collect()), key=str) == sorted(
        [rows[0], rows[2], rows[3]], key=str)


def test_equal_rows_of_two_sources_keep_their_own(spark):
    docs = spark.createDataFrame([(1, TEXT, "a"), (1, TEXT, "b")], "doc_id long, text string, source string")
    assert {r.source for r in mixing.mixed_documents(docs).collect()} == {"a", "b"}


def test_a_rare_bad_host_gets_a_rule_among_many_urls(spark):
    urls = [(f"http://host{i % 50}.org/page/{i % 7}", False) for i in range(20000)] + [("http://bad.org/page/1", True)] * 10
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    assert "host:bad" in {t for r in url_filter.learn_combinations(labelled).collect() for t in r.tokens}
    assert url_filter.learn_combinations(labelled.filter("false")).count() == 0


def test_blank_texts_are_scored_as_their_labels_say(spark):
    line = "the house stands by the river and the garden is large ."
    texts = [(i, "" if i % 2 else "\n".join([line] * 3 + [f"{line} {i} {k}" for k in range(80)])) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    scored = line_quality.score_documents(docs, line_quality.train_line_model(docs, labels)).collect()
    assert all(r.predicted == 1 - r.doc_id % 2 for r in scored)
