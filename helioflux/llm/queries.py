"""Corpus jobs over the tables documents, labels, pages, benchmark and embeddings of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from .alignment import token_alignment
from .leaks import find_leaks
from .line_quality import score_documents, train_line_model
from .mixing import mix_shares
from .neighbours import nearest_vectors
from .page_text import extract_pages
from .rules import judge_documents
from .set_join import similar_groups
from .shards import byte_shards
from .token_files import token_documents
from .url_filter import judge_urls, learn_combinations

SHARDS = 24


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents")
    return score_documents(docs, train_line_model(docs, read_table(spark, base, "labels")))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return judge_documents(read_table(spark, base, "documents"))


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, base, "pages"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark passages, and which."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mix_shares(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document in 24 contiguous shards of equal bytes."""
    return byte_shards(read_table(spark, base, "documents"), SHARDS)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to allow by their URL.

    Labels are keyed by document; a page counts as labelled if its id has
    one, and as blocked if that is of low quality.
    """
    pages = read_table(spark, base, "pages")
    labels = read_table(spark, base, "labels").select("doc_id", (F.col("quality") == 0).alias("blocked"))
    labelled = pages.select("page_id", "url").join(labels, F.col("page_id") == F.col("doc_id")).select("url", "blocked")
    return judge_urls(pages, learn_combinations(labelled))


def token_index(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's token ids lie in the written files, and their checksum."""
    return token_documents(read_table(spark, base, "documents"), tokenizer_path())


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a SentencePiece model overlap in every document."""
    return token_alignment(read_table(spark, base, "documents"), tokenizer_path(),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by id, among all vectors."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
