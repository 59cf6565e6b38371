"""From raw documents to token files, stage by stage.

Documents that fail the quality rules go; of each group of near-duplicates
one stays; documents with benchmark passages go; the sources are mixed to
their target shares; the mix is written as token ids.

Each stage takes (spark, docs, folder of the tables) and works on all that the
stage before it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioflux.catalog import read_table
from helioflux.llm.components import stored
from helioflux.llm.leaks import drop_leaking_documents
from helioflux.llm.mixing import mixed_documents
from helioflux.llm.queries import tokenizer_path
from helioflux.llm.rules import keep_good_documents
from helioflux.llm.set_join import keep_one_per_group
from helioflux.llm.token_files import token_documents


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return drop_leaking_documents(docs, read_table(spark, base, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents, or parts of them, as often as the mix of sources takes them."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the documents as token files; returns where each document's ids lie."""
    return token_documents(docs, tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages on the documents of a folder; returns the description of the token files."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
