"""Preparing the documents of a folder for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last keep the
columns of ``documents``, and the mix adds ``place``. Sorted by ``place`` and ``doc_id``, the
result is in the mixed order. ``run`` writes each stage's result and hands the written rows to the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.llm import bpe, mixing, quality, repeats, simhash
from topuplens.llm.common import ready, stored
from topuplens.llm.jobs import tokenizer_file
from topuplens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose source does."""
    ready(spark)
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once from the texts."""
    return repeats.drop_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that mixes their sources at target weights, and number it in ``place``."""
    ready(spark)
    return mixing.mix_sources(docs, place="place")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; sorted by ``place`` and ``doc_id``, the rows are in the mixed order."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), keep=["place"])


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``: doc_id, place, n_tokens and ids."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
