"""Each operator over the whole tables of a data folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm import alignment, bpe, main_text, mixing, packing, quality, repeats, simhash, token_archive, warc
from topuplens.llm.common import ready
from topuplens.session import fresh_folder
from topuplens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as an archive of packed token ids, read back: where each starts, its length and checksum."""
    path = fresh_folder(spark, "token-archive")
    token_archive.write_archive(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_archive.read_archive(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages as a web archive, read back: each record's type, payload digest and what it revisits."""
    path = fresh_folder(spark, "web-archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.record_fields(warc.read_archive(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it and its source pass the rules."""
    ready(spark)
    return quality.judge(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs, "cut").select(
        "doc_id",
        "cut.n_bytes",
        "cut.n_removed",
        F.size("cut.spans").cast("bigint").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document comes in a mix of all sources at their target weights."""
    ready(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.schedule(docs, name="place").select("doc_id", "source", "place.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens: where each piece of a document lies."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1).withColumnRenamed("key", "doc_id")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer's tokens match in each document, against the whole corpus."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    docs = read_table(spark, folder, "documents")
    return alignment.align_corpus(docs, bpe.load(tokenizer_file("byte_bpe_50k.json")), pieces).withColumnRenamed("key", "doc_id")
