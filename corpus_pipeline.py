"""Prepare a training corpus: identify languages, remove duplicates, mix the sources and tokenise.

Each stage takes the documents that its predecessor kept, as a table read back
from Parquet.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm import bpe, exact_dedup, language_id, minhash, mixing
from leavewise.llm.reports import fold, tokenizer_file
from leavewise.llm.tables import stored, with_row_keys
from leavewise.session import work_path
from leavewise.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is found, named where ``lang`` is null; those without a letter go."""
    network = language_id.fit(docs.where(fold(5) != 0))
    found = language_id.identify(docs, network).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def only(rows: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose key is in ``kept (doc_id)``.

    The keys are written first.  Spark then knows their size, and while they are few
    it sends them to the texts instead of moving the texts.
    """
    return rows.join(stored(kept.select(F.col("doc_id").alias("row_key")), "kept-rows"), "row_key", "left_semi").select(columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    table = f"text_digests_{uuid.uuid4().hex}"
    exact_dedup.open_index(spark, table, work_path(spark, "text-digests"))
    rows = with_row_keys(docs)
    return only(rows, exact_dedup.deduplicate(rows, table, doc_id="row_key").where("kept"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    rows = with_row_keys(docs)
    groups = minhash.near_duplicates(rows, shingle_words=5, percent=80, doc_id="row_key")
    return only(rows, groups.where("kept"), docs.columns)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that no source dominates."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file())
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", with_known_language),
    ("exact de-duplication", without_exact_copies),
    ("near de-duplication", without_near_copies),
    ("source mixing", with_mixed_sources),
    ("tokenisation", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
