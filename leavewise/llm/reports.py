"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm import (
    bpe,
    exact_dedup,
    katz,
    language_id,
    minhash,
    mixing,
    quality,
    repeats,
    resampling,
    toxicity,
    vector_codes,
    vector_search,
)
from leavewise.session import work_path
from leavewise.sources.tables import read_table


def tokenizer_file() -> str:
    """The vocabulary used by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> F.Column:
    """The document's fold: CRC-32 of its id, written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; report token counts and digests of ids and text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix of all sources reads, how often and in which order; small sources up to 4 times."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), max_repeats=4.0)
    return mix.select("doc_id", "source", "mix_pass", "mix_order")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out of the fitting."""
    docs = read_table(spark, data_dir, "documents")
    network = language_id.fit(docs.where(fold(5) != 0))
    return language_id.identify(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each equal text stays, against a new index of digests."""
    docs = read_table(spark, data_dir, "documents")
    table = f"text_digests_{uuid.uuid4().hex}"
    exact_dedup.open_index(spark, table, work_path(spark, "text-digests"))
    return exact_dedup.deduplicate(docs, table)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it is kept."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.assess(read_table(spark, data_dir, "documents"), good)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(7) == 2
    scored = katz.score(docs, katz.fit(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages that occur earlier in the corpus."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth of them drawn by it."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every vector and what is lost by it."""
    coded = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; the labels of a third of the documents are held out of the fitting."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs.where(~held_out), labels.where("toxic = 1"), share))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
