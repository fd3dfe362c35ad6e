"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  Each batch of new
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that reads the index without a shuffle, and what is new is
appended.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_sha256``: SHA-256 of the text with each run of white space made one space; null is empty."""
    return docs.withColumn("text_sha256", F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " "), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> DataFrame:
    """The index stored at ``path``, registered as ``table``; made empty if there is none.

    A later session opens the same folder with the same number of buckets.
    """
    where = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{where}'"
    )
    return spark.table(table)


def deduplicate(docs: DataFrame, table: str, buckets: int = 64, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Append the batch's new texts to the index and say for each document which one stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  Of equal texts in the batch the smallest ``doc_id`` stays, unless an
    earlier batch already holds the text: then that earlier document stays and
    the whole group goes.  ``group_size`` counts the batch's rows of the text.
    Null texts count as empty.  Rows that repeat a ``doc_id`` keep one row each.
    A row without an id goes if another one with its text has an id.  Rows without
    ids can't be told apart, so if none of a text has one, they all stay.
    Other columns of the input are not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    digests = with_digest(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text")
    groups = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    new = groups.join(spark.table(table).hint("merge"), "text_sha256", "left_anti")
    (
        new.select("text_sha256", F.col("first_id").alias("keep_id"))
        .repartition(buckets, "text_sha256")
        .write.format("parquet").mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(table)
    )
    kept = groups.drop("first_id").join(spark.table(table).hint("merge"), "text_sha256")
    return digests.join(kept, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
