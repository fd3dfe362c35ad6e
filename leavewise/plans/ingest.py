"""Ingest of raw CSV uploads into a typed training table, and CSV export.

Uploads come from the ``csv_uploads`` table (one row per line).  The ingest
job writes three tables under its output folder: ``rows`` (typed training
rows), ``quarantine_lines`` and ``rejected_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.schema import CHURN, TRAINING_COLUMNS, TRAINING_TYPES
from leavewise.session import stored, work_path
from leavewise.sources import csv as C
from leavewise.sources.tables import read_table


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads")


def tokenised_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank upload line as its list of fields, missing tokens as null."""
    return C.tokenise(uploads(spark, data_dir))


def upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: whether the header holds the 14 training names, and the missing and found names."""
    return C.header_check(uploads(spark, data_dir)).drop("header")


def ingest_uploads(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Type accepted uploads, write rows and quarantine tables, return the typed rows."""
    typed, quarantined, rejected = C.type_lines(lines, TRAINING_TYPES)
    rows_path = f"{output_path.rstrip('/')}/rows"
    typed.write.mode("overwrite").parquet(rows_path)
    quarantined.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/quarantine_lines")
    rejected.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/rejected_files")
    return spark.read.parquet(rows_path)


def ingest_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The ingest job over all uploads, into ``output_path`` or a fresh work folder."""
    return ingest_uploads(spark, uploads(spark, data_dir), output_path or work_path(spark, "csv_ingest"))


def csv_round_trip(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the labelled extract as headered CSV (replacing earlier output) and read it back by name."""
    path = output_path or work_path(spark, "csv_export")
    df = read_table(spark, data_dir, "bank_customers")
    C.write_csv(df, path)
    return C.read_csv(spark, path, TRAINING_TYPES)


# Which uploaded line a customer's row comes from; later ones replace earlier ones.
ORIGIN = {"uploaded_at": "timestamp", "upload_id": "bigint", "line_no": "int"}


def merge_uploads(extract: DataFrame, uploaded: DataFrame) -> DataFrame:
    """One row per customer: the newest uploaded one, or else the extract's.

    Both hold the training columns.  ``uploaded`` also names each row's origin, and so
    does an extract that was merged before.  A row is taken whole, with its nulls.
    Merging the same uploads again, or in another order, gives the same rows.
    """
    known = [F.col(c) if c in extract.columns else F.lit(None).cast(t).alias(c) for c, t in ORIGIN.items()]
    rows = extract.select(*TRAINING_COLUMNS, *known).unionByName(uploaded.select(*TRAINING_COLUMNS, *ORIGIN))
    newest = F.max_by(F.struct(*TRAINING_COLUMNS, *ORIGIN), F.struct(*ORIGIN))
    return rows.groupBy(F.col(CHURN.key).alias("_customer")).agg(newest.alias("row")).select("row.*")


def refresh_extract(spark: SparkSession, extract: DataFrame, lines: DataFrame, output_path: str) -> DataFrame:
    """Merge uploaded files into the training extract.

    Writes ``extract``, replacing an earlier one (which may be the input), and
    ``quarantine_lines`` and ``rejected_files``.  Lines without a customer number are
    quarantined too.
    """
    root = output_path.rstrip("/")
    typed, quarantined, rejected = C.type_lines(lines, TRAINING_TYPES, keep=["uploaded_at"])
    typed = stored(typed, "typed-uploads")
    unnamed = typed.where(F.col(CHURN.key).isNull()).select("upload_id", "line_no", F.lit(f"no {CHURN.key}").alias("reason"))
    quarantined.unionByName(unnamed).write.mode("overwrite").parquet(f"{root}/quarantine_lines")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_files")
    merged = stored(merge_uploads(extract, typed.where(F.col(CHURN.key).isNotNull())), "merged-extract")
    merged.write.mode("overwrite").parquet(f"{root}/extract")
    return spark.read.parquet(f"{root}/extract")


def refreshed_extract(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The labelled extract with all uploads merged in, and the uploaded line each row comes from."""
    path = output_path or work_path(spark, "training-extract")
    return refresh_extract(spark, read_table(spark, data_dir, "bank_customers"), uploads(spark, data_dir), path).drop("uploaded_at")
