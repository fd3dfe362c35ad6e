"""Profiles of the labelled extract and simple projections of the tables.

The labelled extract is ``bank_customers``; its repeated rows are copies of
one customer and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.functions.columns import predict_at
from leavewise.operators import profile as PR
from leavewise.schema import CHURN
from leavewise.sources.tables import read_table


def customers(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per customer of the labelled extract (repeated rows are exact copies).

    With ``columns``, only the key and those columns are read and shuffled:
    copies agree on every column, so de-duplicating the projection keeps
    exactly one row per customer.
    """
    df = read_table(spark, data_dir, "bank_customers")
    if columns is not None:
        df = df.select(CHURN.key, *[c for c in columns if c != CHURN.key])
    return df.distinct()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per churn label."""
    return PR.class_balance(customers(spark, data_dir, [CHURN.target]), CHURN.target)


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per stored value of each categorical column, ranked within the column."""
    return PR.segment_rates(
        customers(spark, data_dir, [*CHURN.categorical_cols, CHURN.target]), CHURN.categorical_cols, CHURN.target
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms per numeric column and churn class, each class over its own range."""
    return PR.class_histograms(
        customers(spark, data_dir, [*CHURN.numeric_cols, CHURN.target]), CHURN.numeric_cols, CHURN.target
    )


def class_histograms_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms per numeric column and class over one shared range."""
    return PR.class_histograms(
        customers(spark, data_dir, [*CHURN.numeric_cols, CHURN.target]), CHURN.numeric_cols, CHURN.target, shared_edges=True
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns and the label."""
    cols = list(CHURN.numeric_cols) + [CHURN.target]
    return PR.correlation_matrix(customers(spark, data_dir, cols), cols)


def churned_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing balances of the customers who left, as their distribution uses them."""
    return PR.class_values(customers(spark, data_dir, [CHURN.target, "Balance"]), CHURN.key, CHURN.target, "Balance", 1)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced row weights n / (2 * n_class) per label."""
    return PR.balanced_weights(customers(spark, data_dir, [CHURN.target]), CHURN.target)


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but the label unchanged, plus ``label``; fails on a missing or non-0/1 label."""
    df = customers(spark, data_dir)
    return split_label(df, CHURN.target)


def split_label(df: DataFrame, target: str) -> DataFrame:
    y = F.col(target).cast("int")
    checked = F.when(y.isin(0, 1), y).otherwise(
        F.raise_error(F.lit(f"label column {target} must be 0 or 1 and never null"))
    )
    return df.select(*[c for c in df.columns if c != target], checked.cast("int").alias("label"))


def drop_identifiers(df: DataFrame, ids=CHURN.drop_cols) -> DataFrame:
    """Drop whichever identifier columns are present (exact names); others stay in order."""
    present = [c for c in ids if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in present])


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests without their identifier columns."""
    return drop_identifiers(read_table(spark, data_dir, "scoring_requests"))


def thresholded_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each logged score once with churn_pred = churn_proba >= threshold (null when missing)."""
    scores = read_table(spark, data_dir, "churn_scores").dropDuplicates(["score_id"])
    return scores.select(
        "score_id", "churn_proba", predict_at(F.col("churn_proba"), threshold).alias("churn_pred")
    )




def profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four profile tables of the labelled extract; one row per table written.

    The de-duplicated customers are written once first, so the four profiles
    read a compact copy instead of repeating the de-duplication.
    """
    from leavewise.session import work_path

    out = (output_dir or work_path(spark, "profile")).rstrip("/")
    customers(spark, data_dir).write.mode("overwrite").parquet(f"{out}/customers")
    rows = spark.read.parquet(f"{out}/customers")
    tables = {
        "class_balance": PR.class_balance(rows, CHURN.target),
        "segment_rates": PR.segment_rates(rows, CHURN.categorical_cols, CHURN.target),
        "class_histograms": PR.class_histograms(rows, CHURN.numeric_cols, CHURN.target),
        "correlation_matrix": PR.correlation_matrix(rows, list(CHURN.numeric_cols) + [CHURN.target]),
    }
    written = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written.append((name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "profile string, path string, rows long")


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait combinations that churn more than each of their traits explains, for at least 1% of customers."""
    traits = ["Geography", "Gender", "NumOfProducts", "IsActiveMember", "age_from"]
    rows = customers(spark, data_dir, ["Geography", "Gender", "NumOfProducts", "IsActiveMember", "Age", CHURN.target])
    decade = (F.floor(F.col("Age") / 10) * 10).cast("long")
    return PR.elevated_segments(rows.withColumn("age_from", decade), traits, CHURN.target)
