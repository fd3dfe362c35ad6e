"""Feature preparation reports: fitted fill values, scaling, encodings, splits.

Fitting rows are the customers of ``bank_customers`` (each once); inputs to
encode are the rows of ``scoring_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.operators import features as FE
from leavewise.operators.approx import approx_median
from leavewise.operators.sampling import stratified_folds, stratified_split
from leavewise.plans.profiling import customers
from leavewise.schema import CHURN
from leavewise.sources.tables import read_table


def median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median per numeric feature (null when all missing)."""
    return FE.median_fill_values(customers(spark, data_dir, CHURN.numeric_cols), CHURN.numeric_cols)


def approx_median_fill_values(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch median per numeric feature, rank error at most m/accuracy."""
    df = customers(spark, data_dir, CHURN.numeric_cols)
    feats = spark.createDataFrame([(c,) for c in CHURN.numeric_cols], "feature string")
    med = approx_median(FE.numeric_values(df, CHURN.numeric_cols), ["feature"], accuracy=accuracy)
    return feats.join(med, "feature", "left").select("feature", F.col("fill_value").cast("double"))


def mode_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent stored value per categorical feature, smallest on ties."""
    return FE.mode_fill_values(customers(spark, data_dir, CHURN.categorical_cols), CHURN.categorical_cols)


def standardized_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the eight numerics median-filled and scaled by training mean and population sd."""
    df = customers(spark, data_dir)
    fitted = FE.fit_preprocessing(df)
    return df.select(
        CHURN.key, *[F.expr(fitted.numeric_sql(c)).alias(c) for c in fitted.numeric_used]
    )


def fitted_on_customers(spark: SparkSession, data_dir: str) -> FE.FittedPreprocessing:
    return FE.fit_preprocessing(customers(spark, data_dir))


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicator arrays of each request's Geography and Gender over the training categories."""
    fitted = fitted_on_customers(spark, data_dir)
    req = read_table(spark, data_dir, "scoring_requests")
    arrays = [fitted.indicators(c).alias(f"{c.lower()}_onehot") for c in CHURN.categorical_cols]
    return req.select("request_id", *arrays)


def assembled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of the scoring requests, as arrays: scaled numerics then one-hot blocks."""
    fitted = fitted_on_customers(spark, data_dir)
    req = read_table(spark, data_dir, "scoring_requests")
    return fitted.feature_array(req).select("request_id", "features")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every position of the model input vector."""
    fitted = fitted_on_customers(spark, data_dir)
    names = fitted.feature_names()
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request values of each categorical feature never seen in training, with counts."""
    seen = FE.category_values(customers(spark, data_dir, CHURN.categorical_cols), CHURN.categorical_cols)
    req = read_table(spark, data_dir, "scoring_requests")
    long = req.select(
        "batch_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in CHURN.categorical_cols])
        ).alias("_kv"),
    ).select("batch_id", "_kv.*")
    unseen = long.where(F.col("value").isNotNull()).join(seen, ["feature", "value"], "left_anti")
    return unseen.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("batch_id").alias("batches")
    )


def split_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 70/15/15 stratified split of the customers."""
    df = customers(spark, data_dir, [CHURN.target]).select(CHURN.key, F.col(CHURN.target).cast("int").alias(CHURN.target))
    return stratified_split(df, CHURN.key, CHURN.target, seed).select(CHURN.key, CHURN.target, "split")


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Five seeded stratified folds of the training split's customers."""
    train = split_assignment(spark, data_dir, seed).where(F.col("split") == "train")
    return stratified_folds(train, CHURN.key, CHURN.target, k, seed).select(CHURN.key, CHURN.target, "fold")


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest column's role, presence and missing-row count in the scoring requests."""
    from leavewise.sources.validation import manifest_check

    return manifest_check(read_table(spark, data_dir, "scoring_requests"), CHURN)


