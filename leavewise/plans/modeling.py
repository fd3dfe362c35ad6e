"""Model reports: fits, probabilities, stored pipelines and explanations.

Fitting rows are the customers of ``bank_customers`` (each once), split
70/15/15 stratified and seeded where a report scores held-out rows.  Reports
on the search read the folder's stored training run
(:func:`leavewise.plans.training.stored_run`); reports that score new customers
take the deployed one (:func:`leavewise.plans.training.deployed_run`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.operators import models as MD
from leavewise.operators import targeting as T
from leavewise.operators.explain import odds_ratios, permutation_importance, risk_factors
from leavewise.operators.ordering import rank_in_groups
from leavewise.operators.sampling import stratified_split
from leavewise.plans import training as TR
from leavewise.plans.ingest import refreshed_extract
from leavewise.plans.profiling import customers
from leavewise.schema import CHURN
from leavewise.session import stored, work_path
from leavewise.sources import stores as S
from leavewise.sources.tables import read_table


def split_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return stratified_split(customers(spark, data_dir), CHURN.key, CHURN.target, seed).persist()


def logreg_coefficients(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Class-balanced L2 logistic regression on all customers: one row per coefficient and the intercept."""
    model, prep = MD.fit_pipeline(customers(spark, data_dir), "logreg", {"C": C})
    rows = MD.coefficient_table(model, prep.preprocessing)
    return spark.createDataFrame(rows, "name string, coefficient double")


def _validation_scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    sp = split_customers(spark, data_dir)
    model, _ = MD.fit_pipeline(sp.where(F.col("split") == "train").drop("split"), kind)
    valid = sp.where(F.col("split") == "valid")
    return MD.churn_probability(model, valid).select(
        CHURN.key, F.col(CHURN.target).cast("int").alias(CHURN.target), "churn_proba"
    )


def random_forest_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-balanced forest fitted on the training split, scoring the validation split."""
    return _validation_scores(spark, data_dir, "random_forest")


def boosted_trees_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted boosted trees fitted on the training split, scoring the validation split."""
    return _validation_scores(spark, data_dir, "hgb")


def chained_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh preprocessing plus logistic regression fitted on training rows, scoring held-out rows."""
    sp = split_customers(spark, data_dir)
    model, _ = MD.fit_pipeline(sp.where(F.col("split") == "train").drop("split"), "logreg", {"C": 1.0})
    held = sp.where(F.col("split") != "train")
    return MD.churn_probability(model, held).select(
        CHURN.key, "split", F.col(CHURN.target).cast("int").alias(CHURN.target), "churn_proba"
    )


def request_probabilities(spark: SparkSession, data_dir: str, kind: str = "logreg") -> DataFrame:
    """Churn probability of every scoring request from a pipeline fitted on the training split."""
    sp = split_customers(spark, data_dir)
    model, _ = MD.fit_pipeline(sp.where(F.col("split") == "train").drop("split"), kind)
    req = read_table(spark, data_dir, "scoring_requests")
    return MD.churn_probability(model, req).select("request_id", "churn_proba")


def request_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin of a linear support vector machine and its logistic probability per request."""
    sp = split_customers(spark, data_dir)
    model, _ = MD.fit_pipeline(sp.where(F.col("split") == "train").drop("split"), "linear_svc")
    req = read_table(spark, data_dir, "scoring_requests")
    return MD.margin_and_probability(model, req).select("request_id", "margin", "churn_proba")


def stored_model_round_trip(spark: SparkSession, data_dir: str, kind: str = "logreg", path: str | None = None) -> DataFrame:
    """Probabilities of the requests before and after saving and reloading a fitted pipeline."""
    model, _ = MD.fit_pipeline(customers(spark, data_dir), kind)
    path = path or work_path(spark, "model_store")
    S.save_model(model, path)
    reloaded = S.load_model(path)
    req = read_table(spark, data_dir, "scoring_requests")
    before = MD.churn_probability(model, req, output="proba_before")
    both = MD.churn_probability(reloaded, before, output="proba_after")
    return both.select("request_id", "proba_before", "proba_after")


def logreg_odds_ratios(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """The 15 largest-magnitude logistic coefficients on all customers, as odds ratios."""
    model, prep = MD.fit_pipeline(customers(spark, data_dir), "logreg", {"C": C})
    return odds_ratios(spark, model, prep.preprocessing)


def request_churn_reasons(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """How much each customer feature raises or lowers each request's churn odds under the logistic model."""
    model, prep = MD.fit_pipeline(customers(spark, data_dir), "logreg", {"C": C})
    req = read_table(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    return risk_factors(model, prep.preprocessing, req, ["request_id"])


def validation_permutation_importance(spark: SparkSession, data_dir: str, kind: str = "hgb") -> DataFrame:
    """ROC-AUC drop from shuffling each raw feature on the validation split, 8 seeded repeats."""
    sp = split_customers(spark, data_dir)
    model, _ = MD.fit_pipeline(sp.where(F.col("split") == "train").drop("split"), kind)
    return permutation_importance(model, sp.where(F.col("split") == "valid"))


# Reports over the stored training run.


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: CV and validation ROC-AUC, which was selected, and the winner's test metrics."""
    return spark.read.parquet(TR.stored_run(spark, data_dir).summary)


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled setting of every candidate with its mean fold ROC-AUC."""
    return spark.read.parquet(TR.stored_run(spark, data_dir).search_results)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: best CV ROC-AUC, validation ROC-AUC and chosen parameters."""
    report = S.read_report(spark, TR.stored_run(spark, data_dir).metrics)
    return report.select(F.explode("model_comparison").alias("model_name", "m")).select(
        "model_name",
        F.col("m.cv_best_roc_auc").alias("cv_best_roc_auc"),
        F.col("m.valid_roc_auc").alias("valid_roc_auc"),
        F.col("m.best_params").alias("best_params"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training run report, read back."""
    return S.read_report(spark, TR.deployed_run(spark, data_dir).metrics)


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scoring of all requests with the stored model and threshold, written and read back."""
    rows = read_table(spark, data_dir, "scoring_requests")
    return TR.score_job(spark, TR.deployed_run(spark, data_dir), rows, work_path(spark, "scored_requests"))


def scored_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files scored with the stored model, threshold and manifest, and written back as CSV."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    rows = TR.score_csv_uploads(spark, TR.deployed_run(spark, data_dir), uploads, work_path(spark, "scored-uploads"))
    return rows.select("upload_id", "line_no", "churn_proba", "churn_pred")


# A model that may know neither the customers' gender nor their age.
WITHOUT_GENDER_AND_AGE = replace(
    CHURN,
    drop_cols=(*CHURN.drop_cols, "Gender", "Age"),
    categorical_cols=("Geography",),
    numeric_cols=tuple(c for c in CHURN.numeric_cols if c != "Age"),
)


def requests_scored_without_gender_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on fewer columns, stored with their own manifest, loaded again and applied to all requests."""
    run = TR.store_model_run(spark, read_table(spark, data_dir, "bank_customers"), work_path(spark, "reduced-model"), "hgb", WITHOUT_GENDER_AND_AGE)
    scored = TR.score_job(spark, run, read_table(spark, data_dir, "scoring_requests"), work_path(spark, "reduced-scores"))
    return scored.select("request_id", "churn_proba", "churn_pred")


def retrained_model(spark: SparkSession, data_dir: str, kind: str = "hgb", deployment: str | None = None) -> DataFrame:
    """Retrain on the extract merged with all uploads; the new model replaces the one in use only if it ranks better.

    The model in use is fitted on the extract without uploads.  Both learn from the
    same customers and are compared on others.
    """
    deployment = deployment or work_path(spark, "deployed-model")
    merged = stored(stratified_split(refreshed_extract(spark, data_dir), CHURN.key, CHURN.target), "split-merged-extract")
    train, valid, test = (merged.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test"))
    before = stored(customers(spark, data_dir).join(train.select(CHURN.key), CHURN.key, "left_semi"), "extract-before-uploads")
    TR.deploy_first_model(spark, before, valid, deployment, kind)
    compared = TR.retrain_and_promote(spark.newSession(), train, valid, test, deployment, kind)
    fit_rows = F.when(F.col("version") == "new", F.lit(train.count())).otherwise(F.lit(before.count())).cast("long")
    return compared.select("version", fit_rows.alias("fit_rows"), "threshold", "test_rows", "roc_auc", "in_use")


def request_contact_list(
    spark: SparkSession, data_dir: str, fraction: float = 0.10, scenario: str = "baseline", output_path: str | None = None
) -> DataFrame:
    """Score each run's requests, flag its top ``fraction`` and attach expected value; written and read back."""
    run = TR.deployed_run(spark, data_dir)
    req = read_table(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    scored = TR.score_requests(spark, run.best_model, run.best_threshold, req, run.feature_schema)
    ranked = rank_in_groups(
        scored.select("request_id", "batch_id", "CustomerId", "churn_proba"),
        ["batch_id"],
        [("churn_proba", False), ("CustomerId", True), ("request_id", True)],
    )
    flagged = ranked.withColumn("target", (F.col("rank") <= T.top_fraction_k(F.col("n"), fraction)).cast("int"))
    s, V, C = T.one_scenario(read_table(spark, data_dir, "campaign_scenarios"), scenario)
    out = T.with_campaign_value(flagged, s, V, C).select(
        "request_id", "batch_id", "CustomerId", "churn_proba", "target", "expected_saved", "expected_revenue", "cost"
    )
    path = output_path or work_path(spark, "request_contact_list")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
