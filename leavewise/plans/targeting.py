"""Targeting reports over the deployed-model score log.

Scores are the ``churn_scores`` rows with a usable probability, each
``score_id`` once; groups are scoring runs and models ``(batch_id,
model_name)``; campaign assumptions come from ``campaign_scenarios``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.operators import calibration, contacts
from leavewise.operators import targeting as T
from leavewise.operators.metrics import attach_labels, valid_scores
from leavewise.session import stored, work_path
from leavewise.sources.tables import read_table

RUN = ["batch_id", "model_name"]


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "churn_scores").select(
        "score_id", "batch_id", "model_name", "CustomerId", "churn_proba"
    )
    return valid_scores(scores)


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_scenarios")


def top_fraction_targets(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Flag the floor(f * n) highest-risk scores of each run and model."""
    return T.target_top_fraction(run_scores(spark, data_dir), RUN, fraction).select(
        "score_id", *RUN, "churn_proba", F.col("target").cast("int")
    )


def capacity_targets(spark: SparkSession, data_dir: str, capacity: int = 1000) -> DataFrame:
    """Flag at most ``capacity`` highest-risk scores of each run and model."""
    return T.target_capacity(run_scores(spark, data_dir), RUN, capacity).select(
        "score_id", *RUN, "churn_proba", "target"
    )


def threshold_targets(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Flag every score strictly above ``threshold``."""
    return T.target_threshold(run_scores(spark, data_dir), threshold).select(
        "score_id", *RUN, "churn_proba", "target"
    )


def approx_top_fraction_targets(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Flag roughly the top ``fraction`` of each run by a sketched score cut-off."""
    return T.target_top_fraction_approx(run_scores(spark, data_dir), RUN, fraction).select(
        "score_id", *RUN, "churn_proba", "target"
    )


def campaign_value_by_run(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Expected saved customers, revenue, cost and profit of each run's top 10%, per scenario."""
    return T.campaign_value(
        run_scores(spark, data_dir), scenarios(spark, data_dir), RUN, fraction
    )


def scenario_comparison_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per run, scenario and policy (top 5/10/20%, capacity 1,000, threshold 0.5)."""
    return T.scenario_comparison(
        run_scores(spark, data_dir), scenarios(spark, data_dir), RUN
    )


def optimal_target_list_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and profit of the profit-maximising list per run and scenario."""
    return T.optimal_target_list(run_scores(spark, data_dir), scenarios(spark, data_dir), RUN)


def random_outreach_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of random lists of the top-fraction sizes, and the gain of ranking."""
    return T.random_outreach_baseline(
        run_scores(spark, data_dir), scenarios(spark, data_dir), RUN
    )


def profit_by_list_size_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of the top 1%..100% list per run and scenario."""
    return T.profit_by_list_size(
        run_scores(spark, data_dir), scenarios(spark, data_dir), RUN
    )


def targeting_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    fraction: float = 0.10,
    scenario: str = "baseline",
) -> DataFrame:
    """Write each run's top-fraction contact list with expected value under one scenario.

    The list is written as Parquet to ``output_path`` (replacing earlier
    output) and returned as read back.
    """
    s, V, C = T.one_scenario(scenarios(spark, data_dir), scenario)
    flagged = T.target_top_fraction(run_scores(spark, data_dir), RUN, fraction)
    out = T.with_campaign_value(flagged, s, V, C).select(
        "score_id", *RUN, "CustomerId", "churn_proba", "target", "expected_saved", "expected_revenue", "cost"
    )
    out.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The targeting job run into a fresh folder under the shared work folder."""
    return targeting_job(spark, data_dir, work_path(spark, "contact_list"))


def calibrated_campaign(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Profit per run, model and scenario with scores corrected to observed churn rates, and without.

    The corrections are written to ``output_path``.
    """
    scores = stored(run_scores(spark, data_dir), "usable-scores")
    corrections = calibration.fit_corrections(attach_labels(scores, read_table(spark, data_dir, "bank_customers")))
    table = calibration.correction_table(spark, corrections)
    table.write.mode("overwrite").parquet(output_path or work_path(spark, "score-corrections"))
    return calibration.corrected_campaign_value(calibration.corrected(scores, corrections), scenarios(spark, data_dir), RUN)


def profit_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a threshold chosen by a model's earlier runs earns in each run, against 0.5."""
    labelled = attach_labels(run_scores(spark, data_dir), read_table(spark, data_dir, "bank_customers"))
    return T.profit_threshold_backtest(stored(labelled, "labelled-scores"), scenarios(spark, data_dir))


def _standing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest score of a run, without those of the model that is only on trial."""
    return contacts.latest_scores(read_table(spark, data_dir, "churn_scores").where("model_name <> 'hgb_challenger'"))


def contact_plan(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Each run's contacts among its highest risks, without customers contacted in the 12 runs before.

    The lists are stored under ``output_path``, one folder per run.
    """
    ranked = contacts.rank_runs(_standing_scores(spark, data_dir), work_path(spark, "ranked-runs"))
    return contacts.plan_contacts(ranked, output_path or work_path(spark, "contact-plan"))


def contact_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A call, a standard contact, an e-mail or nothing for each customer, within the price of a run's top-10% list."""
    kinds = scenarios(spark, data_dir).where(F.col("scenario").isin("high_touch", "baseline", "digital_only"))
    return contacts.mix_contacts(stored(_standing_scores(spark, data_dir), "latest-scores"), kinds)
