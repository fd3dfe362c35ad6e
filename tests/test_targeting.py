import pytest
from pyspark.sql import functions as F
from leavewise.operators import targeting as T
from leavewise.plans import targeting as P

REPORTS = {
    "top_fraction_targets": P.top_fraction_targets,
    "capacity_targets": P.capacity_targets,
    "threshold_targets": P.threshold_targets,
    "campaign_value_by_run": P.campaign_value_by_run,
    "scenario_comparison_by_run": P.scenario_comparison_by_run,
    "optimal_target_list_by_run": P.optimal_target_list_by_run,
    "random_outreach_by_run": P.random_outreach_by_run,
    "profit_by_list_size_by_run": P.profit_by_list_size_by_run,
    "contact_list": P.contact_list,
    "profit_threshold_backtest": P.profit_threshold_backtest,
}


def test_small_lists_round_down_and_ties_use_keys(spark):
    # 8 scores, f = 0.1: k = floor(0.8) = 0; with f = 0.25, k = 2 and the tie at 0.8 goes to the smaller key
    rows = [(i, 1, "m", 100 - i, p) for i, p in enumerate([0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.3, 0.1], start=1)]
    df = spark.createDataFrame(rows, "score_id long, batch_id long, model_name string, CustomerId long, churn_proba double")
    assert T.target_top_fraction(df, ["batch_id", "model_name"], 0.1).agg(F.sum("target")).first()[0] == 0
    got = T.target_top_fraction(df, ["batch_id", "model_name"], 0.25, partitions=5)
    picked = sorted(r.score_id for r in got.where("target = 1").collect())
    assert picked == [1, 3]


def test_threshold_equality_is_not_targeted(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.50001)], "score_id long, churn_proba double")
    got = {r.score_id: r.target for r in T.target_threshold(df, 0.5).collect()}
    assert got == {1: 0, 2: 1}


def test_approx_cutoff_within_allowed_error(spark, sf01):
    df = P.approx_top_fraction_targets(spark, sf01)
    per = df.groupBy("batch_id", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("target").alias("t"),
        F.min(F.when(F.col("target") == 1, F.col("churn_proba"))).alias("q"),
    )
    ties = df.join(per, ["batch_id", "model_name"]).where(F.col("churn_proba") == F.col("q")).groupBy(
        "batch_id", "model_name"
    ).count()
    rows = per.join(ties, ["batch_id", "model_name"], "left").fillna(0, subset=["count"]).collect()
    for r in rows:
        k = int(r.n * 0.1)
        assert abs(r.t - k) <= 0.001 * r.n + r["count"], r
    # targets never score below non-targets in their group
    bad = df.groupBy("batch_id", "model_name").agg(
        F.min(F.when(F.col("target") == 1, F.col("churn_proba"))).alias("lo"),
        F.max(F.when(F.col("target") == 0, F.col("churn_proba"))).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    assert bad.count() == 0
