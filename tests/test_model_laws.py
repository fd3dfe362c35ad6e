"""Quality laws of the model reports on the sf0.01 tables (9,000 distinct customers)."""

import math

from pyspark.sql import functions as F

from leavewise.operators.metrics import roc_auc
from leavewise.plans import modeling as P

NOISE = ("CreditScore", "Tenure", "HasCrCard", "EstimatedSalary")
DRIVERS = ("Age", "NumOfProducts", "IsActiveMember")


def _auc(df, label="Exited"):
    scored = df.select(F.lit(1).alias("g"), "churn_proba", F.col(label).cast("int").alias("label"))
    return roc_auc(scored, ["g"]).first().roc_auc


def test_forest_and_boosting_rank_well(spark, sf01):
    rf = P.random_forest_validation_scores(spark, sf01)
    gbt = P.boosted_trees_validation_scores(spark, sf01)
    assert rf.where("churn_proba IS NULL OR churn_proba < 0 OR churn_proba > 1").count() == 0
    assert _auc(rf) >= 0.75
    assert _auc(gbt) >= 0.75
    again = P.boosted_trees_validation_scores(spark, sf01)
    a = {r.CustomerId: r.churn_proba for r in gbt.collect()}
    assert a == {r.CustomerId: r.churn_proba for r in again.collect()}


def test_chained_model_validation_auc(spark, sf01):
    df = P.chained_model_scores(spark, sf01)
    assert set(r.split for r in df.select("split").distinct().collect()) == {"valid", "test"}
    assert _auc(df.where("split = 'valid'")) >= 0.70


def test_planted_drivers_outrank_noise(spark, sf01):
    imp = {r.feature: r.rank for r in P.validation_permutation_importance(spark, sf01).collect()}
    assert len(imp) == 10
    for d in DRIVERS:
        for n in NOISE:
            assert imp[d] < imp[n], (d, n, imp)


def test_odds_ratios_are_exp_coefficients(spark, sf01):
    rows = P.logreg_odds_ratios(spark, sf01).collect()
    assert 0 < len(rows) <= 15
    mags = [abs(r.coefficient) for r in sorted(rows, key=lambda r: r.rank)]
    assert mags == sorted(mags, reverse=True)
    assert all(abs(r.odds_ratio - math.exp(r.coefficient)) < 1e-12 for r in rows)
