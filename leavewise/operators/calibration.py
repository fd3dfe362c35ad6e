"""Scores corrected to observed outcome rates.

Each model's correction is the non-decreasing function of the score with the
least squared distance from the outcomes, linear between neighbouring labelled
scores and constant beyond them.  Equal scores are counted before the fit, so
that Spark sorts distinct scores, not customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.targeting import scenario_array
from leavewise.session import stored

Corrections = dict[str, IsotonicRegressionModel]


def fit_corrections(labelled: DataFrame) -> Corrections:
    """One correction per ``model_name``, from ``labelled (model_name, churn_proba, label)``."""
    counts = labelled.groupBy("model_name", "churn_proba").agg(F.avg("label").alias("rate"), F.count(F.lit(1)).cast("double").alias("customers"))
    counts = stored(counts, "labelled-score-counts")
    regression = IsotonicRegression(featuresCol="churn_proba", labelCol="rate", weightCol="customers")
    names = [r["model_name"] for r in counts.select("model_name").distinct().collect()]
    return {name: regression.fit(counts.where(F.col("model_name") == name)) for name in sorted(names)}


def correction_table(spark, corrections: Corrections) -> DataFrame:
    """(model_name, churn_proba, churn_rate): the points between which each correction is linear."""
    rows = [
        (name, float(p), float(rate))
        for name, model in corrections.items()
        for p, rate in zip(model.boundaries.toArray(), model.predictions.toArray())
    ]
    return spark.createDataFrame(rows, "model_name string, churn_proba double, churn_rate double")


def corrected(scores: DataFrame, corrections: Corrections) -> DataFrame:
    """Scores of the models that have a correction, with ``churn_rate``."""
    each = [
        model.setPredictionCol("churn_rate").transform(scores.where(F.col("model_name") == name)) for name, model in corrections.items()
    ]
    return reduce(DataFrame.unionByName, each) if each else scores.limit(0).withColumn("churn_rate", F.lit(0.0))


def corrected_campaign_value(scores: DataFrame, scenarios: DataFrame, group_cols: list[str]) -> DataFrame:
    """What contacting everyone worth the cost earns, by corrected and by raw scores.

    Per group and scenario: ``targeted`` and ``profit`` of the list chosen by
    ``churn_rate``; ``raw_targeted``, ``promised_profit`` and ``raw_profit`` of the list
    chosen by ``churn_proba``, valued by the scores themselves and by the rates.
    """
    priced = scores.select(*group_cols, "churn_proba", "churn_rate", F.explode(scenario_array(scenarios)).alias("sc"))
    value, raw_value = (F.col(p) * F.col("sc.s") * F.col("sc.V") - F.col("sc.C") for p in ("churn_rate", "churn_proba"))
    chosen, raw_chosen = (F.col(p) * F.col("sc.s") * F.col("sc.V") > F.col("sc.C") for p in ("churn_rate", "churn_proba"))

    def total(condition, amount):
        return F.sum(F.when(condition, amount).otherwise(0.0))

    return priced.groupBy(*group_cols, F.col("sc.scenario").alias("scenario")).agg(
        F.count_if(chosen).alias("targeted"),
        total(chosen, value).alias("profit"),
        F.count_if(raw_chosen).alias("raw_targeted"),
        total(raw_chosen, raw_value).alias("promised_profit"),
        total(raw_chosen, value).alias("raw_profit"),
    )
