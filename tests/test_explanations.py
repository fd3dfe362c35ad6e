"""Shuffled columns, per-row risk factors and wide vocabularies."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leavewise.operators import features
from leavewise.operators import models as MD
from leavewise.plans import modeling
from leavewise.schema import FeatureSchema
from leavewise.sources.tables import read_table


def test_factors_multiply_to_the_odds(spark, sf01):
    rows = modeling.request_churn_reasons(spark, sf01).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    ratios = []
    for reasons in by_request.values():
        reasons.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in reasons] == list(range(1, 11))
        order = [(-r.odds_factor, r.feature) for r in reasons]
        assert order == sorted(order)
        p = reasons[0].churn_proba
        ratios.append(p / (1 - p) / math.prod(r.odds_factor for r in reasons))
    assert max(ratios) - min(ratios) < 1e-9 * max(ratios)
    model, _ = MD.fit_pipeline(modeling.customers(spark, sf01), "logreg")
    requests = read_table(spark, sf01, "scoring_requests")
    probabilities = {r.request_id: r.churn_proba for r in MD.churn_probability(model, requests).select("request_id", "churn_proba").collect()}
    assert all(abs(probabilities[i] - reasons[0].churn_proba) < 1e-12 for i, reasons in by_request.items())


def test_twenty_thousand_categories(spark):
    schema = FeatureSchema(target="y", drop_cols=(), categorical_cols=("c", "nothing"), numeric_cols=("x",), key="k")
    rows = spark.range(40_000).select(
        F.col("id").alias("k"), F.format_string("v%05d", F.col("id") % 20_000).alias("c"), F.lit(None).cast("string").alias("nothing"),
        (F.col("id") % 10).alias("x"), (F.col("id") % 2).cast("int").alias("y"),
    )
    fitted = features.fit_preprocessing(rows, schema)
    assert len(fitted.feature_names()) == 20_001
    odd = spark.createDataFrame([(1, "v00002", 1), (2, "unseen", None), (3, None, 2)], "k long, c string, x long").withColumn("nothing", F.lit(None).cast("string"))
    vectors = {r.k: r.features for r in fitted.pipeline_model().transform(odd).collect()}
    assert [list(vectors[k].indices[vectors[k].indices > 0]) for k in (1, 2, 3)] == [[3], [], [1]]
    assert vectors[1].size == 20_001
    model, _ = MD.fit_pipeline(rows, "logreg", {"max_iter": 3}, schema)
    assert MD.churn_probability(model, odd).where("churn_proba between 0 and 1").count() == 3


def test_vectors_equal_arrays(spark, sf01):
    rows = modeling.customers(spark, sf01).limit(500)
    fitted = features.fit_preprocessing(rows)
    both = fitted.feature_array(fitted.pipeline_model("vector").transform(rows))
    assert both.where(vector_to_array("vector") != F.col("features")).count() == 0
