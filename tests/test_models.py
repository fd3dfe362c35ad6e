import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leavewise.operators import models as MD
from leavewise.plans import modeling as P
from leavewise.plans.profiling import customers
from leavewise.sources.tables import read_table

SMALL = {"random_forest": {"n_estimators": 10, "max_depth": 6}, "hgb": {"max_iter": 5}, "logreg": {"C": 1.0}}


@pytest.fixture(scope="module")
def sf001():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def newton_logreg(X, y, w, C, iters=50):
    """Minimise 0.5*|beta|^2 + C * sum w_i * logloss with an unpenalised intercept."""
    Xt = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xt.shape[1])
    reg = np.ones(Xt.shape[1])
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xt @ beta))
        grad = reg * beta + C * Xt.T @ (w * (p - y))
        H = np.diag(reg) + C * (Xt * (w * p * (1 - p))[:, None]).T @ Xt
        beta -= np.linalg.solve(H, grad)
    return beta


def test_logreg_matches_newton_solution(spark, sf01):
    rows = customers(spark, sf01)
    model, prep = MD.fit_pipeline(rows, "logreg", {"C": 1.0})
    data = prep.data.select(vector_to_array("features").alias("x"), "label", "weight").collect()
    X = np.array([r.x for r in data])
    y = np.array([r.label for r in data])
    w = np.array([r.weight for r in data])
    beta = newton_logreg(X, y, w, 1.0)
    got = dict(MD.coefficient_table(model, prep.preprocessing))
    names = prep.preprocessing.feature_names()
    for i, n in enumerate(names):
        assert abs(got[n] - beta[i]) < 1e-4, n
    assert abs(got["intercept"] - beta[-1]) < 1e-4
    report = P.logreg_coefficients(spark, sf01).collect()
    assert {r.name for r in report} == set(names) | {"intercept"}


@pytest.mark.parametrize("kind", ["logreg", "random_forest", "hgb"])
def test_saved_pipeline_scores_identically(spark, sf001, tmp_path, kind):
    rows = customers(spark, sf001)
    model, _ = MD.fit_pipeline(rows, kind, SMALL[kind])
    path = str(tmp_path / kind)
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    reloaded = MD.PipelineModel.load(path)
    req = read_table(spark, sf001, "scoring_requests")
    both = MD.churn_probability(reloaded, MD.churn_probability(model, req, "a"), "b")
    rows = both.select("a", "b").collect()
    assert rows and all(r.a == r.b and 0.0 <= r.a <= 1.0 for r in rows)


def test_probabilities_ignore_identifiers_and_handle_missing(spark, sf001):
    rows = customers(spark, sf001)
    model, _ = MD.fit_pipeline(rows, "hgb", SMALL["hgb"])
    req = read_table(spark, sf001, "scoring_requests")
    a = MD.churn_probability(model, req).select("request_id", "churn_proba")
    changed = req.withColumns({"CustomerId": F.lit(1), "Surname": F.lit("x"), "channel": F.lit("y"), "batch_id": F.lit(0)})
    b = MD.churn_probability(model, changed).select("request_id", F.col("churn_proba").alias("p2"))
    j = a.join(b.dropDuplicates(["request_id"]), "request_id")
    assert j.where(F.col("churn_proba") != F.col("p2")).count() == 0
    assert a.where(F.col("churn_proba").isNull() | (F.col("churn_proba") < 0) | (F.col("churn_proba") > 1)).count() == 0
    # made-up request with every feature missing and an unseen category
    odd = spark.createDataFrame(
        [(1, None, "Atlantis", None, None, None, None, None, None, None, None)],
        "request_id long, CreditScore long, Geography string, Gender string, Age long, Tenure long, Balance double, "
        "NumOfProducts int, HasCrCard int, IsActiveMember long, EstimatedSalary double",
    )
    p = MD.churn_probability(model, odd).first().churn_proba
    assert p is not None and 0.0 <= p <= 1.0


def test_margin_to_probability(spark, sf001):
    df = P.request_margins(spark, sf001).collect()
    for r in df:
        assert math.isclose(r.churn_proba, 1 / (1 + math.exp(-r.margin)), rel_tol=1e-12)
    ordered = sorted(df, key=lambda r: r.margin)
    assert all(a.churn_proba <= b.churn_proba for a, b in zip(ordered, ordered[1:]))


def test_model_without_probability_or_margin_fails(spark):
    class Dummy:
        def transform(self, df):
            return df

    with pytest.raises(TypeError):
        MD.churn_probability(Dummy(), spark.range(1))


def test_training_fit_ignores_held_out_rows(spark, sf001):
    sp = P.split_customers(spark, sf001)
    train = sp.where("split = 'train'").drop("split")
    held = sp.where("split != 'train'").withColumns({"Age": F.lit(99), "Balance": F.lit(1e9), "Geography": F.lit("Mars")})
    m1, p1 = MD.fit_pipeline(train, "logreg")
    m2, p2 = MD.fit_pipeline(train.unionByName(held.drop("split")).where(F.col("CustomerId").isin(
        [r.CustomerId for r in train.select("CustomerId").collect()])), "logreg")
    assert p1.preprocessing.medians == p2.preprocessing.medians
    assert p1.preprocessing.categories == p2.preprocessing.categories
