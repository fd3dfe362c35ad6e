"""Corrections of scores against a plain pool-adjacent-violators calculation."""

import random

import numpy as np
import pytest

from leavewise.operators import calibration as K
from leavewise.plans import targeting as P


def pooled(points):
    """Non-decreasing means of (score, label) pairs with the least squared error, by distinct score."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        labels = [y for q, y in points if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {p: total / n for total, n, scores in blocks for p in scores}


def test_corrections_equal_a_plain_calculation(spark):
    rng = random.Random(4)
    points = {m: [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(400)] for m in ("a", "b")}
    labelled = spark.createDataFrame([(m, p, y) for m, own in points.items() for p, y in own], "model_name string, churn_proba double, label int")
    asked = [(m, i / 1000) for m in ("a", "b", "never labelled") for i in range(0, 1001, 3)]
    scores = spark.createDataFrame(asked, "model_name string, churn_proba double")
    corrections = K.fit_corrections(labelled.repartition(5))
    found = {(r.model_name, r.churn_proba): r.churn_rate for r in K.corrected(scores, corrections).collect()}
    assert {m for m, _ in found} == {"a", "b"}
    for m in ("a", "b"):
        known = pooled(points[m])
        expected = np.interp([p for n, p in asked if n == m], list(known), list(known.values()))
        assert np.allclose([found[m, p] for n, p in asked if n == m], expected, atol=1e-12)
    table = K.correction_table(spark, corrections)
    assert {r.model_name for r in table.collect()} == {"a", "b"}
    assert K.corrected(scores, K.fit_corrections(labelled.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_corrected_lists_never_earn_less(spark, folder, request):
    d = request.getfixturevalue(folder)
    rows = P.calibrated_campaign(spark, d).collect()
    runs = P.run_scores(spark, d).select("batch_id", "model_name").distinct().count()
    assert len(rows) == runs * P.scenarios(spark, d).count()
    assert all(r.profit >= r.raw_profit - 1e-6 and r.targeted >= 0 for r in rows)
