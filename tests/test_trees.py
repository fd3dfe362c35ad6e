"""Boosted trees and forests give the same trees however the rows are spread, and learn joint effects."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from leavewise.operators import trees as T


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: the label is 1 where exactly one of the first two features is above a half.
    x = np.random.default_rng(7).integers(0, 100, (3_000, 4)) / 100
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    data = spark.createDataFrame([(i, a.tolist(), b) for i, (a, b) in enumerate(zip(x, y.tolist()))], "id long, x array<double>, label double")
    return data.select("id", array_to_vector("x").alias("features"), "label").persist()


def probabilities(model, rows):
    found = model.transform(rows).select("id", "label", vector_to_array("probability")[1].alias("p")).orderBy("id").collect()
    return np.array([r.label for r in found]), np.array([r.p for r in found])


def test_boosting_does_not_depend_on_blocks(rows, monkeypatch):
    settings = {"rounds": 22, "rate": 0.3, "max_leaves": 7, "min_leaf": 20}
    whole = T.boost(T.bin_rows(rows, 4), **settings)
    monkeypatch.setattr(T, "BLOCK_ROWS", 700)
    spread = T.boost(T.bin_rows(rows, 4), **settings)
    label, p = probabilities(whole, rows)
    assert np.allclose(p, probabilities(spread, rows)[1], atol=1e-5)
    assert ((p > 0.5) == label).mean() > 0.98
    assert all(len(T._Nodes.of(r).left) <= 2 * 7 - 1 for r in whole.rows)


@pytest.mark.parametrize("branch_rows", [200_000, 400])
def test_forest_finishes_branches_of_any_size(rows, monkeypatch, branch_rows):
    monkeypatch.setattr(T, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(T, "BLOCK_ROWS", 700)
    model = T.grow_forest(T.bin_rows(rows, 4), trees=20, depth=40, min_leaf=2, per_split=2, weights=(1.0, 1.0), seed=3)
    label, p = probabilities(model, rows)
    assert len(model.rows) == 20 and ((p > 0.5) == label).mean() > 0.98
    assert p[label == 0].mean() < 0.1 and p[label == 1].mean() > 0.9


def test_depth_holds_across_branches(rows, monkeypatch):
    monkeypatch.setattr(T, "BRANCH_ROWS", 400)
    model = T.grow_forest(T.bin_rows(rows, 4), trees=5, depth=3, min_leaf=2, per_split=2, weights=(1.0, 1.0), seed=3)
    assert all(3 < len(T._Nodes.of(r).left) <= 2**4 - 1 for r in model.rows)


def same_trees(one, other):
    return len(one.rows) == len(other.rows) and all(a == b for a, b in zip(one.rows, other.rows))


def test_models_grown_side_by_side_are_those_grown_alone(rows):
    # Every fifth label is turned round, so that there is reason for many leaves.
    noisy = rows.withColumn("label", F.when(F.col("id") % 5 == 0, 1 - F.col("label")).otherwise(F.col("label")))
    binned = T.bin_rows(noisy, 4)
    settings = [
        {"rounds": 6, "rate": 0.3, "max_leaves": 7, "min_leaf": 20},
        {"rounds": 3, "rate": 0.1, "max_leaves": 90, "min_leaf": 5},
        {"rounds": 4, "rate": 0.1, "max_leaves": 31, "min_leaf": 5_000},
    ]
    context = rows.sparkSession.sparkContext
    jobs = context.statusTracker()

    def counted(group, fit):
        context.setJobGroup(group, group)
        found = fit()
        return found, len(jobs.getJobIdsForGroup(group))

    together, shared_jobs = counted("together", lambda: T.boost_all(binned, settings))
    alone, single_jobs = counted("alone", lambda: [T.boost(binned, **s) for s in settings])
    context.setLocalProperty("spark.jobGroup.id", None)
    assert all(same_trees(a, b) for a, b in zip(together, alone))
    assert [len(m.rows) for m in together] == [7, 4, 1]
    assert max(len(T._Nodes.of(r).left) for r in together[1].rows) > 2 * 64
    assert shared_jobs < single_jobs


def test_forests_cut_out_of_one_are_those_grown_alone(rows, monkeypatch):
    monkeypatch.setattr(T, "BRANCH_ROWS", 400)
    binned = T.bin_rows(rows, 4)
    fixed = {"min_leaf": 2, "per_split": 2, "weights": (1.0, 2.0), "seed": 3}
    forests = [(6, 2), (4, 40), (5, 7)]
    for (trees, depth), model in zip(forests, T.grow_forests(binned, forests, **fixed)):
        alone = T.grow_forest(binned, trees=trees, depth=depth, **fixed)
        label, p = probabilities(model, rows)
        assert len(model.rows) == trees and np.allclose(p, probabilities(alone, rows)[1], atol=1e-6)


def test_leaves_are_found_from_packed_features():
    bins = np.random.default_rng(5).integers(0, [[200], [3], [2], [5]], (4, 500)).astype(np.uint8)
    packs = T._Packs([200, 3, 2, 5])
    assert len(packs.features) == 2 and (packs.unpacked(packs.codes(bins)) == bins).all()
    tree = T._Nodes(0.0)
    first = tree.split(np.array([0]), np.array([0]), np.array([90]), np.zeros((1, 2)))
    tree.split(np.array([first[0], first[0] + 1]), np.array([3, 1]), np.array([2, 0]), np.zeros((2, 2)))
    assert (T._LeafFinder(tree, packs)(packs.codes(bins)) == tree.leaves(bins)).all()
    assert len(np.unique(tree.leaves(bins))) == 4
