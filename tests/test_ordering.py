from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leavewise.operators import metrics as M
from leavewise.operators.ordering import rank_in_groups, running_totals
from leavewise.operators.sampling import stratified_folds, stratified_split, split_quotas

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([0.1, 0.5, 0.5, 0.9, 0.0]),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(i, g, p, y) for i, (g, p, y) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, g string, p double, label int")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 7))
def test_ranks_and_running_sums_match_brute_force(spark, rows, partitions):
    df = _frame(spark, rows)
    got = running_totals(
        df, ["g"], [("p", False), ("id", True)], {"rank": F.lit(1), "pos": F.col("label")},
        lead_cols=["id"], partitions=partitions,
    ).collect()
    data = [(i, g, p, y) for i, (g, p, y) in enumerate(rows)]
    for r in got:
        same = sorted([d for d in data if d[1] == r.g], key=lambda d: (-d[2], d[0]))
        pos = [d[0] for d in same].index(r.id)
        assert r.rank == pos + 1
        assert r.pos == sum(d[3] for d in same[: pos + 1])
        assert r.rank_total == len(same)
        assert r.next_id == (same[pos + 1][0] if pos + 1 < len(same) else None)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 5))
def test_auc_matches_pair_count(spark, rows, partitions):
    df = _frame(spark, rows).withColumnRenamed("p", "churn_proba")
    got = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"], partitions=partitions).collect()}
    data = [(g, p, y) for g, p, y in rows]
    for g in {d[0] for d in data}:
        pos = [p for gg, p, y in data if gg == g and y == 1]
        neg = [p for gg, p, y in data if gg == g and y == 0]
        if not pos or not neg:
            assert got[g] is None
            continue
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12


def test_auc_flips_and_ignores_monotone_rescaling(spark, sf01):
    from leavewise.plans.evaluation import labelled_run_scores

    lab = labelled_run_scores(spark, sf01)
    base = {(r.batch_id, r.model_name): r.roc_auc for r in M.roc_auc(lab, ["batch_id", "model_name"]).collect()}
    scaled = lab.withColumn("churn_proba", F.col("churn_proba") * 3 + 1)
    flipped = lab.withColumn("label", 1 - F.col("label"))
    for r in M.roc_auc(scaled, ["batch_id", "model_name"]).collect():
        b = base[(r.batch_id, r.model_name)]
        assert (b is None and r.roc_auc is None) or abs(b - r.roc_auc) < 1e-12
    for r in M.roc_auc(flipped, ["batch_id", "model_name"]).collect():
        b = base[(r.batch_id, r.model_name)]
        assert (b is None and r.roc_auc is None) or abs(1 - b - r.roc_auc) < 1e-12


def test_tiny_scored_table_golden_values(spark):
    rows = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.8), (4, 1, 0.6), (5, 0, 0.4), (6, 0, 0.4), (7, 1, 0.3), (8, 0, 0.1)]
    df = spark.createDataFrame(rows, "score_id long, label int, churn_proba double").withColumns(
        {"g": F.lit(1), "CustomerId": F.col("score_id")}
    )
    m = M.ranking_metrics(df, ["g"]).first()
    assert abs(m.roc_auc - 0.71875) < 1e-12
    assert abs(m.average_precision - 0.747024) < 1e-6
    b = M.best_f1_threshold(df, ["g"]).first()
    assert (b.grid_index, b.tp, b.fp, b.fn, b.tn) == (71, 3, 1, 1, 3)
    assert abs(b.f1 - 0.75) < 1e-12 and b.threshold == 71 * ((0.95 - 0.05) / 180) + 0.05
    r = {x.top_frac: x for x in M.top_k_recall(df, ["g"], (0.1, 0.25)).collect()}
    assert r[0.1].k == 1 and r[0.25].recall == 0.25


def test_no_positives_edge_case(spark):
    df = spark.createDataFrame([(1, 0, 0.3), (2, 0, 0.7)], "score_id long, label int, churn_proba double").withColumns(
        {"g": F.lit(1), "CustomerId": F.col("score_id")}
    )
    m = M.ranking_metrics(df, ["g"]).first()
    assert m.roc_auc is None and m.average_precision is None
    t = M.threshold_metrics(df, ["g"]).first()
    assert (t.precision, t.recall, t.f1) == (0.0, 0.0, 0.0)
    assert M.best_f1_threshold(df, ["g"]).first().grid_index == 0
    assert M.top_k_recall(df, ["g"], (0.5,)).first().recall == 0.0


def test_split_quotas_and_independence_of_partitioning(spark, sf01):
    from leavewise.plans.profiling import customers

    c = customers(spark, sf01).select("CustomerId", "Exited")
    a = stratified_split(c, "CustomerId", "Exited", 42, partitions=14)
    b = stratified_split(c.repartition(7), "CustomerId", "Exited", 42)
    da = {r.CustomerId: r.split for r in a.collect()}
    assert da == {r.CustomerId: r.split for r in b.collect()}
    n, P = c.count(), c.where("Exited = 1").count()
    q = split_quotas(n, P)
    counts = {(r.split, r.Exited): r["count"] for r in a.groupBy("split", "Exited").count().collect()}
    assert counts[("test", 1)] == q["test_pos"]
    assert counts[("test", 1)] + counts[("valid", 1)] == q["holdout_pos"]
    assert sum(v for (s, _), v in counts.items() if s != "train") == q["holdout"]
    other = {r.CustomerId: r.split for r in stratified_split(c, "CustomerId", "Exited", 7).collect()}
    assert other != da
    folds = stratified_folds(a.where("split = 'train'"), "CustomerId", "Exited", 5, 42)
    per = folds.groupBy("Exited", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in per if r.Exited == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_rank_helper_with_no_groups(spark):
    df = spark.range(50).withColumn("p", (F.col("id") % 7).cast("double"))
    r = rank_in_groups(df, [], [("p", True), ("id", True)], partitions=9).orderBy("rank").collect()
    assert [x.rank for x in r] == list(range(1, 51))
    assert [(x.p, x.id) for x in r] == sorted((x.p, x.id) for x in r)
