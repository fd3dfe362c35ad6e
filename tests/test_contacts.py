"""Contact plans against plain calculations over small runs."""

import itertools
import random

import pytest

from leavewise.operators import contacts
from leavewise.plans import targeting
from leavewise.session import work_path
from leavewise.sources.tables import read_table

SCORES = "batch_id long, CustomerId long, score_id long, churn_proba double"


def planned_by_hand(scores, fraction, pause):
    runs = sorted({b for b, *_ in scores})
    lists, last, out = {}, {}, []
    for i, run in enumerate(runs):
        rows = sorted((-p, c, s) for b, c, s, p in scores if b == run)
        blocked = {c for r in runs[max(0, i - pause) : i] for c in lists[r]}
        chosen = [r for r in rows if r[1] not in blocked][: int(fraction * len(rows))]
        lists[run] = {c for _, c, _ in chosen}
        for p, c, s in chosen:
            out.append((run, c, s, -p, last.get(c)))
            last[c] = run
    return out


def in_order(rows):
    return sorted(tuple(r)[:4] + (r[4] or 0,) for r in rows)


def test_plan_equals_plain_planning_and_continues_from_stored_lists(spark):
    rng = random.Random(5)
    rows = [(b, c, 1000 * b + c, rng.randint(0, 9) / 10) for b in (1, 2, 4, 5, 9) for c in rng.sample(range(60), 40 if b != 4 else 3)]
    df = spark.createDataFrame(rows, SCORES)
    wanted = in_order(planned_by_hand(rows, 0.4, 2))
    ranked = contacts.rank_runs(df, work_path(spark, "ranked"))
    assert in_order(contacts.plan_contacts(ranked, work_path(spark, "plan"), 0.4, 2).collect()) == wanted
    path = work_path(spark, "plan")
    first = contacts.rank_runs(df.where("batch_id < 5"), work_path(spark, "ranked"))
    assert in_order(contacts.plan_contacts(first, path, 0.4, 2).collect()) == [r for r in wanted if r[0] < 5]
    assert in_order(contacts.plan_contacts(ranked, path, 0.4, 2, since=5).collect()) == wanted
    empty = contacts.rank_runs(df.limit(0), work_path(spark, "ranked"))
    assert contacts.plan_contacts(empty, work_path(spark, "plan")).count() == 0


def test_lists_of_contacts_do_not_pass_through_the_driver(spark):
    scores = spark.createDataFrame([(1, c, c, 0.5) for c in range(9)], SCORES)
    left = contacts.without_customers(scores, scores.where("CustomerId < 7"))
    assert sorted(r.CustomerId for r in left.collect()) == [7, 8]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()


def test_plan_of_the_score_log(spark, odd):
    columns = ["batch_id", "CustomerId", "score_id", "churn_proba"]
    rows = contacts.latest_scores(read_table(spark, odd, "churn_scores").where("model_name <> 'hgb_challenger'")).select(columns).collect()
    assert in_order(targeting.contact_plan(spark, odd).collect()) == in_order(planned_by_hand([tuple(r) for r in rows], 0.10, 12))


KINDS = {"call": (0.35, 200.0, 22.5), "standard": (0.2, 200.0, 5.0), "mail": (0.06, 200.0, 0.4), "free": (0.01, 100.0, 0.0)}


@pytest.mark.parametrize("seed", range(4))
def test_mix_is_close_to_the_best_of_all_plans(spark, seed):
    rng = random.Random(seed)
    rows = [(1, c, c, rng.choice([0.0, 0.01, 0.5, rng.random()])) for c in range(6)]
    names = ["call", "standard", "mail"] + ["free"] * (seed % 2)
    kinds = spark.createDataFrame([(k, *KINDS[k]) for k in names], "scenario string, save_rate double, customer_value double, contact_cost double")
    got = contacts.mix_contacts(spark.createDataFrame(rows, SCORES), kinds, "standard", 0.9).collect()
    options = [[(0.0, 0.0)] + [(KINDS[k][2], p * KINDS[k][0] * KINDS[k][1] - KINDS[k][2]) for k in names] for *_, p in rows]
    budget = int(0.9 * 6) * 5.0
    best = max(sum(p for _, p in plan) for plan in itertools.product(*options) if sum(c for c, _ in plan) <= budget)
    assert sum(r.cost for r in got) <= budget and all(r.profit >= 0 for r in got) and len({r.CustomerId for r in got}) == len(got)
    assert best + 1e-9 >= sum(r.profit for r in got) >= best - max(p for o in options for _, p in o)
    for r in got:
        s, v, c = KINDS[r.scenario]
        assert r.cost == c and r.profit == pytest.approx(rows[r.CustomerId][3] * s * v - c)
