"""Contact lists from scores, and their expected campaign value.

A retention campaign contacts some scored customers.  A contacted customer
who would leave stays with probability ``save_rate`` (s) and is then worth
``customer_value`` (V); each contact costs ``contact_cost`` (C).  A row's
expected value is ``p * s * V - C`` where p is its churn probability.  Note
that models fitted with class weights inflate p, and the value formula takes
p at face value.

Policies choose the list:

* top fraction: the ``floor(f * n)`` highest scores of each group;
* capacity: at most N highest scores;
* threshold: every score strictly above t (a prediction counts equality as
  positive, targeting does not).

Rankings order by probability descending, then the customer key, then the
score key, and come from the bucketed ranking helper, so one large scoring run
never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.approx import approx_top_fraction_cutoff
from leavewise.operators.metrics import threshold_sweep
from leavewise.operators.ordering import rank_in_groups

SCORE_ORDER = [("churn_proba", False), ("CustomerId", True), ("score_id", True)]
MAX_SCENARIOS = 1000


def scenario_array(scenarios: DataFrame, max_rows: int = MAX_SCENARIOS) -> Column:
    """The campaign scenarios as an array-of-structs literal.

    The scenario table is a small, fixed list of assumptions; its size is
    checked before it is inlined into the plan.
    """
    rows = scenarios.select("scenario", "save_rate", "customer_value", "contact_cost").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} campaign scenarios; expected a small fixed list")
    return F.array(
        *[
            F.struct(
                F.lit(r["scenario"]).alias("scenario"),
                F.lit(float(r["save_rate"])).alias("s"),
                F.lit(float(r["customer_value"])).alias("V"),
                F.lit(float(r["contact_cost"])).alias("C"),
            )
            for r in rows
        ]
    )


def one_scenario(scenarios: DataFrame, name: str) -> tuple[float, float, float]:
    rows = scenarios.where(F.col("scenario") == name).select("save_rate", "customer_value", "contact_cost").collect()
    if len(rows) != 1:
        raise ValueError(f"campaign scenario {name!r} not found exactly once")
    r = rows[0]
    return float(r[0]), float(r[1]), float(r[2])


def ranked_scores(
    scores: DataFrame,
    group_cols: Sequence[str],
    order=SCORE_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """Scores with ``rank`` (1 = highest risk) and ``n`` (group size)."""
    return rank_in_groups(scores, group_cols, order, "rank", partitions=partitions)


def top_fraction_k(n: Column, fraction: float) -> Column:
    """k = floor(f * n), with f * n in double precision."""
    return F.floor(n * F.lit(float(fraction))).cast("long")


def target_top_fraction(
    scores: DataFrame, group_cols: Sequence[str], fraction: float = 0.10, **kw
) -> DataFrame:
    r = ranked_scores(scores, group_cols, **kw)
    return r.withColumn("target", (F.col("rank") <= top_fraction_k(F.col("n"), fraction)).cast("int"))


def target_capacity(scores: DataFrame, group_cols: Sequence[str], capacity: int = 1000, **kw) -> DataFrame:
    r = ranked_scores(scores, group_cols, **kw)
    return r.withColumn("target", (F.col("rank") <= F.lit(int(capacity))).cast("int"))


def target_threshold(scores: DataFrame, threshold: float = 0.5, proba: str = "churn_proba") -> DataFrame:
    """target = 1 when the probability is strictly above the threshold."""
    return scores.withColumn("target", (F.col(proba) > F.lit(float(threshold))).cast("int"))


def target_top_fraction_approx(
    scores: DataFrame, group_cols: Sequence[str], fraction: float = 0.10, accuracy: int = 10_000
) -> DataFrame:
    """target = 1 for scores at or above a sketched per-group cut-off; ties treated alike."""
    cut = approx_top_fraction_cutoff(scores, group_cols, fraction, accuracy=accuracy).drop("n")
    return scores.join(cut, list(group_cols), "inner").withColumn(
        "target", (F.col("churn_proba") >= F.col("cutoff")).cast("int")
    ).drop("cutoff")


def with_campaign_value(targeted: DataFrame, s: float, V: float, C: float, proba: str = "churn_proba") -> DataFrame:
    """Per row: expected_saved = target*p*s, expected_revenue = expected_saved*V, cost = target*C."""
    saved = F.col("target") * F.col(proba) * F.lit(s)
    return targeted.withColumns(
        {
            "expected_saved": saved,
            "expected_revenue": saved * F.lit(V),
            "cost": F.col("target") * F.lit(C),
        }
    )


def _profit(sum_p: Column, k: Column) -> Column:
    return sum_p * F.col("sc.s") * F.col("sc.V") - k.cast("double") * F.col("sc.C")


def campaign_value(
    scores: DataFrame, scenarios: DataFrame, group_cols: Sequence[str], fraction: float = 0.10, **kw
) -> DataFrame:
    """Per group and scenario: expected saved, revenue, cost and profit of the top ``fraction``."""
    r = ranked_scores(scores, group_cols, **kw)
    k = top_fraction_k(F.col("n"), fraction)
    per = r.groupBy(*group_cols).agg(
        F.count_if(F.col("rank") <= k).alias("targeted"),
        F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("churn_proba"))), F.lit(0.0)).alias("_sum_p"),
    )
    out = per.select(*group_cols, "targeted", "_sum_p", F.explode(scenario_array(scenarios)).alias("sc"))
    saved = F.col("_sum_p") * F.col("sc.s")
    return out.select(
        *group_cols,
        F.col("sc.scenario").alias("scenario"),
        "targeted",
        saved.alias("expected_saved"),
        (saved * F.col("sc.V")).alias("expected_revenue"),
        (F.col("targeted") * F.col("sc.C")).alias("cost"),
        (saved * F.col("sc.V") - F.col("targeted") * F.col("sc.C")).alias("profit"),
    )


POLICIES = (("top_05", 0.05), ("top_10", 0.10), ("top_20", 0.20))


def scenario_comparison(
    scores: DataFrame,
    scenarios: DataFrame,
    group_cols: Sequence[str],
    capacity: int = 1000,
    threshold: float = 0.5,
    **kw,
) -> DataFrame:
    """Profit per group, scenario and policy (top 5/10/20%, capacity, threshold)."""
    r = ranked_scores(scores, group_cols, **kw)
    conds = {name: F.col("rank") <= top_fraction_k(F.col("n"), f) for name, f in POLICIES}
    conds[f"capacity_{capacity}"] = F.col("rank") <= F.lit(int(capacity))
    conds["threshold_" + str(threshold).replace(".", "_")] = F.col("churn_proba") > F.lit(float(threshold))
    aggs = []
    for i, (name, cond) in enumerate(conds.items()):
        aggs += [
            F.count_if(cond).alias(f"_k{i}"),
            F.coalesce(F.sum(F.when(cond, F.col("churn_proba"))), F.lit(0.0)).alias(f"_p{i}"),
        ]
    per = r.groupBy(*group_cols).agg(*aggs)
    pol = F.array(
        *[
            F.struct(F.lit(name).alias("policy"), F.col(f"_k{i}").alias("targeted"), F.col(f"_p{i}").alias("sum_p"))
            for i, name in enumerate(conds)
        ]
    )
    out = per.select(*group_cols, F.explode(pol).alias("pl")).select(
        *group_cols, "pl.*", F.explode(scenario_array(scenarios)).alias("sc")
    )
    return out.select(
        *group_cols,
        F.col("sc.scenario").alias("scenario"),
        "policy",
        "targeted",
        _profit(F.col("sum_p"), F.col("targeted")).alias("profit"),
    )


def optimal_target_list(scores: DataFrame, scenarios: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and scenario, the list of every score with p*s*V > C, and its profit.

    Each row's value is independent of the others, so this list maximises
    profit; it needs no ranking at all, only one conditional aggregation.
    """
    exploded = scores.select(*group_cols, "churn_proba", F.explode(scenario_array(scenarios)).alias("sc"))
    ev = F.col("churn_proba") * F.col("sc.s") * F.col("sc.V") - F.col("sc.C")
    pick = F.col("churn_proba") * F.col("sc.s") * F.col("sc.V") > F.col("sc.C")
    return exploded.groupBy(*group_cols, F.col("sc.scenario").alias("scenario")).agg(
        F.count_if(pick).alias("targeted"),
        F.coalesce(F.sum(F.when(pick, ev)), F.lit(0.0)).alias("profit"),
    )


def random_outreach_baseline(
    scores: DataFrame,
    scenarios: DataFrame,
    group_cols: Sequence[str],
    fractions: Sequence[float] = (0.05, 0.10, 0.20),
    **kw,
) -> DataFrame:
    """Expected profit of a random list of the top-fraction size, and the gain of ranking over it."""
    r = ranked_scores(scores, group_cols, **kw)
    aggs = [F.first("n").alias("n"), F.avg("churn_proba").alias("m")]
    for i, f in enumerate(fractions):
        cond = F.col("rank") <= top_fraction_k(F.col("n"), f)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("churn_proba"))), F.lit(0.0)).alias(f"_p{i}"))
    per = r.groupBy(*group_cols).agg(*aggs)
    fr = F.array(
        *[
            F.struct(
                F.lit(float(f)).alias("top_frac"),
                top_fraction_k(F.col("n"), f).alias("k"),
                F.col(f"_p{i}").alias("sum_p"),
            )
            for i, f in enumerate(fractions)
        ]
    )
    out = per.select(*group_cols, "m", F.explode(fr).alias("fr")).select(
        *group_cols, "m", "fr.*", F.explode(scenario_array(scenarios)).alias("sc")
    )
    random_profit = F.col("k").cast("double") * (F.col("m") * F.col("sc.s") * F.col("sc.V") - F.col("sc.C"))
    targeted_profit = _profit(F.col("sum_p"), F.col("k"))
    return out.select(
        *group_cols,
        F.col("sc.scenario").alias("scenario"),
        "top_frac",
        "k",
        random_profit.alias("random_profit"),
        targeted_profit.alias("targeted_profit"),
        (targeted_profit - random_profit).alias("gain"),
    )


def profit_by_list_size(
    scores: DataFrame, scenarios: DataFrame, group_cols: Sequence[str], steps: int = 100, **kw
) -> DataFrame:
    """Profit of the top ``pct`` percent list, pct = 1..steps, per group and scenario.

    A row of rank r first enters the list at pct = ceil(100 r / n); summing
    probabilities per entry point and accumulating over at most ``steps``
    points per group gives every list size from one pass.
    """
    r = ranked_scores(scores, group_cols, **kw)
    entry = ((F.col("rank") * steps + F.col("n") - 1) / F.col("n")).cast("long")
    per = r.groupBy(*group_cols, entry.alias("pct")).agg(F.sum("churn_proba").alias("_p"))
    sizes = r.groupBy(*group_cols).agg(F.first("n").alias("n"))
    grid = sizes.select(*group_cols, "n", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("pct"))
    full = grid.join(per, [*group_cols, "pct"], "left").fillna(0.0, subset=["_p"])
    w = Window.partitionBy(*group_cols).orderBy("pct").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = full.select(
        *group_cols,
        F.col("pct").cast("int").alias("pct"),
        ((F.col("pct") * F.col("n")) / F.lit(steps)).cast("long").alias("k"),
        F.sum("_p").over(w).alias("_cum_p"),
    )
    out = cum.select("*", F.explode(scenario_array(scenarios)).alias("sc"))
    return out.select(
        *group_cols,
        F.col("sc.scenario").alias("scenario"),
        "pct",
        "k",
        _profit(F.col("_cum_p"), F.col("k")).alias("profit"),
    )


def profit_threshold_backtest(labelled: DataFrame, scenarios: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per run, model and scenario: the threshold that earned most in the model's earlier runs, and its profit now.

    A contact earns ``label * s * V - C``.  Of the grid thresholds within
    ``tolerance`` of the most, the lowest is taken; a model's first run takes 0.5.
    Only the 181 totals of each run are compared, never its scores.
    """
    run = ["batch_id", "model_name"]
    reached = threshold_sweep(labelled, run).select(*run, "threshold", "tp", (F.col("tp") + F.col("fp")).alias("contacts"))
    earlier = Window.partitionBy("model_name", "threshold").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = reached.withColumns({"_tp": F.sum("tp").over(earlier), "_contacts": F.sum("contacts").over(earlier)})

    def profit(tp: str, contacts: str) -> Column:
        return F.col(tp) * F.col("sc.s") * F.col("sc.V") - F.col(contacts) * F.col("sc.C")

    priced = totals.withColumn("sc", F.explode(scenario_array(scenarios)))
    priced = priced.select(*run, "sc", "threshold", "contacts", profit("tp", "contacts").alias("profit"), profit("_tp", "_contacts").alias("_earlier"))
    most = F.max("_earlier").over(Window.partitionBy(*run, "sc.scenario"))
    best = priced.withColumn("_most", most).where(F.col("_earlier") >= F.col("_most") - tolerance)
    best = best.groupBy(*run, F.col("sc.scenario").alias("scenario")).agg(
        F.min_by(F.struct("threshold", "contacts", "profit"), "threshold").alias("chosen")
    )
    half = F.col("churn_proba") >= 0.5
    default = labelled.groupBy(*run).agg(F.count_if(half & (F.col("label") == 1)).alias("_tp"), F.count_if(half).alias("_contacts"))
    default = default.withColumn("sc", F.explode(scenario_array(scenarios))).select(
        *run, F.col("sc.scenario").alias("scenario"), F.struct(F.lit(0.5).alias("threshold"), F.col("_contacts").alias("contacts"), profit("_tp", "_contacts").alias("profit")).alias("default")
    )
    both = default.join(best, [*run, "scenario"], "left").withColumn("used", F.coalesce("chosen", "default"))
    return both.select(*run, "scenario", "used.*", F.col("default.profit").alias("default_profit"))
