"""Plans of retention contacts: who is contacted in which run, and how.

:func:`plan_contacts` leaves out customers who were contacted lately.  Each run
depends on the lists before it, so runs are planned one after the other, each
from the stored contacts of earlier runs.  :func:`mix_contacts` chooses between
several kinds of contact under a budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.columns import is_number
from leavewise.operators.ordering import rank_in_groups, running_totals
from leavewise.operators.targeting import scenario_array, top_fraction_k

STEPS = 1000


def latest_scores(scores: DataFrame) -> DataFrame:
    """``batch_id, CustomerId, score_id, churn_proba``: each customer's latest usable score of a run."""
    usable = scores.where(is_number(F.col("churn_proba")))
    latest = usable.groupBy("batch_id", "CustomerId").agg(F.max(F.struct("scored_at", "score_id", "churn_proba")).alias("s"))
    return latest.select("batch_id", "CustomerId", "s.score_id", "s.churn_proba")


def rank_runs(scores: DataFrame, path: str) -> DataFrame:
    """Store the scores of :func:`latest_scores` by run, with each customer's ``rank`` of ``n`` in it."""
    ranked = rank_in_groups(scores, ["batch_id"], [("churn_proba", False), ("CustomerId", True)])
    ranked.repartitionByRange("batch_id", "rank").write.partitionBy("batch_id").parquet(path)
    return scores.sparkSession.read.schema(ranked.schema).parquet(path)


def without_customers(free: DataFrame, contacted: DataFrame) -> DataFrame:
    """The scores of customers who are not in ``contacted``.

    Both sides are shuffled.  A broadcast would pass through the driver, once for each
    planned run, and take more of its memory the larger the runs are.
    """
    return free.join(contacted.select("CustomerId").hint("merge"), "CustomerId", "left_anti")


def plan_contacts(ranked: DataFrame, path: str, fraction: float = 0.10, pause: int = 12, since: int | None = None) -> DataFrame:
    """Contact the highest-risk ``fraction`` of each run, but nobody contacted in the ``pause`` runs before.

    ``ranked`` comes from :func:`rank_runs`.  Each run's list is stored under
    ``path`` before the next run is planned.  With ``since``, only runs from that
    ``batch_id`` on are planned; the lists of earlier runs are read from ``path``.
    Returns all stored contacts with ``previous_contact``, the customer's last
    earlier run with a contact.
    """
    spark = ranked.sparkSession
    columns = "CustomerId long, score_id long, churn_proba double"
    sizes = ranked.groupBy("batch_id").agg(F.max("n").alias("n")).select("batch_id", "n", top_fraction_k(F.col("n"), fraction).alias("k"))
    runs = sorted(sizes.collect())
    lists = [f"{path.rstrip('/')}/batch_id={r.batch_id}" for r in runs]
    for i, run in enumerate(runs):
        if since is not None and run.batch_id < since:
            continue
        free = ranked.where(F.col("batch_id") == run.batch_id)
        if recent := lists[max(0, i - pause) : i]:
            free = without_customers(free, spark.read.schema(columns).parquet(*recent))
        # The list ends within one of at most STEPS ranges of ranks, so only that range is put in order.
        free = free.withColumn("_step", F.floor((F.col("rank") - 1) * STEPS / F.col("n")))
        left, last = run.k, STEPS
        for step, count in sorted(free.groupBy("_step").count().collect()):
            if count > left:
                last = step
                break
            left -= count
        chosen = free.where(F.col("_step") < last)
        if last < STEPS and left:
            chosen = chosen.unionByName(free.where(F.col("_step") == last).orderBy("rank").limit(left))
        chosen.select("CustomerId", "score_id", "churn_proba").write.mode("overwrite").parquet(lists[i])
    if not lists:
        return spark.createDataFrame([], f"batch_id long, {columns}, previous_contact long")
    contacts = spark.read.schema(f"{columns}, batch_id long").option("basePath", path).parquet(*lists)
    earlier = F.lag("batch_id").over(Window.partitionBy("CustomerId").orderBy("batch_id"))
    return contacts.select("batch_id", "CustomerId", "score_id", "churn_proba", earlier.alias("previous_contact"))


def mix_contacts(scores: DataFrame, scenarios: DataFrame, budget_scenario: str = "baseline", fraction: float = 0.10) -> DataFrame:
    """Give each customer of a run the kind of contact, or none, with which a budget earns most.

    Each row of ``scenarios`` is a kind of contact.  A run may spend what its
    top ``fraction`` would cost under ``budget_scenario``.  Every customer starts
    without a contact and is upgraded step by step, each time to the kind that
    adds most profit per money added.  All upgrades of a run are taken in that
    order until the next one exceeds the budget.  So the profit falls short of
    the best possible by less than that one upgrade would add.
    """
    kinds = scenario_array(scenarios)
    budget = F.element_at(F.filter(kinds, lambda k: k["scenario"] == budget_scenario), 1)["C"]
    money = "decimal(18,6)"

    def upgrade(now: str) -> F.Column:
        def priced(k):
            profit = F.col("churn_proba") * k["s"] * k["V"] - k["C"]
            cost, more = k["C"] - F.col(now)["cost"], profit - F.col(now)["profit"]
            gain = F.when(cost > 0, more / cost).otherwise(F.lit(float("inf")))
            return F.when((cost >= 0) & (more > 0), F.struct(gain.alias("gain"), k["C"].alias("cost"), profit.alias("profit"), k["scenario"].alias("scenario")))

        return F.array_max(F.transform(kinds, priced))

    none = F.struct(F.lit(0.0).alias("gain"), F.lit(0.0).alias("cost"), F.lit(0.0).alias("profit"), F.lit(None).cast("string").alias("scenario"))
    steps = scores.withColumn("_0", none)
    count = scenarios.count()
    for i in range(count):
        steps = steps.withColumn(f"_{i + 1}", upgrade(f"_{i}"))
    pairs = [F.struct(F.lit(i).alias("step"), F.col(f"_{i}").alias("to"), (F.col(f"_{i}.cost") - F.col(f"_{i - 1}.cost")).cast(money).alias("added")) for i in range(1, count + 1)]
    upgrades = steps.select("batch_id", "CustomerId", "score_id", F.explode(F.filter(F.array(*pairs), lambda p: p["to"].isNotNull())).alias("u"))
    upgrades = upgrades.select("batch_id", "CustomerId", "score_id", "u.step", "u.to", "u.added", F.col("u.to.gain").alias("gain"))

    sizes = scores.groupBy("batch_id").agg((top_fraction_k(F.count(F.lit(1)), fraction) * budget.cast(money)).alias("budget"))
    order = [("gain", False), ("CustomerId", True), ("step", True)]
    spent = running_totals(upgrades, ["batch_id"], order, {"spent": F.col("added")}, with_totals=False)
    taken = spent.join(sizes, "batch_id").where("spent <= budget")
    last = taken.groupBy("batch_id", "CustomerId", "score_id").agg(F.max_by("to", "step").alias("to"))
    return last.select("batch_id", "CustomerId", "score_id", "to.scenario", "to.cost", "to.profit")
