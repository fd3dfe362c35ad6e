"""Exact ranking and classification metrics over scored, labelled rows.

Inputs are DataFrames with a score column (probability of the positive class)
and a 0/1 ``label``; every operator takes grouping columns so that many
models, runs or segments are evaluated in one pass.

Most ranking metrics share one *score table*: the distinct scores of a group
with their positive and negative counts, and running totals ``tp`` and ``fp``
from the highest score down (ties taken together).  The running totals come
from :func:`leavewise.operators.ordering.running_totals`, which never puts a
whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.columns import (
    GRID_SIZE,
    grid_cell,
    grid_value_col,
    is_number,
    safe_ratio,
)
from leavewise.operators.ordering import rank_in_groups, running_totals


def valid_scores(scores: DataFrame, proba: str = "churn_proba") -> DataFrame:
    """Scores with a usable probability, each re-delivered score counted once.

    Re-delivered rows are exact copies, so a hash ``distinct`` over the
    selected columns (partially aggregated before the shuffle) keeps one.
    """
    return scores.where(is_number(F.col(proba))).distinct()


def attach_labels(
    scores: DataFrame,
    customers: DataFrame,
    key: str = "CustomerId",
    target: str = "Exited",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Give each score the label of its customer; unmatched scores are left out.

    Repeated customer rows are copies, so one row per key is kept.
    """
    labels = customers.select(key, F.col(target).cast("int").alias("label"), *extra_cols).distinct()
    return scores.join(labels, key, "inner")


def labelled_scores(scores: DataFrame, customers: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Valid, de-duplicated scores joined to known outcomes."""
    return attach_labels(valid_scores(scores), customers, extra_cols=extra_cols)


def score_table(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score: str = "churn_proba",
    label: str = "label",
    *,
    lead: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per (group, distinct score): pos, neg, and running tp, fp, point.

    ``tp``/``fp`` count positives/negatives scoring at least the row's score;
    ``point`` numbers the distinct scores from the highest (1) down.  With
    ``lead`` the next lower score's ``pos``/``neg`` come as ``next_pos``,
    ``next_neg``.
    """
    counts = labelled.groupBy(*group_cols, score).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("neg"),
    )
    return running_totals(
        counts,
        group_cols,
        [(score, False)],
        {"tp": F.col("pos"), "fp": F.col("neg"), "point": F.lit(1)},
        lead_cols=("pos", "neg") if lead else (),
        partitions=partitions,
    )


def auc_ap_from_table(table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC-AUC and average precision per group from a score table with running tp/fp."""
    agg = table.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") * 2 - F.col("pos")).cast("double")).alias("_auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap_num"),
    )
    return agg.select(
        *group_cols,
        (F.col("positives") + F.col("negatives")).alias("n"),
        "positives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_auc_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0),
        ).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives").cast("double")).alias(
            "average_precision"
        ),
    )


def ranking_metrics(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score: str = "churn_proba",
    label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """Per group: n, positives, roc_auc (ties count half) and average_precision.

    roc_auc is null when a class is absent; average precision (the step sum
    over distinct scores, not a trapezoid) is null without positives.
    """
    table = score_table(labelled, group_cols, score, label, partitions=partitions)
    return auc_ap_from_table(table, group_cols)


def roc_auc(labelled: DataFrame, group_cols: Sequence[str], score: str = "churn_proba", **kw) -> DataFrame:
    return ranking_metrics(labelled, group_cols, score, **kw).select(*group_cols, "n", "positives", "roc_auc")


def average_precision(
    labelled: DataFrame, group_cols: Sequence[str], score: str = "churn_proba", **kw
) -> DataFrame:
    return ranking_metrics(labelled, group_cols, score, **kw).select(
        *group_cols, "n", "positives", "average_precision"
    )


def confusion_counts(
    labelled: DataFrame, group_cols: Sequence[str], threshold: float | Column = 0.5, score: str = "churn_proba"
) -> DataFrame:
    """tp, fp, fn, tn per group with pred = score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= t
    pos = F.col("label") == 1
    return labelled.groupBy(*group_cols).agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )


def with_threshold_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from tp/fp/fn/tn; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(tp * 2, tp * 2 + fp + fn),
        }
    )


def threshold_metrics(
    labelled: DataFrame, group_cols: Sequence[str], threshold: float = 0.5, score: str = "churn_proba"
) -> DataFrame:
    return with_threshold_metrics(confusion_counts(labelled, group_cols, threshold, score))


def confusion_matrix(
    labelled: DataFrame, group_cols: Sequence[str], threshold: float = 0.5, score: str = "churn_proba"
) -> DataFrame:
    """Four rows per group, (label, pred) in {0,1}^2, zero cells included."""
    counts = confusion_counts(labelled, group_cols, threshold, score)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("pred"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("pred"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("pred"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("pred"), F.col("tp").alias("n")),
    )
    return counts.select(*group_cols, F.inline(cells))


def threshold_sweep(
    labelled: DataFrame, group_cols: Sequence[str], score: str = "churn_proba", label: str = "label"
) -> DataFrame:
    """Confusion counts and metrics at each of the 181 grid thresholds, per group.

    Each row is counted once into the grid cell of its score; running sums
    over at most 182 cells per group then give every threshold's counts.
    """
    cells = labelled.groupBy(*group_cols, grid_cell(F.col(score)).alias("cell")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("neg"),
    )
    totals = cells.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*group_cols, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("grid_index"))
    by_cell = cells.where(F.col("cell") >= 0).select(
        *group_cols, F.col("cell").alias("grid_index"), F.col("pos").alias("c_pos"), F.col("neg").alias("c_neg")
    )
    full = grid.join(by_cell, [*group_cols, "grid_index"], "left").fillna(0, subset=["c_pos", "c_neg"])
    w = (
        Window.partitionBy(*group_cols)
        .orderBy(F.col("grid_index").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = full.select(
        *group_cols,
        F.col("grid_index").cast("int").alias("grid_index"),
        grid_value_col(F.col("grid_index")).alias("threshold"),
        F.sum("c_pos").over(w).alias("tp"),
        F.sum("c_neg").over(w).alias("fp"),
        "P",
        "N",
    )
    swept = swept.withColumns({"fn": F.col("P") - F.col("tp"), "tn": F.col("N") - F.col("fp")}).drop("P", "N")
    return with_threshold_metrics(swept).drop("accuracy")


def best_f1_threshold(
    labelled: DataFrame, group_cols: Sequence[str], score: str = "churn_proba", label: str = "label"
) -> DataFrame:
    """The grid threshold with the highest F1 per group; the lowest index wins ties."""
    sweep = threshold_sweep(labelled, group_cols, score, label)
    w = Window.partitionBy(*group_cols).orderBy(F.col("f1").desc(), F.col("grid_index").asc())
    return (
        sweep.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*group_cols, "grid_index", "threshold", "f1", "tp", "fp", "fn", "tn")
    )


def roc_curve(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score: str = "churn_proba",
    label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """ROC points per group: origin, then each distinct score from the top.

    An inner point is dropped when both fp and tp have a zero second
    difference there, i.e. when the next score adds the same (pos, neg) as
    this one.  Groups lacking a class are left out.
    """
    table = score_table(
        labelled, group_cols, score, label, lead=True, partitions=partitions
    )
    table = table.where((F.col("tp_total") > 0) & (F.col("fp_total") > 0))
    keep = (
        (F.col("point") == 1)
        | F.col("next_pos").isNull()
        | (F.col("next_pos") != F.col("pos"))
        | (F.col("next_neg") != F.col("neg"))
    )
    kept = table.where(keep).select(*group_cols, score, "tp", "fp", "tp_total", "fp_total")
    renumbered = running_totals(
        kept,
        group_cols,
        [(score, False)],
        {"point": F.lit(1)},
        with_totals=False,
        partitions=partitions,
    )
    points = renumbered.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        (F.col("fp") / F.col("fp_total")).alias("fpr"),
        (F.col("tp") / F.col("tp_total")).alias("tpr"),
    )
    origin = kept.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def pr_curve(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score: str = "churn_proba",
    label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """Precision-recall points per group, one per distinct score, plus (recall 0, precision 1)."""
    table = score_table(labelled, group_cols, score, label, partitions=partitions)
    table = table.where(F.col("tp_total") > 0)
    points = table.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        (F.col("tp") / F.col("tp_total")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
    end = table.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"),
    )
    return end.unionByName(points)


RANK_ORDER = [("churn_proba", False), ("CustomerId", True), ("score_id", True)]


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]] = RANK_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """Rows with ``rank`` (1 = highest risk) and ``n`` (group size)."""
    return rank_in_groups(df, group_cols, order, "rank", partitions=partitions)


def top_k_recall(
    labelled: DataFrame,
    group_cols: Sequence[str],
    fractions: Sequence[float] = (0.05, 0.10, 0.20),
    order: Sequence[tuple[str, bool]] = RANK_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """Share of all positives among the k = max(1, ceil(n * f)) highest scores, per group and f."""
    r = ranked(labelled, group_cols, order, partitions)
    aggs = [F.sum("label").alias("positives"), F.first("n").alias("n")]
    for i, f in enumerate(fractions):
        k = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(float(f))).cast("long"))
        aggs.append(F.count_if((F.col("rank") <= k) & (F.col("label") == 1)).alias(f"_cap{i}"))
    per = r.groupBy(*group_cols).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(f)).alias("top_frac"),
                F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(float(f))).cast("long")).alias("k"),
                F.col(f"_cap{i}").alias("captured"),
            )
            for i, f in enumerate(fractions)
        ]
    )
    out = per.select(*group_cols, "positives", F.inline(rows))
    return out.select(
        *group_cols,
        "top_frac",
        "k",
        "captured",
        safe_ratio(F.col("captured"), F.col("positives")).alias("recall"),
    )
