"""Approximate metrics and cut-offs for very large scoring runs.

These trade a stated, small error for work that needs no global order:

* :func:`approx_roc_auc` bins scores into fixed-width cells, so each group's
  score table has a bounded number of rows.  Pairs of a positive and a
  negative in the same cell are counted as ties; the error this can cause is
  computed alongside, and groups whose bound exceeds the tolerance are
  recomputed exactly.
* :func:`approx_top_fraction_cutoff` picks a per-group score cut-off with a
  quantile sketch (``percentile_approx``) whose rank error is far below the
  allowed list-size error.
* :func:`approx_median` is the sketch median used as a cheap fill value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.metrics import roc_auc

DEFAULT_BINS = 1 << 16


def approx_roc_auc(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score: str = "churn_proba",
    label: str = "label",
    bins: int = DEFAULT_BINS,
    tolerance: float = 0.005,
) -> DataFrame:
    """ROC-AUC per group within ``tolerance``; groups lacking a class are left out.

    Scores are expected in [0, 1] (values outside are clamped into the end
    cells).  The per-group bound ``sum(pos_b * neg_b) / (2 P N)`` caps the
    error of treating a cell as one tied score; where it exceeds the
    tolerance, that group's AUC is computed exactly.
    """
    cell = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col(score) * F.lit(float(bins))).cast("int")))
    cells = labelled.groupBy(*group_cols, cell.alias("_cell")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("neg"),
    )
    w = Window.partitionBy(*group_cols).orderBy(F.col("_cell").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = cells.withColumn("tp", F.sum("pos").over(w))
    per = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") * 2 - F.col("pos")).cast("double")).alias("_num"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("_tied"),
    )
    per = per.where((F.col("positives") > 0) & (F.col("negatives") > 0))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    per = per.select(
        *group_cols,
        (F.col("positives") + F.col("negatives")).alias("n"),
        "positives",
        (F.col("_num") / denom).alias("roc_auc_approx"),
        (F.col("_tied") / denom).alias("_bound"),
    )
    good = per.where(F.col("_bound") <= tolerance).drop("_bound")
    loose = per.where(F.col("_bound") > tolerance).select(*group_cols)
    exact_rows = labelled.join(loose, list(group_cols), "left_semi")
    exact = roc_auc(exact_rows, group_cols, score).select(
        *group_cols, "n", "positives", F.col("roc_auc").alias("roc_auc_approx")
    )
    return good.unionByName(exact)


def approx_top_fraction_cutoff(
    scores: DataFrame,
    group_cols: Sequence[str],
    fraction: float = 0.10,
    score: str = "churn_proba",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, a score q whose rank is within n/accuracy of the top ``fraction``."""
    return scores.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(score), F.lit(1.0 - fraction), F.lit(accuracy)).alias("cutoff"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_median(values: DataFrame, group_cols: Sequence[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """A value whose rank is within m/accuracy of the median rank, per group."""
    return values.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value), F.lit(0.5), F.lit(accuracy)).alias("fill_value")
    )
