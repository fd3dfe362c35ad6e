"""Evaluation reports over the deployed-model score log.

Each function reads ``churn_scores`` and ``bank_customers`` from a table
folder and evaluates the scores against the customers' known outcomes.  A
score is usable when its probability is neither null nor NaN; a re-delivered
``score_id`` counts once; scores of customers without a known outcome are
left out.  Results are per scoring run and model unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leavewise.operators import metrics as M
from leavewise.operators.approx import approx_roc_auc
from leavewise.schema import MODEL_ORDER
from leavewise.session import stored, work_path
from leavewise.sources.tables import read_table

RUN = ["batch_id", "model_name"]


def labelled_run_scores(spark: SparkSession, data_dir: str, extra_cols=()) -> DataFrame:
    scores = read_table(spark, data_dir, "churn_scores").select(
        "score_id", "batch_id", "model_name", "CustomerId", "churn_proba"
    )
    customers = read_table(spark, data_dir, "bank_customers")
    return M.labelled_scores(scores, customers, extra_cols=extra_cols)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC (ties count half) of each model's scores in each run."""
    return M.roc_auc(labelled_run_scores(spark, data_dir), RUN)


def average_precision_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step sum over distinct scores) per run and model."""
    return M.average_precision(labelled_run_scores(spark, data_dir), RUN)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """2x2 counts of label against prediction at ``threshold``, zero cells included."""
    return M.confusion_matrix(labelled_run_scores(spark, data_dir), RUN, threshold)


def threshold_metrics_by_run(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and F1 at ``threshold``."""
    return M.threshold_metrics(labelled_run_scores(spark, data_dir), RUN, threshold).select(
        *RUN, "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


def threshold_sweep_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and metrics at each of the 181 grid thresholds per run and model."""
    return M.threshold_sweep(labelled_run_scores(spark, data_dir), RUN).select(
        *RUN, "grid_index", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def best_f1_threshold_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising grid threshold per run and model."""
    return M.best_f1_threshold(labelled_run_scores(spark, data_dir), RUN)


def roc_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per run and model, collinear inner points dropped."""
    return M.roc_curve(labelled_run_scores(spark, data_dir), RUN)


def pr_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points per run and model."""
    return M.pr_curve(labelled_run_scores(spark, data_dir), RUN)


def top_k_recall_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churners among the top 5%, 10% and 20% of each run's scores."""
    return M.top_k_recall(labelled_run_scores(spark, data_dir), RUN)


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per model and geography (as stored; null is its own segment), runs pooled."""
    labelled = labelled_run_scores(spark, data_dir, extra_cols=["Geography"])
    return M.roc_auc(labelled, ["model_name", "Geography"])


def roc_auc_approx_by_run(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """ROC-AUC within ``tolerance`` per run and model, from binned scores."""
    return approx_roc_auc(labelled_run_scores(spark, data_dir), RUN, tolerance=tolerance)


def evaluation_metrics(labelled: DataFrame, group_cols, threshold: float = 0.5, fractions=(0.05, 0.10)) -> DataFrame:
    """ROC-AUC, average precision, threshold metrics and top-k recalls per group.

    The labelled scores are written once, since three reports read them.
    """
    labelled = stored(labelled, "labelled-scores")
    rank_m = M.ranking_metrics(labelled, group_cols)
    thr = M.threshold_metrics(labelled, group_cols, threshold).select(
        *group_cols, "accuracy", "precision", "recall", "f1"
    )
    topk = M.top_k_recall(labelled, group_cols, fractions)
    wide = topk.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("top_frac") == float(f), F.col("recall"))).alias(f"_top{i}") for i, f in enumerate(fractions)]
    )
    return (
        rank_m.join(thr, list(group_cols), "inner")
        .join(wide, list(group_cols), "inner")
        .withColumn("threshold", F.lit(float(threshold)))
    )


def model_evaluation_by_run(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per run and model: ranking metrics, metrics at ``threshold``, top-5%/10% recall."""
    ev = evaluation_metrics(labelled_run_scores(spark, data_dir), RUN, threshold)
    return ev.select(
        *RUN,
        "n",
        "positives",
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.col("_top0").alias("top_05_recall"),
        F.col("_top1").alias("top_10_recall"),
    )


def metrics_report_by_model(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One record per model over all its runs pooled, as the training report states metrics."""
    ev = evaluation_metrics(
        labelled_run_scores(spark, data_dir), ["model_name"], threshold
    )
    return ev.select(
        "model_name",
        "n",
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "threshold",
        F.col("_top1").alias("top_10pct_recall"),
        F.col("_top0").alias("top_05pct_recall"),
    )


def _model_ordinal():
    return F.coalesce(
        F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model_name")),
        F.lit(len(MODEL_ORDER) + 1),
    )


def select_best_model_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the model with the highest ROC-AUC; ties by the fixed model order."""
    auc = roc_auc_by_run(spark, data_dir)
    w = Window.partitionBy("batch_id").orderBy(
        F.col("roc_auc").isNull().asc(), F.col("roc_auc").desc(), _model_ordinal().asc(), F.col("model_name").asc()
    )
    return (
        auc.withColumns(
            {"_r": F.row_number().over(w), "models": F.count(F.lit(1)).over(Window.partitionBy("batch_id"))}
        )
        .where(F.col("_r") == 1)
        .select(
            "batch_id",
            F.col("model_name").alias("best_model"),
            F.col("roc_auc").alias("best_roc_auc"),
            F.col("models").cast("int").alias("models"),
        )
    )


def champion_challenger_by_run(
    spark: SparkSession, data_dir: str, champion: str = "hgb", challenger: str = "hgb_challenger"
) -> DataFrame:
    """Compare two models' ROC-AUC per run on the customers both scored.

    A customer scored more than once by a model in a run contributes its
    latest score (then the largest ``score_id``).
    """
    scores = read_table(spark, data_dir, "churn_scores")
    latest = (
        M.valid_scores(scores.where(F.col("model_name").isin(champion, challenger)))
        .groupBy("batch_id", "CustomerId", "model_name")
        .agg(F.max_by("churn_proba", F.struct("scored_at", "score_id")).alias("churn_proba"))
    )
    both = (
        latest.groupBy("batch_id", "CustomerId")
        .agg(F.count(F.lit(1)).alias("_models"))
        .where(F.col("_models") == 2)
        .drop("_models")
    )
    paired = latest.join(both, ["batch_id", "CustomerId"], "left_semi")
    customers = read_table(spark, data_dir, "bank_customers")
    labelled = M.attach_labels(paired, customers)
    auc = M.roc_auc(labelled, ["batch_id", "model_name"])
    wide = auc.groupBy("batch_id").agg(
        F.max(F.when(F.col("model_name") == champion, F.col("n"))).alias("n"),
        F.max(F.when(F.col("model_name") == champion, F.col("positives"))).alias("positives"),
        F.max(F.when(F.col("model_name") == champion, F.col("roc_auc"))).alias("auc_hgb"),
        F.max(F.when(F.col("model_name") == challenger, F.col("roc_auc"))).alias("auc_challenger"),
    )
    runs = latest.groupBy("batch_id").agg(F.countDistinct("model_name").alias("_models")).where("_models = 2").select("batch_id")
    return runs.join(wide, "batch_id", "left").select(
        "batch_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        "auc_hgb",
        "auc_challenger",
        F.when(
            F.col("auc_hgb").isNotNull()
            & F.col("auc_challenger").isNotNull()
            & (F.col("auc_challenger") > F.col("auc_hgb")),
            F.lit(challenger),
        )
        .otherwise(F.lit(champion))
        .alias("winner"),
    )


def challenger_wins_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's winner and the challenger's share of wins up to it."""
    # One row per run, so the window stays small at any number of scores.
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wins = F.count_if(F.col("winner") == "hgb_challenger").over(so_far)
    runs = F.count(F.lit(1)).over(so_far)
    return champion_challenger_by_run(spark, data_dir).select(
        "batch_id", "auc_hgb", "auc_challenger", "winner", runs.alias("runs"), wins.alias("challenger_wins"), (wins / runs).alias("win_rate")
    )


def model_evaluation_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the per-run, per-model evaluation report as Parquet and return it as read back."""
    path = output_path or work_path(spark, "model_evaluation")
    model_evaluation_by_run(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
