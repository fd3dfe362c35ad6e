"""Training and batch-scoring jobs for the churn classifier.

:func:`train_job` runs the whole training workflow on the labelled extract:

1. validate the required columns (exact names) and write the feature manifest;
2. write the profile tables (class balance, segment rates, histograms,
   correlations);
3. split customers 70/15/15, stratified and seeded;
4. tune logreg, random_forest and hgb by seeded random search over 5
   stratified folds (preprocessing refitted per fold) and refit each best
   setting on the training rows;
5. select the model with the highest validation ROC-AUC (ties to the earlier
   candidate) and the grid threshold with the highest validation F1;
6. evaluate on the untouched test rows, write ROC, PR, confusion and
   permutation-importance tables (and odds ratios for a linear winner);
7. store the fitted pipeline, the threshold record and the run report.

The winner is not refitted on training plus validation rows: validation rows
serve selection, the threshold and the importance, and the test rows stay
untouched until the end.  Class weighting inflates the forest's and the
logistic model's probabilities; campaign values take them at face value.

:func:`score_requests` loads a stored pipeline, threshold and feature manifest
and appends ``churn_proba`` and ``churn_pred`` to any table with the manifest's
feature columns.  :func:`store_model_run` fits and stores a single model, also on
another set of columns.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.functions.columns import grid_value
from leavewise.operators import metrics as M
from leavewise.operators import models as MD
from leavewise.operators import profile as PR
from leavewise.operators.explain import odds_ratios, permutation_importance
from leavewise.operators.sampling import stratified_split
from leavewise.operators.tuning import CANDIDATES, SEARCH_SPACES, compare_candidates, params_text
from leavewise.schema import CHURN, TRAINING_TYPES, FeatureSchema
from leavewise.session import code_version, stored, work_path
from leavewise.sources import csv as CSV
from leavewise.sources import stores as S
from leavewise.sources.tables import read_table
from leavewise.sources.validation import require_scoring_columns

THRESHOLD_NOTE = "threshold chosen to maximise F1 on the validation split over a fixed 181-value grid"


def validate_training_columns(df: DataFrame, schema: FeatureSchema = CHURN) -> None:
    """Fail, naming the missing and found columns, when a required column is absent."""
    required = {schema.target, *schema.drop_cols, *schema.categorical_cols, *schema.numeric_cols}
    missing = sorted(required - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}; found columns: {sorted(df.columns)}")


@dataclass
class RunPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def _labelled(model, rows: DataFrame, schema: FeatureSchema) -> DataFrame:
    return MD.churn_probability(model, rows).select(
        schema.key,
        F.lit(1).alias("_g"),
        "churn_proba",
        F.col(schema.target).cast("int").alias("label"),
        F.col(schema.key).alias("score_id"),
    )


def train_job(
    spark: SparkSession,
    customers: DataFrame,
    output_dir: str,
    *,
    seed: int = 42,
    n_iter: int = 12,
    folds: int = 5,
    parallelism: int = 12,
    spaces: dict | None = None,
    schema: FeatureSchema = CHURN,
) -> DataFrame:
    """Run the training workflow on ``customers`` and store everything under ``output_dir``.

    Returns one row per candidate: model_name, cv_roc_auc, valid_roc_auc,
    selected, and the selected model's threshold, test_roc_auc, test_pr_auc
    and test_f1.
    """
    out = RunPaths(output_dir)
    validate_training_columns(customers, schema)
    S.write_manifest(spark, schema, out.feature_schema)

    rows = customers.dropDuplicates([schema.key])
    PR.class_balance(rows, schema.target).write.mode("overwrite").parquet(out.profile_class_balance)
    PR.segment_rates(rows, schema.categorical_cols, schema.target).write.mode("overwrite").parquet(out.profile_segment_rates)
    PR.class_histograms(rows, schema.numeric_cols, schema.target).write.mode("overwrite").parquet(out.profile_histograms)
    PR.correlation_matrix(rows, list(schema.numeric_cols) + [schema.target]).write.mode("overwrite").parquet(
        out.profile_correlations
    )

    split = stratified_split(rows, schema.key, schema.target, seed)
    split.write.mode("overwrite").parquet(out.split)
    split = spark.read.parquet(out.split)
    train = split.where(F.col("split") == "train").drop("split")
    valid = split.where(F.col("split") == "valid").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    spaces = SEARCH_SPACES if spaces is None else spaces
    results = compare_candidates(
        train, valid, CANDIDATES, spaces, n_iter=n_iter, k=folds, seed=seed, parallelism=parallelism, schema=schema
    )

    cv_rows = []
    for res, _ in results:
        means = res.mean_auc
        for i, p in enumerate(res.settings):
            cv_rows.append((res.model_name, i, params_text(p), means[i], i == res.best_index))
    spark.createDataFrame(
        cv_rows, "model_name string, candidate int, params map<string,string>, mean_cv_auc double, best boolean"
    ).write.mode("overwrite").parquet(out.search_results)

    best = None
    for j, (res, vauc) in enumerate(results):
        if vauc is not None and (best is None or vauc > results[best][1]):
            best = j
    best = 0 if best is None else best
    winner = results[best][0]
    model = winner.model

    valid_scores = _labelled(model, valid, schema).persist()
    chosen = M.best_f1_threshold(valid_scores, ["_g"]).first()
    threshold = float(chosen["threshold"]) if chosen else grid_value(0)
    S.write_threshold(spark, winner.model_name, threshold, out.best_threshold)

    test_scores = _labelled(model, test, schema).persist()
    rank_m = M.ranking_metrics(test_scores, ["_g"]).first()
    thr_m = M.threshold_metrics(test_scores, ["_g"], threshold).first()
    topk = {round(r["top_frac"], 2): r["recall"] for r in M.top_k_recall(test_scores, ["_g"], (0.05, 0.10)).collect()}
    test_metrics = {
        "roc_auc": rank_m["roc_auc"],
        "pr_auc": rank_m["average_precision"],
        "accuracy": thr_m["accuracy"],
        "precision": thr_m["precision"],
        "recall": thr_m["recall"],
        "f1": thr_m["f1"],
        "threshold": threshold,
        "top_10pct_recall": topk.get(0.1, 0.0),
        "top_05pct_recall": topk.get(0.05, 0.0),
    }
    M.roc_curve(test_scores, ["_g"]).drop("_g").write.mode("overwrite").parquet(out.test_roc_curve)
    M.pr_curve(test_scores, ["_g"]).drop("_g").write.mode("overwrite").parquet(out.test_pr_curve)
    M.confusion_matrix(test_scores, ["_g"], threshold).drop("_g").write.mode("overwrite").parquet(out.test_confusion)
    permutation_importance(model, valid, seed=seed, schema=schema).write.mode("overwrite").parquet(
        out.permutation_importance
    )
    if winner.model_name == "logreg":
        odds_ratios(spark, model, winner.prepared.preprocessing).write.mode("overwrite").parquet(out.odds_ratios)

    S.save_model(model, out.best_model)
    comparison = {
        res.model_name: (res.best_score, vauc, params_text(res.best_params)) for res, vauc in results
    }
    S.write_report(
        spark,
        {
            "best_model_name": winner.model_name,
            "model_comparison": comparison,
            "test_metrics": test_metrics,
            "notes": {"threshold_selection": THRESHOLD_NOTE},
        },
        out.metrics,
    )
    summary = [
        (
            res.model_name,
            res.best_score,
            vauc,
            j == best,
            threshold,
            test_metrics["roc_auc"],
            test_metrics["pr_auc"],
            test_metrics["f1"],
        )
        for j, (res, vauc) in enumerate(results)
    ]
    spark.createDataFrame(
        summary,
        "model_name string, cv_roc_auc double, valid_roc_auc double, selected boolean, threshold double, "
        "test_roc_auc double, test_pr_auc double, test_f1 double",
    ).write.mode("overwrite").parquet(out.summary)
    valid_scores.unpersist()
    test_scores.unpersist()
    S.mark_done(spark, out.done)
    return spark.read.parquet(out.summary)


def store_model_run(
    spark: SparkSession, customers: DataFrame, output_dir: str, kind: str, schema: FeatureSchema, seed: int = 42
) -> RunPaths:
    """Fit ``kind`` with its default settings on the training split; store model, threshold and manifest.

    The threshold is the grid value with the highest F1 on the validation split.
    """
    validate_training_columns(customers, schema)
    split = stored(stratified_split(customers.dropDuplicates([schema.key]), schema.key, schema.target, seed), "split-customers")
    fitted = _fit_with_threshold(split.where("split = 'train'").drop("split"), split.where("split = 'valid'"), kind, schema, seed)
    return _store_model(spark, *fitted, output_dir, kind, schema)


def _fit_with_threshold(train: DataFrame, valid: DataFrame, kind: str, schema: FeatureSchema, seed: int) -> tuple[PipelineModel, float]:
    model, prepared = MD.fit_pipeline(train, kind, schema=schema, seed=seed)
    prepared.release()
    chosen = M.best_f1_threshold(_labelled(model, valid, schema), ["_g"]).first()
    return model, float(chosen["threshold"]) if chosen else grid_value(0)


def _store_model(spark: SparkSession, model: PipelineModel, threshold: float, output_dir: str, kind: str, schema: FeatureSchema) -> RunPaths:
    out = RunPaths(output_dir)
    S.save_model(model, out.best_model)
    S.write_threshold(spark, kind, threshold, out.best_threshold)
    S.write_manifest(spark, schema, out.feature_schema)
    return out


def model_in_use(spark: SparkSession, deployment: str) -> RunPaths:
    """The stored model, threshold and manifest that the folder ``deployment`` has in use."""
    return RunPaths(f"{deployment.rstrip('/')}/{S.version_in_use(spark, RunPaths(deployment).in_use)}")


def deploy_first_model(
    spark: SparkSession, train: DataFrame, valid: DataFrame, deployment: str, kind: str = "hgb", schema: FeatureSchema = CHURN, seed: int = 42
) -> None:
    """Fit a model on ``train``, choose its threshold on ``valid``, and put both to use in ``deployment``."""
    fitted = _fit_with_threshold(train, valid, kind, schema, seed)
    _promote(spark, fitted, deployment, kind, schema)


def _promote(spark: SparkSession, fitted: tuple[PipelineModel, float], deployment: str, kind: str, schema: FeatureSchema) -> None:
    """Store a version of its own first and then name it, so that a failure in between leaves the old one in use."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    _store_model(spark, *fitted, f"{deployment.rstrip('/')}/{version}", kind, schema)
    S.use_version(spark, version, RunPaths(deployment).in_use)


def retrain_and_promote(
    spark: SparkSession,
    train: DataFrame,
    valid: DataFrame,
    test: DataFrame,
    deployment: str,
    kind: str = "hgb",
    schema: FeatureSchema = CHURN,
    seed: int = 42,
) -> DataFrame:
    """Fit a new model and put it to use if it ranks ``test`` strictly better than the one in use.

    Otherwise nothing is stored.  The model in use must not have seen ``test``
    either.  Returns ``version`` ('current', 'new'), ``threshold``, ``test_rows``,
    ``roc_auc`` (null when ``test`` lacks a class) and ``in_use``.
    """
    old = model_in_use(spark, deployment)
    fitted = _fit_with_threshold(train, valid, kind, schema, seed)
    models = {"current": (S.load_model(old.best_model), S.read_threshold(spark, old.best_threshold)), "new": fitted}
    tested = [_labelled(model, test, schema).withColumn("version", F.lit(v)) for v, (model, _) in models.items()]
    found = {r.version: (r.n, r.roc_auc) for r in M.roc_auc(tested[0].unionByName(tested[1]), ["version"]).collect()}
    auc = {v: found.get(v, (0, None))[1] for v in models}
    better = None not in auc.values() and auc["new"] > auc["current"]
    if better:
        _promote(spark, fitted, deployment, kind, schema)
    rows = [(v, models[v][1], found.get(v, (0, None))[0], auc[v], better == (v == "new")) for v in models]
    return spark.createDataFrame(rows, "version string, threshold double, test_rows long, roc_auc double, in_use boolean")


def score_requests(
    spark: SparkSession, model_path: str, threshold_path: str | None, rows: DataFrame, manifest_path: str | None = None
) -> DataFrame:
    """Every input column, then churn_proba and churn_pred (churn_proba >= threshold).

    Same-named input columns are replaced.  Fails before scoring when feature
    columns of the stored manifest are missing, naming them; without a manifest,
    the churn columns are required.
    """
    require_scoring_columns(rows, S.read_manifest(spark, manifest_path) if manifest_path else CHURN)
    model = S.load_model(model_path)
    threshold = S.read_threshold(spark, threshold_path)
    base = rows.drop("churn_proba", "churn_pred")
    scored = MD.churn_probability(model, base)
    return scored.select(
        *[F.col(f"`{c}`") for c in base.columns],
        "churn_proba",
        (F.col("churn_proba") >= F.lit(threshold)).cast("int").alias("churn_pred"),
    )


def score_job(spark: SparkSession, run: RunPaths, rows: DataFrame, output_path: str) -> DataFrame:
    """Score ``rows`` with a stored run's model and threshold and write the scored table."""
    score_requests(spark, run.best_model, run.best_threshold, rows, run.feature_schema).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def score_csv_uploads(spark: SparkSession, run: RunPaths, uploads: DataFrame, output_dir: str) -> DataFrame:
    """Score uploaded CSV files with a stored run and write them back with two more columns.

    A file is scored when its header names every feature of the run's manifest.
    Under ``output_dir`` lie ``rows`` (upload_id, line_no, line, churn_proba,
    churn_pred), ``files/upload_id=...`` (the scored lines as headered CSV; the parts
    of a long file follow each other by name), ``quarantine_lines`` and
    ``rejected_files``, which names the missing columns.
    """
    out = RunPaths(output_dir)
    manifest = S.read_manifest(spark, run.feature_schema)
    types = {c: TRAINING_TYPES.get(c, "string" if c in manifest.categorical_cols else "double") for c in manifest.feature_cols}
    typed, quarantined, rejected = CSV.type_lines(uploads, types, label=None, keep=["line"])
    scored = score_requests(spark, run.best_model, run.best_threshold, typed, run.feature_schema)
    scored.select("upload_id", "line_no", "line", "churn_proba", "churn_pred").write.mode("overwrite").parquet(out.rows)
    quarantined.write.mode("overwrite").parquet(out.quarantine_lines)
    rejected.write.mode("overwrite").parquet(out.rejected_files)

    rows = spark.read.parquet(out.rows)
    headers = uploads.where("line_no = 1").join(spark.read.parquet(out.rejected_files), "upload_id", "left_anti")
    lines = rows.select("upload_id", "line_no", F.concat_ws(",", "line", "churn_proba", "churn_pred").alias("value")).unionByName(
        headers.select("upload_id", "line_no", F.concat("line", F.lit(",churn_proba,churn_pred")).alias("value"))
    )
    in_order = lines.repartitionByRange("upload_id", "line_no").sortWithinPartitions("upload_id", "line_no").drop("line_no")
    in_order.write.mode("overwrite").partitionBy("upload_id").text(out.files)
    return rows


# Training runs stored for the reports below, by the rows they were trained on and the seed.


def run_folder(spark: SparkSession, customers: DataFrame, seed: int = 42) -> RunPaths:
    """Where the run trained on exactly these rows, with this seed and code, is stored.

    It lies in the folder that ``spark.checkpoint.dir`` names, where later
    sessions find it too.  Changed rows lead to another folder, so to a new run.
    """
    rows = customers.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*customers.columns).cast("decimal(38,0)"))).first()
    tag = hashlib.sha1(f"{tuple(rows)}|{customers.columns}|{seed}|{code_version()}".encode()).hexdigest()[:16]
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return RunPaths(f"{shared.rstrip('/')}/training-run-{tag}" if shared else work_path(spark, f"training-run-{tag}", fresh=False))


def deployed_run(spark: SparkSession, data_dir: str, seed: int = 42) -> RunPaths:
    """The run that scores new customers: the tuned one where it is stored, else one without a search.

    Scoring doesn't wait for a search.  Without a stored run, the candidates are
    fitted once with their default settings, compared and stored.
    """
    customers = read_table(spark, data_dir, "bank_customers")
    tuned = run_folder(spark, customers, seed)
    if S.exists(spark, tuned.done):
        return tuned
    out = RunPaths(f"{tuned.root}-untuned")
    if not S.exists(spark, out.done):
        train_job(spark, customers, out.root, seed=seed, spaces={})
    return out


def stored_run(spark: SparkSession, data_dir: str, seed: int = 42, **kw) -> RunPaths:
    """The training run on the folder's labelled extract, run now unless already stored."""
    customers = read_table(spark, data_dir, "bank_customers")
    out = run_folder(spark, customers, seed)
    if not S.exists(spark, out.done):
        train_job(spark, customers, out.root, seed=seed, **kw)
    return out
