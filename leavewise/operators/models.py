"""Classifiers, fitted pipelines and churn probabilities.

Three candidate models, the first from MLlib, the others grown by
:mod:`leavewise.operators.trees`:

* ``logreg``: class-balanced L2 logistic regression with an unpenalised
  intercept.  The C-form objective ``0.5*|w|^2 + C * sum(w_i * loss_i)`` is
  MLlib's objective with ``regParam = 1 / (C * sum of weights)`` and no
  internal standardisation, so ``regParam`` is recomputed for every fit.
* ``random_forest``: class-balanced forest; Gini, bootstrap samples,
  ``floor(sqrt(d))`` candidate features per split, 255 bins.
* ``hgb``: unweighted gradient-boosted trees with log loss, 255 bins and at
  most ``max_leaf_nodes`` leaves per tree.

A fitted pipeline is the fitted preprocessing stages followed by the
classifier, saved and loaded as one ``PipelineModel``.  The churn
probability is the classifier's probability of class 1, or, for a model that
only gives a margin, ``1 / (1 + exp(-margin))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.features import FittedPreprocessing, fit_preprocessing
from leavewise.operators.profile import balanced_weights
from leavewise.operators.trees import Binned, TreeModel, bin_rows, boost_all, grow_forests
from leavewise.schema import CHURN, FeatureSchema

UNLIMITED_DEPTH = 1 << 20
ROWS_PER_PARTITION = 50_000
MODEL_COLUMNS = ("features", "rawPrediction", "probability", "prediction")

# Settings of the candidates when they are fitted without a search.
DEFAULTS = {
    "logreg": {"C": 1.0},
    "random_forest": {"n_estimators": 400, "max_depth": None, "min_samples_leaf": 2},
    "hgb": {"learning_rate": 0.1, "max_leaf_nodes": 31, "min_samples_leaf": 20},
}


@dataclass
class Prepared:
    """Training rows as model input: ``features``, ``label`` and ``weight``."""

    data: DataFrame
    preprocessing: FittedPreprocessing
    weight_sum: float
    n_features: int
    class_weights: dict[int, float]
    _binned: dict[int, Binned] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    def binned(self, max_bins: int) -> Binned:
        """The rows in bins, made once for all fits of trees."""
        with self._lock:
            if max_bins not in self._binned:
                self._binned[max_bins] = bin_rows(self.data, self.n_features, max_bins)
            return self._binned[max_bins]

    def release(self) -> None:
        """Give up the cached rows."""
        self.data.unpersist()
        for binned in self._binned.values():
            binned.blocks.unpersist()


def prepare(
    rows: DataFrame, schema: FeatureSchema = CHURN, fitted: FittedPreprocessing | None = None, persist: bool = True
) -> Prepared:
    """Fit preprocessing on ``rows`` (unless given) and attach class-balanced weights.

    The weights come from the per-label counts (at most two rows) and enter
    the plan as literals; the prepared rows are cached because every fit of a
    search reads them again.  They lie in partitions of about 50,000 rows: every
    step of a fit is a job over all partitions, so small ones cost more than
    they save.
    """
    fitted = fitted or fit_preprocessing(rows, schema)
    counts = {int(r[schema.target]): int(r["n_class"]) for r in balanced_weights(rows, schema.target).collect()}
    n = sum(counts.values())
    class_weights = {label: n / (2.0 * n_class) for label, n_class in counts.items()}
    weight = F.lit(None).cast("double")
    for label, w in class_weights.items():
        weight = F.when(F.col("label") == label, F.lit(w)).otherwise(weight)
    labelled = rows.withColumn("label", F.col(schema.target).cast("int"))
    data = fitted.pipeline_model().transform(labelled).select(
        schema.key, "features", F.col("label").cast("double").alias("label"), weight.alias("weight")
    )
    data = data.coalesce(max(1, math.ceil(n / ROWS_PER_PARTITION)))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    weight_sum = sum(c * n / (2.0 * c) for c in counts.values())
    return Prepared(data, fitted, weight_sum, len(fitted.feature_names()), class_weights)


def make_estimator(kind: str, params: dict, prepared: Prepared):
    """The MLlib estimator for candidate ``kind`` with the given settings."""
    if kind == "logreg":
        C = float(params.get("C", 1.0))
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / (C * prepared.weight_sum),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=int(params.get("max_iter", 1000)),
            tol=float(params.get("tol", 1e-10)),
        )
    if kind == "linear_svc":
        return LinearSVC(featuresCol="features", labelCol="label", weightCol="weight", regParam=float(params.get("reg", 0.01)))
    raise ValueError(f"unknown model kind {kind!r}")


def _shared_by(kind: str, params: dict) -> tuple:
    """Fits for which this is equal share their work: boosted trees grow side by side, forests are cut out of one."""
    if kind == "hgb":
        return (int(params.get("max_bins", 255)),)
    if kind == "random_forest":
        return int(params.get("max_bins", 255)), int(params.get("min_samples_leaf", 2))
    return tuple(sorted(params.items()))


def shared_fits(kind: str, settings: Sequence[dict]) -> list[list[int]]:
    """The places of the settings that :func:`fit_all` fits at the cost of little more than one."""
    groups: dict[tuple, list[int]] = {}
    for i, params in enumerate(settings):
        groups.setdefault(_shared_by(kind, params), []).append(i)
    return list(groups.values())


def _fit_trees(kind: str, settings: Sequence[dict], prepared: Prepared, seed: int) -> Iterator[TreeModel]:
    binned = prepared.binned(int(settings[0].get("max_bins", 255)))
    if kind == "hgb":
        return iter(
            boost_all(
                binned,
                [
                    {
                        "rounds": int(params.get("max_iter", 100)),
                        "rate": float(params.get("learning_rate", 0.1)),
                        "max_leaves": int(params.get("max_leaf_nodes", 31)),
                        "min_leaf": int(params.get("min_samples_leaf", 20)),
                    }
                    for params in settings
                ],
            )
        )
    depths = [params.get("max_depth") for params in settings]
    return grow_forests(
        binned,
        [(int(p.get("n_estimators", 400)), UNLIMITED_DEPTH if d in (None, "None") else int(d)) for p, d in zip(settings, depths)],
        min_leaf=int(settings[0].get("min_samples_leaf", 2)),
        per_split=max(1, math.isqrt(prepared.n_features)),
        weights=(prepared.class_weights.get(0, 1.0), prepared.class_weights.get(1, 1.0)),
        seed=seed,
    )


def fit(kind: str, params: dict, prepared: Prepared, seed: int = 42) -> PipelineModel:
    """Fit one candidate on prepared rows; the result includes the preprocessing."""
    return next(iter(fit_all(kind, [params], prepared, seed)))


def fit_all(kind: str, settings: Sequence[dict], prepared: Prepared, seed: int = 42) -> Iterator[PipelineModel]:
    """A model as from :func:`fit` for each of ``settings``, one group of :func:`shared_fits`."""
    if kind in ("random_forest", "hgb"):
        models = _fit_trees(kind, settings, prepared, seed)
    else:
        models = (make_estimator(kind, params, prepared).fit(prepared.data) for params in settings)
    for model in models:
        yield PipelineModel(stages=[*prepared.preprocessing.pipeline_model().stages, model])


def fit_pipeline(rows: DataFrame, kind: str, params: dict | None = None, schema: FeatureSchema = CHURN, seed: int = 42):
    """Fit fresh preprocessing and a classifier on ``rows`` only; returns (pipeline, prepared)."""
    prepared = prepare(rows, schema)
    return fit(kind, DEFAULTS.get(kind, {}) | (params or {}), prepared, seed), prepared


def _transformed(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The model's columns beside ``_input``, a struct of all input columns, whatever their names."""
    every = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_input")
    read = [F.col(f"`{c}`") for c in df.columns if c not in MODEL_COLUMNS and c != "_input"]
    return model.transform(df.select(every, *read))


def churn_probability(model: PipelineModel, df: DataFrame, output: str = "churn_proba") -> DataFrame:
    """Append the probability of class 1; margin-only models go through the logistic function.

    Extra input columns of any name pass through unchanged; one named like
    ``output`` is replaced.
    """
    scored = _transformed(model, df)
    if "probability" in scored.columns:
        p = vector_to_array(F.col("probability"))[1]
    elif "rawPrediction" in scored.columns:
        m = vector_to_array(F.col("rawPrediction"))[1]
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    else:
        raise TypeError("model gives neither a probability nor a margin")
    return scored.select(*[F.col(f"_input.`{c}`") for c in df.columns if c != output], p.alias(output))


def margin_and_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The class-1 margin and its logistic transform, for margin-only models."""
    m = vector_to_array(F.col("rawPrediction"))[1]
    kept = [F.col(f"_input.`{c}`") for c in df.columns if c not in ("margin", "churn_proba")]
    return _transformed(model, df).select(*kept, m.alias("margin"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("churn_proba"))


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def coefficient_table(model: PipelineModel, fitted: FittedPreprocessing) -> list[tuple[str, float]]:
    """(name, coefficient) per model input column plus the intercept; empty for non-linear models."""
    clf = classifier_of(model)
    if not hasattr(clf, "coefficients"):
        return []
    names = fitted.feature_names()
    coefs = [float(x) for x in clf.coefficients.toArray()]
    return list(zip(names, coefs)) + [("intercept", float(clf.intercept))]
