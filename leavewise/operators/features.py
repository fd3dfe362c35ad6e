"""Feature preparation fitted on training rows only.

Numeric features: missing values (null or NaN) become the exact training
median, then ``(x - mean) / sd`` with the mean and population standard
deviation of the filled values (sd 0 becomes 1).  A feature missing on every
training row has no median and is left out of the model.

Categorical features: missing values become the most frequent training value
(smallest on ties, compared by code point), then one 0/1 indicator per
training category, sorted by code point, none dropped; an unseen value gives
all zeros.  Values are compared exactly as stored.

The fitted statistics are written as literals into a ``SQLTransformer``,
followed by an index of the categories, sparse indicators and a
``VectorAssembler``.  So the fitted preprocessing is a plain MLlib
``PipelineModel`` that saves, reloads and streams with no custom classes, and
a row's vector grows with its categorical columns, not with their categories.

The exact median never holds a column in one task: distinct values are counted,
and their ranks come from range-partitioned running totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leavewise.functions.columns import nan_to_null, sql_double, sql_string
from leavewise.operators.ordering import running_totals
from leavewise.schema import CHURN, FeatureSchema


def numeric_values(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """(feature, value) for every non-missing numeric value."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c)).alias("value")) for c in numeric_cols])
        ).alias("_kv")
    ).select("_kv.*")
    return long.where(F.col("value").isNotNull())


def exact_medians(values: DataFrame) -> dict[str, float]:
    """Exact median of ``value`` per ``feature``; the mean of the two middle values when even.

    Equal values are counted first.  Running totals of these counts, taken over
    ranges of values, show which values hold the middle ranks.  Only one number
    per feature reaches the driver.
    """
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("times"))
    ordered = running_totals(counts, ["feature"], [("value", True)], {"up_to": F.col("times")})

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("up_to") >= rank) & (F.col("up_to") - F.col("times") < rank), F.col("value")))

    total = F.col("up_to_total")
    middle = ordered.groupBy("feature").agg(at(F.floor((total + 1) / 2)).alias("low"), at(F.floor(total / 2) + 1).alias("high"))
    return {r["feature"]: (r["low"] + r["high"]) / 2.0 for r in middle.collect()}


def median_fill_values(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """(feature, fill_value): the exact median per numeric column, null when all missing."""
    med = exact_medians(numeric_values(df, numeric_cols))
    rows = [(c, med.get(c)) for c in numeric_cols]
    return df.sparkSession.createDataFrame(rows, "feature string, fill_value double")


def mode_fill_values(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """(feature, fill_value): the most frequent non-null value, smallest on ties."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical_cols])
        ).alias("_kv")
    ).select("_kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    best = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("feature", F.col("value").alias("fill_value"))
    feats = df.sparkSession.createDataFrame([(c,) for c in categorical_cols], "feature string")
    return feats.join(best, "feature", "left")


def category_values(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """(feature, value): the distinct non-null stored values of each categorical column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical_cols])
        ).alias("_kv")
    ).select("_kv.*")
    return long.where(F.col("value").isNotNull()).distinct()


@dataclass
class FittedPreprocessing:
    """Statistics fitted on training rows, and the model input layout they imply."""

    schema: FeatureSchema
    medians: dict[str, float | None]
    means: dict[str, float]
    sds: dict[str, float]
    modes: dict[str, str | None]
    # Per categorical column: each training value's share of the rows, missing ones filled, in code-point order.
    categories: dict[str, dict[str, float]]
    numeric_used: list[str] = field(default_factory=list)

    def feature_names(self) -> list[str]:
        names = list(self.numeric_used)
        for c in self.schema.categorical_cols:
            names += [f"{c}_{v}" for v in self.categories[c]]
        return names

    def numeric_sql(self, c: str) -> str:
        col = f"`{c}`"
        filled = f"coalesce(nanvl(CAST({col} AS DOUBLE), CAST(NULL AS DOUBLE)), {sql_double(self.medians[c])})"
        return f"(({filled}) - {sql_double(self.means[c])}) / {sql_double(self.sds[c])}"

    def filled_category_sql(self, c: str) -> str:
        mode = self.modes[c]
        col = f"CAST(`{c}` AS STRING)"
        return f"coalesce({col}, {sql_string(mode)})" if mode is not None else col

    def indicators(self, c: str) -> Column:
        """One 0/1 entry per training category of ``c``, in order."""
        if not self.categories[c]:
            return F.array().cast("array<int>")
        value = F.expr(self.filled_category_sql(c))
        return F.transform(F.lit(list(self.categories[c])), lambda v: F.coalesce((v == value).cast("int"), F.lit(0)))

    def pipeline_model(self, output_col: str = "features") -> PipelineModel:
        numerics = [f"__x{i}" for i in range(len(self.numeric_used))]
        coded = [c for c in self.schema.categorical_cols if self.categories[c]]
        texts, places, blocks = ([f"__{kind}{i}" for i in range(len(coded))] for kind in "tib")
        columns = [*map(self.numeric_sql, self.numeric_used), *map(self.filled_category_sql, coded)]
        select = "".join(f", {sql} AS {name}" for sql, name in zip(columns, [*numerics, *texts]))
        stages = [SQLTransformer(statement=f"SELECT *{select} FROM __THIS__")]
        if coded:
            indexes = [StringIndexerModel.from_labels(list(self.categories[c]), t, p, "keep") for c, t, p in zip(coded, texts, places)]
            # The encoder reads the number of categories from the indexes' column metadata, so it needs no rows.
            empty = SparkSession.active().createDataFrame([], ", ".join(f"{t} string" for t in texts))
            encoder = OneHotEncoder(inputCols=places, outputCols=blocks, dropLast=True).fit(PipelineModel(indexes).transform(empty))
            stages += [*indexes, encoder]
        return PipelineModel(stages=[*stages, VectorAssembler(inputCols=[*numerics, *blocks], outputCol=output_col, handleInvalid="error")])

    def feature_array(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """The model input as an ``array<double>`` column (same values as the vector)."""
        numerics = F.array(*[F.expr(self.numeric_sql(c)) for c in self.numeric_used]).cast("array<double>")
        return df.withColumn(output_col, F.concat(numerics, *[self.indicators(c).cast("array<double>") for c in self.schema.categorical_cols]))

    def log_odds_parts(self, coefficients: Mapping[str, float]) -> dict[str, Column]:
        """What each raw feature adds to a row's log-odds under a linear model; 0 for an unseen category."""
        parts = {c: F.expr(self.numeric_sql(c)) * coefficients[c] for c in self.numeric_used}
        for c in self.schema.categorical_cols:
            known = F.map_from_arrays(F.lit(list(self.categories[c])), F.lit([coefficients[f"{c}_{v}"] for v in self.categories[c]]))
            parts[c] = F.coalesce(F.try_element_at(known, F.expr(self.filled_category_sql(c))), F.lit(0.0)) if self.categories[c] else F.lit(0.0)
        return parts

    def mean_part(self, feature: str, coefficients: Mapping[str, float]) -> float:
        """The mean of the feature's part over the fitting rows; scaled numerics have mean 0."""
        return sum(share * coefficients[f"{feature}_{v}"] for v, share in self.categories.get(feature, {}).items())


def fit_preprocessing(train: DataFrame, schema: FeatureSchema = CHURN) -> FittedPreprocessing:
    """Fit medians, means, sds, modes and vocabularies on ``train``.

    Only per-feature statistics and the categories with their counts, which the
    model holds anyway, reach the driver.
    """
    num = list(schema.numeric_cols)
    cat = list(schema.categorical_cols)
    medians = {r["feature"]: r["fill_value"] for r in median_fill_values(train, num).collect()} if num else {}
    used = [c for c in num if medians.get(c) is not None]
    moments = {}
    if used:
        filled = {c: F.coalesce(nan_to_null(F.col(c)), F.lit(float(medians[c]))) for c in used}
        row = train.agg(
            *[F.avg(e).alias(f"m_{c}") for c, e in filled.items()],
            *[F.stddev_pop(e).alias(f"s_{c}") for c, e in filled.items()],
        ).first()
        for c in used:
            sd = row[f"s_{c}"]
            moments[c] = (float(row[f"m_{c}"]), 1.0 if not sd else float(sd))
    counts: dict[str, dict[str | None, int]] = {c: {} for c in cat}
    if cat:
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cat]))
        for feature, value, n in train.select(values).groupBy("feature", "value").count().toLocalIterator():
            counts[feature][value] = n
    modes, categories = {}, {}
    for c, found in counts.items():
        rows, missing = sum(found.values()), found.pop(None, 0)
        ordered = sorted(found, key=lambda v: v.encode("utf-8"))
        modes[c] = max(ordered, key=found.get, default=None)
        categories[c] = {v: (found[v] + missing * (v == modes[c])) / rows for v in ordered}
    return FittedPreprocessing(
        schema=schema,
        medians=medians,
        means={c: moments[c][0] for c in used},
        sds={c: moments[c][1] for c in used},
        modes=modes,
        categories=categories,
        numeric_used=used,
    )
