"""Profiles of a labelled table: the tables behind the usual EDA charts.

* :func:`class_balance`       rows per label.
* :func:`segment_rates`       label mean per value of each categorical column.
* :func:`class_histograms`    equal-width histograms per numeric column and
                              class, each class over its own range (or one
                              shared range with ``shared_edges=True``).
* :func:`correlation_matrix`  Pearson correlations on pairwise-complete rows.
* :func:`elevated_segments`   trait combinations with a higher rate than each of
                              their traits explains.

Per-column work is done once over an unpivoted ``(feature, value)`` view, so
adding columns adds rows, not passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.columns import nan_to_null
from leavewise.session import stored


def class_balance(df: DataFrame, target: str) -> DataFrame:
    return df.groupBy(F.col(target).cast("int").alias(target)).agg(F.count(F.lit(1)).alias("n"))


def segment_rates(df: DataFrame, categorical_cols: Sequence[str], target: str) -> DataFrame:
    """n and mean label per (feature, value); rank 1 is the highest rate, ties by value."""
    long = df.select(
        F.col(target).cast("int").alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical_cols])
        ).alias("_kv"),
    ).select("_y", "_kv.*")
    rates = (
        long.where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("churn_rate"))
    )
    w = Window.partitionBy("feature").orderBy(F.col("churn_rate").desc(), F.col("value").asc())
    return rates.withColumn("rank", F.row_number().over(w))


def numeric_long(df: DataFrame, numeric_cols: Sequence[str], target: str) -> DataFrame:
    """(feature, label, value) for every non-missing numeric value; NaN counts as missing."""
    long = df.select(
        F.col(target).cast("int").alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c)).alias("value")) for c in numeric_cols])
        ).alias("_kv"),
    ).select("_kv.feature", "label", "_kv.value")
    return long.where(F.col("value").isNotNull())


def _edge(lo: Column, hi: Column, bins: Column, i: Column) -> Column:
    return lo + i.cast("double") * (hi - lo) / bins.cast("double")


def class_histograms(
    df: DataFrame,
    numeric_cols: Sequence[str],
    target: str,
    shared_edges: bool = False,
    labels: Sequence[int] = (0, 1),
) -> DataFrame:
    """Equal-width counts per (feature, label, bin), empty bins included.

    ``bins = min(30, max(10, floor(sqrt(m))))`` with m the feature's
    non-missing count over both classes.  Edges are ``lo + i*(hi-lo)/bins``;
    a constant range is widened by 0.5 on each side; bin i holds
    ``edge_i <= x < edge_(i+1)`` and the last bin also holds the maximum.
    Per-class edges use each class's own range, and only classes with values
    get bins; shared edges use the range over both classes and give every
    label in ``labels`` a full set of bins.
    """
    long = numeric_long(df, numeric_cols, target)
    per_class = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("_m"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    w = Window.partitionBy("feature")
    ranges = per_class.select(
        "feature",
        "label",
        F.sum("_m").over(w).alias("m"),
        (F.min("_lo").over(w) if shared_edges else F.col("_lo")).alias("_lo"),
        (F.max("_hi").over(w) if shared_edges else F.col("_hi")).alias("_hi"),
    )
    if shared_edges:
        feats = ranges.select("feature", "m", "_lo", "_hi").distinct()
        ranges = feats.select("*", F.explode(F.array(*[F.lit(int(x)) for x in labels])).alias("label"))
    ranges = ranges.select(
        "feature",
        "label",
        F.least(F.lit(30), F.greatest(F.lit(10), F.floor(F.sqrt(F.col("m").cast("double"))).cast("int"))).alias("bins"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    )
    # The bin of a value: a first guess from the width, then checked against the edges.
    valued = long.join(F.broadcast(ranges), ["feature", "label"], "inner")
    lo, hi, bins, x = F.col("lo"), F.col("hi"), F.col("bins"), F.col("value")
    guess = F.least(bins - 1, F.greatest(F.lit(0), F.floor((x - lo) / (hi - lo) * bins).cast("int")))
    bin_ = (
        F.when((guess > 0) & (x < _edge(lo, hi, bins, guess)), guess - 1)
        .when((guess < bins - 1) & (x >= _edge(lo, hi, bins, guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = valued.groupBy("feature", "label", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = grid.join(counts, ["feature", "label", "bin"], "left").fillna(0, subset=["n"])
    return out.select(
        "feature",
        F.col("label").cast("int").alias("label"),
        F.col("bin").cast("int").alias("bin"),
        _edge(lo, hi, bins, F.col("bin")).alias("bin_lo"),
        _edge(lo, hi, bins, F.col("bin") + 1).alias("bin_hi"),
        F.col("n").cast("long").alias("n"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on rows where both are present.

    Null when fewer than two such rows exist or either column is constant
    over them; the diagonal is exactly 1 where defined; the matrix is exactly
    symmetric.  Each row is unpivoted into its unordered pairs and every pair
    aggregated at once (partially, before the shuffle), which keeps the
    aggregate small enough for generated code.
    """
    base = df.select(*[nan_to_null(F.col(c)).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = base.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
                    for a, b in pairs
                ]
            )
        )
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("k"),
        F.covar_pop("x", "y").alias("c"),
        F.stddev_pop("x").alias("sa"),
        F.stddev_pop("y").alias("sb"),
    )
    defined = (F.col("k") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("c") / (F.col("sa") * F.col("sb")))
    half = stats.select("a", "b", F.when(defined, value).alias("corr"))
    mirrored = half.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "corr")
    everything = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "a string, b string")
    return everything.join(half.unionByName(mirrored), ["a", "b"], "left")


def class_values(df: DataFrame, key: str, target: str, column: str, cls: int) -> DataFrame:
    """The non-missing values of one column for the rows of one class."""
    v = nan_to_null(F.col(column))
    return df.where(F.col(target) == cls).select(key, v.alias("value")).where(F.col("value").isNotNull())


def balanced_weights(df: DataFrame, target: str, label_alias: str | None = None) -> DataFrame:
    """Per label: n_class and weight = n / (2 * n_class)."""
    lab = label_alias or target
    counts = df.groupBy(F.col(target).cast("int").alias(lab)).agg(F.count(F.lit(1)).alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy())
    return counts.withColumn("weight", total.cast("double") / (F.col("n_class") * 2).cast("double"))


def elevated_segments(df: DataFrame, traits: Sequence[str], target: str, percent: int = 1) -> DataFrame:
    """Combinations of traits whose rate exceeds that of every wider combination.

    A segment holds at least ``percent`` of all rows.  Traits it leaves open are null; a
    row's null trait belongs to no value.  Adds n, churners, churn_rate, lift (against all
    rows) and rank.  The share bounds the segments that are compared, at any number of rows.
    """
    count = len(traits)
    total, positives = df.agg(F.count(F.lit(1)), F.sum(target)).first()
    cells = df.cube(*traits).agg(F.grouping_id().alias("open"), F.count(F.lit(1)).alias("n"), F.sum(target).cast("long").alias("churners"))
    is_open = {t: F.col("open").bitwiseAND(1 << (count - 1 - i)) != 0 for i, t in enumerate(traits)}
    whole = reduce(lambda a, b: a & b, [is_open[t] | F.col(t).isNotNull() for t in traits])
    segments = cells.where(whole & (F.col("n") * 100 >= total * percent)).withColumn("churn_rate", F.col("churners") / F.col("n"))
    segments = stored(segments, "segments")

    wider = segments.select(F.col("open").alias("_open"), F.col("churn_rate").alias("_rate"), *[F.col(t).alias(f"_{t}") for t in traits])
    more_open = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << count) - 1).cast("long")), lambda m: (m.bitwiseAND(F.col("open")) == F.col("open")) & (m != F.col("open")))
    narrowed = segments.withColumn("_open", F.explode(more_open))
    same = [
        F.when(F.col("s._open").bitwiseAND(1 << (count - 1 - i)) == 0, F.col(f"s.{t}")).eqNullSafe(F.col(f"w._{t}")) for i, t in enumerate(traits)
    ]
    pairs = narrowed.alias("s").join(wider.alias("w"), [F.col("s._open") == F.col("w._open"), *same])
    kept = pairs.groupBy(*[f"s.{c}" for c in segments.columns]).agg(F.max("_rate").alias("_most")).where("churn_rate > _most")
    order = Window.orderBy(F.col("churn_rate").desc())
    return kept.select(
        *traits, "n", "churners", "churn_rate", (F.col("churn_rate") / F.lit((positives or 0) / max(total, 1))).alias("lift"), F.rank().over(order).alias("rank")
    )
