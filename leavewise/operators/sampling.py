"""Seeded, stratified splits and folds with exact per-class counts.

Randomness comes from a hash of the seed and the row key, never from
``rand()``: a row's assignment depends only on the seed and its key, not on
row order, partitioning or retries, and every engine with ``md5`` can
reproduce it.  Rows are ranked within each class by that hash (through the
bucketed ranking helper, so a class can be any size) and cut at quotas.

Quotas follow the usual stratified rule: hold out ``h = ceil(frac * n)``
rows, of which ``floor((2*h*P + n) / (2*n))`` are positive (the positive
share rounded half up).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.operators.ordering import rank_in_groups


def seeded_hash(seed: int, key: Column, salt: str = "") -> Column:
    """A 60-bit pseudo-random number from md5 of ``seed:salt:key``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def positives_share(h: int, n: int, P: int) -> int:
    """Positives among h held-out rows of n with P positives, rounded half up."""
    return (2 * h * P + n) // (2 * n) if n else 0


def split_quotas(n: int, P: int, holdout: float = 0.30, test_share: float = 0.50) -> dict:
    h = math.ceil(holdout * n)
    hp = positives_share(h, n, P)
    t = math.ceil(test_share * h)
    tp = positives_share(t, h, hp)
    return {"holdout": h, "holdout_pos": hp, "test": t, "test_pos": tp}


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: int = 42,
    holdout: float = 0.30,
    test_share: float = 0.50,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``split`` ('train', 'valid' or 'test') with exact per-class counts.

    ``key`` must be unique per row.  Held-out rows are the first quota of
    each class in hash order; of those, the first test quota are test.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(F.col(label).cast("int")).count().collect()}
    n, P = sum(counts.values()), counts.get(1, 0)
    q = split_quotas(n, P, holdout, test_share)
    held_pos, held_neg = q["holdout_pos"], q["holdout"] - q["holdout_pos"]
    test_pos, test_neg = q["test_pos"], q["test"] - q["test_pos"]
    ranked = rank_in_groups(
        df.withColumn("_h", seeded_hash(seed, F.col(key), "split")),
        [label],
        [("_h", True), (key, True)],
        "_r",
        partitions=partitions,
    ).drop("n")
    pos = F.col(label) == 1
    held = F.when(pos, F.col("_r") <= held_pos).otherwise(F.col("_r") <= held_neg)
    test = F.when(pos, F.col("_r") <= test_pos).otherwise(F.col("_r") <= test_neg)
    split = F.when(~held, F.lit("train")).when(test, F.lit("test")).otherwise(F.lit("valid"))
    return ranked.withColumn("split", split).drop("_h", "_r")


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Adds ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = rank_in_groups(
        df.withColumn("_h", seeded_hash(seed, F.col(key), "fold")),
        [label],
        [("_h", True), (key, True)],
        "_r",
        partitions=partitions,
    ).drop("n")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")
