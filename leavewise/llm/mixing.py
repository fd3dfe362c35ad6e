"""Mix sources by temperature: weights from tempered token shares, realised as whole and partial passes.

A source with token share p gets weight p^a / sum(p^a).  An exponent of 1 keeps
the natural shares and 0 makes all sources equal.  The exponent is found by
repeated section so that the mix reaches a target entropy, or so that no source
is repeated more often than allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.tables import stored

SECTIONS = 32
BLOCKS = 1024


def _at_exponents(shares: DataFrame, low: float, high: float) -> list:
    """Entropy and largest repetition at evenly spaced exponents, in one aggregation over the sources."""
    steps = F.array(*[F.lit(low + (high - low) * i / SECTIONS) for i in range(SECTIONS + 1)])
    power = F.exp(F.col("a") * F.col("log_ratio"))
    sums = (
        shares.select("log_ratio", F.explode(steps).alias("a"))
        .groupBy("a")
        .agg(F.sum(power).alias("z"), F.sum(power * F.col("a") * F.col("log_ratio")).alias("d"), F.min("log_ratio").alias("least"))
    )
    found = sums.select(
        "a", (F.log("z") - F.col("d") / F.col("z")).alias("entropy"), F.exp((F.col("a") - 1) * F.col("least")).alias("repeats")
    )
    return sorted(found.collect(), key=lambda r: r["a"])


def fit_exponent(totals: DataFrame, entropy_share: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target, to about 1e-7.

    ``totals`` has a row per source with its ``tokens``.  ``entropy_share`` is
    the mix's entropy as a share of the largest possible one.  ``max_repeats``
    is how often the smallest source may be read while the largest is read once.
    Both fall as the exponent grows, so the smallest exponent within the limits
    is the most even mix allowed.  Fewer than two sources give 1.
    """
    all_sources = totals.agg(F.count(F.lit(1)).alias("n"), F.max("tokens").alias("top")).first()
    if all_sources["n"] < 2:
        return 1.0
    shares = totals.select(F.log(F.col("tokens") / F.lit(all_sources["top"])).alias("log_ratio"))
    low, high = 0.0, 1.0
    for _ in range(5):
        steps = _at_exponents(shares, low, high)
        within = [
            (entropy_share is None or r["entropy"] <= entropy_share * math.log(all_sources["n"]) + 1e-9)
            and (max_repeats is None or r["repeats"] <= max_repeats + 1e-9)
            for r in steps
        ]
        if True not in within:
            return high
        first = within.index(True)
        if first == 0:
            return steps[0]["a"]
        low, high = steps[first - 1]["a"], steps[first]["a"]
    return high


def mixing_plan(totals: DataFrame, exponent: float, budget: int | None = None) -> DataFrame:
    """Per source: ``source_key, tokens, share, weight, budget, repeats``.

    Without a budget the mix is as large as it takes to read every source at
    least once in full, so that no document is left out.
    """
    tempered = totals.withColumn("power", F.pow(F.col("tokens").cast("double"), F.lit(float(exponent))))
    sums = tempered.agg(
        F.sum("tokens").alias("total"), F.sum("power").alias("z"), F.max(F.col("tokens") / F.col("power")).alias("once")
    ).first()
    z = sums["z"] or 1.0
    amount = float(budget) if budget is not None else z * (sums["once"] or 0.0)
    weight = F.col("power") / F.lit(z)
    return tempered.select(
        "source_key",
        "tokens",
        (F.col("tokens") / F.lit(sums["total"] or 1)).alias("share"),
        weight.alias("weight"),
        (weight * amount).alias("budget"),
        (weight * amount / F.col("tokens")).alias("repeats"),
    )


def mix_sources(
    docs: DataFrame,
    entropy_share: float | None = None,
    max_repeats: float | None = 4.0,
    budget: int | None = None,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The mixed corpus: a row for every reading of a document, with the input's columns.

    Adds ``mix_pass`` (0 for the first reading) and ``mix_order``; an input
    column of that name is replaced.  Each source is dealt into 1,024 blocks by
    a hash of the document id.  Every pass permutes the blocks anew.  Whole
    passes read all blocks; the last one reads blocks in its own order until the
    source's budget is met, to within half a block.  Sorting by ``mix_pass,
    mix_order`` gives the training order.

    A null source is a source of its own.  A document without words counts as
    one token.  Rows that repeat an id fall in one block.  An empty table stays
    empty.
    """
    keys = {
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_block": F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(BLOCKS)).cast("int"),
    }
    words = F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1))
    blocks = stored(
        docs.select(keys["_source"].alias("source_key"), keys["_block"].alias("block"), words.cast("long").alias("n"))
        .groupBy("source_key", "block")
        .agg(F.sum("n").alias("block_tokens")),
        "mixing-blocks",
    )
    totals = blocks.groupBy("source_key").agg(F.sum("block_tokens").alias("tokens"))
    plan = mixing_plan(totals, fit_exponent(totals, entropy_share, max_repeats), budget)

    # A source has 1,024 blocks at most, so this window stays small however large the source is.
    whole = F.floor(F.col("repeats") + 1e-9)
    last_order = F.xxhash64(F.lit(seed), whole, F.col("source_key"), F.col("block"))
    before = F.sum("block_tokens").over(Window.partitionBy("source_key").orderBy("last_order", "block")) - F.col("block_tokens") / 2
    readings = (
        blocks.join(plan, "source_key")
        .withColumn("last_order", last_order)
        .select(
            F.col("source_key").alias("_source"),
            F.col("block").alias("_block"),
            (whole + (before < F.col("budget") - whole * F.col("tokens")).cast("int")).cast("int").alias("_readings"),
        )
        .where("_readings > 0")
    )
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("mix_pass", "mix_order")]
    return (
        docs.withColumns(keys)
        .join(readings, ["_source", "_block"])
        .select(*columns, "_source", "_block", F.explode(F.sequence(F.lit(0), F.col("_readings") - 1)).alias("mix_pass"))
        .withColumn("mix_order", F.xxhash64(F.lit(seed), F.col("mix_pass").cast("long"), F.col("_source"), F.col("_block")))
        .drop("_source", "_block")
    )
