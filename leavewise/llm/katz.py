"""Katz backoff: score texts by a word-pair model with Good-Turing discounts.

A seen pair (h, w) has the probability d(c) * c(h, w) / (c(h) + 1/2).  The
discount d is Good-Turing's for counts up to 5.  What a context leaves over goes
to its unseen words in proportion to their single-word probabilities, by a
weight a(h) with which the sum is exactly 1.  Single words are discounted
likewise, and what they leave over belongs to unknown words.

The recursion "the pair if seen, else a(h) * P(w)" is evaluated for every token
as a sum of logarithms: log P(w) + log a(h), and for seen pairs a correction
kept in the table of pairs.  So texts are joined once with the table of words and
once with the table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import by_row, mixed, stored
from leavewise.llm.words import word_hashes

START, END = np.uint64(1), np.uint64(2)
DISCOUNTED = 5


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word pairs of a batch of texts with their counts; a text begins with START and ends with END."""
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            texts = [np.concatenate(([START], h, [END])) for h in word_hashes(batch["text"].iloc[lo : lo + 1000])]
            if not texts:
                continue
            context, word = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
            pair, first, n = np.unique(_pair(context, word), return_index=True, return_counts=True)
            yield pd.DataFrame({"pair": pair.view(np.int64), "context": context[first].view(np.int64), "word": word[first].view(np.int64), "n": n})


def _by_text(kind: str):
    """For each text its distinct words, or word pairs, with their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part, ids, keys, counts = batch.iloc[lo : lo + 1000], [], [], []
                for doc_id, h in zip(part["doc_id"], word_hashes(part["text"])):
                    tokens = np.append(h, END)
                    if kind == "pair":
                        tokens = _pair(np.concatenate(([START], h)), tokens)
                    key, n = np.unique(tokens, return_counts=True)
                    ids.append(np.full(len(key), doc_id, np.int64))
                    keys.append(key)
                    counts.append(n)
                if keys:
                    yield pd.DataFrame({"doc_id": np.concatenate(ids), kind: np.concatenate(keys).view(np.int64), "n": np.concatenate(counts)})

    return run


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's discounts for the counts 1 to 5; where the sample is too small for them, r / (r + 1/2)."""
    n = [0, *(counts_of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    top = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 0.5))
    return out


def _discounted(counts: DataFrame) -> Column:
    """The count ``c`` after discounting, with discounts from the table's counts of counts."""
    found = {r["c"]: r["count"] for r in counts.where(F.col("c") <= DISCOUNTED + 1).groupBy("c").count().collect()}
    kept = F.array(*[F.lit(r * d) for r, d in enumerate(discounts(found), 1)])
    return F.when(F.col("c") <= DISCOUNTED, F.element_at(kept, F.col("c").cast("int"))).otherwise(F.col("c").cast("double"))


def fit(texts: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """The model of ``texts (text)``: tables of words and of pairs, and totals.

    Words: ``word, c, log_p, log_a``.  ``log_a`` is the weight of the word as a
    context; the start of a text is a row with ``c`` 0.  Pairs: ``pair,
    correction``.  Totals: ``tokens``, ``types`` and ``log_unknown``.
    """
    pairs = texts.select("text").mapInPandas(_counted, "pair long, context long, word long, n long")
    pairs = stored(pairs.groupBy("pair", "context", "word").agg(F.sum("n").alias("c")), "word-pairs")
    words = stored(pairs.groupBy("word").agg(F.sum("c").alias("c")), "words")
    totals = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    words = words.withColumn("p", _discounted(words) / (totals["tokens"] + 0.5))
    known = words.agg(F.coalesce(F.sum("p"), F.lit(0.0))).first()[0]

    kept = _discounted(pairs)
    with_p = stored(pairs.withColumn("kept", kept).join(words.select("word", "p"), "word"), "pairs-with-words")
    contexts = with_p.groupBy("context").agg(F.sum("c").alias("n"), F.sum("kept").alias("kept"), F.sum("p").alias("covered"))
    left_over = 1 - F.col("kept") / (F.col("n") + 0.5)
    contexts = contexts.select(F.col("context").alias("word"), "n", F.log10(left_over / (1 - F.col("covered"))).alias("log_a"))
    contexts = stored(contexts, "contexts")
    corrected = with_p.join(contexts.withColumnRenamed("word", "context"), "context").select(
        "pair", (F.log10(F.col("kept") / (F.col("n") + 0.5)) - F.log10("p") - F.col("log_a")).alias("correction")
    )
    table = words.join(contexts.select("word", "log_a"), "word", "full").select(
        "word", F.coalesce("c", F.lit(0)).alias("c"), F.log10("p").alias("log_p"), F.coalesce("log_a", F.lit(0.0)).alias("log_a")
    )
    return (
        stored(table, "word-model"),
        stored(corrected, "pair-model"),
        {"tokens": totals["tokens"], "types": totals["types"], "log_unknown": float(np.log10(1 - known))},
    )


def score(docs: DataFrame, model: tuple[DataFrame, DataFrame, dict[str, float]]) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for ``docs (doc_id, text)``.

    ``score`` is the model's log10 probability of the whole text and its end.
    ``base_score`` is that of single words with one added to each count.  A null
    or blank text is its end alone.  An empty training set knows no words.  Rows
    whose id is null or repeated are scored one by one.
    """
    return by_row(docs.select("doc_id", "text"), lambda rows: _score(rows, model))


def _score(docs: DataFrame, model: tuple[DataFrame, DataFrame, dict[str, float]]) -> DataFrame:
    words, pairs, totals = model
    start = words.where(F.col("word") == int(START)).first()
    start_weight = start["log_a"] if start else 0.0
    n, c = F.col("n"), F.coalesce("c", F.lit(0))
    smooth = float(totals["tokens"] + totals["types"] + 1)
    # Every word of a text is also the context of the next token; the end is not, and the start is one without being a word.
    by_word = docs.mapInPandas(_by_text("word"), "doc_id long, word long, n long").join(words, "word", "left")
    single = by_word.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(c > 0, n).otherwise(0)).alias("n_known"),
        F.sum(n * F.log10((c + 1) / F.lit(smooth))).alias("base_score"),
        F.sum(n * (F.coalesce("log_p", F.lit(totals["log_unknown"])) + F.coalesce("log_a", F.lit(0.0)))).alias("backed_off"),
    )
    seen = docs.mapInPandas(_by_text("pair"), "doc_id long, pair long, n long").join(pairs, "pair")
    corrected = seen.groupBy("doc_id").agg(F.sum(n * F.col("correction")).alias("correction"))
    return single.join(corrected, "doc_id", "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score",
        (F.col("backed_off") + start_weight + F.coalesce("correction", F.lit(0.0))).alias("score"),
    )
