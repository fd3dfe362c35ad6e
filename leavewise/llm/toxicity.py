"""Toxicity of texts, learned from confirmed toxic examples and unlabelled text.

Only some toxic documents are ever confirmed, and the rest of a corpus is mostly
but not wholly clean.  The classifier therefore takes the other documents as
unlabelled: their loss as negatives, less what the known share of toxic text
among them adds to it, estimates the loss on clean text.  Where that estimate
turns negative, the model has begun to memorise, and training steps back.

A text is described by which words and beginnings of words it holds, hashed into
buckets.  The model is a logistic regression in numpy over the buckets that are
clearly more common in toxic text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import mixed

BITS = 20
BEGINNINGS = (4, 5, 6, 7)
CHUNK_BYTES = 1 << 18


def _word_bytes() -> np.ndarray:
    """True for ASCII letters and for all bytes of other characters."""
    inside = np.zeros(256, bool)
    inside[65:91] = inside[97:123] = inside[128:] = True
    return inside


INSIDE = _word_bytes()
PLACES = mixed(np.arange(1, CHUNK_BYTES + 1, dtype=np.uint64)) | np.uint64(1)


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased bytes of many texts, or of a part of a long one, and the text each byte belongs to."""
    parts, rows, size = [], [], 0
    for i, text in enumerate(texts):
        b = text.encode("utf-8", "replace").lower() + b" " if isinstance(text, str) else b""
        at = 0
        while at < len(b):
            end = len(b) if len(b) - at <= CHUNK_BYTES else max(b.rfind(b" ", at, at + CHUNK_BYTES) + 1, 0) or at + CHUNK_BYTES
            parts.append(b[at:end])
            rows.append((i, end - at))
            size, at = size + end - at, end
            if size >= CHUNK_BYTES:
                yield np.frombuffer(b"".join(parts), np.uint8), np.repeat(*np.array(rows).T)
                parts, rows, size = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.repeat(*np.array(rows).T)


def word_buckets(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the texts and buckets of their words and beginnings of words, with repeats, in batches."""
    for b, rows in _pieces(texts):
        edges = np.flatnonzero(np.diff(INSIDE[b].astype(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        place = np.arange(len(b)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(b)]))))
        so_far = np.concatenate((np.zeros(1, np.uint64), np.cumsum((b.astype(np.uint64) + np.uint64(1)) * PLACES[place % CHUNK_BYTES], dtype=np.uint64)))
        for length in (0, *BEGINNINGS):
            long_enough = ends - starts > length
            first = starts[long_enough]
            last = first + length if length else ends[long_enough]
            value = mixed(so_far[last] - so_far[first] + np.uint64(length))
            yield rows[first], (value >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """A weight for each bucket, most of them 0, and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic; a bucket counts once, however often it occurs."""
        total, met = np.full(len(texts), self.constant), []
        for rows, buckets in word_buckets(texts):
            telling = self.weights[buckets] != 0
            met.append(np.unique((rows[telling].astype(np.int64) << BITS) + buckets[telling]))
        met = np.unique(np.concatenate(met)) if met else np.empty(0, np.int64)
        np.add.at(total, met >> BITS, self.weights[met & ((1 << BITS) - 1)])
        return 1 / (1 + np.exp(-total))


def bucket_sets(texts: Iterable[str | None], count: int) -> list[np.ndarray]:
    """The distinct buckets of each of ``count`` texts."""
    found: list[list[np.ndarray]] = [[] for _ in range(count)]
    for rows, buckets in word_buckets(texts):
        met = np.unique((rows.astype(np.int64) << BITS) + buckets)
        for i, own in zip(*_runs(met >> BITS, met & ((1 << BITS) - 1))):
            found[i].append(own)
    return [np.unique(np.concatenate(f)) if f else np.empty(0, np.int64) for f in found]


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each of the sorted ``keys`` once, and its values."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.split(values, first[1:])


def telling_buckets(toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, most: int) -> np.ndarray:
    """Buckets clearly more common in toxic than in unlabelled text, by counts of the texts that hold them."""
    expected = (unlabelled + 1) * n_toxic / (n_unlabelled + 1)
    surprise = (toxic - expected) / np.sqrt(expected)
    chosen = np.flatnonzero((toxic >= 3) & (toxic > 4 * expected) & (surprise > 5))
    return chosen[np.argsort(-surprise[chosen], kind="stable")[:most]]


def train(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Weights, then the constant, of the logistic model with the least non-negative risk.

    ``prior`` is the share of toxic texts among the unlabelled.  Both matrices have a
    row for each text and a column for each bucket.
    """
    p, u = (np.hstack([m, np.ones((len(m), 1), np.float32)]) for m in (toxic, unlabelled))
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        sure_p, sure_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        clean = u.T @ sure_u / len(u) - prior * (p.T @ sure_p) / len(p)
        gradient = prior * (p.T @ (sure_p - 1)) / len(p) + clean if clean_risk >= 0 else -clean
        gradient[:-1] += penalty * w[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def _examples(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """Bucket sets of the chosen documents; ``ids`` is small enough to be sent to every task."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"buckets": [s.astype("<i4").tobytes() for s in bucket_sets(b["text"], len(b))]})

    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return [np.frombuffer(r["buckets"], "<i4") for r in chosen.mapInPandas(described, "buckets binary").collect()]


def fit(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = 2_000, most_unlabelled: int = 8_000, most_buckets: int = 1_000
) -> ToxicityModel:
    """Train on ``docs (doc_id, text)``, of which ``toxic_ids (doc_id)`` are confirmed to be toxic.

    The examples are at most ``most_toxic`` confirmed and ``most_unlabelled`` other
    documents, chosen by a hash of their ids; of these, only bucket numbers reach the
    driver.  ``prior`` is the share of toxic text among all documents.  Null ids are
    left out.  Without confirmed examples, every text scores the prior.
    """

    def some(ids: DataFrame, most: int) -> DataFrame:
        return ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    prior = min(max(prior, 1e-3), 0.5)
    toxic, unlabelled = _examples(docs, some(toxic_ids, most_toxic)), _examples(docs, some(docs, most_unlabelled))
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    counts = [np.bincount(np.concatenate(sets), minlength=1 << BITS) for sets in (toxic, unlabelled)]
    chosen = telling_buckets(*counts, len(toxic), len(unlabelled), most_buckets)
    found = train(_matrix(toxic, chosen), _matrix(unlabelled, chosen), prior)
    weights[chosen] = found[:-1]
    return ToxicityModel(weights, float(found[-1]))


def _matrix(sets: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row for each set: 1 for the chosen buckets that it holds."""
    ordered = np.sort(chosen)
    column = np.argsort(chosen)
    rows = np.zeros((len(sets), len(chosen)), np.float32)
    for i, s in enumerate(sets):
        rows[i, column[np.isin(ordered, s, assume_unique=True)]] = 1
    return rows


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that the whole text is toxic.

    Empty and null texts score what the model gives a text without telling words.
    All other columns stay; one named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text)))
