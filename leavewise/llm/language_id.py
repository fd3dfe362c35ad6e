"""Language identification with a small convolutional network over bytes.

Text is cut into windows of fixed length.  Filters of several widths run over
the bytes of a window, the largest response of each filter is kept, and a
softmax layer gives the languages' probabilities.  The network is trained in
numpy on a bounded sample of labelled windows and applied to every window of a
text; the text's score is the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import mixed

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
WINDOWS_AT_ONCE = 512


def windows(text: bytes) -> np.ndarray:
    """All windows of a text, the last one filled up with spaces."""
    n = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW)


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` names the outputs."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        size = len(WIDTHS) * FILTERS
        return cls(
            languages,
            rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            [rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(size, np.float32),
            rng.normal(0, size**-0.5, (size, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def responses(self) -> list[np.ndarray]:
        """For each place in the widest filter, every filter's response to each of the 256 byte values."""
        tables = np.zeros((max(WIDTHS), 256, len(WIDTHS) * FILTERS), np.float32)
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            for k in range(width):
                tables[k, :, i * FILTERS : (i + 1) * FILTERS] = self.embedding @ weights[k]
        return list(tables)

    def responded(self, x: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Every filter's response at every place of each window."""
        n = WINDOW - max(WIDTHS) + 1
        total = tables[0][x[:, :n]]
        for k in range(1, len(tables)):
            total += tables[k][x[:, k : k + n]]
        return total

    def probabilities(self, x: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        largest = self.responded(x, tables).max(axis=1)
        return _softmax(np.maximum(largest + self.bias, 0) @ self.output + self.output_bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 64, seed: int = 5) -> ByteNetwork:
    """Fit the network to windows ``x`` with language numbers ``y`` by Adam on the cross-entropy."""
    net = ByteNetwork.start(languages, seed)
    rng = np.random.default_rng(seed)
    weights = [net.embedding, *net.filters, net.bias, net.output, net.output_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for lo in range(0, len(x), batch):
            rows = order[lo : lo + batch]
            for i, grad in enumerate(_gradients(net, x[rows], y[rows])):
                if i == 0:
                    step += 1
                first[i] += 0.1 * (grad - first[i])
                second[i] += 0.001 * (grad**2 - second[i])
                weights[i] -= 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients in the order embedding, filters, filter bias, output, output bias."""
    responses = net.responded(x, net.responses())
    at = responses.argmax(axis=1)
    hidden = np.maximum(responses.max(axis=1) + net.bias, 0)
    error = _softmax(hidden @ net.output + net.output_bias)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.output.T) * (hidden > 0)
    embedding, filters = np.zeros_like(net.embedding), [np.zeros_like(f) for f in net.filters]
    rows = np.arange(len(x))[:, None]
    for i, width in enumerate(WIDTHS):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        for k in range(width):
            bytes_there = x[rows, at[:, own] + k]
            filters[i][k] = np.einsum("nfe,nf->ef", net.embedding[bytes_there], back[:, own])
            np.add.at(embedding, bytes_there, back[:, own, None] * net.filters[i][k].T[None])
    return [embedding, *filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def training_windows(labelled: DataFrame, per_language: int, per_text: int, seed: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """About ``per_language`` windows of each language, at most ``per_text`` of any one text, taken anywhere in it."""
    ids = labelled.select("doc_id", "lang")
    counts = ids.groupBy("lang").count()
    share = F.lit(float(per_language) / per_text * 1.2) / F.col("count")
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Only ids are joined with the counts.  A few hundred per language are chosen, so no text is moved.
    few = ids.join(counts, "lang").where(place < F.greatest(share, F.lit(0.0))).select("doc_id").distinct()
    chosen = labelled.join(F.broadcast(few), "doc_id", "left_semi").select("doc_id", "lang", "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, lang, text in zip(b["doc_id"], b["lang"], b["text"]):
                x = windows(text.encode("utf-8", "replace"))
                order = np.argsort(mixed(np.arange(len(x), dtype=np.uint64) + np.uint64(doc_id % (1 << 40) << 20)))
                rows += [(lang, x[i].tobytes()) for i in order[:per_text]]
            yield pd.DataFrame(rows, columns=["lang", "window"])

    sample = chosen.mapInPandas(cut, "lang string, window binary").toPandas()
    languages = sorted(sample["lang"].unique())
    x = np.frombuffer(b"".join(map(bytes, sample["window"])), np.uint8).reshape(-1, WINDOW)
    return x, sample["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy(), languages


def fit(labelled: DataFrame, per_language: int = 2000, per_text: int = 4, seed: int = 5) -> ByteNetwork:
    """Train on ``labelled (doc_id, text, lang)``; rows with a null are left out.

    The sample is bounded by ``per_language`` windows for each language, about
    260 kB of text at the default.  A table without labelled text gives a network
    without languages, which answers ``und`` to everything.
    """
    labelled = labelled.select(F.col("doc_id").cast("long"), "text", "lang").where("doc_id is not null and lang is not null and trim(text) <> ''")
    x, y, languages = training_windows(labelled, per_language, per_text, seed)
    return train(x, y, languages) if languages else ByteNetwork.start(["und"], seed)


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), from every window of the whole text.

    A text that is null or has no letter is ``und`` with score 0.  All input
    columns stay; columns named like the new ones are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        tables = network.responses()
        found = [("und", 0.0)] * len(texts)
        held, x, size = [], [], 0

        def flush() -> None:
            every = np.concatenate(x)
            p = np.concatenate([network.probabilities(every[i : i + WINDOWS_AT_ONCE], tables) for i in range(0, len(every), WINDOWS_AT_ONCE)])
            ends = np.cumsum([len(w) for w in x])
            for i, mean in zip(held, np.add.reduceat(p, np.concatenate(([0], ends[:-1])), axis=0) / np.diff(ends, prepend=0)[:, None]):
                best = int(mean.argmax())
                found[i] = (network.languages[best], min(1.0, float(mean[best])))

        for i, t in enumerate(texts):
            if t is None or not any(map(str.isalpha, t)):
                continue
            held.append(i)
            x.append(windows(t.encode("utf-8", "replace")))
            size += len(x[-1])
            if size >= 16 * WINDOWS_AT_ONCE:
                flush()
                held, x, size = [], [], 0
        if held:
            flush()
        return pd.DataFrame(found, columns=["lang", "score"])

    return docs.withColumn("_found", predicted(F.col(text))).withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")
