"""Draw the documents that most resemble a target collection.

Texts are described by their runs of one to three words, hashed into a fixed
number of buckets with CRC-32.  A bucket gains weight when the target uses it
more than the corpus does; a document's weight is the sum over its runs.  Seeded
Gumbel noise turns the highest scores into a draw without replacement.

CRC-32 is linear but for a constant of the length: each byte adds a value that
depends only on itself and on its distance from the end.  These values come from
a table and are combined with exclusive or, over all runs of many texts at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.ordering import running_totals
from leavewise.session import stored

LONGEST_RUN = 3
SPAN = 128
WORDS_AT_ONCE = 50_000
# A-Z become a-z; all ASCII characters but letters and digits separate words.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _contributions() -> np.ndarray:
    """What each byte adds to a CRC-32, by distance from the end (1: last byte; 0: none) and value."""
    table = np.zeros((SPAN + 1, 256), np.uint32)
    table[1] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(2, SPAN + 1):
        before = table[distance - 1]
        table[distance] = (before >> 8) ^ table[1][before & 255]
    return table


CONTRIBUTIONS = _contributions()
OF_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(SPAN + 1)], np.uint32)


def _folded(b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The contributions of long spans, block by block: the value so far joins the next block's first four bytes."""
    blocks = -(-(ends - starts) // SPAN)
    value = np.zeros(len(starts), np.uint32)
    for left in range(int(blocks.max(initial=0)), 0, -1):
        now = np.flatnonzero(blocks >= left)
        at = (ends[now] - left * SPAN)[:, None] + np.arange(SPAN)
        block = np.where(at >= starts[now, None], b[at], 0)
        block[:, :4] ^= value[now].astype("<u4").view(np.uint8).reshape(-1, 4)
        value[now] = np.bitwise_xor.reduce(CONTRIBUTIONS[np.arange(SPAN, 0, -1), block], axis=1)
    return value


def _hashed(words: list[bytes], rows: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and CRC-32s of the runs that end in an own word and stay within one row."""
    b = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(b == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    from_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(b))
    # For each word, its own bytes' part in the runs that end with it, one word later and two words later.
    parts = []
    for later in range(min(LONGEST_RUN, len(words))):
        gap = np.zeros_like(ends)
        gap[: len(ends) - later] = ends[later:] - ends[: len(ends) - later]
        distance = np.minimum(from_end + np.repeat(gap, np.diff(ends, prepend=-1)), SPAN)
        parts.append(np.bitwise_xor.reduceat(CONTRIBUTIONS.ravel()[distance * 256 + b], starts))
        value = parts[0][later:].copy()
        for k in range(1, later + 1):
            value ^= parts[k][later - k : len(ends) - k]
        first, last = starts[: len(ends) - later], ends[later:]
        whole = (rows[: len(ends) - later] == rows[later:]) & own[later:]
        size = last - first
        constant = OF_ZEROS[np.minimum(size, SPAN)]
        long = np.flatnonzero(whole & (size > SPAN))
        if len(long):
            value[long] = _folded(b, first[long], last[long])
            sizes, which = np.unique(size[long], return_inverse=True)
            constant[long] = np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)[which]
        yield rows[later:][whole], (value ^ constant)[whole]


def run_hashes(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the texts and CRC-32s of all their runs of one to three words, in batches.

    Null texts have none.  A long text is read in pieces; each repeats the two
    words before it, whose own runs aren't counted again.
    """
    words, rows, own = [], [], []
    for i, text in enumerate(texts):
        found = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if isinstance(text, str) else []
        for at in range(0, len(found), WORDS_AT_ONCE):
            known = min(at, LONGEST_RUN - 1)
            piece = found[at - known : at + WORDS_AT_ONCE]
            words += piece
            rows.append(np.full(len(piece), i))
            own.append(np.arange(len(piece)) >= known)
            if len(words) >= WORDS_AT_ONCE:
                yield from _hashed(words, np.concatenate(rows), np.concatenate(own))
                words, rows, own = [], [], []
    if words:
        yield from _hashed(words, np.concatenate(rows), np.concatenate(own))


def bucket_counts(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts.  Each task sends one number for each bucket it met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for _, hashes in run_hashes(b["text"]):
                total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    partial = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets)))) for s, t in zip(corpus.astype(float), target.astype(float))],
        np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; a text without words weighs 0."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        found = np.zeros((3, len(texts)), np.int64)
        for i, (rows, hashes) in enumerate(run_hashes(texts)):
            found[1] += np.bincount(rows, minlength=len(texts))
            np.add.at(found[2], rows, gain[hashes % np.uint32(len(gain))])
        # n words have n runs of one, n - 1 of two and n - 2 of three.
        found[0] = np.where(found[1] > 3, (found[1] + 3) // 3, (found[1] + 1) // 2)
        return pd.DataFrame(dict(zip(("n_words", "n_features", "weight"), found)))

    return docs.select(F.col(doc_id).alias("doc_id"), weighed(F.col(text)).alias("w")).select("doc_id", "w.*")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``rank`` counts the drawn documents from 1, highest score first, ties by
    ``doc_id`` (nulls last); it is null for those not drawn.  ``percent`` of the
    documents with at least ``min_words`` words are drawn, rounded down.  Rows that
    repeat an id are documents of their own.  Null texts have no words.
    """
    gain = gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, text))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weigh(docs, gain, doc_id, text).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = stored(scored.withColumn("place", F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))), "resampling-scores")
    enough = F.col("n_words") >= min_words
    ranked = running_totals(scored, [], [("score", False), ("place", True)], {"drawn": enough.cast("long")})
    chosen = enough & (F.col("drawn") <= F.floor(F.col("drawn_total") * percent / 100))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(chosen, F.col("drawn")).alias("rank"))
