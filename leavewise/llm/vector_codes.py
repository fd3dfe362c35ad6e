"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Components become integers, so that every distance, mean and tie is exact.  The
nearest entry is found with a geometric access tree: some entries are split
points, each other entry belongs to its nearest split point, and every split
point knows how near and how far the entries of each such group are.  By the
triangle inequality, the distances from a vector to the split points rule out
whole groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.session import stored

SCALE = 1024
SPLIT_POINTS = 8
# Groups are ruled out only beyond this relative margin, far above the rounding of square roots.
MARGIN = 1e-12
ROWS_AT_ONCE = 8192


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of ``a`` and ``b``."""
    largest = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    if a.shape[1] * largest**2 < 1 << 53:
        # Every sum is a whole number that a double holds exactly.
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)


class AccessTree:
    """Nearest entry of a codebook; among equally near ones, the first."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        chosen, nearest = [0], squared_distances(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < min(SPLIT_POINTS, len(members)):
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
        self.numbers, self.points, self.groups = members[chosen], entries[members[chosen]], []
        rest = np.delete(members, chosen)
        if len(rest):
            away = squared_distances(entries[rest], self.points)
            owner = away.argmin(axis=1)
            for i in np.unique(owner):
                ranges = np.sqrt(away[owner == i])
                self.groups.append((ranges.min(axis=0), ranges.max(axis=0), AccessTree(entries, rest[owner == i])))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the nearest entries and squared distances to them."""
        best, number = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), np.iinfo(np.int64).max)
        self._improve(x, np.arange(len(x)), best, number)
        return number, best

    def _improve(self, x: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        away = squared_distances(x[rows], self.points)
        for i, n in enumerate(self.numbers):
            better = (away[:, i] < best[rows]) | ((away[:, i] == best[rows]) & (n < number[rows]))
            best[rows[better]], number[rows[better]] = away[better, i], n
        away = np.sqrt(away)
        for near, far, group in self.groups:
            reach = np.sqrt(best[rows])[:, None]
            too_far = (near * (1 - MARGIN) > (away + reach) * (1 + MARGIN)) | (away * (1 - MARGIN) > (far + reach) * (1 + MARGIN))
            left = rows[~too_far.any(axis=1)]
            if len(left):
                group._improve(x, left, best, number)


def _parts(batch: pa.RecordBatch, width: int, parts: int) -> Iterator[np.ndarray]:
    """The batch's vectors as integers, in the shape (part, row, component), some thousand rows at a time."""
    x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    for at in range(0, len(x), ROWS_AT_ONCE):
        whole = np.floor(x[at : at + ROWS_AT_ONCE].astype(np.float64) * SCALE).astype(np.int64)
        yield whole.reshape(len(whole), parts, -1).swapaxes(0, 1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the vector parts nearest to it; unused entries stay."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree(c) for c in codebooks]
        n, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for x in _parts(batch, parts * size, parts):
                for p in range(parts):
                    number, _ = trees[p].nearest(x[p])
                    n[p] += np.bincount(number, minlength=entries)
                    np.add.at(sums[p], number, x[p])
        part, entry = np.nonzero(n)
        rows = {"part": part, "entry": entry, "n": n[part, entry], "sums": list(sums[part, entry])}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows), pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]), preserve_index=False)

    partial = vectors.select("vector").mapInArrow(add, "part long, entry long, n long, sums array<long>")
    moved = codebooks.copy()
    for part, entry, n, *sums in partial.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(size)]).collect():
        moved[part, entry] = np.array(sums) // n
    return moved


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds neither nulls nor NaN nor infinities."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks in the shape (part, entry, component), from all of ``vectors (vec_id, vector)``.

    They start as the vectors with the smallest ids.  Each round assigns every
    vector part to its nearest entry and moves the entries to their parts' means.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([r["vector"] for r in first], np.float64) * SCALE).astype(np.int64)
    codebooks = start.reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what the code stands for."""
    parts, entries, size = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree(c) for c in codebooks]
        for batch in batches:
            codes, errors = [], []
            for x in _parts(batch, parts * size, parts):
                found = [tree.nearest(part) for tree, part in zip(trees, x)]
                codes += [row.tobytes().hex() for row in np.stack([n for n, _ in found], axis=1).astype(np.uint8)]
                errors.append(sum(e for _, e in found))
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "vector"]
            names = [n for n in batch.schema.names if n != "vector"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(codes, pa.string()), pa.array(np.concatenate(errors) if errors else [], pa.int64())], [*names, "code", "error"])

    kept = vectors.drop("vector").schema.add("code", "string").add("error", "long")
    return vectors.mapInArrow(assign, kept)


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """Digest of all entries' components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``label_error`` is the total error of the vectors with the same label; null
    labels count as one.  Vectors that are null or hold a null, NaN or infinity are
    left out, and so are those whose length differs from that of the vector with
    the smallest id.  That length must be a multiple of ``parts``, and squared
    distances must fit into 64 bits.  Rows that repeat an id are all encoded.
    """
    rows = usable(vectors, vector).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").first()
    schema = "vec_id long, label int, code string, error long, label_error long, codebooks_sha256 string"
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == len(first["vector"]))
    codebooks = fit(rows, parts, entries, rounds)
    coded = stored(encode(rows, codebooks), "vector-codes")
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of").withColumn("codebooks_sha256", F.lit(codebooks_sha256(codebooks)))
