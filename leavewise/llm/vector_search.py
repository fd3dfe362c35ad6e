"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt to the lists of their nearest centres.  A query scans the
lists of its nearest centres.  In a list, unit vectors are turned by a random
rotation, so that any block of columns holds a fair share of a distance.  The
scan adds up one block of columns after another and abandons a candidate as soon
as a hypothesis test on the partial distance says that it lies beyond the
query's k-th best.  Candidates that survive are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.tables import stored

LIST_ROWS = 1024
MAX_LISTS = 4096
BLOCK_ROWS = 4096
COLUMNS = 16
CONFIDENCE = 2.1
ROWS_AT_ONCE = 256


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rotation(size: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _nearest_centres(x: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each unit vector's ``count`` nearest centres, nearest first; works in blocks of rows."""
    found = []
    for lo in range(0, len(x), BLOCK_ROWS):
        near = -(x[lo : lo + BLOCK_ROWS] @ centres.T)
        some = np.argpartition(near, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(some, np.take_along_axis(near, some, axis=1).argsort(axis=1), axis=1))
    return np.concatenate(found) if found else np.empty((0, count), np.int64)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), lists, replace=len(sample) < lists)]
    for _ in range(rounds):
        nearest = _nearest_centres(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-30), sample[rng.choice(len(sample), lists)])
    return centres


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, share_found: float, queries: int = 1000, seed: int = 3) -> int:
    """How many of the nearest lists hold ``share_found`` of the true ``k`` nearest neighbours within the sample.

    Measured for at most ``queries`` rows of the sample.  Neighbours in a sample lie
    farther away than those among all rows, so the answer errs towards more lists.
    """
    chosen = np.random.default_rng(seed).permutation(len(sample))[:queries]
    home = _nearest_centres(sample, centres, 1)[:, 0]
    k, needed = min(k, len(sample) - 1), []
    for lo in range(0, len(chosen) if k > 0 else 0, 100):
        rows = chosen[lo : lo + 100]
        score = sample[rows] @ sample.T
        score[np.arange(len(rows)), rows] = -np.inf
        neighbours = np.argpartition(-score, k - 1, axis=1)[:, :k]
        place = _nearest_centres(sample[rows], centres, len(centres)).argsort(axis=1)
        needed.append(np.take_along_axis(place, home[neighbours], axis=1).ravel() + 1)
    return int(np.quantile(np.concatenate(needed), share_found, method="higher")) if needed else len(centres)


def _best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of ``query, id, score`` each query's ``k`` best, ties to the smaller id."""
    query, ids, score = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [c[rank < k] for c in (query, ids, score)]


def scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int) -> list[np.ndarray]:
    """``query number, id, cosine`` of each query's ``k`` nearest vectors among ``vectors``, itself excepted."""
    q, v = _unit(queries), _unit(vectors)
    q_turned, v_turned = (q @ turn).astype(np.float32), (v @ turn).astype(np.float32)
    size = q.shape[1]
    limit = np.full(len(q), np.inf)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for lo in range(0, len(v), ROWS_AT_ONCE):
        part = v_turned[lo : lo + ROWS_AT_ONCE]
        alive_q, alive_v = np.nonzero(query_ids[:, None] != ids[None, lo : lo + ROWS_AT_ONCE])
        distance = np.zeros(len(alive_q), np.float32)
        for first in range(0, size, COLUMNS):
            columns = slice(first, min(first + COLUMNS, size))
            if first == 0:
                a, b = q_turned[:, columns], part[:, columns]
                squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None] - 2 * a @ b.T
                distance += squares[alive_q, alive_v]
            else:
                distance += ((q_turned[alive_q, columns] - part[alive_v, columns]) ** 2).sum(axis=1)
            seen = columns.stop
            slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1 + 1e-4
            near = distance <= limit[alive_q] * slack + 1e-6
            alive_q, alive_v, distance = alive_q[near], alive_v[near], distance[near]
        score = np.einsum("ij,ij->i", q[alive_q], v[lo + alive_v])
        best = _best([best, [alive_q, ids[lo + alive_v], score]], k)
        full, counts = np.unique(best[0], return_counts=True)
        last = np.cumsum(counts) - 1
        limit[full[counts == k]] = 2 - 2 * best[2][last[counts == k]]
    return best


def nearest(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 5,
    share_found: float = 0.95,
    sample_rows: int = 100_000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows where ``is_query`` holds, the ``k`` nearest other rows by cosine.

    The index covers every row.  Only its centres are fitted to a sample, of
    about ``sample_rows`` rows.  There is a list for every 1,024 rows, up to 4,096
    lists.  A query scans as many lists as hold ``share_found`` of the true
    neighbours within that sample: few where vectors form clusters, most where they
    have none.  Large lists, and the queries of popular lists, are cut into blocks.

    Vectors that are null, zero or of another length than most, or that hold a
    null or a non-finite component, take no part.  Equal scores are ranked by id.
    With fewer than ``k`` other rows, all are returned.
    """
    x = F.col("v")
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists(x, lambda e: e != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("is_query"))
    rows = rows.where(usable & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = sizes["size"], sizes["count"]
    rows = rows.where(F.size("v") == size)
    lists = min(MAX_LISTS, -(-n // LIST_ROWS))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, sample_rows / n) * (1 << 30))
    sample = rows.where(place | (F.lit(n) <= sample_rows)).select("v").toArrow()["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    sample = _unit(sample)
    centres, turn = fit_centres(sample, lists), rotation(size)
    probes = lists_to_probe(sample, centres, k, share_found)

    def deal(probed: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if len(b):
                    near = _nearest_centres(_unit(np.stack(b["v"])), centres, probed)
                    yield b[["vec_id", "v"]].assign(lists=list(near.astype(np.int32)))

        return run

    dealt = "vec_id long, v array<double>, lists array<int>"
    placed = stored(rows.mapInPandas(deal(1), dealt).select("vec_id", "v", F.col("lists")[0].alias("list")), "vector-lists")
    asked = rows.where("is_query").mapInPandas(deal(probes), dealt).select("vec_id", "v", F.explode("lists").alias("list"))
    asked = stored(asked, "vector-queries")

    # At most 4,096 lists, so both tables of counts are small.
    blocks = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("blocks"))
    parts = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("parts"))
    cut = F.broadcast(blocks.join(parts, "list"))

    def spread(df: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other)
        return df.join(cut, "list").select("list", F.pmod(F.xxhash64("vec_id"), F.col(own_count)).alias(own), every, "vec_id", "v")

    left = spread(asked, "part", "parts", "block", "blocks").groupBy("list", "block", "part")
    right = spread(placed, "block", "blocks", "part", "parts").groupBy("list", "block", "part")

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = queries["vec_id"].to_numpy()
        at, near, score = scan(np.stack(queries["v"]), ids, np.stack(found["v"]), found["vec_id"].to_numpy(), turn, k)
        return pd.DataFrame({"query_id": ids[at], "vec_id": near, "score": score})

    hits = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
