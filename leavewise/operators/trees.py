"""Decision trees over binned features: gradient boosting and random forests.

Feature values are put into at most 255 bins by their quantiles, once per
training set, and kept as bytes in blocks of about 20,000 rows.

Boosting keeps the rows and their margins cached.  For every level of a tree,
one job adds up histograms, from which the splits follow.  Only histograms and
trees travel, whatever the number of rows.  Models with different settings grow
side by side, so that one job serves them all.  Features with few bins are
counted together, and of two siblings only the one with fewer rows is counted.

A forest first splits nodes of more than ``BRANCH_ROWS`` sampled rows by counts
that all blocks add up.  The rows are then shuffled by tree and branch, and
each branch is finished where its rows are, all nodes of a level at once.
Forests that differ only in their size and depth are cut out of one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLOCK_ROWS = 20_000
BRANCH_ROWS = 200_000
SUMMARY_VALUES = 1_000
# After so many rounds the margins are computed from the trees again, which keeps their lineage short.
ROUNDS_BETWEEN_REPLAYS = 20
TREE = "tree int, node int, feature binary, bin binary, left binary, value binary"
# A leaf's children are itself: no bin lies above 255.
NODE_TYPES = {"feature": np.uint16, "bin": np.uint8, "left": np.int32, "value": np.float32}


@dataclass
class Binned:
    """Rows as bytes: ``bins`` (features x rows) and ``label`` per ``block``; ``edges`` are the upper ends of bins."""

    blocks: DataFrame
    edges: list[np.ndarray]
    rows: int


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray] | None:
    found = [(_matrix(b.column("x")), b.column("label").to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
    return tuple(np.concatenate(part) for part in zip(*found)) if found else None


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature's distinct values with their counts; evenly spaced ranks where there are too many."""
    found = _read(batches)
    for f in range(found[0].shape[1] if found else 0):
        values, counts = np.unique(found[0][:, f], return_counts=True)
        if len(values) > SUMMARY_VALUES:
            up_to = np.cumsum(counts)
            ranks = np.linspace(1, up_to[-1], SUMMARY_VALUES).astype(np.int64)
            places = np.unique(np.searchsorted(up_to, ranks))
            values, counts = values[places], np.diff(up_to[places], prepend=0)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(np.full(len(values), f, np.int32)), "value": values, "times": counts})


def _edges(summary: pd.DataFrame, max_bins: int) -> pd.DataFrame:
    """Midpoints between neighbouring values, or between quantiles where there are more values than bins."""
    times = summary.groupby("value")["times"].sum().sort_index()
    values = times.index.to_numpy()
    if len(values) > max_bins:
        up_to = np.cumsum(times.to_numpy())
        values = values[np.unique(np.searchsorted(up_to, np.linspace(1, up_to[-1], max_bins)))]
    return pd.DataFrame({"feature": [summary["feature"].iloc[0]], "edges": [(values[:-1] + values[1:]) / 2]})


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, features x rows."""
    return np.stack([np.searchsorted(e, x[:, f], "left").astype(np.uint8) for f, e in enumerate(edges)])


def bin_rows(data: DataFrame, n_features: int, max_bins: int = 255) -> Binned:
    """Bin the columns ``features`` and ``label`` of ``data``; equal rows in any order give equal blocks."""
    total = data.count()
    key = data.columns[0]
    parts = max(1, math.ceil(total / BLOCK_ROWS))
    rows = data.select(key, vector_to_array("features").alias("x"), "label").repartition(parts, key, "x").select("x", "label")
    summaries = rows.mapInArrow(_summaries, "feature int, value double, times long")
    found = summaries.groupBy("feature").applyInPandas(lambda s: _edges(s, max_bins), "feature int, edges array<double>").collect()
    by_feature = {r.feature: np.array(r.edges, dtype=np.float64) for r in found}
    edges = [by_feature.get(f, np.empty(0)) for f in range(n_features)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _read(batches)
        if found:
            bins, label = to_bins(found[0], edges), found[1].astype(np.uint8)
            order = np.lexsort((label, *bins))
            block = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bins": [bins[:, order].tobytes()], "label": [label[order].tobytes()]})

    blocks = rows.mapInArrow(pack, "block int, bins binary, label binary").persist(StorageLevel.MEMORY_AND_DISK)
    return Binned(blocks, edges, total)


def _unpack(bins: bytes, label: bytes) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(label, np.uint8)
    return np.frombuffer(bins, np.uint8).reshape(-1, len(y)), y


class _Nodes:
    """A tree that grows: one entry per node; a split node's right child follows its left one."""

    def __init__(self, value: float):
        self.feature, self.bin, self.left, self.value = (np.array([v], t) for v, t in zip((0, 255, 0, value), NODE_TYPES.values()))

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Split ``nodes``; ``values`` holds both children's values. Returns the left children."""
        size, count = len(self.left), len(nodes)
        left = size + 2 * np.arange(count)
        self.feature[nodes], self.bin[nodes], self.left[nodes] = feature, cut, left
        self.feature = np.concatenate([self.feature, np.zeros(2 * count, np.uint16)])
        self.bin = np.concatenate([self.bin, np.full(2 * count, 255, np.uint8)])
        self.left = np.concatenate([self.left, np.arange(size, size + 2 * count, dtype=np.int32)])
        self.value = np.concatenate([self.value, values.reshape(-1)])
        return left

    def step(self, bins: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the rows at nodes ``at`` go next; rows at leaves stay."""
        return self.left[at] + (bins[self.feature[at], rows] > self.bin[at])

    def inner(self) -> np.ndarray:
        """Whether each node is split."""
        return self.left != np.arange(len(self.left))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Each row's leaf."""
        count, inner = bins.shape[1], self.inner()
        at = np.zeros(count, np.int64)
        if not inner[0]:
            return at
        flat, first, left = bins.reshape(-1), self.feature.astype(np.int64) * count, self.left.astype(np.int64)
        rows, now = np.arange(count), at
        while len(rows):
            now = left.take(now) + (flat.take(first.take(now) + rows) > self.bin.take(now))
            going = inner.take(now)
            if 2 * np.count_nonzero(going) <= len(rows):
                at[rows] = now
                rows, now = rows[going], now[going]
        return at

    def up_to(self, depth: int) -> _Nodes:
        """The tree without the nodes below ``depth``."""
        keep, level, inner = [np.array([0])], np.array([0]), self.inner()
        for _ in range(depth):
            level = level[inner[level]]
            if not len(level):
                return self
            level = np.stack([self.left[level], self.left[level] + 1], axis=1).reshape(-1)
            keep.append(level)
        kept, cut = np.concatenate(keep), _Nodes(0.0)
        place = np.zeros(len(self.left), np.int32)
        place[kept] = np.arange(len(kept))
        cut.feature, cut.bin, cut.left, cut.value = self.feature[kept], self.bin[kept], place[self.left[kept]], self.value[kept]
        ends = np.arange(len(kept) - len(level), len(kept))
        cut.bin[ends], cut.left[ends] = 255, ends
        return cut

    def row(self, tree: int, node: int = 0) -> dict:
        return {"tree": tree, "node": node, **{c: getattr(self, c).astype(t).tobytes() for c, t in NODE_TYPES.items()}}

    @classmethod
    def of(cls, row) -> _Nodes:
        nodes = cls(0.0)
        for c, t in NODE_TYPES.items():
            setattr(nodes, c, np.frombuffer(row[c], t).copy())
        return nodes


# Boosting


class _Packs:
    """Features with few bins share a byte: ``codes`` has one row for each pack of features."""

    def __init__(self, sizes: list[int]):
        self.features, self.sizes = [], []
        for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
            fits = [i for i, size in enumerate(self.sizes) if size * sizes[f] <= 256]
            if fits:
                self.features[fits[0]].append(f)
                self.sizes[fits[0]] *= sizes[f]
            else:
                self.features.append([f])
                self.sizes.append(sizes[f])
        self.bins = sizes
        self.starts = np.cumsum([0, *self.sizes])

    def codes(self, bins: np.ndarray) -> np.ndarray:
        shapes = [[self.bins[f] for f in pack] for pack in self.features]
        return np.stack([np.ravel_multi_index(tuple(bins[pack]), shape).astype(np.uint8) for pack, shape in zip(self.features, shapes)])

    def unpacked(self, codes: np.ndarray) -> np.ndarray:
        bins = np.empty((len(self.bins), codes.shape[1]), np.uint8)
        for pack, code in zip(self.features, codes):
            bins[pack] = np.unravel_index(code.astype(np.int64), [self.bins[f] for f in pack])
        return bins

    def by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Histograms over packs as histograms over features, side by side."""
        found = {}
        for pack, start, end in zip(self.features, self.starts, self.starts[1:]):
            joint = sums[:, :, start:end].reshape(*sums.shape[:2], *[self.bins[f] for f in pack])
            for i, f in enumerate(pack):
                found[f] = joint.sum(axis=tuple(2 + j for j in range(len(pack)) if j != i))
        return np.concatenate([found[f] for f in range(len(self.bins))], axis=2)


class _LeafFinder:
    """Finds the leaves of many rows without walking down the tree.

    Each feature value rules out the leaves on the other sides of the splits on
    this feature.  What all values leave is the row's leaf, one bit of 64.
    """

    def __init__(self, tree: _Nodes, packs: _Packs):
        self.tree, self.packs, inner = tree, packs, tree.inner()
        self.leaf = np.flatnonzero(~inner)
        self.tables = None
        if len(self.leaf) > 64:
            return
        below = np.zeros(len(tree.left), np.uint64)
        below[self.leaf] = np.uint64(1) << np.arange(len(self.leaf), dtype=np.uint64)
        masks = [np.full(size, below.sum(), np.uint64) for size in packs.bins]
        for node in np.flatnonzero(inner)[::-1]:  # children follow their parents
            left, right, cut = below[tree.left[node]], below[tree.left[node] + 1], int(tree.bin[node]) + 1
            below[node] = left | right
            masks[tree.feature[node]][:cut] &= ~right
            masks[tree.feature[node]][cut:] &= ~left
        split_on = set(tree.feature[inner].tolist())
        self.tables = []
        for i, pack in enumerate(packs.features):
            if split_on & set(pack):
                table = masks[pack[0]]
                for f in pack[1:]:
                    table = (table[:, None] & masks[f]).reshape(-1)
                self.tables.append((i, table))

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if self.tables is None:
            return self.tree.leaves(self.packs.unpacked(codes))
        if not self.tables:
            return np.zeros(codes.shape[1], np.int64)
        left = None
        for i, table in self.tables:
            found = table.take(codes[i])
            left = found if left is None else np.bitwise_and(left, found, out=left)
        return self.leaf.take(np.frexp(left.astype(np.float64))[1] - 1)


def _with_margins(blocks, trees: list[list[_Nodes]], packs: _Packs):
    """Add each model's new trees to its margins."""
    finders = [[(_LeafFinder(t, packs), t.value.astype(np.float64)) for t in model] for model in trees]
    for codes, y, margins in blocks:
        yield codes, y, np.stack([margin + sum(value.take(find(codes)) for find, value in model) for margin, model in zip(margins, finders)])


def _histograms(blocks, trees: list[_Nodes], wanted: list[np.ndarray], packs: _Packs):
    """Count, slope and curvature of the loss by wanted node and code; the nodes of all models follow each other."""
    total = np.zeros((3, sum(map(len, wanted)), packs.starts[-1]))
    finders = [_LeafFinder(t, packs) for t in trees]
    for codes, y, margins in blocks:
        first = 0
        for tree, nodes, find, margin in zip(trees, wanted, finders, margins):
            if not len(nodes):
                continue
            place = np.full(len(tree.left), -1)
            place[nodes] = np.arange(len(nodes))
            here = place.take(find(codes))
            rows = np.flatnonzero(here >= 0)
            here, p = here.take(rows), 1 / (1 + np.exp(-margin.take(rows)))
            slope, curve = p - y.take(rows), p * (1 - p)
            for code, size, start in zip(codes, packs.sizes, packs.starts):
                cells = here * size + code.take(rows)
                for kind, weights in enumerate((None, slope, curve)):
                    total[kind, first : first + len(nodes), start : start + size] += np.bincount(cells, weights, len(nodes) * size).reshape(-1, size)
            first += len(nodes)
    yield total


def _histogram_splits(sums: np.ndarray, sizes: list[int], min_leaf: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best gain, feature, bin and left sums per node, from (count, gradient, curvature) x node x bin."""
    starts = np.cumsum([0, *sizes])
    whole = sums[:, :, : sizes[0]].sum(axis=2)
    left = np.concatenate([np.cumsum(sums[:, :, a:b], axis=2) for a, b in zip(starts, starts[1:])], axis=2)
    right = whole[:, :, None] - left
    # Behind a feature's last bin nothing is left, so no split is allowed there.
    allowed = (np.minimum(left[0], right[0]) >= np.maximum(min_leaf, 1)[:, None]) & (np.minimum(left[2], right[2]) >= 1e-3)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left[1] ** 2 / left[2] + right[1] ** 2 / right[2] - (whole[1] ** 2 / whole[2])[:, None]
    gains = np.where(allowed, gains, 0.0)
    # Of equal gains the first counts, whatever the rounding.
    cell = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-12)).argmax(axis=1)
    nodes = np.arange(len(cell))
    gain, feature = gains[nodes, cell], np.searchsorted(starts, cell, "right") - 1
    return np.where(gain > 1e-12, gain, 0.0), feature, cell - starts[feature], left[:, nodes, cell], whole


class _Growing:
    """A boosted model that grows: its trees, the current tree and the histograms of that tree's open nodes."""

    def __init__(self, start: float, rounds: int, rate: float, max_leaves: int, min_leaf: int):
        self.trees, self.rounds, self.rate, self.max_leaves, self.min_leaf = [_Nodes(start)], rounds, rate, max_leaves, min_leaf
        self.done = rounds < 1

    def begin(self) -> None:
        self.tree, self.leaves = _Nodes(0.0), 1
        self.open = np.array([0] if not self.done and self.max_leaves > 1 else [], int)
        self.counted, self.parents = np.ones(len(self.open), bool), None

    def wanted(self) -> np.ndarray:
        """The open nodes to count; their siblings follow from the parents."""
        return self.open[self.counted]

    def complete(self, sums: np.ndarray) -> np.ndarray:
        if self.parents is None:
            return sums
        every = np.empty((3, len(self.open), sums.shape[2]))
        every[:, self.counted], every[:, ~self.counted] = sums, self.parents - sums
        return every

    def split(self, sums: np.ndarray, gain, feature, cut, left, whole) -> None:
        """Split the open nodes that gain most, as far as the leaves go."""
        chosen = np.sort(np.argsort(-gain, kind="stable")[: min(self.max_leaves - self.leaves, int((gain > 0).sum()))])
        children = np.stack([left[:, chosen], whole[:, chosen] - left[:, chosen]], axis=2)
        first = self.tree.split(self.open[chosen], feature[chosen], cut[chosen], -self.rate * children[1] / children[2])
        self.leaves += len(chosen)
        self.open = np.stack([first, first + 1], axis=1).reshape(-1) if self.leaves < self.max_leaves else first[:0]
        fewer = children[0, :, 0] <= children[0, :, 1]
        self.counted = np.stack([fewer, ~fewer], axis=1).reshape(-1)[: len(self.open)]
        self.parents = sums[:, chosen]

    def end(self) -> None:
        """Keep the tree; a model whose tree has no split is complete."""
        if not self.done and self.leaves > 1:
            self.trees.append(self.tree)
        self.done = self.done or self.leaves == 1 or len(self.trees) > self.rounds


def boost(binned: Binned, *, rounds: int, rate: float, max_leaves: int, min_leaf: int) -> TreeModel:
    """Boosted trees with log loss.

    A tree grows level by level until it has ``max_leaves`` leaves; where a level has
    more splits than leaves are left, those that gain most come first.
    """
    return boost_all(binned, [{"rounds": rounds, "rate": rate, "max_leaves": max_leaves, "min_leaf": min_leaf}])[0]


def boost_all(binned: Binned, settings: list[dict]) -> list[TreeModel]:
    """A model as from :func:`boost` for each of ``settings``, all grown side by side."""
    sizes = [len(e) + 1 for e in binned.edges]
    packs = _Packs(sizes)
    parts = max(1, min(math.ceil(binned.rows / BLOCK_ROWS), binned.blocks.sparkSession.sparkContext.defaultParallelism))

    def packed(rows):
        for r in sorted(rows, key=lambda r: r.block):
            bins, y = _unpack(r.bins, r.label)
            yield packs.codes(bins), y, np.zeros((len(settings), len(y)))

    placed = binned.blocks.repartitionById(parts, (F.col("block") % parts).cast("int")).rdd.mapPartitions(packed).persist(StorageLevel.MEMORY_AND_DISK)
    count, positive = np.sum(placed.map(lambda b: (len(b[1]), int(b[1].sum()))).collect(), axis=0)
    share = min(max(positive / count, 1e-9), 1 - 1e-9)
    models, state, i = [_Growing(math.log(share / (1 - share)), **s) for s in settings], placed, 0
    while not all(m.done for m in models):
        replay = i % ROUNDS_BETWEEN_REPLAYS == 0
        news = [m.trees if replay else m.trees[i:] for m in models]
        before, start = state, placed if replay else state
        state = start.mapPartitions(lambda blocks, news=[list(n) for n in news]: _with_margins(blocks, news, packs)).persist(StorageLevel.MEMORY_AND_DISK)
        for m in models:
            m.begin()
        while any(len(m.open) for m in models):
            trees, wanted = [m.tree for m in models], [m.wanted() for m in models]
            found = state.mapPartitions(lambda blocks, t=trees, w=wanted: _histograms(blocks, t, w, packs)).reduce(np.add)
            growing = [m for m in models if len(m.open)]
            ends = np.cumsum([len(w) for w in wanted if len(w)])
            sums = [m.complete(s) for m, s in zip(growing, np.split(found, ends[:-1], axis=1))]
            min_leaf = np.concatenate([np.full(len(m.open), m.min_leaf) for m in growing])
            splits = _histogram_splits(packs.by_feature(np.concatenate(sums, axis=1)), sizes, min_leaf)
            ends = np.cumsum([len(m.open) for m in growing])
            for m, s, *of_model in zip(growing, sums, *[np.split(a, ends[:-1], axis=-1) for a in splits]):
                m.split(s, *of_model)
        if before is not placed:
            before.unpersist()
        for m in models:
            m.end()
        i += 1
    for cached in (state, placed):
        cached.unpersist()
    return [TreeModel.of([t.row(i) for i, t in enumerate(m.trees)], binned.edges, boosted=True) for m in models]


# Forests


def _some_features(seed: list[int], nodes: int, n_features: int, per_split: int) -> np.ndarray:
    """Distinct random features for each node."""
    return np.random.default_rng(seed).random((nodes, n_features)).argsort(axis=1)[:, :per_split]


def _best_cuts(node: np.ndarray, bins: np.ndarray, counts: np.ndarray, nodes: int, weights: np.ndarray, min_leaf: int):
    """Best Gini score, bin and left counts of each node; entries are sorted by node and bin, counts are per label."""
    up_to = np.cumsum(counts, axis=1)
    last = np.searchsorted(node, np.arange(nodes), "right") - 1
    whole = np.diff(up_to[:, last], axis=1, prepend=0)
    ends = np.flatnonzero((node[1:] == node[:-1]) & (bins[1:] != bins[:-1]))
    owner = node[ends]
    left = up_to[:, ends] - (up_to[:, last] - whole)[:, owner]
    right = whole[:, owner] - left
    allowed = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= min_leaf
    ends, owner, left, right = ends[allowed], owner[allowed], left[:, allowed], right[:, allowed]
    a, b = left * weights[:, None], right * weights[:, None]
    scores = (a**2).sum(axis=0) / a.sum(axis=0) + (b**2).sum(axis=0) / b.sum(axis=0)
    score, cut, lefts = np.zeros(nodes), np.zeros(nodes, int), np.zeros((2, nodes), np.int64)
    if len(ends):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.maximum.reduceat(scores, starts)
        at_best = np.flatnonzero(scores == np.repeat(best, np.diff(starts, append=len(owner))))
        at_best = at_best[np.flatnonzero(np.diff(owner[at_best], prepend=-1))]
        found = owner[at_best]
        score[found], cut[found], lefts[:, found] = best, bins[ends[at_best]], left[:, at_best]
    return score, cut, lefts, whole


def _impurity_score(whole: np.ndarray, weights: np.ndarray) -> np.ndarray:
    w = whole * weights[:, None]
    return (w**2).sum(axis=0) / w.sum(axis=0)


def _share(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted share of label 1."""
    w = counts * (weights[:, None] if counts.ndim == 2 else weights[:, None, None])
    return w[1] / w.sum(axis=0)


def _grow_branch(bins, y, times, seed, depth, weights, per_split, min_leaf) -> _Nodes:
    """A whole branch from its sampled rows, each counted ``times`` times."""
    whole = np.bincount(y, times, 2)[:, None]
    tree = _Nodes(float(_share(whole, weights)[0]))
    rows, node, open_nodes = np.arange(len(y)), np.zeros(len(y), np.int64), np.array([0])
    packed = (y.astype(np.int64) << 16) | times
    for level in range(depth):
        count = len(open_nodes)
        features = _some_features([*seed, level], count, len(bins), per_split)
        found = []
        for s in range(per_split):
            keys = np.sort((node << 25) | (bins[features[node, s], rows].astype(np.int64) << 17) | packed[rows])
            n, label = keys & 0xFFFF, (keys >> 16) & 1
            found.append(_best_cuts(keys >> 25, (keys >> 17) & 0xFF, np.stack([n * (1 - label), n * label]), count, weights, min_leaf))
        scores = np.stack([f[0] for f in found])
        slot, every, whole = scores.argmax(axis=0), np.arange(count), found[0][3]
        split = np.flatnonzero(scores.max(axis=0) > _impurity_score(whole, weights) * (1 + 1e-12))
        if not len(split):
            break
        cut = np.stack([f[1] for f in found])[slot, every][split]
        left = np.stack([f[2] for f in found])[slot, :, every].T[:, split]
        children = np.stack([left, whole[:, split] - left], axis=2)
        first = tree.split(open_nodes[split], features[split, slot[split]], cut, _share(children, weights))
        # Only children with both labels and enough rows for two leaves stay open.
        going_on = ((children.min(axis=0) > 0) & (children.sum(axis=0) >= 2 * min_leaf)).reshape(-1)
        place = np.full(len(tree.left), -1)
        open_nodes_next = np.stack([first, first + 1], axis=1).reshape(-1)[going_on]
        place[open_nodes_next] = np.arange(len(open_nodes_next))
        node = place[tree.step(bins, rows, open_nodes[node])]
        rows, node, open_nodes = rows[node >= 0], node[node >= 0], open_nodes_next
        if not len(rows):
            break
    return tree


def grow_forest(binned: Binned, *, trees: int, depth: int, min_leaf: int, per_split: int, weights: tuple[float, float], seed: int) -> TreeModel:
    """A forest on bootstrap samples; ``weights`` count rows of label 0 and 1."""
    return next(grow_forests(binned, [(trees, depth)], min_leaf=min_leaf, per_split=per_split, weights=weights, seed=seed))


def grow_forests(
    binned: Binned, forests: list[tuple[int, int]], *, min_leaf: int, per_split: int, weights: tuple[float, float], seed: int
) -> Iterator[TreeModel]:
    """A forest as from :func:`grow_forest` for each (trees, depth); every tree is grown once, as deep as any forest needs it."""
    depths = [max(depth for trees, depth in forests if trees > t) for t in range(max(trees for trees, _ in forests))]
    grown = _grow_trees(binned, depths, min_leaf, per_split, weights, seed)
    for trees, depth in forests:
        yield TreeModel.of([t.up_to(depth).row(i) for i, t in enumerate(grown[:trees])], binned.edges, boosted=False)


def _grow_trees(binned: Binned, depths: list[int], min_leaf: int, per_split: int, weights: tuple[float, float], seed: int) -> list[_Nodes]:
    d, weight, trees = len(binned.edges), np.array(weights), len(depths)
    tops = [_Nodes(0.5) for _ in range(trees)]
    levels = [{0: 0} for _ in range(trees)]  # depth of each top tree's leaves

    def sampled(row, tree: int, tops: list[_Nodes]):
        """The tree's sample of a block: bins, labels, times drawn, and each row's leaf in the top tree."""
        bins, y = _unpack(row["bins"], row["label"])
        times = np.random.default_rng([seed, tree, row["block"]]).poisson(1.0, len(y))
        drawn = np.flatnonzero(times)
        bins = bins[:, drawn]
        return bins, y[drawn], times[drawn], tops[tree].leaves(bins)

    large = {(t, 0) for t in range(trees) if depths[t]} if binned.rows > BRANCH_ROWS else set()
    while large:
        wanted: dict[int, list[int]] = {}
        for t, n in sorted(large):
            wanted.setdefault(t, []).append(n)

        def counts(batches, wanted=wanted, tops=tops):
            for row in (r for b in batches for r in b.to_pylist()):
                for tree, nodes in wanted.items():
                    bins, y, times, leaf = sampled(row, tree, tops)
                    found = []
                    for node in nodes:
                        here = np.flatnonzero(leaf == node)
                        features = _some_features([seed, tree, node, 0], 1, d, per_split)[0]
                        cells = [np.bincount(bins[f][here] * 2 + y[here].astype(np.int64), times[here], 512).astype(np.int64) for f in features]
                        found.append({"tree": tree, "node": node, "cells": np.concatenate(cells).tobytes()})
                    yield pa.RecordBatch.from_pylist(found, pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("cells", pa.binary())]))

        def best(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            cells = np.sum([np.frombuffer(c, np.int64) for c in rows["cells"]], axis=0).reshape(per_split, 256, 2)
            features = _some_features([seed, *map(int, key), 0], 1, d, per_split)[0]
            found = [_best_cuts(np.zeros(256, int), np.arange(256), c.T, 1, weight, min_leaf) for c in cells]
            slot = int(np.argmax([f[0][0] for f in found]))
            score, cut, left, whole = found[slot]
            gains = bool(score[0] > _impurity_score(whole, weight)[0] * (1 + 1e-12))
            sides = [*map(int, left[:, 0]), *map(int, (whole - left)[:, 0])]
            return pd.DataFrame([[*key, int(features[slot]), int(cut[0]), gains, sides]], columns=["tree", "node", "feature", "cut", "gains", "sides"])

        cells = binned.blocks.mapInArrow(counts, "tree int, node int, cells binary")
        splits = cells.groupBy("tree", "node").applyInPandas(best, "tree int, node int, feature int, cut int, gains boolean, sides array<long>")
        large = set()
        for r in sorted(splits.where("gains").collect()):
            sides = np.array(r.sides).reshape(2, 2)
            first = int(tops[r.tree].split(np.array([r.node]), r.feature, r.cut, _share(sides.T, weight))[0])
            level = levels[r.tree].pop(r.node) + 1
            for child, side in zip((first, first + 1), sides):
                levels[r.tree][child] = level
                if side.sum() > BRANCH_ROWS and side.min() > 0 and level < depths[r.tree]:
                    large.add((r.tree, child))

    def branches(batches):
        schema = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("block", pa.int32()), ("bins", pa.binary()), ("label", pa.binary()), ("times", pa.binary())])
        for row in (r for b in batches for r in b.to_pylist()):
            for tree in range(trees):
                bins, y, times, leaf = sampled(row, tree, tops)
                found = []
                for node in np.unique(leaf):
                    here = np.flatnonzero(leaf == node)
                    found.append({"tree": tree, "node": int(node), "block": row["block"], "bins": bins[:, here].tobytes(), "label": y[here].tobytes(), "times": times[here].astype(np.uint8).tobytes()})
                yield pa.RecordBatch.from_pylist(found, schema)

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, node = map(int, key)
        rows = rows.sort_values("block")
        parts = [_unpack(b, y) for b, y in zip(rows["bins"], rows["label"])]
        bins, y = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
        times = np.frombuffer(b"".join(rows["times"]), np.uint8).astype(np.int64)
        grown = _grow_branch(bins, y, times, [seed, tree, node], depths[tree] - levels[tree][node], weight, per_split, min_leaf)
        return pd.DataFrame([grown.row(tree, node)])

    parts = max(binned.blocks.sparkSession.sparkContext.defaultParallelism * 3, math.ceil(trees * binned.rows / 5_000_000))
    spread = binned.blocks.mapInArrow(branches, "tree int, node int, block int, bins binary, label binary, times binary")
    grown = spread.repartition(parts, "tree", "node").groupBy("tree", "node").applyInPandas(finish, TREE).collect()
    for r in sorted(grown, key=lambda r: (r.tree, r.node)):
        top, branch = tops[r.tree], _Nodes.of(r)
        # The branch's root takes the leaf's place; its other nodes follow the nodes there are.
        move = len(top.left) - 1
        left = np.where(branch.left > 0, branch.left + move, r.node)
        for c in NODE_TYPES:
            values = left if c == "left" else getattr(branch, c)
            getattr(top, c)[r.node] = values[0]
            setattr(top, c, np.concatenate([getattr(top, c), values[1:]]).astype(NODE_TYPES[c]))
    return tops


# The fitted model


class _TreeModelWriter(MLWriter):
    def __init__(self, model: TreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        extra = {"boosted": self.model.boosted, "edges": [e.tolist() for e in self.model.edges]}
        DefaultParamsWriter.saveMetadata(self.model, path, spark, extraMetadata=extra)
        spark.createDataFrame([tuple(r[c] for c in ("tree", "node", *NODE_TYPES)) for r in self.model.rows], TREE).write.parquet(f"{path}/trees")


class _TreeModelReader(MLReader):
    def load(self, path: str) -> TreeModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        rows = spark.read.parquet(f"{path}/trees").collect()
        model = TreeModel.of(rows, [np.array(e, dtype=np.float64) for e in metadata["edges"]], metadata["boosted"])
        model._resetUid(metadata["uid"])
        return model


class TreeModel(Model, MLWritable, MLReadable):
    """Fitted trees: appends ``probability`` and ``prediction`` to rows with ``features``."""

    def __init__(self):
        super().__init__()
        self.rows, self.edges, self.boosted, self._shared = [], [], False, None

    @classmethod
    def of(cls, rows: list, edges: list[np.ndarray], boosted: bool) -> TreeModel:
        model = cls()
        model.rows = sorted(({c: r[c] for c in ("tree", "node", *NODE_TYPES)} for r in rows), key=lambda r: r["tree"])
        model.edges, model.boosted = edges, boosted
        return model

    def write(self) -> MLWriter:
        return _TreeModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreeModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._shared is None:
            self._shared = dataset.sparkSession.sparkContext.broadcast(self.rows)
        shared, edges, boosted = self._shared, self.edges, self.boosted

        @arrow_udf("array<double>")
        def probabilities(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [_Nodes.of(row) for row in shared.value]
            packs = _Packs([len(e) + 1 for e in edges])
            finders = [_LeafFinder(t, packs) for t in trees] if boosted else []
            for x in parts:
                bins = to_bins(_matrix(x), edges) if len(x) else np.empty((len(edges), 0), np.uint8)
                codes = packs.codes(bins) if boosted else None
                total = np.zeros(len(x))
                for i, tree in enumerate(trees):
                    total += tree.value.take(finders[i](codes) if boosted else tree.leaves(bins))
                p = 1 / (1 + np.exp(-total)) if boosted else np.clip(total / len(trees), 0.0, 1.0)
                yield pa.ListArray.from_arrays(np.arange(0, 2 * len(p) + 1, 2, dtype=np.int32), np.stack([1 - p, p], axis=1).reshape(-1))

        scored = dataset.withColumn("probability", array_to_vector(probabilities(vector_to_array("features"))))
        return scored.withColumn("prediction", (vector_to_array("probability")[1] > 0.5).cast("double"))
