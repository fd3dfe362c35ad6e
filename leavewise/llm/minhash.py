"""Near-duplicate groups by one-permutation MinHash.

A document is the set of its word shingles.  One hash per shingle falls into one
of 252 bins, and each bin keeps its least value.  Empty bins borrow from full
ones that a fixed random sequence names (optimal densification).  A bin that the
sequence leaves open, as in very short texts, takes the shingle that is least
when mixed with the bin's own key.  Six bins form a band; documents equal in one
of the 42 bands are candidates.

Two passes link most of them cheaply: each member of a bucket is paired with the
bucket's smallest document, then with a few random ones.  Buckets that still span
several groups are finished by an exact join.  It orders all shingles from rare
to common; two sets of similarity 0.8 must then share one of the first fifth (plus
one) of each, at places that leave room for enough common shingles.  Every pair
is confirmed on the full shingle sets.

Two sets with similarity 0.8 share no band with a probability of 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.components import components
from leavewise.llm.tables import by_row, mixed, stored
from leavewise.llm.words import shingles, word_hashes

BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
CENTRES = 6
SLOTS = 1 << 20
_BIN_KEYS = mixed(np.arange(BINS, dtype=np.uint64) + np.uint64(1 << 41))
_PROBES = mixed(np.arange(64 * BINS, dtype=np.uint64) + np.uint64(1 << 40)).reshape(64, BINS) % np.uint64(BINS)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The least shingle hash of each bin; ``shingle_set`` is sorted, distinct and not empty."""
    bins = ((shingle_set >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.searchsorted(bins, np.arange(BINS, dtype=np.uint64))
    full = np.zeros(BINS, bool)
    full[bins.astype(np.int64)] = True
    least = np.where(full, shingle_set[np.minimum(first, len(shingle_set) - 1)], np.uint64(0))
    source = np.where(full, np.arange(BINS), -1)
    for probe in _PROBES:
        open_bins = np.flatnonzero(source < 0)
        if len(open_bins) == 0:
            break
        at = probe[open_bins].astype(np.int64)
        source[open_bins] = np.where(full[at], at, -1)
    values, open_bins = least[source], np.flatnonzero(source < 0)
    if len(open_bins):
        values[open_bins] = shingle_set[mixed(shingle_set ^ _BIN_KEYS[open_bins, None]).argmin(axis=1)]
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    out = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, sketch, bands`` of ``docs (doc_id, text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, hashes in zip(batch["doc_id"], word_hashes(batch["text"])):
                found = shingles(hashes, size)
                if len(found) == 0:
                    rows.append((doc_id, 0, None, None, None))
                    continue
                values = signature(found)
                whole = np.bitwise_xor.reduce(mixed(found))
                rows.append((doc_id, len(found), int(whole.view(np.int64)), mixed(values).astype(np.uint8).tobytes(), _bands(values)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "sketch", "bands"])
        # The worker may stay idle while other stages run, so it gives back what Arrow holds in reserve.
        pa.default_memory_pool().release_unused()

    return docs.mapInPandas(run, "doc_id long, n_shingles long, set_hash long, sketch binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets have a similarity of ``percent`` or more."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(word_hashes(left), word_hashes(right)):
            x, y = shingles(x, size), shingles(y, size)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(alike("text_a", "text_b")).select("a", "b")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose set sizes rule the similarity out, or whose sketches lie eight deviations below it."""

    @F.pandas_udf("double")
    def shared_bins(left: pd.Series, right: pd.Series) -> pd.Series:
        x = np.frombuffer(b"".join(map(bytes, left)), np.uint8).reshape(-1, BINS)
        return pd.Series((x == np.frombuffer(b"".join(map(bytes, right)), np.uint8).reshape(-1, BINS)).mean(axis=1))

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    few, many = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(few * 100 >= many * percent)
        .where((few < BINS) | (shared_bins("sketch_a", "sketch_b") >= percent / 100 - 0.2))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of ``percent`` / 100 or more (80 at least, for which the
    bands are laid out).  ``component_id`` is the smallest id that links reach,
    and the document of that id is ``kept``.  A document with fewer words is one
    shingle.  One without words, or null, has none and is linked with nothing.
    Documents with equal sets are linked without being paired.  Rows without an id
    come after all others, and one row of a group is kept even if ids repeat.
    Other columns of the input are not read.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return by_row(docs, lambda rows: _near_duplicates(rows, shingle_words, percent), ["doc_id", "component_id"])


def _near_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "distinct-sets")

    bucketed = firsts.select(F.explode("bands").alias("bucket"), "doc_id")
    centres = bucketed.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bucketed.join(centres, "bucket").select("bucket", "doc_id", "centre"), "bucket-members")
    texts = stored(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate-texts")
    pairs = members.where("centre <> doc_id").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = groups = None
    for step in ("smallest", "random", "rest"):
        if step == "random":
            pairs = _between_groups(members, groups)
        elif step == "rest":
            pairs = _all_between_groups(members, groups, texts, shingle_words, percent)
        new = stored(_confirmed(stored(_possible(pairs, firsts, percent), "pairs"), texts, shingle_words, percent), "confirmed")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            groups = components(links)

    result = sketches.join(sets, ["set_hash", "n_shingles"], "left")
    if links is None:
        result = result.withColumn("component", F.lit(None).cast("long"))
    else:
        result = result.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``bucket, doc_id, component``; a document without links is its own component."""
    if groups is None:
        return members.select("bucket", "doc_id", F.col("doc_id").alias("component"))
    return members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )


def _between_groups(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Pairs of each bucket's members with a few random centres, where the two are in different groups."""
    grouped = _grouped(members, groups)
    centres = F.array_distinct(
        F.array(*[F.min(F.struct(F.xxhash64(F.lit(i), "doc_id"), "doc_id", "component")) for i in range(CENTRES)])
    )
    apart = (
        grouped.groupBy("bucket")
        .agg(centres.alias("centres"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("bucket", F.explode("centres").alias("centre"))
    )
    return (
        grouped.join(apart, "bucket")
        .where("component <> centre.component")
        .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
        .distinct()
    )


def _all_between_groups(members: DataFrame, groups: DataFrame | None, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs that can reach ``percent``, of documents in different groups that a bucket joins."""
    grouped = _grouped(members, groups)
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = grouped.join(apart, "bucket", "left_semi").select("doc_id", "component").distinct()
    rest = stored(texts.join(rest, "doc_id"), "ungrouped-texts")
    firsts = stored(_rare_shingles(rest, _slot_counts(rest, size), size, percent), "rare-shingles")

    shared = firsts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    firsts = firsts.join(shared, "shingle", "left_semi")
    left = firsts.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n", "left")])
    right = firsts.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n", "left")])
    room = F.least("left_a", "left_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    apart = (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b"))
    return left.join(right, "shingle").where(apart & room).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def _slot_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have a shingle in each of ``SLOTS`` slots; the table's size does not depend on the input."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for hashes in word_hashes(batch["text"]):
                np.add.at(counts, shingles(hashes, size) % np.uint64(SLOTS), 1)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    found = docs.select("text").mapInPandas(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which any set of similarity ``percent`` has among its own.

    ``n`` is the size of the set, ``left`` the number of its shingles from this one
    on.  Shingles are ordered by their slot's count, then by hash.  A shingle alone
    in its slot is in no other document and is left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, component, hashes in zip(batch["doc_id"], batch["component"], word_hashes(batch["text"])):
                found = shingles(hashes, size)
                common = counts[found % np.uint64(SLOTS)]
                n = len(found)
                first = np.lexsort((found, common))[: n - -(-n * percent // 100) + 1]
                left = n - np.arange(len(first))
                met = common[first] > 1
                yield pd.DataFrame(
                    {"shingle": found[first][met].view(np.int64), "doc_id": doc_id, "component": component, "n": n, "left": left[met]}
                )

    return docs.select("doc_id", "component", "text").mapInPandas(run, "shingle long, doc_id long, component long, n long, left long")
