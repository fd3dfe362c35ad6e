"""Intermediate tables in the shared folder, and stable hashes of numpy integers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.session import stored


def has_clear_ids(docs: DataFrame) -> bool:
    """Whether each row has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty()


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number of each row's own, in the order of ``doc_id``.

    Ids that are unique and not null serve as they are.  Otherwise rows are
    numbered in a stored copy, so that every later reading finds the same numbers.
    """
    if has_clear_ids(docs):
        return docs.withColumn("row_key", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")


def by_row(docs: DataFrame, run: Callable[[DataFrame], DataFrame], ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``run(docs)``, which needs unique ids, for ``docs (doc_id, text)`` whose ids may repeat or be null.

    Then each row has a number for an id during the run, null ids coming last, and
    the result's columns ``ids`` are turned back.
    """
    if has_clear_ids(docs):
        return run(docs)
    keyed = with_row_keys(docs)
    result = run(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    columns = result.columns
    for column in ids:
        names = keyed.select(F.col("row_key").alias(column), F.col("doc_id").alias("_name"))
        result = result.join(names, column).withColumn(column, F.col("_name")).drop("_name")
    return result.select(columns)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the splitmix64 finaliser) of unsigned integers."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
