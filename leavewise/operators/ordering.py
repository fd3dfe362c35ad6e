"""Exact ranks and running totals within groups, at any group size.

``Window.partitionBy(group).orderBy(score)`` sends a whole group to one task,
and one scoring run can hold a large share of all rows.  The helpers here
split the global order into balanced, contiguous ranges instead:

1. Range-partition the rows by the full sort key ``(group, order...)``.  Ties on
   the score are split by the tie-breaking columns, so one heavily tied value
   cannot fill a range.
2. Write the rows once, each with the number of its range, so that all later
   steps see the same ranges even when executors are lost.
3. Total each (range, group); the running sum of these totals gives every
   range's offset.
4. A window partitioned by (range, group) takes local running sums, and the
   offsets are added back through a join.

Spark sizes the ranges by ``spark.sql.shuffle.partitions`` and merges small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.session import stored


def _default_for(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return 0.0
    if isinstance(dtype, T.BooleanType):
        return False
    return 0


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    sums: Mapping[str, Column],
    *,
    lead_cols: Sequence[str] = (),
    with_totals: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums within each group, in the given order.

    ``order`` lists (column, ascending) pairs; the order columns must be
    non-null and should make rows unique within a group (add a key as the last
    tie-breaker).  For each ``name -> expression`` in ``sums`` the result gets
    ``name`` (the running sum up to and including the row) and, with
    ``with_totals``, ``name + '_total'`` (the group's total).  For each column
    ``c`` in ``lead_cols`` it gets ``next_c``, the value on the next row of the
    group (null on the last row).  Group columns may hold nulls; a null is its
    own group.  ``partitions`` fixes the number of ranges, which Spark's
    settings choose otherwise; the result does not depend on it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    group_keys: dict[str, Column] = {}
    for g in group_cols:
        group_keys[f"_gn_{g}"] = F.col(g).isNull().cast("int")
        group_keys[f"_gv_{g}"] = F.coalesce(F.col(g), F.lit(_default_for(types[g])).cast(types[g]))
    order_keys = {f"_ok{i}": F.col(c) if asc else -F.col(c) for i, (c, asc) in enumerate(order)}
    keys = [*group_keys, *order_keys]

    ranged = df.withColumns(group_keys | order_keys).repartitionByRange(*([partitions] if partitions else []), *keys)
    rows = stored(ranged.withColumn("_range", F.spark_partition_id()), "ordered-rows")

    totals = [F.sum(e).alias(name) for name, e in sums.items()]
    if lead_cols:
        totals.append(F.min_by(F.struct(*lead_cols), F.struct(*order_keys)).alias("_first"))
    by_group = Window.partitionBy(*group_keys)
    earlier = by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_off_{name}") for name in sums]
    if with_totals:
        offsets += [F.sum(name).over(by_group).alias(f"{name}_total") for name in sums]
    if lead_cols:
        offsets.append(F.lead("_first").over(by_group.orderBy("_range")).alias("_next_first"))
    offsets = rows.groupBy("_range", *group_keys).agg(*totals).select("_range", *group_keys, *offsets)

    within = Window.partitionBy("_range", *group_keys).orderBy(*order_keys)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {f"_loc_{name}": F.sum(e).over(so_far) for name, e in sums.items()}
    if lead_cols:
        local["_is_last"] = F.lead(F.lit(1)).over(within).isNull()
        local |= {f"_lead_{c}": F.lead(c).over(within) for c in lead_cols}
    joined = rows.withColumns(local).join(offsets, ["_range", *group_keys])

    out = {name: F.col(f"_loc_{name}") + F.col(f"_off_{name}") for name in sums}
    for c in lead_cols:
        out[f"next_{c}"] = F.when(F.col("_is_last"), F.col("_next_first")[c]).otherwise(F.col(f"_lead_{c}"))
    helpers = [*keys, "_range", "_next_first", *local, *[f"_off_{name}" for name in sums]]
    return joined.withColumns(out).drop(*helpers)


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    name: str = "rank",
    *,
    partitions: int | None = None,
) -> DataFrame:
    """1-based row number within each group in the given order, plus ``n``, the group size.

    ``order`` must end in columns that make rows unique within a group, so
    that ranks are fully determined (e.g. score descending, then keys).
    """
    out = running_totals(df, group_cols, order, {name: F.lit(1)}, partitions=partitions)
    return out.withColumnRenamed(f"{name}_total", "n")
