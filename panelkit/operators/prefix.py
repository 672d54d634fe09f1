"""Ordered prefix computations that never put a whole group in one task.

Both helpers cut the rows of a group into slices of the ordered keys. A slice
computes its local prefix, and a table with one row per slice and group
carries what the earlier slices contribute. The slice follows from the key's
value alone, so every branch of the plan agrees on it, and equal keys share
one, so "strictly before" is decided exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_size(key: Column) -> Column:
    """Slice number of a numeric key: eight slices each time its size doubles, in order."""
    x = key.cast("double")
    return F.signum(x) * F.floor(8 * F.log2(1 + F.abs(x)))


def competition_rank(df: DataFrame, group: list[str], key: str,
                     dense: bool = False) -> DataFrame:
    """Add ``rank`` = 1 + number of rows of the group with a strictly smaller key.

    With ``dense``, 1 + number of distinct smaller keys instead. Rows with a
    NULL key get a NULL rank and are not counted. ``key`` must be numeric. Distinct keys are counted
    first, so partial aggregation absorbs repeated keys before the shuffle.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(*group, key).agg(
        (F.lit(1) if dense else F.count(F.lit(1))).cast("bigint").alias("_n"))
    sliced = counts.withColumn("_slice", _by_size(F.col(key)))
    local = Window.partitionBy("_slice", *group).orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1)
    with_local = sliced.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = sliced.groupBy("_slice", *group).agg(F.sum("_n").alias("_slice_n"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_slice_n").over(earlier), F.lit(0)))
    ranked_keys = with_local.join(offsets.select("_slice", *group, "_offset"),
                                  ["_slice", *group]).select(
        *group, key, (F.col("_offset") + F.col("_local") + 1).cast("int").alias("rank"))
    return df.join(ranked_keys, [*group, key], "left")


def max_before(df: DataFrame, group: list[str], key: str, value: str, out: str,
               slice_width: int) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the group with a strictly smaller key.

    ``key`` must be an integer and is cut into slices of ``slice_width``; ``value`` may be any orderable type, such as a
    struct compared field by field.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(key) / slice_width))
    local = Window.partitionBy("_slice", *group).orderBy(key).rangeBetween(
        Window.unboundedPreceding, -1)
    with_local = sliced.withColumn("_local", F.max(value).over(local))
    tops = sliced.groupBy("_slice", *group).agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = tops.withColumn("_carried", F.max("_slice_max").over(earlier)).select(
        "_slice", *group, "_carried")
    joined = with_local.join(carried, ["_slice", *group])
    best = F.when(F.col("_local").isNull(), F.col("_carried")).when(
        F.col("_carried").isNull(), F.col("_local")).otherwise(
        F.greatest(F.col("_local"), F.col("_carried")))
    return joined.withColumn(out, best).drop("_slice", "_local", "_carried")


def rank_in_groups(df: DataFrame, group: list[str], key: str, dense: bool = False) -> DataFrame:
    """Add ``rank`` (competition, or dense) by ascending ``key`` within ``group``.

    For groups that stay small as the data grows, such as the members of an
    area. NULL keys get a NULL rank.
    """
    order = Window.partitionBy(*group).orderBy(F.col(key).asc_nulls_last())
    ranker = F.dense_rank() if dense else F.rank()
    return df.withColumn("rank", F.when(F.col(key).isNotNull(), ranker.over(order)).cast("int"))
