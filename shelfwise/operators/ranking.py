"""Row numbers and ranks within groups that may be too large for one task.

A window ``partitionBy(g).orderBy(k)`` sends every row of a group to one task. That is
fine for groups of bounded size (the months of a store, the departments of a store) but
not for groups that grow with the data, such as all stores of one type: one type may hold
a third of all stores.

``rank_within`` computes the same numbers without that funnel:

1. the rows are range-partitioned on (group, order keys), so Spark samples the keys and
   cuts them into balanced, sorted slices; a large group spans many slices, and rows
   with equal (group, key) always fall in the same slice;
2. each slice is numbered by ordinary window functions partitioned by (slice, group),
   which keeps the work in the JVM; a slice is a bounded share of the rows, so no task
   holds more than one slice's worth of a group;
3. per slice and group, the row and distinct-key counts form a small table (at most one
   row per slice plus one per group); a window over it gives each slice's offsets;
4. local numbers plus offsets are the global row number, rank and dense rank.

Steps 2 and 3 both read the slices, so the slicing is pinned first: Spark would
otherwise be free to sample the range bounds twice and cut the rows differently for the
two readers. The slices are checkpointed to the cluster's checkpoint folder (or, when the
session names none, written to the storage zone); that also cuts the lineage, so a lost
executor recomputes from the saved slices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import zone_path

_DIRECTIONS = {
    "asc": lambda c: F.col(c).asc_nulls_first(),
    "asc_nulls_first": lambda c: F.col(c).asc_nulls_first(),
    "asc_nulls_last": lambda c: F.col(c).asc_nulls_last(),
    "desc": lambda c: F.col(c).desc_nulls_last(),
    "desc_nulls_last": lambda c: F.col(c).desc_nulls_last(),
    "desc_nulls_first": lambda c: F.col(c).desc_nulls_first(),
}

_PID, _RN, _RK, _DR, _CS = "_slice", "_rn_local", "_rank_local", "_dense_local", "_cum_local"


def _pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so that every reader sees the same rows."""
    spark = df.sparkSession
    try:
        has_dir = spark.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = False
    if has_dir:
        return df.checkpoint(eager=True)
    path = zone_path(spark, "shelfwise", "slices", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def rank_within(df: DataFrame, group_cols: list[str], order: list[tuple[str, str]], *,
                row_number: str | None = None, rank: str | None = None,
                dense_rank: str | None = None, running_sum: tuple[str, str] | None = None,
                group_size: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add row number, rank (with gaps), dense rank and/or a running sum within groups.

    ``order`` lists (column, direction) pairs, direction one of ``asc``, ``desc``,
    ``asc_nulls_last``, ``desc_nulls_first`` and so on (``asc`` puts nulls first and
    ``desc`` puts them last, as Spark does). Null group keys form a group of their own.
    The numbers equal those of the window functions over ``partitionBy(group_cols)``.
    ``running_sum=(weight, name)`` adds the sum of ``weight`` over the group's rows up to
    and including this one in that order (a ROWS frame; weights are added as doubles).
    ``group_size`` adds the number of rows of the row's group.
    """
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + \
        [_DIRECTIONS[d](c) for c, d in order]
    order_exprs = [_DIRECTIONS[d](c) for c, d in order]
    # Without a fixed count, adaptive execution may merge neighbouring ranges; merged
    # slices stay contiguous and in order, so the offsets below remain valid.
    ranged = df.repartitionByRange(num_partitions, *sort_exprs) if num_partitions \
        else df.repartitionByRange(*sort_exprs)
    sliced = _pin(ranged.withColumn(_PID, F.spark_partition_id()))
    in_slice = Window.partitionBy(_PID, *group_cols).orderBy(*order_exprs)
    weight = running_sum[0] if running_sum else None
    local = sliced.withColumns({
        _RN: F.row_number().over(in_slice),
        _RK: F.rank().over(in_slice),
        _DR: F.dense_rank().over(in_slice),
        _CS: (F.sum(F.coalesce(F.col(weight).cast("double"), F.lit(0.0))).over(
            in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            if weight else F.lit(0.0)),
    })

    per_slice = local.groupBy(_PID, *group_cols).agg(
        F.max(_RN).alias("_rows"), F.max(_DR).alias("_keys"),
        (F.sum(F.coalesce(F.col(weight).cast("double"), F.lit(0.0))) if weight else F.lit(0.0))
        .alias("_weight"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*group_cols)
    offsets = per_slice.select(
        F.col(_PID).alias("_o_slice"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_keys").over(before), F.lit(0)).alias("_key_offset"),
        F.coalesce(F.sum("_weight").over(before), F.lit(0.0)).alias("_weight_offset"),
        F.sum("_rows").over(whole_group).alias("_group_rows"),
    )
    cond = F.col(_PID) == F.col("_o_slice")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = local.join(offsets, cond, "inner")
    adds = {}
    if row_number:
        adds[row_number] = (F.col(_RN) + F.col("_row_offset")).cast("int")
    if rank:
        adds[rank] = (F.col(_RK) + F.col("_row_offset")).cast("int")
    if dense_rank:
        adds[dense_rank] = (F.col(_DR) + F.col("_key_offset")).cast("int")
    if running_sum:
        adds[running_sum[1]] = F.col(_CS) + F.col("_weight_offset")
    if group_size:
        adds[group_size] = F.col("_group_rows")
    return joined.withColumns(adds).select(*df.columns, *adds.keys())
