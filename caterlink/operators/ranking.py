"""Ranks over a whole DataFrame without moving it into one partition.

A window with no ``partitionBy`` sends every row to a single task.  Instead the
rows are range-partitioned and sorted on the keys, numbered where they lie, and
shifted by the running count of the partitions before them.  The numbered rows
are checkpointed once, so the counts and the result see the same partitions.
The offset table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(df: DataFrame, order_by, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_by`` order over all rows."""
    order = _cols(order_by)
    # The generated id holds the partition's number above its lower 33 bits and
    # the row's place in the partition in them.
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_rank_id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_rank_id", 33)
    offsets = numbered.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_size")).select(
        "_rank_part",
        F.coalesce(F.sum("_rank_size").over(
            Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rank_offset"))
    place = F.col("_rank_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.join(F.broadcast(offsets), part == F.col("_rank_part"))
            .withColumn(name, (F.col("_rank_offset") + place + 1).cast("bigint"))
            .drop("_rank_id", "_rank_part", "_rank_offset"))


def global_dense_rank(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` = dense rank of ``key`` ascending; equal keys share a rank.

    The rank is computed over the distinct keys only and joined back.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = global_row_number(keys, [F.col(key)], name)
    return df.join(ranked, key, "left")
