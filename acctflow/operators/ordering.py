"""Exact positions of rows in a stated global order, without a one-task window.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-sorted across partitions and checkpointed, so
that partition boundaries are fixed; each partition then counts its rows, a
prefix sum over those counts (one row per partition, so its size is bounded by
the partition count) gives each partition's offset, and a row's position is
its partition offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.config import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the given total order. Ties are placed in some fixed order."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.orderBy(*order).checkpoint(eager=True)
    tagged = staged.withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_row_tag", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = joined["_offset"] + F.col("_row_tag").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return joined.withColumn(name, pos.cast("bigint")).drop("_row_tag", "_part", "_offset")
