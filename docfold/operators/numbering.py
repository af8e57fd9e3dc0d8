"""Exact row positions in a total order without funnelling rows through one task.

A window without partitions would number rows in a single task.  Instead the rows are range
partitioned and sorted, each partition counts its rows, and a row's position is its index in
its partition plus the sizes of the partitions before it.  The per-partition counts are one
row per partition, so that side is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row index


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows tied in ``order`` get distinct consecutive positions.  The sorted rows, with their
    partition and index, are written once to the shared checkpoint folder, so the partition
    sizes and the numbered rows come from the same stored rows even if a task is retried
    (range partitioning samples its boundaries anew on every run).
    """
    ranked = (df.sort(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"),
                                        _PARTITION_SHIFT)))
    ranked = materialize(ranked, "numbered", compression="zstd")
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
            .drop("_part", "_idx", "_offset"))


def zip_by_position(left: DataFrame, right: DataFrame, position: str = "position") -> DataFrame:
    """Set two numbered tables side by side by position; the shorter side is padded with NULLs."""
    last = left.agg(F.coalesce(F.max(position), F.lit(0))).scalar()
    return left.join(right, position, "left").unionByName(
        right.where(F.col(position) > last), allowMissingColumns=True)
