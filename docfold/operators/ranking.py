"""Exact top-n per group that stays parallel when one group holds most rows.

Rows are first ranked inside ``(group, salt)`` buckets, where the salt spreads a hot group
over many tasks; only the best ``n`` of each bucket survive, so the final per-group ranking
sees at most ``n * salt_buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    salt: Column, salt_buckets: int = 64, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..n.

    ``order`` must be a total order (end it with a unique key) for the result to be exact and
    deterministic.  ``salt`` is any well-spread column, such as a hash of the unique key.
    """
    bucketed = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (bucketed.withColumn("_local", F.row_number().over(local))
                  .where(F.col("_local") <= n).drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(final))
            .where(F.col(rank) <= n))


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``limit`` after ``sort`` becomes a per-partition top-n merged on one task, so only
    ``n`` rows per partition move; the numbering window then runs over at most ``n`` rows.
    """
    head = df.sort(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
