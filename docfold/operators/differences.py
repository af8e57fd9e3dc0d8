"""Exact differences between two versions of a table, compared as bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``(row_key, change, earlier_rows, later_rows)`` for every key whose rows differ.

    Row order does not matter, repeats count, and NULL equals NULL.  ``change`` is 'added' if the
    earlier table has no row with the key, 'lost' if the later one has none, else 'changed'.  Both
    groupings below work on one exchange by key.
    """
    sides = earlier.withColumn("_side", F.lit(0)).unionByName(later.withColumn("_side", F.lit(1)))
    rows = sides.repartition(key).groupBy(*earlier.columns).agg(
        F.count_if(F.col("_side") == 0).alias("_earlier"), F.count_if(F.col("_side") == 1).alias("_later"))
    found = rows.groupBy(F.col(key).alias("row_key")).agg(
        F.sum("_earlier").alias("earlier_rows"), F.sum("_later").alias("later_rows"),
        F.max(F.col("_earlier") != F.col("_later")).alias("_differs"))
    change = (F.when(F.col("earlier_rows") == 0, "added").when(F.col("later_rows") == 0, "lost").otherwise("changed"))
    return found.where("_differs").select("row_key", change.alias("change"), "earlier_rows", "later_rows")
