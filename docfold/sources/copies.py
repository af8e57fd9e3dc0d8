"""Landed copies of the staging tables that can be compared without reading all of them.

A copy stores each table in buckets of its first column and, beside them, an order-free checksum of
every bucket.  Two copies of the same day's tables usually differ in few buckets; the checksums, a few
rows per table, tell which, and only those are read and compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import schemas
from docfold.operators.differences import row_differences
from docfold.sources.staging import Staging

BUCKETS = 32
_SUMS = "table_name string, bucket int, row_count bigint, sum_a decimal(38,0), sum_b decimal(38,0)"


def _checksums(name: str, table: DataFrame) -> DataFrame:
    # A hash passes over NULLs, so the row's NULL pattern is hashed with it.
    columns = [c for c in table.columns if c != "bucket"]
    parts = [*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")) for seed in (1, 2)]
    return table.groupBy("bucket").agg(F.count(F.lit(1)).alias("row_count"), sums[0].alias("sum_a"), sums[1].alias("sum_b")) \
        .select(F.lit(name).alias("table_name"), "bucket", "row_count", "sum_a", "sum_b")


def land_copy(t: Staging, dest: str, buckets: int = BUCKETS) -> None:
    """Store the seven tables and their checksums below ``dest``, which must not hold a copy yet.

    The checksums are those of the stored rows, and are written last: a copy without them is unfinished.
    """
    spark = t.file.sparkSession
    sums = []
    for name, table in t.tables().items():
        path = f"{dest}/{name}"
        key = F.pmod(F.xxhash64(table.columns[0]), F.lit(buckets)).cast("int")
        table.withColumn("bucket", key).repartition("bucket").write.partitionBy("bucket").parquet(path)
        stored = _stored(spark, dest, name)
        sums.append(_checksums(name, stored))
    reduce(DataFrame.unionByName, sums).coalesce(1).write.parquet(f"{dest}/checksums")


def _stored(spark: SparkSession, copy: str, name: str) -> DataFrame:
    schema = schemas.STAGING_TABLES[name]
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, bucket int") \
        .parquet(f"{copy}/{name}")


def differing_buckets(spark: SparkSession, earlier: str, later: str) -> dict[str, list[int]]:
    """Per table, the buckets whose checksums differ between two copies."""
    sums = [spark.read.schema(_SUMS).parquet(f"{copy}/checksums") for copy in (earlier, later)]
    only = sums[0].exceptAll(sums[1]).unionByName(sums[1].exceptAll(sums[0]))
    found: dict[str, list[int]] = {}
    for r in only.select("table_name", "bucket").distinct().collect():  # at most every bucket number
        found.setdefault(r["table_name"], []).append(r["bucket"])
    return found


def copy_differences(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Every row added, lost or changed between two landed copies.

    One row per table and value of its first column: ``table_name``, then as in ``row_differences``.
    Both copies must have been landed with the same number of buckets.
    """
    found = [spark.createDataFrame([], "table_name string, row_key bigint, change string, earlier_rows bigint, later_rows bigint")]
    for name, buckets in sorted(differing_buckets(spark, earlier, later).items()):
        sides = [_stored(spark, copy, name).where(F.col("bucket").isin(buckets)).drop("bucket") for copy in (earlier, later)]
        rows = row_differences(*sides, key=sides[0].columns[0])
        found.append(rows.select(F.lit(name).alias("table_name"), "row_key", "change", "earlier_rows", "later_rows"))
    return reduce(DataFrame.unionByName, found)
