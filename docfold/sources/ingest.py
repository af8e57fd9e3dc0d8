"""Landing the staging tables as typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import schemas
from docfold.sources.staging import decode_binary_columns, read_table


class LandingMismatch(RuntimeError):
    """A landed table does not hold exactly the rows of its source."""


def ingest_staging(spark: SparkSession, source_dir: str, dest_dir: str) -> DataFrame:
    """Read each staging table with its declared schema and land it under ``dest_dir``.

    A missing column or a column of another type fails the job before anything is written;
    ``participant.tissue_source`` is landed as decoded UTF-8 text, and invalid bytes fail the
    job.  Rows are landed as they are, repeats included.  Returns one row per table with the
    number of rows landed, after checking it against the source count.
    """
    sources = {name: read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", schema, name)
               for name, schema in schemas.STAGING_TABLES.items()}
    counts = []
    for name, df in sources.items():
        landed_path = f"{dest_dir.rstrip('/')}/{name}.parquet"
        decode_binary_columns(df).write.mode("overwrite").parquet(landed_path)
        landed = spark.read.parquet(landed_path).count()
        source = df.count()
        if landed != source:
            raise LandingMismatch(f"{name}: landed {landed} rows of {source}")
        counts.append((name, landed))
    frames = [spark.range(1).select(F.lit(n).alias("table_name"), F.lit(c).cast("bigint")
                                    .alias("rows")) for n, c in counts]
    return reduce(DataFrame.unionByName, frames)
