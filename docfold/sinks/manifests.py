"""Download manifests: for each publication, the files it cites in order of name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.numbering import with_position
from docfold.session import materialize

COLUMNS = ["position", "file_id", "file_name", "file_size", "access", "data_type"]


def publication_manifests(documents: DataFrame) -> DataFrame:
    """``doi`` and the manifest columns, one row per search document and publication.

    ``position`` counts from 1 within a publication by file name (NULL last) and file id.  All rows are
    numbered in one distributed sort, so a publication that cites very many files is no task of its own.
    """
    rows = documents.select(F.explode("dois").alias("doi"), *COLUMNS[1:])
    placed = with_position(rows, [F.col("doi"), F.col("file_name").asc_nulls_last(), F.col("file_id")], "at")
    starts = placed.groupBy("doi").agg(F.min("at").alias("start"))
    return placed.join(starts, "doi").select("doi", (F.col("at") - F.col("start") + 1).alias("position"), *COLUMNS[1:])


def write_manifests(manifests: DataFrame, path: str) -> DataFrame:
    """Write one CSV file with a header per publication, below ``path/publication=<doi>``, in order."""
    rows = materialize(manifests, "manifests")
    (rows.withColumn("publication", F.col("doi")).repartition("publication").sortWithinPartitions("publication", "position")
     .select("publication", *COLUMNS).write.partitionBy("publication").option("maxRecordsPerFile", 0)
     .csv(path, header=True, emptyValue="", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    return rows
