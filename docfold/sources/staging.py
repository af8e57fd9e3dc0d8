"""Reading the seven staging tables with declared schemas.

Tables are read lazily: nothing is scanned until a job runs, and Catalyst pushes each job's
filters and column selection down into the scans.  The declared schema is checked against the
stored one first (a metadata-only read), because Spark would otherwise fill a missing column
with NULLs without complaint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType,
               name: str | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema, failing on a mismatch.

    The stored schema comes from the Parquet footers (no data is scanned) and is checked on
    every read, as the table may have been rewritten.
    """
    check_schema(name or path, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def by_file(df: DataFrame) -> DataFrame:
    """``df`` hash partitioned by ``file_id``.

    A table stored as a few large row groups scans into few tasks; this spreads the work, and
    the joins and aggregations on ``file_id`` that follow reuse the partitioning.  Apply it
    after filters, projections and dimension joins, where the next steps are keyed by file.
    """
    return df.repartition("file_id")


def decode_binary_columns(df: DataFrame) -> DataFrame:
    """Decode every binary column as UTF-8 text and leave the other columns as they are.

    ``decode`` raises on bytes that are not valid UTF-8, so a bad value fails the job instead
    of being replaced or dropped.  Column order is kept.
    """
    return df.select([
        F.decode(F.col(f.name), "UTF-8").alias(f.name)
        if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
        for f in df.schema.fields
    ])


class Staging:
    """The staging catalogue: one DataFrame per table, read when a job first asks for it.

    ``participant`` has ``tissue_source`` decoded to text; ``participant_raw`` keeps the stored
    bytes for validation.
    """

    file: DataFrame
    file_participant: DataFrame
    participant: DataFrame
    doi_files: DataFrame
    doi: DataFrame
    ar_file_info: DataFrame
    metadata_type: DataFrame
    participant_raw: DataFrame

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        # Reached only for tables that no job has asked for yet.
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        table = self._tables[name]
        table = table if isinstance(table, DataFrame) else table()
        setattr(self, name, table)
        return table

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame | Callable[[], DataFrame]]) -> "Staging":
        """A catalogue of tables as stored, by table name; functions are called when first needed."""
        frames = dict(frames)
        t = cls(file=frames.pop("data_file"), participant_raw=frames.pop("participant"), **frames)
        t._tables["participant"] = lambda: decode_binary_columns(t.participant_raw)
        return t

    def tables(self) -> dict[str, DataFrame]:
        """Table name -> DataFrame as stored (participant with its raw bytes)."""
        return {
            "data_file": self.file, "file_participant": self.file_participant,
            "participant": self.participant_raw, "doi_files": self.doi_files, "doi": self.doi,
            "ar_file_info": self.ar_file_info, "metadata_type": self.metadata_type,
        }

    def with_tables(self, **frames: DataFrame) -> "Staging":
        return Staging(**{**{name: lambda name=name: getattr(self, name) for name in self._tables}, **frames})


def read_staging(spark: SparkSession, root: str) -> Staging:
    """Read ``<root>/<table>.parquet`` for those of the seven staging tables that a job uses."""
    return Staging.from_frames({
        name: partial(read_table, spark, f"{root.rstrip('/')}/{name}.parquet", schema, name)
        for name, schema in schemas.STAGING_TABLES.items()})


def read_staging_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                      num_partitions: int = 64,
                      key_bounds: dict[str, tuple[int, int]] | None = None) -> Staging:
    """Read the staging tables from a database over JDBC.

    Tables named in ``key_bounds`` are read in ``num_partitions`` parallel range queries on
    their ``file_id`` column (bounds are ``(lower, upper)``); the others in one query.  The
    parallel queries are separate statements, so read from a quiet database or a snapshot.
    """
    frames = {}
    for name, schema in schemas.STAGING_TABLES.items():
        if key_bounds and name in key_bounds:
            lower, upper = key_bounds[name]
            df = spark.read.jdbc(url, name, column="file_id", lowerBound=lower,
                                 upperBound=upper, numPartitions=num_partitions,
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, name, properties=properties)
        check_schema(name, df.schema, schema)
        frames[name] = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Staging.from_frames(frames)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored index table (document key ``doc_id`` plus the stored fields)."""
    return read_table(spark, path, schemas.FILE_CASES_INDEX, "file_cases_index")
