"""Catalogue-wide aggregates: latest release, shared ids, per-release file counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.releases import release_literal
from docfold.operators.joins import join_releases


class NoLatestRelease(RuntimeError):
    """No release row has a release number, so there is no latest release to act on."""


def latest_release(ar_file_info: DataFrame) -> DataFrame:
    """One row: the highest release over all release rows, retired ones included."""
    return ar_file_info.agg(F.max("release_version").alias("latest_release"))


def latest_release_column(ar_file_info: DataFrame) -> Column:
    """The latest release as a scalar subquery (NULL when there is none)."""
    return latest_release(ar_file_info).scalar()


def require_latest_release(ar_file_info: DataFrame):
    """The latest release as a Python decimal; raises when there is none.

    This runs one small aggregation job, so the value can be pushed into later scans as a
    literal filter.
    """
    value = latest_release(ar_file_info).first()["latest_release"]
    if value is None:
        raise NoLatestRelease("cannot compute deletes: no release row has a release number")
    return value


def shared_file_ids(file: DataFrame) -> DataFrame:
    """Public ids held by two or more stored files, with their number of files.

    Counted over the whole file table, whatever the files' release state; NULL is never listed.
    """
    return (file.where(F.col("dl_file_id").isNotNull())
            .groupBy("dl_file_id").agg(F.count(F.lit(1)).alias("files"))
            .where(F.col("files") > 1))


def release_file_counts(file: DataFrame, ar_file_info: DataFrame) -> DataFrame:
    """File and release-row pairs per release, retired and repeated rows included."""
    pairs = join_releases(file.select("file_id"), ar_file_info.select("file_id", "release_version"))
    return pairs.groupBy("release_version").agg(F.count(F.lit(1)).alias("file_count"))


def release_file_count(file: DataFrame, ar_file_info: DataFrame, release: object) -> DataFrame:
    """Always one row: the release (NULL when it has no pair) and its number of pairs."""
    target = release if isinstance(release, Column) else release_literal(release)
    pairs = join_releases(file.select("file_id"),
                          ar_file_info.where(F.col("release_version") == target)
                          .select("file_id", "release_version"))
    return pairs.agg(F.max("release_version").alias("release_version"),
                     F.count(F.lit(1)).alias("file_count"))
