"""Catalogue joins.

Join strategy is left to Catalyst and adaptive execution: the fixed-size dimension tables (DOIs,
metadata types) fall under the broadcast threshold and are broadcast, larger ones are
sort-merge joined, and adaptive execution splits hot keys (such as a pooled participant linked
to a large share of files) across tasks.  The joins on ``file_id`` are written so that the
tables keyed by file share one hash partitioning and are shuffled once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_releases(files: DataFrame, release_rows: DataFrame) -> DataFrame:
    """Files paired with each of their release rows (inner)."""
    return files.join(release_rows, "file_id")


def join_metadata(release_rows: DataFrame, metadata_type: DataFrame) -> DataFrame:
    """Release rows with their metadata type (inner: unknown types drop out)."""
    return release_rows.join(metadata_type, "metadata_type_id")


def join_participants(file_participant: DataFrame, participant: DataFrame) -> DataFrame:
    """Participant links with the participant's attributes (inner: dangling links drop out)."""
    return file_participant.join(participant, "participant_id")


def join_dois(doi_files: DataFrame, doi: DataFrame) -> DataFrame:
    """DOI links with the DOI text; a dangling link keeps a NULL DOI."""
    return doi_files.join(doi, "doi_id", "left")


def label_latest_release(release: Column, latest: Column, label: str) -> Column:
    """``[label]`` when ``release`` equals ``latest`` (two NULLs count as equal), else NULL.

    ``latest`` is normally a scalar subquery over all release rows, which Spark evaluates once
    and shares with every task instead of joining it to the rows.
    """
    return F.when(release.eqNullSafe(latest), F.array(F.lit(label)))


def exclude_shared_ids(df: DataFrame, shared: DataFrame, column: str = "dl_file_id") -> DataFrame:
    """Drop rows whose public id is in ``shared`` (a one-column frame of ids)."""
    return df.join(shared.select(F.col(shared.columns[0]).alias(column)), column, "left_anti")


def files_with_active_release(file: DataFrame, ar_file_info: DataFrame,
                              metadata_type: DataFrame | None = None) -> DataFrame:
    """Stored files with at least one unretired release row (of a known metadata type if given)."""
    active = ar_file_info.where(F.col("release_sunset_version").isNull())
    if metadata_type is not None:
        active = active.join(metadata_type.select("metadata_type_id"), "metadata_type_id",
                             "left_semi")
    return file.join(active.select("file_id"), "file_id", "left_semi")
