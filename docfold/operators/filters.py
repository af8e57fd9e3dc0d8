"""Row filters on release state, public file id and release number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.releases import release_literal


def as_column(value: object) -> Column:
    """A literal, or the column (for example a scalar subquery) it already is."""
    return value if isinstance(value, Column) else F.lit(value)


def filter_active(release_rows: DataFrame) -> DataFrame:
    """Release rows that have not been retired (no sunset version)."""
    return release_rows.where(F.col("release_sunset_version").isNull())


def filter_file(df: DataFrame, file_id: object, column: str = "dl_file_id") -> DataFrame:
    """Rows of one public file id, matched exactly (case and white space count)."""
    return df.where(F.col(column) == as_column(file_id))


def filter_release(df: DataFrame, release: object, column: str = "release_version") -> DataFrame:
    """Rows introduced in exactly that release (not "as of" it); NULL never matches."""
    target = release if isinstance(release, Column) else release_literal(release)
    return df.where(F.col(column) == target)


def filter_sunset(release_rows: DataFrame, target: Column) -> DataFrame:
    """Release rows retired at ``target``."""
    return release_rows.where(F.col("release_sunset_version") == target)
