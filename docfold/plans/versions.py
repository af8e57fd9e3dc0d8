"""Search documents as of every past release.

A document can only change at a release where one of its own release rows came into force or was
retired.  So each public id is built at those points alone, not at every release, and equal
neighbours are then merged into one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold import schemas
from docfold.operators.joins import join_metadata
from docfold.plans.catalog import scoped_files
from docfold.plans.documents import (fold_release_rows, fold_search_entries, join_links,
                                     search_fields)
from docfold.sources.staging import Staging, by_file

#: Fields of a version besides its public id and its period.
_FIELDS = [c for c in schemas.SEARCH_COLUMNS if c not in ("file_id", "release_version")]


def document_versions(t: Staging) -> DataFrame:
    """Every version of every search document, with the releases from and until which it held.

    A release row is in force from its release until, not including, the release that retired it;
    without a release it never is.  ``valid_to`` is NULL for the current version.  An id that
    disappears and returns has a gap between its versions.
    """
    files = scoped_files(t).where(F.col("dl_file_id").isNotNull())
    rows = t.ar_file_info.where("release_version IS NOT NULL AND (release_sunset_version IS NULL"
                                " OR release_sunset_version > release_version)")
    # Rows of unknown metadata types give no documents; the fields of the others are joined last.
    rows = by_file(rows.select("file_id", "metadata_type_id", "release_version", "release_sunset_version")) \
        .join(t.metadata_type.select("metadata_type_id"), "metadata_type_id", "left_semi") \
        .join(files.select("file_id", "dl_file_id"), "file_id")

    # An id has at most as many points as there are releases.
    points = (rows.select("dl_file_id", F.explode(F.array("release_version", "release_sunset_version"))
                          .alias("point"))
              .groupBy("dl_file_id").agg(F.sort_array(F.collect_set("point")).alias("points")))
    periods = F.transform("points", lambda p, i: F.struct(
        p.alias("valid_from"), F.get("points", i + 1).alias("valid_to")))
    in_force = F.filter(periods, lambda p: (p["valid_from"] >= F.col("release_version")) & (
        F.col("release_sunset_version").isNull() | (p["valid_from"] < F.col("release_sunset_version"))))
    rows = rows.join(points, "dl_file_id").select("*", F.inline(in_force)).drop("dl_file_id", "points")
    rows = join_metadata(by_file(rows), t.metadata_type)

    releases = fold_release_rows(rows, "file_id", "valid_from", "valid_to", with_sets=True)
    per_file = join_links(files.join(releases, "file_id"), t, nested=False)
    fields = search_fields()
    documents = fold_search_entries(per_file, "dl_file_id", "valid_from", "valid_to").select(
        "dl_file_id", "valid_from", "valid_to",
        F.struct(*[fields[c].alias(c) for c in _FIELDS]).alias("doc"))
    return _merge_equal_neighbours(documents).select(
        fields["file_id"].alias("file_id"), "valid_from", "valid_to", "doc.*")


def _merge_equal_neighbours(documents: DataFrame) -> DataFrame:
    """One row per longest run of adjoining periods in which an id has the same ``doc``."""
    by_time = Window.partitionBy("dl_file_id").orderBy("valid_from")
    continues = (F.lag("valid_to").over(by_time).eqNullSafe(F.col("valid_from"))
                 & F.lag("doc").over(by_time).eqNullSafe(F.col("doc")))
    runs = (documents.withColumn("starts", (~continues).cast("int"))
            .withColumn("run", F.sum("starts").over(by_time)))
    return runs.groupBy("dl_file_id", "run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.min_by("doc", "valid_from").alias("doc"))
