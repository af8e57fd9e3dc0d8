"""Catalogue reports: per-release, per-package, per-participant and per-DOI summaries,
facet counts, fan-out, rankings, approximate statistics and review samples.

Reports about files and releases are computed from the file-and-release part of the flat
rows (``catalog_release_rows``) or from per-file row counts, never from the full
participant x DOI fan-out, so their cost grows with the tables rather than with the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.releases import release_literal
from docfold.operators.ranking import top_n, top_n_per_group
from docfold.plans.catalog import catalog_release_rows, participant_links, scoped_release_rows
from docfold.plans.documents import document_row_counts
from docfold.sources.staging import Staging

#: Facets of the search page: scalar fields count by value, set fields by element.
SCALAR_FACETS = ["access", "platform", "data_category", "data_format", "data_type"]
SET_FACETS = {"experimental_strategy": "experimental_strategy", "workflow_type": "workflow_type",
              "dois": "doi", "sample_type": "sample_type", "tissue_type": "tissue_type",
              "protocol": "protocol", "sex": "sex", "age_binned": "age_binned",
              "tissue_source": "tissue_source"}


def _active_file_ids(t: Staging) -> DataFrame:
    return (t.ar_file_info.where(F.col("release_sunset_version").isNull())
            .select("file_id").distinct())


def release_summary(t: Staging) -> DataFrame:
    """Per release number: rows introduced, retired and still active; files and bytes added."""
    ar = t.ar_file_info
    introduced = (ar.where(F.col("release_version").isNotNull())
                  .groupBy(F.col("release_version").alias("release"))
                  .agg(F.count(F.lit(1)).alias("introduced_rows"),
                       F.count(F.when(F.col("release_sunset_version").isNull(), 1))
                       .alias("active_rows")))
    retired = (ar.where(F.col("release_sunset_version").isNotNull())
               .groupBy(F.col("release_sunset_version").alias("release"))
               .agg(F.count(F.lit(1)).alias("retired_rows")))
    added = (ar.where(F.col("release_version").isNotNull())
             .select(F.col("release_version").alias("release"), "file_id").distinct()
             .join(t.file.select("file_id", "file_size"), "file_id", "left")
             .groupBy("release").agg(F.count(F.lit(1)).alias("files_introduced"),
                                     F.sum("file_size").alias("bytes_introduced")))
    out = introduced.join(retired, "release", "full").join(added, "release", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "release",
        *[F.coalesce(c, zero).alias(c) for c in ["introduced_rows", "retired_rows",
                                                 "active_rows", "files_introduced",
                                                 "bytes_introduced"]])


def package_summary(t: Staging) -> DataFrame:
    """Per upload package: files, public ids, bytes and files with an active release row."""
    flagged = t.file.join(_active_file_ids(t).withColumn("_active", F.lit(1)), "file_id", "left")
    return flagged.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("dl_file_id").alias("public_ids"),
        F.sum("file_size").alias("bytes"), F.count("_active").alias("active_files"))


def participant_summary(t: Staging) -> DataFrame:
    """Per participant: distinct linked files, and those that are stored and active."""
    active = t.file.select("file_id").join(_active_file_ids(t), "file_id", "left_semi")
    links = (t.file_participant.select("participant_id", "file_id").distinct()
             .join(active.withColumn("_active", F.lit(1)), "file_id", "left"))
    per = links.groupBy("participant_id").agg(F.count(F.lit(1)).alias("files"),
                                              F.count("_active").alias("active_files"))
    return (t.participant.select("participant_id", "redcap_id")
            .join(per, "participant_id", "left")
            .select("participant_id", "redcap_id",
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("active_files", F.lit(0)).cast("bigint").alias("active_files")))


def doi_file_counts(t: Staging) -> DataFrame:
    """Per DOI row: linked stored files, their public ids, and those of them that are active.

    A public id is active if any stored file that holds it is, linked or not.
    """
    active = (t.file.join(_active_file_ids(t), "file_id", "left_semi").select("dl_file_id")
              .distinct().withColumn("_active", F.lit(True)))
    links = (t.doi_files.select("doi_id", "file_id").distinct()
             .join(t.file.select("file_id", "dl_file_id"), "file_id")
             .join(active, "dl_file_id", "left"))
    per = links.groupBy("doi_id").agg(
        F.countDistinct("file_id").alias("files"),
        F.countDistinct("dl_file_id").alias("public_ids"),
        F.countDistinct(F.when(F.col("_active"), F.col("dl_file_id"))).alias("active_public_ids"))
    zero = F.lit(0).cast("bigint")
    return (t.doi.join(per, "doi_id", "left")
            .select("doi_id", "doi", *[F.coalesce(c, zero).alias(c)
                                       for c in ["files", "public_ids", "active_public_ids"]]))


def _tagged(column: str, facet: str) -> Column:
    """The elements of a set column as ``(facet, value)`` structs."""
    def tag(v: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), v.alias("value"))
    return F.transform(F.coalesce(F.col(column), F.array().cast("array<string>")), tag)


def facet_counts(search_docs: DataFrame) -> DataFrame:
    """Search documents per facet value; sets count each element once per document."""
    scalar = [F.array(F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")))
              for c in SCALAR_FACETS]
    sets = [_tagged(c, name) for c, name in SET_FACETS.items()]
    pairs = search_docs.select(F.inline(F.concat(*scalar, *sets)))
    return (pairs.where(F.col("value").isNotNull())
            .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("documents")))


def facet_counts_by_release(t: Staging) -> DataFrame:
    """Distinct public ids per release, access level and data type over the active catalogue."""
    rows = catalog_release_rows(t).where(F.col("dl_file_id").isNotNull())
    return (rows.groupBy("release_version", "access", "data_type")
            .agg(F.countDistinct("dl_file_id").alias("files")))


def release_history_per_file(t: Staging) -> DataFrame:
    """Per public id with release rows: first and last release, row count, whether active."""
    pairs = (t.file.where(F.col("dl_file_id").isNotNull()).select("file_id", "dl_file_id")
             .join(t.ar_file_info, "file_id"))
    return pairs.groupBy("dl_file_id").agg(
        F.min("release_version").alias("first_release"),
        F.max("release_version").alias("last_release"),
        F.count(F.lit(1)).alias("release_rows"),
        F.bool_or(F.col("release_sunset_version").isNull()).alias("active"))


def _in_force(release: Column) -> Column:
    return F.coalesce((F.col("release_version") <= release)
                      & (F.col("release_sunset_version").isNull()
                         | (F.col("release_sunset_version") > release)), F.lit(False))


def release_diff(t: Staging, before: object, after: object) -> DataFrame:
    """Public ids in force at exactly one of two releases: 'added' or 'removed'."""
    a, b = release_literal(before), release_literal(after)
    pairs = (t.file.where(F.col("dl_file_id").isNotNull()).select("file_id", "dl_file_id")
             .join(t.ar_file_info.select("file_id", "release_version", "release_sunset_version"),
                   "file_id"))
    state = pairs.groupBy("dl_file_id").agg(F.bool_or(_in_force(a)).alias("_a"),
                                            F.bool_or(_in_force(b)).alias("_b"))
    return (state.where(F.col("_a") != F.col("_b"))
            .select("dl_file_id", F.when(F.col("_b"), "added").otherwise("removed")
                    .alias("change")))


def top_fanout_documents(t: Staging, n: int = 100) -> DataFrame:
    """The public ids whose documents fold the most flat rows (ties by id)."""
    counts = document_row_counts(t)
    return top_n(counts, [F.col("flat_rows").desc(), F.col("dl_file_id").asc()], n) \
        .select("rank", "dl_file_id", "flat_rows")


def document_fanout_histogram(t: Staging) -> DataFrame:
    """How many documents fold how many flat rows."""
    return (document_row_counts(t).groupBy(F.col("flat_rows").alias("rows"))
            .agg(F.count(F.lit(1)).alias("documents")))


def largest_files_by_data_type(t: Staging, n: int = 10) -> DataFrame:
    """The ``n`` largest active files of each data type (ties by file id)."""
    types = scoped_release_rows(t).select("file_id", "data_type").distinct()
    files = types.join(t.file.where(F.col("file_size").isNotNull())
                       .select("file_id", "dl_file_id", "file_size"), "file_id")
    ranked = top_n_per_group(files, ["data_type"],
                             [F.col("file_size").desc(), F.col("file_id").asc()], n,
                             salt=F.xxhash64("file_id"))
    return ranked.select("data_type", "rank", "file_id", "dl_file_id", "file_size")


def search_first_page_by_name(search_docs: DataFrame, page_size: int = 50) -> DataFrame:
    """The first page of the search export sorted by file name (NULLs last, ties by id)."""
    page = top_n(search_docs.select("file_id", "file_name_sort"),
                 [F.col("file_name_sort").asc_nulls_last(), F.col("file_id").asc_nulls_last()],
                 page_size, rank="position")
    return page.select("position", "file_id", "file_name_sort")


def merged_public_ids(t: Staging) -> DataFrame:
    """Public ids whose document merges two or more active stored files."""
    rows = catalog_release_rows(t).where(F.col("dl_file_id").isNotNull())
    return (rows.groupBy("dl_file_id")
            .agg(F.countDistinct("file_id").alias("active_files"),
                 F.min("file_id").alias("scalar_file_id"))
            .where(F.col("active_files") > 1))


def approx_distinct_public_ids(t: Staging, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct public ids (relative standard deviation ``rsd``)."""
    return t.file.agg(F.approx_count_distinct("dl_file_id", rsd).cast("double")
                      .alias("public_ids_estimate"))


def approx_distinct_participants_per_release(t: Staging, rsd: float = 0.01) -> DataFrame:
    """Per release, an estimate of the distinct participant codes behind its active files."""
    file_releases = (catalog_release_rows(t).where(F.col("release_version").isNotNull())
                     .select("file_id", "release_version").distinct())
    codes = participant_links(t).select("file_id", "redcap_id")
    return (file_releases.join(codes, "file_id").groupBy("release_version")
            .agg(F.approx_count_distinct("redcap_id", rsd).cast("double")
                 .alias("participants_estimate")))


def approx_file_size_quantiles(t: Staging, accuracy: int = 10_000) -> DataFrame:
    """Per data format of active files: approximate median, 90th and 99th percentile size."""
    formats = scoped_release_rows(t).select("file_id", "data_format").distinct()
    sizes = formats.join(t.file.where(F.col("file_size").isNotNull())
                         .select("file_id", "file_size"), "file_id")
    q = F.percentile_approx("file_size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("data_format").agg(q.alias("q"))
            .select("data_format", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def review_sample_documents(search_docs: DataFrame, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Each document kept independently with probability ``fraction``.

    The decision is a hash of the seed and the document id, so it does not depend on how the
    documents are partitioned or ordered: the same seed and input keep the same documents.
    """
    scale = float(2 ** 53)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_id")), F.lit(2 ** 53)).cast("double") / scale
    return search_docs.where(u < F.lit(fraction))
