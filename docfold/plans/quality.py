"""Data-quality reports over the raw staging tables: keys, repeats, references, encodings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.functions.cleaning import normal_form
from docfold.functions.releases import release_literal
from docfold.operators.joins import files_with_active_release, join_participants
from docfold.session import materialize
from docfold.sources.staging import Staging

#: Tables whose first column is a key, and the reference columns checked against parents.
KEYED_TABLES = ["data_file", "participant", "doi", "metadata_type"]
REFERENCES = [
    ("file_participant", "participant_id", "participant", "participant_id"),
    ("file_participant", "file_id", "data_file", "file_id"),
    ("doi_files", "doi_id", "doi", "doi_id"),
    ("doi_files", "file_id", "data_file", "file_id"),
    ("ar_file_info", "file_id", "data_file", "file_id"),
    ("ar_file_info", "metadata_type_id", "metadata_type", "metadata_type_id"),
]
PARTICIPANT_FACETS = ["sample_type", "tissue_type", "age_binned", "sex", "protocol"]
METADATA_FACETS = ["access", "platform", "experimental_strategy", "data_category",
                   "workflow_type", "data_format", "data_type"]


def _check(table: str, check: str, violations: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")]


def _dangling(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no ``key`` of ``parent``."""
    return (child.where(F.col(column).isNotNull())
            .join(parent.select(F.col(key).alias(column)), column, "left_anti"))


def staging_validation_report(t: Staging) -> DataFrame:
    """Per table and check, the number of offending rows (25 rows, 0 where clean)."""
    tables = t.tables()
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                           F.sum(F.when(F.col(first).isNull(), F.col("_n"))).alias("nulls"))
        parts.append(stats.select(*_check(name, "null_first_column", F.col("nulls"))))
        parts.append(stats.select(*_check(name, "repeated_rows",
                                          F.col("rows") - F.col("distinct_rows"))))
        if name in KEYED_TABLES:
            keyed = df.where(F.col(first).isNotNull()).agg(
                (F.count(F.lit(1)) - F.countDistinct(first)).alias("dups"))
            parts.append(keyed.select(*_check(name, "duplicate_key", F.col("dups"))))
    for child, column, parent, key in REFERENCES:
        bad = _dangling(tables[child], column, tables[parent], key).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(bad.select(*_check(child, f"dangling_{column}", F.col("n"))))
    raw = tables["participant"]
    invalid = raw.agg(F.sum(F.when(
        F.col("tissue_source").isNotNull()
        & ~F.expr("is_valid_utf8(cast(tissue_source AS STRING))"), 1)).alias("n"))
    parts.append(invalid.select(*_check("participant", "invalid_utf8_tissue_source", F.col("n"))))
    return reduce(DataFrame.unionByName, parts)


def dangling_references(t: Staging) -> DataFrame:
    """Each reference value that points at no parent row, with the number of rows holding it.

    Rows are counted per value before the join, so a value that many rows repeat stays one row.
    """
    tables = t.tables()
    parts = [
        _dangling(tables[child].groupBy(column).agg(F.count(F.lit(1)).alias("rows")),
                  column, tables[parent], key)
        .select(F.lit(f"{child}.{column}").alias("source"), F.col(column).alias("missing_id"), "rows")
        for child, column, parent, key in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_link_rows(t: Staging) -> DataFrame:
    """Bridge rows that occur two or more times, with their number of copies."""
    def repeats(df: DataFrame, table: str, other: str) -> DataFrame:
        return (df.groupBy("file_id", F.col(other).alias("other_id"))
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
                .select(F.lit(table).alias("link_table"), "file_id", "other_id", "copies"))
    return repeats(t.file_participant, "file_participant", "participant_id").unionByName(
        repeats(t.doi_files, "doi_files", "doi_id"))


def _facet_values(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def facet_value_variants(t: Staging) -> DataFrame:
    """Facet values that become equal once white space and letter case are normalised."""
    values = _facet_values(t.participant, PARTICIPANT_FACETS).unionByName(
        _facet_values(t.metadata_type, METADATA_FACETS)).distinct()
    return (values.groupBy("facet", normal_form(F.col("value")).alias("normal_form"))
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("value"))
                 .alias("variants"))
            .where(F.col("_n") > 1).drop("_n"))


def public_id_case_collisions(file: DataFrame) -> DataFrame:
    """Public ids that differ only by letter case, with their stored files."""
    per_id = (file.where(F.col("dl_file_id").isNotNull())
              .groupBy("dl_file_id").agg(F.count(F.lit(1)).alias("files")))
    return (per_id.groupBy(F.lower("dl_file_id").alias("lower_id"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.array_sort(F.collect_list("dl_file_id")).alias("variants"),
                 F.sum("files").alias("files"))
            .where(F.col("_n") > 1).select("lower_id", "variants", "files"))


def invalid_sunset_rows(ar_file_info: DataFrame) -> DataFrame:
    """Release rows retired no later than the release that introduced them."""
    return ar_file_info.where(F.col("release_version").isNotNull()
                              & F.col("release_sunset_version").isNotNull()
                              & (F.col("release_sunset_version") <= F.col("release_version")))


def late_release_rows(ar_file_info: DataFrame) -> DataFrame:
    """Release rows loaded at or after the start of a newer release's loading.

    A release starts at its earliest ``loaded_at``.  The latest release that had started by a
    row's load time decides: the row is late when that release is newer than the row's own,
    and it is reported as ``newest_started``.

    Release starts and rows are range sorted by time (a start sorts before a row loaded at the
    same instant) and pinned in the shared checkpoint folder.  The latest release started by a
    row's time is the running maximum inside its partition combined with the maximum of all
    earlier partitions (one row per partition).
    """
    rows = ar_file_info.where(F.col("release_version").isNotNull())
    starts = rows.groupBy("release_version").agg(F.min("loaded_at").alias("start"))
    release = rows.schema["release_version"].dataType
    events = starts.select(
        F.col("start").alias("_t"), F.lit(0).alias("_kind"), F.col("release_version").alias("_w"),
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast(release)
        .alias("release_version"), F.lit(None).cast("timestamp").alias("loaded_at"))
    items = rows.select(F.col("loaded_at").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(release).alias("_w"), "file_id", "release_version",
                        "loaded_at")
    ordered = materialize(events.unionByName(items).sort("_t", "_kind", "file_id")
                          .withColumn("_part", F.spark_partition_id()), "late_rows")
    earlier = (ordered.groupBy("_part").agg(F.max("_w").alias("_pmax"))
               .select("_part", F.max("_pmax").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
                   .alias("_carry")))
    inside = Window.partitionBy("_part").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = (ordered.join(F.broadcast(earlier), "_part")
               .withColumn("newest_started", F.greatest(F.max("_w").over(inside), "_carry")))
    return (scanned.where((F.col("_kind") == 1)
                          & (F.col("newest_started") > F.col("release_version")))
            .select("file_id", "release_version", "loaded_at", "newest_started"))


def files_without_participant(t: Staging) -> DataFrame:
    """Active files of a known metadata type that no link ties to an existing participant."""
    active = files_with_active_release(t.file, t.ar_file_info, t.metadata_type)
    linked = join_participants(t.file_participant.select("file_id", "participant_id"),
                               t.participant.select("participant_id")).select("file_id")
    return active.join(linked, "file_id", "left_anti").select("file_id", "dl_file_id")


def files_without_release(t: Staging) -> DataFrame:
    """Stored files with no release row at all."""
    return (t.file.join(t.ar_file_info.select("file_id"), "file_id", "left_anti")
            .select("file_id", "dl_file_id"))


def retired_at_release(t: Staging, release: object) -> DataFrame:
    """Stored files paired with each of their release rows retired at exactly ``release``."""
    retired = t.ar_file_info.where(F.col("release_sunset_version") == release_literal(release))
    return (t.file.select("file_id", "dl_file_id")
            .join(retired.select("file_id", "metadata_type_id", "release_version"), "file_id"))
