"""Folding the catalogue into one document per public file id.

A document is defined over the flat rows of its files, and a file's flat rows are the product
of its participant links, DOI links and active release rows.  Rather than materialise that
product and shuffle it, each part is aggregated per file (the three aggregations share the
``file_id`` partitioning), and the per-file results are combined per public id:

* the first row (lowest file_id, participant_id, doi_id, metadata_type_id, release_version,
  NULLs first) is the tuple of each part's minimum within the lowest file;
* the number of flat rows is the sum over files of participants x DOIs x release rows;
* a set over the flat rows is the union of the parts' sets;
* a nested case list in row order is each file's participants, in participant order, each
  repeated DOIs x release-rows times, files in file_id order.

Only one row per file crosses the shuffle on the public id.  For nested documents it names participants
and metadata types by their ids: what is known about them is joined on the other side.  The result is
exactly the one the row-by-row fold would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold import schemas
from docfold.functions.cleaning import blank_to_null, clean_set
from docfold.functions.keys import file_name_sort_key, participant_sort_key, platform_sort_key
from docfold.operators.aggregates import latest_release_column
from docfold.plans.catalog import participant_links, scope, scoped_files, scoped_release_rows
from docfold.operators.joins import join_dois, label_latest_release
from docfold.sources.staging import Staging, by_file

RECENTLY_RELEASED = "Recently Released"

_METADATA_FIELDS = ["access", "platform", "experimental_strategy", "data_category",
                    "workflow_type", "data_format", "data_type"]
#: Scalar fields of a nested document, in the order in which it holds them.
_SCALARS = ["access", "platform", "experimental_strategy", "data_category", "workflow_type",
            "file_id", "file_name", "data_format", "file_size", "data_type", "package_id"]
_PARTICIPANT_FIELDS = ["redcap_id", "sample_type", "tissue_type", "age_binned", "sex",
                       "protocol", "tissue_source"]
_SET_FIELDS = ["experimental_strategy", "workflow_type", "dois", *_PARTICIPANT_FIELDS]


def fold_release_rows(rows: DataFrame, *keys: str, with_sets: bool) -> DataFrame:
    """Per ``keys``, the number of release rows, the first one and the sets of their values."""
    aggs = [F.count(F.lit(1)).alias("release_rows"),
            F.min(F.struct("metadata_type_id", "release_version", *(_METADATA_FIELDS if with_sets else [])))
            .alias("first_release")]
    if with_sets:
        aggs += [F.collect_set("experimental_strategy").alias("experimental_strategy"),
                 F.collect_set("workflow_type").alias("workflow_type")]
    return rows.groupBy(*keys).agg(*aggs)


def _participant_part(t: Staging, nested: bool) -> DataFrame:
    if nested:  # a link without a participant gives no case
        links = by_file(t.file_participant.select("file_id", "participant_id")).join(
            t.participant.select("participant_id"), "participant_id", "left_semi")
        return links.groupBy("file_id").agg(F.collect_list("participant_id").alias("participants"))
    return participant_links(t).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("participant_rows"),
        F.min(F.struct("participant_id", "redcap_id")).alias("first_participant"),
        *[F.collect_set(c).alias(c) for c in _PARTICIPANT_FIELDS])


def join_metadata_fields(docs: DataFrame, t: Staging) -> DataFrame:
    """Documents with ``m``: the metadata fields of their first release row."""
    types = t.metadata_type.groupBy(F.col("metadata_type_id").alias("_type")).agg(
        F.min(F.struct(*_METADATA_FIELDS)).alias("m"))
    return docs.join(types, F.col("first.first_release.metadata_type_id") == F.col("_type")).drop("_type")


def _doi_part(t: Staging, keep_null: bool) -> DataFrame:
    links = join_dois(by_file(t.doi_files.select("file_id", "doi_id")), t.doi)
    dois = (F.collect_set(F.struct("doi")) if keep_null else F.collect_set("doi")).alias("dois")
    return links.groupBy("file_id").agg(F.count(F.lit(1)).alias("doi_rows"), dois)


def _per_file(t: Staging, file_id: object, release: object, nested: bool) -> DataFrame:
    """One row per file that yields flat rows, with its three parts."""
    if file_id is not None:
        release = None
    t = scope(t, file_id, release)
    files = scoped_files(t, file_id).where(F.col("dl_file_id").isNotNull())
    releases = fold_release_rows(scoped_release_rows(t, release), "file_id", with_sets=not nested)
    return join_links(files.join(releases, "file_id"), t, nested)


def join_links(files: DataFrame, t: Staging, nested: bool) -> DataFrame:
    """Files with their participant part (files without one drop out) and their DOI part."""
    per_file = (files
                .join(_participant_part(t, nested), "file_id")
                .join(_doi_part(t, keep_null=nested), "file_id", "left"))
    # A file without DOI links still yields one row per participant and release row, with a
    # NULL DOI, which the nested document keeps.
    per_file = per_file.withColumn("doi_rows", F.coalesce("doi_rows", F.lit(1)))
    if nested:
        no_doi = F.array(F.struct(F.lit(None).cast("string").alias("doi")))
        per_file = per_file.withColumn("dois", F.coalesce("dois", no_doi))
    return per_file


def _flat_row_count(per_file: DataFrame) -> Column:
    return (F.col("participant_rows") * F.col("doi_rows") * F.col("release_rows")).cast("bigint")


def file_case_documents(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """One nested index document per public file id.

    Scalar fields come from the document's first row.  ``dois`` is the distinct DOIs in
    ascending order, NULL first and kept (a file without a DOI has ``[null]``).  The seven case
    lists have one element per flat row, in row order, duplicates and NULLs kept.
    With ``file_id`` only that public id is built (from all its releases); with ``release``
    only rows introduced in that release count.
    """
    per_file = _per_file(t, file_id, release, nested=True)
    # Each file travels once, compactly: the ids of its participants and how often each repeats
    # (DOI links x release rows).  The cases are made only after the shuffle, where rows grow many
    # times over, so the partitions must not be merged by their small size.
    partitions = int(t.file.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_file = per_file.select(
        "dl_file_id", F.struct("file_id", "file_name", "file_size", "package_id", "first_release").alias("first"),
        "participants", (F.col("doi_rows") * F.col("release_rows")).cast("int").alias("repeat"), "dois",
    ).repartition(partitions, "dl_file_id").withColumn("file", F.monotonically_increasing_id())
    cases = per_file.select("*", F.posexplode("participants").alias("at", "participant_id")).select(
        "dl_file_id", "participant_id", F.struct(F.col("first.file_id").alias("file_id"), "file").alias("file"), "repeat",
        *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("first", "dois")])
    cases = cases.join(t.participant.select("participant_id", *_PARTICIPANT_FIELDS), "participant_id")
    grouped = cases.groupBy("dl_file_id").agg(
        F.min("first").alias("first"),
        F.sort_array(F.collect_list(F.struct("file", "participant_id", *_PARTICIPANT_FIELDS, "repeat"))).alias("cases"),
        F.array_distinct(F.flatten(F.collect_list("dois"))).alias("dois"),
    )
    expanded = F.flatten(F.transform("cases", lambda c: F.array_repeat(c, c["repeat"])))
    # Expanded once here; the seven case lists below all read this column.
    grouped = join_metadata_fields(grouped, t).select("first", "m", "dl_file_id", "dois", expanded.alias("rows"))
    rows = F.col("rows")
    first = F.col("first")
    return grouped.select(
        *[F.col("m")[c].alias(c) for c in ["access", "platform", "experimental_strategy",
                                           "data_category", "workflow_type"]],
        F.col("dl_file_id").alias("file_id"),
        first["file_name"].alias("file_name"),
        F.col("m")["data_format"].alias("data_format"),
        first["file_size"].alias("file_size"),
        F.col("m")["data_type"].alias("data_type"),
        first["package_id"].alias("package_id"),
        F.transform(F.sort_array("dois"), lambda d: d["doi"]).alias("dois"),
        nest_cases(rows).alias("cases"),
    )


def nest_cases(rows: Column) -> Column:
    """The ``cases`` member from an array of participant rows in flat-row order.

    ``redcap_id`` is sent as ``samples.participant_id`` and ``age_binned`` as
    ``demographics.age``; each list keeps one element per row.
    """
    def case_list(field: str) -> Column:
        return F.transform(rows, lambda r: r[field])

    return F.struct(
        case_list("tissue_source").alias("tissue_source"),
        F.struct(case_list("redcap_id").alias("participant_id"),
                 case_list("tissue_type").alias("tissue_type"),
                 case_list("sample_type").alias("sample_type"),
                 case_list("protocol").alias("protocol")).alias("samples"),
        F.struct(case_list("sex").alias("sex"),
                 case_list("age_binned").alias("age")).alias("demographics"),
    )


def flat_document(doc: str | None = None) -> list[Column]:
    """The fields of a nested document as plain columns, its case lists after ``dois``.

    ``doc`` names the struct column that holds the document; without it the fields are columns.
    """
    paths = [*_SCALARS, "dois", "cases.tissue_source",
             *[f"cases.samples.{c}" for c in ("participant_id", "tissue_type", "sample_type", "protocol")],
             "cases.demographics.sex", "cases.demographics.age"]
    return [F.col(f"{doc}.{p}" if doc else p).alias(p.rsplit(".", 1)[-1]) for p in paths]


def search_documents(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """One sparse flat search document per public file id.

    Scalars come from the first row; facet fields are sorted distinct sets without NULL or '';
    ``release_version`` is ``['Recently Released']`` when the first row's release equals the
    latest release of the whole catalogue (compared null-safely); then every '' and every empty
    set becomes NULL, which the JSON export omits.
    """
    grouped = fold_search_entries(_per_file(t, file_id, release, nested=False), "dl_file_id")
    label = label_latest_release(F.col("first.first_release.release_version"),
                                 latest_release_column(t.ar_file_info), RECENTLY_RELEASED)
    fields = {**search_fields(), "release_version": label}
    return grouped.select(*[fields[c].alias(c) for c in schemas.SEARCH_COLUMNS])


def fold_search_entries(per_file: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the first row, the number of flat rows and the value sets of its files.

    The result is partitioned by the first key.
    """
    # A file's sets are set side by side: its i-th entry holds the i-th value of each, and the first one
    # also the first row and the row count.  So every set is a collect_set over single values: partial
    # aggregation removes repeats before the shuffle, a public id held by very many files gathers only its
    # distinct values, and a file has only as many entries to sort as its largest set has values.
    of_file = F.struct(
        F.struct("file_id", "first_participant", "first_release", "file_name", "file_size", "package_id").alias("first"),
        _flat_row_count(per_file).alias("rows"))
    columns = per_file.select(*keys, F.array(of_file).alias("of_file"), *[_filled_values(c).alias(c) for c in _SET_FIELDS])
    entries = columns.select(*keys, F.inline(F.arrays_zip("of_file", *_SET_FIELDS)))
    folded = entries.groupBy(*keys).agg(
        F.min("of_file.first").alias("first"), F.sum("of_file.rows").alias("rows"),
        *[F.collect_set(c).alias(c) for c in _SET_FIELDS])
    return folded if len(keys) == 1 else folded.repartition(keys[0])


def search_fields() -> dict[str, Column]:
    """The fields of a search document, but for its release label, over folded entries."""
    first = F.col("first")
    m = first["first_release"]
    return {
        "access": blank_to_null(m["access"]),
        "platform": blank_to_null(m["platform"]),
        "experimental_strategy": clean_set(F.col("experimental_strategy")),
        "data_category": blank_to_null(m["data_category"]),
        "workflow_type": clean_set(F.col("workflow_type")),
        "file_id": blank_to_null(F.col("dl_file_id")),
        "file_name": blank_to_null(first["file_name"]),
        "data_format": blank_to_null(m["data_format"]),
        "file_size": first["file_size"],
        "data_type": blank_to_null(m["data_type"]),
        "package_id": blank_to_null(first["package_id"]),
        **{c: clean_set(F.col(c)) for c in schemas.SEARCH_SET_FIELDS},
        "participant_id_sort": blank_to_null(
            participant_sort_key(first["first_participant"]["redcap_id"], F.col("rows"))),
        "file_name_sort": blank_to_null(file_name_sort_key(first["file_name"])),
        "platform_sort": platform_sort_key(m["platform"]),
    }


def _filled_values(values: str) -> Column:
    """The elements of a set column that are neither NULL nor '' (none for a NULL set)."""
    return F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v.isNotNull() & (v != ""))


def document_row_counts(t: Staging) -> DataFrame:
    """Per public id with flat rows: the number of flat rows its document folds."""
    per_file = (scoped_files(t).where(F.col("dl_file_id").isNotNull())
                .join(scoped_release_rows(t).groupBy("file_id")
                      .agg(F.count(F.lit(1)).alias("release_rows")), "file_id")
                .join(participant_links(t).groupBy("file_id")
                      .agg(F.count(F.lit(1)).alias("participant_rows")), "file_id")
                .join(by_file(t.doi_files.select("file_id")).groupBy("file_id")
                      .agg(F.count(F.lit(1)).alias("doi_rows")), "file_id", "left")
                .withColumn("doi_rows", F.coalesce("doi_rows", F.lit(1))))
    return per_file.groupBy("dl_file_id").agg(F.sum(_flat_row_count(per_file)).alias("flat_rows"))
