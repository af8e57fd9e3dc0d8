"""Ready-to-run jobs: each takes a session and the folder of the catalogue and returns a DataFrame.

The folder holds one Parquet table per staging table (``data_file.parquet``,
``file_participant.parquet``, ``participant.parquet``, ``doi_files.parquet``, ``doi.parquet``,
``ar_file_info.parquet``, ``metadata_type.parquet``) and, for the index jobs, the stored index
``file_cases_index.parquet``.  Jobs that write (exports, landed tables, bulk files) write below
the shared folder named by ``spark.checkpoint.dir`` unless given an output path.  Scoped jobs
take their file id or release as a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import schemas
from docfold.operators import aggregates
from docfold.operators.filters import filter_active
from docfold.plans import (audit, catalog, changes, documents, graph, index_buckets, index_build,
                           index_table, participants, quality, reports, review, versions)
from docfold.session import scratch_path, small_partitions
from docfold.sinks import bulk, delivery, export, manifests
from docfold.sources.ingest import ingest_staging as land_staging
from docfold.sources.staging import Staging, read_index, read_staging, read_table
from docfold.sources.staging import decode_binary_columns as decode
from docfold.streaming import release_stream


def staging(spark: SparkSession, catalog_dir: str) -> Staging:
    return read_staging(spark, catalog_dir)


def stored_index(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_index(spark, f"{catalog_dir.rstrip('/')}/file_cases_index.parquet")


# Catalogue and documents -------------------------------------------------------------------

def flat_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every active flat catalogue row."""
    return catalog.flat_catalog(staging(spark, catalog_dir))


def flat_catalog_for_file(spark: SparkSession, catalog_dir: str, file_id: object) -> DataFrame:
    """Flat catalogue rows of one public file id."""
    return catalog.flat_catalog(staging(spark, catalog_dir), file_id=file_id)


def flat_catalog_for_release(spark: SparkSession, catalog_dir: str,
                             release: object) -> DataFrame:
    """Flat catalogue rows introduced in exactly one release."""
    return catalog.flat_catalog(staging(spark, catalog_dir), release=release)


def file_case_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One nested index document per public file id."""
    return documents.file_case_documents(staging(spark, catalog_dir))


def search_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One sparse search document per public file id."""
    return documents.search_documents(staging(spark, catalog_dir))


def search_documents_for_release(spark: SparkSession, catalog_dir: str,
                                 release: object) -> DataFrame:
    """Search documents built only from the active rows of one release."""
    return documents.search_documents(staging(spark, catalog_dir), release=release)


def document_versions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every version of every search document, to read the catalogue as of any past release."""
    return versions.document_versions(staging(spark, catalog_dir))


def participant_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One search document per participant code."""
    return participants.participant_documents(staging(spark, catalog_dir))


# Releases ----------------------------------------------------------------------------------

def latest_release(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return aggregates.latest_release(staging(spark, catalog_dir).ar_file_info)


def shared_file_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return aggregates.shared_file_ids(staging(spark, catalog_dir).file)


def release_file_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    t = staging(spark, catalog_dir)
    return aggregates.release_file_counts(t.file, t.ar_file_info)


def release_file_count(spark: SparkSession, catalog_dir: str, release: object) -> DataFrame:
    t = staging(spark, catalog_dir)
    return aggregates.release_file_count(t.file, t.ar_file_info, release)


def active_release_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return filter_active(staging(spark, catalog_dir).ar_file_info)


# Change sets -------------------------------------------------------------------------------

def sunset_deletes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Deletes for the latest release (rounded to a whole release)."""
    return changes.sunset_deletes(staging(spark, catalog_dir))


def sunset_deletes_exact(spark: SparkSession, catalog_dir: str, release: object) -> DataFrame:
    """Deletes for a given release, compared exactly with the sunset version."""
    return changes.sunset_deletes(staging(spark, catalog_dir), release=release, exact_sunset=True)


def changes_full(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every active document, then the deletes of the latest release."""
    return changes.index_changes(staging(spark, catalog_dir))


def changes_for_file(spark: SparkSession, catalog_dir: str, file_id: object) -> DataFrame:
    return changes.index_changes(staging(spark, catalog_dir), file_id=file_id)


def changes_for_release(spark: SparkSession, catalog_dir: str, release: object) -> DataFrame:
    return changes.index_changes(staging(spark, catalog_dir), release=release)


def changes_for_file_and_release(spark: SparkSession, catalog_dir: str, file_id: object = None,
                                 release: object = None) -> DataFrame:
    """The change set of one public id whose deletes are those of one release, laid out flat.

    By default the latest release, and the smallest id that gets both an upsert and a delete.
    """
    t = staging(spark, catalog_dir)
    if file_id is None:
        both = changes.upserted_and_deleted_ids(changes.index_changes(t, release=release))
        file_id = F.lit(both.agg(F.min("dl_file_id")).first()[0]).cast("string")
    found = changes.index_changes(t, file_id=file_id, release=release)
    return found.select("id", "seq", "op", *documents.flat_document("doc"))


def upserted_and_deleted_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return changes.upserted_and_deleted_ids(changes_full(spark, catalog_dir))


def write_bulk_ndjson(spark: SparkSession, catalog_dir: str, path: str | None = None) -> DataFrame:
    """Write the full change set as bulk lines; returns the written lines."""
    path = path or scratch_path(spark, "bulk_ndjson")
    return bulk.write_bulk_ndjson(changes_full(spark, catalog_dir), path)


def submit_bulk_batches(spark: SparkSession, catalog_dir: str, send=None,
                        batch_size: int = 500) -> DataFrame:
    """Deliver the full change set in batches.

    Without ``send`` the batches go to a drop folder below ``spark.checkpoint.dir``; pass a
    ``send`` that talks to the search index otherwise.
    """
    send = send or bulk.FolderTransport(scratch_path(spark, "bulk_outbox"))
    return bulk.submit_bulk(changes_full(spark, catalog_dir), send, batch_size)


def resume_bulk_delivery(spark: SparkSession, catalog_dir: str, ledger: str | None = None, send=None,
                         max_bytes: int = 1_000_000) -> DataFrame:
    """Send the actions of the full change set that have no receipt in ``ledger`` yet.

    Without ``send`` the request bodies go to a drop folder, as in ``submit_bulk_batches``.
    """
    send = send or bulk.FolderTransport(scratch_path(spark, "bulk_outbox"))
    return delivery.resume_delivery(changes_full(spark, catalog_dir), send,
                                    ledger or scratch_path(spark, "delivery_ledger"), max_bytes)


# Exports -----------------------------------------------------------------------------------

def search_export_json(spark: SparkSession, catalog_dir: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "search_export")
    t = staging(spark, catalog_dir)
    with small_partitions(spark, t.file_participant.count()):
        return export.export_search_json(documents.search_documents(t), path)


def search_export_json_array(spark: SparkSession, catalog_dir: str,
                             path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "search_export_array")
    t = staging(spark, catalog_dir)
    with small_partitions(spark, t.file_participant.count()):
        return export.export_search_json_array(documents.search_documents(t), path)


def publication_manifests(spark: SparkSession, catalog_dir: str, path: str | None = None) -> DataFrame:
    """Write a download manifest for each publication; returns the rows of all of them."""
    found = manifests.publication_manifests(search_documents(spark, catalog_dir))
    return manifests.write_manifests(found, path or scratch_path(spark, "manifests"))


# Audit -------------------------------------------------------------------------------------

def _audit(spark: SparkSession, catalog_dir: str, path: str | None, **scope) -> DataFrame:
    t = staging(spark, catalog_dir)
    with small_partitions(spark, t.file_participant.count()):
        entries = audit.audit_entries(t, **scope)
        ordered = audit.describe(entries.repartitionByRange("position"), t, in_place=True)
        export.write_audit_csv(ordered, path or scratch_path(spark, "audit_dump"), ranged=True)
    return audit.describe(entries, t)


def audit_dump(spark: SparkSession, catalog_dir: str, path: str | None = None) -> DataFrame:
    return _audit(spark, catalog_dir, path)


def audit_dump_for_file(spark: SparkSession, catalog_dir: str, file_id: object,
                        path: str | None = None) -> DataFrame:
    return _audit(spark, catalog_dir, path, file_id=file_id)


def audit_dump_for_release(spark: SparkSession, catalog_dir: str, release: object,
                           path: str | None = None) -> DataFrame:
    return _audit(spark, catalog_dir, path, release=release)


# Stored index ------------------------------------------------------------------------------

def apply_changes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The stored index after the full change set."""
    return index_table.apply_changes(stored_index(spark, catalog_dir),
                                     changes_full(spark, catalog_dir))


def apply_changes_for_release(spark: SparkSession, catalog_dir: str,
                              release: object = None) -> DataFrame:
    """The stored index after one release's change set (by default the latest), laid out flat."""
    t = staging(spark, catalog_dir)
    if release is None:
        release = aggregates.require_latest_release(t.ar_file_info)
    after = index_table.apply_changes(stored_index(spark, catalog_dir),
                                      changes.index_changes(t, release=release))
    return after.select("doc_id", *documents.flat_document(), "indexed_at")


def update_index_in_place(spark: SparkSession, catalog_dir: str, path: str | None = None,
                          buckets: int = 64) -> DataFrame:
    """Bring an index stored in buckets in line with the catalogue; returns its documents, laid out flat.

    An index that is already at ``path`` is updated; else the stored index is laid out there first.
    Only buckets with a document that is missing, stale or changed are written anew.
    """
    if path is None:
        path = scratch_path(spark, "bucketed_index")
        index_buckets.store_index(stored_index(spark, catalog_dir), path, buckets)
    repair = index_table.index_repair_changes(file_case_documents(spark, catalog_dir),
                                              index_buckets.read_stored_index(spark, path))
    index_buckets.update_stored_index(spark, path, repair)
    return index_buckets.read_stored_index(spark, path).select("doc_id", *documents.flat_document(), "indexed_at")


def index_count(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return index_table.index_count(stored_index(spark, catalog_dir))


def index_facet_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return index_table.index_facet_counts(stored_index(spark, catalog_dir))


def index_list_length_check(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return index_table.index_list_length_check(stored_index(spark, catalog_dir))


def index_drift_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return index_table.index_drift_report(file_case_documents(spark, catalog_dir),
                                          stored_index(spark, catalog_dir))


def index_repair_changes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The smallest change set that brings the stored index in line, laid out flat."""
    repair = index_table.index_repair_changes(file_case_documents(spark, catalog_dir),
                                              stored_index(spark, catalog_dir))
    return repair.select("id", "seq", "op", *documents.flat_document("doc"))


def checked_index_build(spark: SparkSession, catalog_dir: str, dest: str | None = None) -> DataFrame:
    """Build a new index from the staging rows that pass the checks; its documents, laid out flat."""
    built = index_build.checked_index_build(staging(spark, catalog_dir),
                                            dest or scratch_path(spark, "checked_index"))
    return built.select(*documents.flat_document())


def index_lookup(spark: SparkSession, catalog_dir: str, doc_id: object) -> DataFrame:
    """The stored document with that key."""
    return index_table.index_lookup(stored_index(spark, catalog_dir), doc_id)


def reindex_copy(spark: SparkSession, catalog_dir: str, dest: str | None = None) -> DataFrame:
    """Copy the stored index to a new location and return the copy."""
    dest = dest or scratch_path(spark, "index_copy")
    index_table.reindex_copy(spark, f"{catalog_dir.rstrip('/')}/file_cases_index.parquet", dest)
    return spark.read.parquet(dest)


def reindex_retype(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The stored index rebuilt with a numeric ``file_size`` (values that do not convert are NULL)."""
    retyped, _ = index_table.reindex_retype(stored_index(spark, catalog_dir),
                                            {"file_size": "bigint"})
    return retyped


def index_file_size_rejects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stored sizes that a reindex with a numeric ``file_size`` would reject."""
    _, rejects = index_table.reindex_retype(stored_index(spark, catalog_dir),
                                            {"file_size": "bigint"})
    return rejects


# Ingest and validation ---------------------------------------------------------------------

def decode_binary_columns(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The participant table with its binary columns decoded as UTF-8 text."""
    raw = read_table(spark, f"{catalog_dir.rstrip('/')}/participant.parquet",
                     schemas.PARTICIPANT_RAW, "participant")
    return decode(raw)


def ingest_staging(spark: SparkSession, catalog_dir: str, dest: str | None = None) -> DataFrame:
    """Land the seven staging tables as typed tables; one row per table with its row count."""
    return land_staging(spark, catalog_dir, dest or scratch_path(spark, "staging"))


def staging_validation_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.staging_validation_report(staging(spark, catalog_dir))


def dangling_references(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.dangling_references(staging(spark, catalog_dir))


def repeated_link_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.repeated_link_rows(staging(spark, catalog_dir))


def facet_value_variants(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.facet_value_variants(staging(spark, catalog_dir))


def public_id_case_collisions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.public_id_case_collisions(staging(spark, catalog_dir).file)


def invalid_sunset_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.invalid_sunset_rows(staging(spark, catalog_dir).ar_file_info)


def late_release_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.late_release_rows(staging(spark, catalog_dir).ar_file_info)


def files_without_participant(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.files_without_participant(staging(spark, catalog_dir))


def files_without_release(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return quality.files_without_release(staging(spark, catalog_dir))


def retired_at_release(spark: SparkSession, catalog_dir: str, release: object) -> DataFrame:
    return quality.retired_at_release(staging(spark, catalog_dir), release)


# Reviews before a release --------------------------------------------------------------------

def hidden_document_values(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Documents whose single-valued fields show one value and hide others."""
    return review.hidden_document_values(staging(spark, catalog_dir))


def participant_singling_traits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Participants whom a few published traits single out."""
    return review.participant_singling_traits(staging(spark, catalog_dir))


def similar_participant_codes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Participant codes that one typing error tells apart."""
    return review.similar_participant_codes(staging(spark, catalog_dir).participant)


def metadata_field_rules(spark: SparkSession, catalog_dir: str, path: str | None = None) -> DataFrame:
    """Rules among metadata fields; the release rows that break them are written to ``path``."""
    rules, breaking = review.metadata_field_rules(staging(spark, catalog_dir))
    breaking.write.parquet(path or scratch_path(spark, "rule_violations"))
    return rules


def covering_review_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Few documents that together show every participant, for a manual review."""
    return review.covering_review_documents(staging(spark, catalog_dir))


# Reports -----------------------------------------------------------------------------------

def release_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.release_summary(staging(spark, catalog_dir))


def package_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.package_summary(staging(spark, catalog_dir))


def participant_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.participant_summary(staging(spark, catalog_dir))


def doi_file_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.doi_file_counts(staging(spark, catalog_dir))


def facet_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.facet_counts(search_documents(spark, catalog_dir))


def facet_counts_by_release(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.facet_counts_by_release(staging(spark, catalog_dir))


def release_history_per_file(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.release_history_per_file(staging(spark, catalog_dir))


def release_diff(spark: SparkSession, catalog_dir: str, before: object,
                 after: object) -> DataFrame:
    return reports.release_diff(staging(spark, catalog_dir), before, after)


def top_fanout_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.top_fanout_documents(staging(spark, catalog_dir))


def document_fanout_histogram(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.document_fanout_histogram(staging(spark, catalog_dir))


def largest_files_by_data_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.largest_files_by_data_type(staging(spark, catalog_dir))


def search_first_page_by_name(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.search_first_page_by_name(search_documents(spark, catalog_dir))


def merged_public_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.merged_public_ids(staging(spark, catalog_dir))


def approx_distinct_public_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.approx_distinct_public_ids(staging(spark, catalog_dir))


def approx_distinct_participants_per_release(spark: SparkSession,
                                             catalog_dir: str) -> DataFrame:
    return reports.approx_distinct_participants_per_release(staging(spark, catalog_dir))


def approx_file_size_quantiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.approx_file_size_quantiles(staging(spark, catalog_dir))


def review_sample_documents(spark: SparkSession, catalog_dir: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """About ``fraction`` of the search documents, chosen reproducibly from ``seed``."""
    return reports.review_sample_documents(search_documents(spark, catalog_dir), fraction, seed)


# Graph -------------------------------------------------------------------------------------

def file_participant_components(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return graph.file_participant_components(staging(spark, catalog_dir).file_participant)


def participant_cooccurrence_top_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return graph.participant_cooccurrence_top_pairs(staging(spark, catalog_dir).file_participant)


# Streaming ---------------------------------------------------------------------------------

def _release_stream(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return release_stream.release_row_stream(
        spark, f"{catalog_dir.rstrip('/')}/ar_file_info.parquet")


def stream_release_file_counts(spark: SparkSession, catalog_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Stream the release rows and keep per-release file counts in a result table."""
    work = work_dir or scratch_path(spark, "stream_release_file_counts")
    return release_stream.stream_release_file_counts(
        _release_stream(spark, catalog_dir), staging(spark, catalog_dir).file,
        f"{work}/result", f"{work}/checkpoint")


def stream_daily_load_counts(spark: SparkSession, catalog_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Stream the release rows and count rows and distinct files per load day."""
    work = work_dir or scratch_path(spark, "stream_daily_load_counts")
    return release_stream.stream_daily_load_counts(
        _release_stream(spark, catalog_dir), f"{work}/landed", f"{work}/checkpoint")


def stream_sunset_deletes(spark: SparkSession, catalog_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Stream the release rows and produce the delete targets of everything read."""
    work = work_dir or scratch_path(spark, "stream_sunset_deletes")
    return release_stream.stream_sunset_deletes(
        _release_stream(spark, catalog_dir), staging(spark, catalog_dir).file,
        f"{work}/landed", f"{work}/checkpoint")


def stream_index_actions(spark: SparkSession, catalog_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the release rows and log when each public id comes into force and goes out."""
    work = work_dir or scratch_path(spark, "stream_index_actions")
    return release_stream.stream_index_actions(
        _release_stream(spark, catalog_dir), staging(spark, catalog_dir).file, f"{work}/landed", f"{work}/checkpoint")


def stream_upload_sessions(spark: SparkSession, catalog_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the release rows and find the upload sessions of each package."""
    work = work_dir or scratch_path(spark, "stream_upload_sessions")
    return release_stream.stream_upload_sessions(
        _release_stream(spark, catalog_dir), staging(spark, catalog_dir).file, f"{work}/landed", f"{work}/checkpoint")
