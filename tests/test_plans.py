"""Physical plans: filters reach the scans, columns are pruned, and the core jobs stay in the
JVM without Python UDFs, cartesian products or nested-loop joins."""

import pytest

from docfold import jobs
from docfold.plans.catalog import flat_catalog
from docfold.sources.staging import read_staging

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]

CORE_JOBS = ["flat_catalog", "file_case_documents", "search_documents", "changes_full",
             "apply_changes", "sunset_deletes", "facet_counts", "staging_validation_report",
             "release_summary", "package_summary", "participant_summary", "doi_file_counts",
             "index_drift_report", "late_release_rows", "largest_files_by_data_type",
             "top_fanout_documents", "release_history_per_file", "merged_public_ids"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text], text


def test_file_scope_reaches_the_scan(spark, sf0001):
    text = plan(flat_catalog(read_staging(spark, sf0001), file_id="some-id"))
    assert "PushedFilters: [IsNotNull(dl_file_id), EqualTo(dl_file_id,some-id)" in text


def test_release_scope_reaches_the_scan(spark, sf0001):
    text = plan(flat_catalog(read_staging(spark, sf0001), release="3.5"))
    assert "EqualTo(release_version,3.50)" in text and "IsNull(release_sunset_version)" in text


def test_columns_are_pruned(spark, sf0001):
    text = plan(jobs.shared_file_ids(spark, sf0001))
    assert "ReadSchema: struct<dl_file_id:string>" in text


def test_delete_target_is_a_literal_filter(spark, sf0001):
    text = plan(jobs.sunset_deletes(spark, sf0001))
    assert "EqualTo(release_sunset_version," in text


def test_search_documents_scan_every_table_once(spark, sf0001):
    text = plan(jobs.search_documents(spark, sf0001)).split("Subqueries")[0]
    for table in ["data_file", "file_participant", "participant", "doi_files", "doi", "metadata_type"]:
        assert text.count(f"/{table}.parquet]") == 1, table


def test_scoped_links_are_narrowed_before_they_are_joined(spark, sf0001):
    text = plan(jobs.changes_for_release(spark, sf0001, "8.00"))
    assert text.count("LeftSemi") >= 4
