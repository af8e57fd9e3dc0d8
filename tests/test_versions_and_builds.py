"""Versions of documents, participant documents, index repair and the checked index build."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docfold import jobs, schemas
from docfold.plans import index_build, participants, versions
from docfold.plans.documents import file_case_documents
from docfold.plans.reference_sql import reference_sql
from tests.golden import d, golden
from tests.support import assert_same_bag, duck, shuffled_columns, spark_rows


@pytest.mark.parametrize("name", ["participant_documents", "index_repair_changes", "checked_index_build"])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_bag(getattr(jobs, name)(spark, path), duck(path), reference_sql(name))


def test_versions_of_a_returning_document(spark):
    t = golden(spark)
    rows = [(1, 1, d(1), d(2), None), (1, 1, d(3), None, None), (1, 1, None, None, None),
            (2, 1, d(1), d(3), None), (2, 2, d(3), None, None), (3, 1, d(2), d(2), None)]
    t = t.with_tables(ar_file_info=spark.createDataFrame(rows, schemas.AR_FILE_INFO))
    got = versions.document_versions(t).select("file_id", "valid_from", "valid_to", "access").collect()
    assert {tuple(r) for r in got} == {
        ("A", Decimal("1.00"), Decimal("2.00"), "open"), ("A", Decimal("3.00"), None, "open"),
        ("B", Decimal("1.00"), Decimal("3.00"), "open"), ("B", Decimal("3.00"), None, "controlled")}


def test_participant_totals(spark):
    got = {r["redcap_id"]: r for r in participants.participant_documents(golden(spark)).collect()}
    assert set(got) == {"10-1", "20-2"}
    # Files 1, 2, 5, 8 and 11 are active; file 9 has no participant and the others are retired.
    assert (got["10-1"]["files"], got["10-1"]["bytes"]) == (5, 100 + 200 + 500 + 800 + 1100)
    assert (got["20-2"]["files"], got["20-2"]["bytes"]) == (2, 200 + 0)
    assert got["20-2"]["tissue_type"] is None and got["20-2"]["dois"] == ["10.0/x", "10.0/y"]
    assert got["20-2"]["access"] == ["controlled", "open"]


def test_rejected_rows_are_kept_with_their_reason(spark, scratch):
    t = golden(spark)
    # Made up for the test: a site name that is not UTF-8, and links that repeat or lead nowhere.
    broken = spark.createDataFrame([(3, "30-3", None, None, None, None, None, b"\xff\xfe")],
                                   schemas.PARTICIPANT_RAW)
    links = spark.createDataFrame([(1, 1), (1, 1), (1, 77), (88, 99), (1, 3)], schemas.FILE_PARTICIPANT)
    raw = t.participant_raw.unionByName(broken)
    t = t.with_tables(participant_raw=raw, file_participant=t.file_participant.unionByName(links))
    built = index_build.checked_index_build(t, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    got = {(r["table_name"], r["reason"]): r["copies"]
           for r in quarantine.groupBy("table_name", "reason").agg(F.sum("copies").alias("copies")).collect()}
    assert got == {("file_participant", "repeated row"): 2, ("doi_files", "missing doi_id"): 1,
                   ("file_participant", "missing participant_id"): 1,
                   ("file_participant", "missing participant_id, missing file_id"): 1,
                   ("participant", "tissue_source is not UTF-8"): 1}
    assert spark.read.parquet(f"{scratch}/validation").count() == 25
    clean, _ = index_build.set_bad_rows_aside(golden(spark))
    assert spark_rows(built.drop("doc_id")) == spark_rows(file_case_documents(clean))


def test_finished_versions_are_not_shuffled(spark, odd):
    found = shuffled_columns(jobs.document_versions(spark, odd))
    assert "valid_from" in found and "doc" not in found
