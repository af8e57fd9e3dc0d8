"""Folding, scoping and change-set rules on the hand-built eleven-file catalogue."""

import json

import pytest
from pyspark.sql import functions as F

from docfold.operators.aggregates import (latest_release, release_file_count,
                                          release_file_counts, shared_file_ids)
from docfold.plans.audit import audit_dump
from docfold.plans.catalog import flat_catalog
from docfold.plans.documents import file_case_documents, search_documents
from docfold.plans.quality import dangling_references
from docfold.plans.reports import doi_file_counts
from tests.golden import P, golden


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def ids(df, column="id"):
    return sorted(r[column] for r in df.collect())


def split(changes):
    rows = changes.select("id", "op").collect()
    return (sorted(r.id for r in rows if r.op == "upsert"),
            sorted(r.id for r in rows if r.op == "delete"))


def test_flat_rows_per_id(t):
    counts = {r.dl_file_id: r["count"] for r in flat_catalog(t).groupBy("dl_file_id").count()
              .collect()}
    assert counts == {"A": 1, "B": 4, "C": 2, "D": 1, "G": 1, "J": 2}


def test_latest_and_shared(t):
    assert str(latest_release(t.ar_file_info).first()[0]) == "3.00"
    assert ids(shared_file_ids(t.file), "dl_file_id") == ["D"]


def test_release_scope_builds_from_that_release_only(t):
    doc = {r.file_id: r for r in file_case_documents(t, release="3").collect()}["J"]
    assert doc.experimental_strategy == "rnaseq" and doc.access == "controlled"


def test_nested_document_b(t):
    docs = {r.file_id: json.loads(r.j) for r in file_case_documents(t).selectExpr(
        "file_id", "to_json(struct(*), map('ignoreNullFields', 'false')) AS j").collect()}
    assert docs["B"] == {
        "access": "open", "platform": "scope", "experimental_strategy": "imaging",
        "data_category": "cat1", "workflow_type": "wf1", "file_id": "B",
        "file_name": P + "b.tif", "data_format": "tif", "file_size": 200, "data_type": "image",
        "package_id": "p1", "dois": ["10.0/x", "10.0/y"],
        "cases": {"tissue_source": ["siteX", "siteX", "siteY", "siteY"],
                  "samples": {"participant_id": ["10-1", "10-1", "20-2", "20-2"],
                              "tissue_type": ["healthy", "healthy", "", ""],
                              "sample_type": ["biopsy", "biopsy", "biopsy", "biopsy"],
                              "protocol": ["proto1", "proto1", "proto2", "proto2"]},
                  "demographics": {"sex": ["Female", "Female", None, None],
                                   "age": ["30-39", "30-39", "50-59", "50-59"]}}}
    assert docs["A"]["dois"] == [None]
    assert docs["C"]["dois"] == [None, "10.0/x"]
    assert docs["D"]["file_name"] == P + "d_new.tif"
    lists = docs["J"]["cases"]
    assert len(lists["tissue_source"]) == len(lists["samples"]["protocol"]) == 2


def test_search_documents(t):
    docs = {r.file_id: r for r in search_documents(t).collect()}
    assert sorted(docs) == ["A", "B", "C", "D", "G", "J"]
    expected = {
        "A": ("101", "a.tif", "scope", None, None, ["imaging"]),
        "B": ("Multiple Participants", "b.tif", "scope", ["Recently Released"],
              ["10.0/x", "10.0/y"], ["imaging"]),
        "C": ("Multiple Participants", None, "aaaaa", None, ["10.0/x"], ["rnaseq"]),
        "D": ("101", "d_new.tif", "scope", ["Recently Released"], None, ["imaging"]),
        "G": ("101", "g.tif", "scope", ["Recently Released"], None, ["imaging"]),
        "J": ("Multiple Participants", "j.tif", "scope", None, None, ["imaging", "rnaseq"]),
    }
    for key, want in expected.items():
        r = docs[key]
        assert (r.participant_id_sort, r.file_name_sort, r.platform_sort, r.release_version,
                r.dois, r.experimental_strategy) == want, key
    c = docs["C"]
    assert c.file_size == 0
    assert (c.platform, c.package_id, c.workflow_type, c.tissue_type, c.sex) == (None,) * 5


def test_release_counts(t):
    counts = {str(r.release_version): r.file_count
              for r in release_file_counts(t.file, t.ar_file_info).collect()}
    assert counts == {"1.00": 8, "2.00": 2, "3.00": 4}
    missing = release_file_count(t.file, t.ar_file_info, "9").first()
    assert (missing.release_version, missing.file_count) == (None, 0)


def test_audit_dump_pads_counts(t):
    rows = audit_dump(t).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 12))
    assert [str(r.release_version) for r in rows[:3]] == ["1.00", "2.00", "3.00"]
    assert [r.file_count for r in rows[:3]] == [8, 2, 4]
    assert all(r.file_count is None for r in rows[3:])
    assert rows[0].dl_file_id == "A"


def test_doi_counts_by_hand(spark):
    t = golden(spark)
    # File 12 is retired, but file 2 holds its public id too and is active; file 7 is retired.
    more = t.file.limit(1).select(F.lit(12).cast("bigint").alias("file_id"), F.lit("B").alias("dl_file_id"),
                                  "file_name", "file_size", "package_id")
    links = spark.createDataFrame([(1, 1), (12, 2), (7, 2)], "file_id bigint, doi_id bigint")
    t = t.with_tables(file=t.file.unionByName(more), doi_files=links)
    assert sorted(map(tuple, doi_file_counts(t).collect())) == [(1, "10.0/x", 1, 1, 1), (2, "10.0/y", 2, 2, 1)]


def test_dangling_references_by_hand(spark):
    assert [tuple(r) for r in dangling_references(golden(spark)).collect()] == [("doi_files.doi_id", 99, 1)]
