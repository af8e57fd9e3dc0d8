"""Bulk lines, batched delivery, JSON exports and the audit CSV."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from docfold import jobs
from docfold.operators.numbering import with_position
from docfold.plans import audit
from docfold.plans.audit import audit_dump
from docfold.plans.catalog import flat_catalog
from docfold.plans.documents import search_documents
from docfold.sinks.bulk import FolderTransport, submit_bulk, write_bulk_ndjson
from tests.golden import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def read_lines(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as handle:
            text = handle.read()
        assert text == "" or text.endswith("\n")
        lines += text.splitlines()
    return lines


def test_folder_transport_takes_paths_and_uris(scratch):
    assert FolderTransport("file:" + scratch).folder == scratch
    assert FolderTransport("file://" + scratch).folder == scratch
    with pytest.raises(ValueError):
        FolderTransport("relative/outbox")


def test_audit_job_writes_its_rows_in_order(spark, sf0001, scratch):
    dump = jobs.audit_dump(spark, sf0001, scratch)
    written = []
    for path in sorted(glob.glob(os.path.join(scratch, "part-*"))):
        with open(path, encoding="utf-8", newline="") as part:
            written += list(csv.reader(part))[1:]
    rows = dump.orderBy("position").drop("position").collect()
    assert written == [["" if v is None else str(v) for v in r] for r in rows]


def test_audit_rows_are_sorted_without_traits(t, monkeypatch):
    numbered = []
    monkeypatch.setattr(audit, "with_position", lambda df, order: numbered.extend(df.columns) or with_position(df, order))
    audit_dump(t)
    assert "dl_file_id" in numbered and not {"redcap_id", "tissue_source", "doi", "data_type"} & set(numbered)


def test_audit_dump_keeps_repeated_participants(t):
    people = t.participant.unionByName(t.participant.withColumn("sex", F.lit("second copy")))
    rows = audit_dump(t.with_tables(participant=people)).orderBy("position").collect()
    flat = flat_catalog(t.with_tables(participant=people))
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert sorted(str(r.sex) for r in rows if r.dl_file_id) == sorted(str(r.sex) for r in flat.where("dl_file_id is not null").collect())
