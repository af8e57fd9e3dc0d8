"""Updating a bucketed index in place against rewriting the whole index."""

import os

from docfold import jobs


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names
            if name.endswith(".parquet") and not name.startswith(".")}


def test_job_brings_the_index_in_line_with_the_catalogue(spark, odd):
    got = jobs.update_index_in_place(spark, odd)
    fresh = jobs.file_case_documents(spark, odd)
    assert {r[0] for r in got.select("doc_id").collect()} == {r[0] for r in fresh.select("file_id").collect()}
