"""Every ready-to-run job completes on the dirty sample catalogue and the command line lists it."""

import inspect

import pytest

from docfold import jobs
from docfold.__main__ import available_jobs, main

PARAMETERS = {
    "flat_catalog_for_file": {"file_id": "no such id"},
    "changes_for_file": {"file_id": "no such id"},
    "audit_dump_for_file": {"file_id": "no such id"},
    "index_lookup": {"doc_id": "no such id"},
    "flat_catalog_for_release": {"release": "8.00"},
    "search_documents_for_release": {"release": "8.00"},
    "audit_dump_for_release": {"release": "8.00"},
    "release_file_count": {"release": "8.00"},
    "retired_at_release": {"release": "8.00"},
    "sunset_deletes_exact": {"release": "8.00"},
    "changes_for_release": {"release": "8.00"},
    "release_diff": {"before": "7.00", "after": "8.00"},
}
RUNNABLE = sorted(name for name in available_jobs() if name not in {"staging", "stored_index"})


@pytest.mark.parametrize("name", RUNNABLE)
def test_job_runs(spark, odd, name):
    df = getattr(jobs, name)(spark, odd, **PARAMETERS.get(name, {}))
    assert df.count() >= 0
    assert len(df.columns) > 0


def test_required_parameters_are_known():
    for name in RUNNABLE:
        params = inspect.signature(getattr(jobs, name)).parameters
        required = [p for p, v in params.items()
                    if v.default is inspect.Parameter.empty and p not in ("spark", "catalog_dir")]
        assert set(required) <= set(PARAMETERS.get(name, {})), name


def test_command_line_writes_parquet(spark, sf0001, scratch):
    out = f"{scratch}/latest"
    assert main(["latest_release", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main([]) == 2
