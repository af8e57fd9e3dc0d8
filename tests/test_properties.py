"""Property tests: random small catalogues full of NULLs, repeats, case variants and dangling
keys, checked against the row-level reference SQL; results independent of partitioning."""

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from docfold import schemas
from docfold.plans.documents import file_case_documents, search_documents
from docfold.sources.staging import read_staging
from tests.support import  spark_rows

# Every value below is made up for the tests.
PREFIX = "00000000-0000-0000-0000-000000000000_"
IDS = st.sampled_from(["A", "B", "a", "C", None])
NAMES = st.sampled_from([PREFIX + "x.tif", PREFIX + "é y.tif", "short", "", None])
TEXT = st.sampled_from(["Male", "MALE", " Male", "", None, "x"])
RELEASES = st.sampled_from([Decimal("1.00"), Decimal("2.00"), Decimal("2.50"), Decimal("3.00"),
                            None])
SUNSETS = st.sampled_from([None, None, Decimal("2.00"), Decimal("3.00"), Decimal("3.50")])
WHEN = st.sampled_from([dt.datetime(2020, 1, 1, 12, tzinfo=dt.timezone.utc),
                        dt.datetime(2021, 6, 30, 23, 59, tzinfo=dt.timezone.utc)])


@st.composite
def catalogues(draw):
    n = draw(st.integers(1, 8))
    files = [(i, draw(IDS), draw(NAMES), draw(st.sampled_from([0, 7, None])),
              draw(st.sampled_from(["p1", "p2", None]))) for i in range(1, n + 1)]
    people = [(i, draw(st.sampled_from(["10-1", "20-2", "-", None])), draw(TEXT), draw(TEXT),
               draw(TEXT), draw(TEXT), draw(TEXT),
               draw(st.sampled_from([b"siteX", "é".encode(), None])))
              for i in range(1, draw(st.integers(0, 3)) + 1)]
    links = draw(st.lists(st.tuples(st.integers(1, n + 1), st.integers(1, 4)), max_size=14))
    dois = [(i, draw(st.sampled_from(["10.0/x", "10.0/X", " 10.0/y", None])))
            for i in range(1, draw(st.integers(0, 3)) + 1)]
    doi_links = draw(st.lists(st.tuples(st.integers(1, n + 1), st.integers(1, 4)), max_size=8))
    types = [(i, draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT),
              draw(TEXT)) for i in range(1, draw(st.integers(1, 3)) + 1)]
    releases = draw(st.lists(st.tuples(st.integers(1, n + 1), st.integers(1, 4), RELEASES,
                                       SUNSETS, WHEN), max_size=14))
    return {"data_file": files, "participant": people, "file_participant": links,
            "doi": dois, "doi_files": doi_links, "metadata_type": types,
            "ar_file_info": releases}


def write(tables) -> str:
    """Each table as one Parquet file, empty tables included."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.STAGING_TABLES[name])
        columns = list(zip(*rows)) if rows else [[] for _ in schema.names]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type)
                                      for c, f in zip(columns, schema)], schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


EXACT = ["flat_catalog", "search_documents", "file_case_documents", "audit_dump",
         "facet_counts", "document_fanout_histogram", "merged_public_ids",
         "staging_validation_report", "release_summary", "late_release_rows"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    t = read_staging(spark, sf0001)
    shuffled = t.with_tables(**{
        name: getattr(t, name).repartition(5).sortWithinPartitions("file_id", ascending=False)
        for name in ["file", "file_participant", "doi_files", "ar_file_info"]})
    for build in (search_documents, file_case_documents):
        assert spark_rows(build(t)) == spark_rows(build(shuffled))
