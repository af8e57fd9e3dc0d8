"""Declared schemas, UTF-8 decoding, release parsing and landing the staging tables."""

import os

import pytest
from pyspark.sql import functions as F

from docfold import schemas
from docfold.functions.releases import parse_release
from docfold.sources.ingest import ingest_staging
from docfold.sources.staging import SchemaMismatch, decode_binary_columns, read_table


def test_decode_binary_columns(spark):
    df = spark.createDataFrame([(1, bytearray(b"\xc3\xa9")), (2, None)], "id bigint, b binary")
    out = decode_binary_columns(df)
    assert out.columns == ["id", "b"]
    assert [r.b for r in out.orderBy("id").collect()] == ["é", None]


def test_decode_fails_on_invalid_bytes(spark):
    # Deliberately invalid UTF-8, made up for the test.
    df = spark.createDataFrame([(1, bytearray(b"\xff"))], "id bigint, b binary")
    with pytest.raises(Exception, match="MALFORMED|Invalid|UTF"):
        decode_binary_columns(df).collect()


def test_missing_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "doi.parquet")
    spark.createDataFrame([(1,)], "doi_id bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column doi"):
        read_table(spark, path, schemas.DOI, "doi")


def test_a_rewritten_table_is_checked_again(spark, scratch):
    path = os.path.join(scratch, "doi_again.parquet")
    spark.createDataFrame([(1, "x")], "doi_id bigint, doi string").write.parquet(path)
    assert read_table(spark, path, schemas.DOI, "doi").count() == 1
    spark.createDataFrame([(1,)], "doi_id bigint").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column doi"):
        read_table(spark, path, schemas.DOI, "doi")


def test_wrong_type_is_rejected(spark, scratch):
    path = os.path.join(scratch, "doi_typed.parquet")
    spark.createDataFrame([(1, 5)], "doi_id bigint, doi int").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="doi is int"):
        read_table(spark, path, schemas.DOI, "doi")


@pytest.mark.parametrize("value, expected", [("3.5", "3.50"), (1.1, "1.10"), ("2", "2.00")])
def test_parse_release(value, expected):
    assert str(parse_release(value)) == expected


@pytest.mark.parametrize("value", ["1.125", "abc", "", float("nan"), True, "123456789"])
def test_parse_release_rejects(value):
    with pytest.raises(ValueError):
        parse_release(value)


def test_ingest_lands_every_row(spark, odd, scratch):
    counts = {r.table_name: r.rows for r in ingest_staging(spark, odd, scratch).collect()}
    assert counts["file_participant"] == spark.read.parquet(
        f"{odd}/file_participant.parquet").count()
    landed = spark.read.parquet(os.path.join(scratch, "participant.parquet"))
    assert dict(landed.dtypes)["tissue_source"] == "string"
    assert landed.where(F.col("tissue_source").isNotNull()).count() > 0
    assert set(counts) == set(schemas.STAGING_TABLES)
