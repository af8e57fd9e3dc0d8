"""Column functions: sort keys, blank and set clean-up, facet normal form, release rounding."""

from decimal import Decimal

from pyspark.sql import functions as F
from docfold.functions.releases import whole_release

PREFIX = "0" * 36 + "_"


def values(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_whole_release_rounds_halves_away_from_zero(spark):
    rows = [(Decimal("2.50"),), (Decimal("4.49"),), (Decimal("7.00"),)]
    got = values(spark, whole_release(F.col("r")), rows, "r decimal(10,2)")
    assert got == [Decimal("3"), Decimal("4"), Decimal("7")]
