"""Building a whole new index from checked staging rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.plans.documents import file_case_documents
from docfold.plans.quality import REFERENCES, staging_validation_report
from docfold.session import materialize
from docfold.sources.staging import Staging, decode_binary_columns

#: Staging attribute of each table whose references are checked.
_LINK_TABLES = ["file_participant", "doi_files", "ar_file_info"]


def set_bad_rows_aside(t: Staging) -> tuple[Staging, DataFrame]:
    """The catalogue without bad rows, and those rows with their table and reason.

    Bad are repeats of a link or release row (one copy stays), link and release rows that refer to
    nothing, and participants whose ``tissue_source`` is not valid UTF-8.  The rejects are
    ``(table_name, reason, row, copies)``: the row as JSON and how many copies of it were rejected.
    """
    tables = t.tables()
    accepted, rejected = {}, []
    for name in _LINK_TABLES:
        columns = tables[name].columns
        rows = tables[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        missing = []
        for child, column, parent, key in REFERENCES:
            if child == name:
                known = tables[parent].select(F.col(key).alias(column), F.lit(True).alias(f"has_{column}"))
                rows = rows.join(known.distinct(), column, "left")
                missing.append(F.when(F.col(f"has_{column}").isNull(), f"missing {column}"))
        checked = materialize(rows.select(*columns, "copies", F.concat_ws(", ", *missing).alias("reason")),
                              f"checked_{name}")
        good = F.col("reason") == ""
        accepted[name] = checked.where(good).select(*columns)
        rejected.append(checked.where(~good | (F.col("copies") > 1)).select(
            F.lit(name).alias("table_name"), F.when(good, "repeated row").otherwise(F.col("reason")).alias("reason"),
            F.to_json(F.struct(*columns)).alias("row"),
            F.when(good, F.col("copies") - 1).otherwise(F.col("copies")).alias("copies")))

    raw = tables["participant"]
    readable = F.col("tissue_source").isNull() | F.expr("is_valid_utf8(cast(tissue_source AS STRING))")
    accepted["participant"] = decode_binary_columns(raw.where(readable))
    accepted["participant_raw"] = raw.where(readable)
    rejected.append(raw.where(~readable).select(
        F.lit("participant").alias("table_name"), F.lit("tissue_source is not UTF-8").alias("reason"),
        F.to_json(F.struct(*raw.columns)).alias("row"), F.lit(1).cast("bigint").alias("copies")))
    return t.with_tables(**accepted), reduce(DataFrame.unionByName, rejected)


def checked_index_build(t: Staging, dest: str) -> DataFrame:
    """Validate the staging tables, set bad rows aside and build the index anew.

    Writes three new tables below ``dest``: ``validation`` (the counts of the validation report),
    ``quarantine`` (the rejected rows) and ``index`` (the nested documents, keyed by ``doc_id``).
    Returns the stored index.
    """
    staging_validation_report(t).coalesce(1).write.parquet(f"{dest}/validation")
    accepted, rejected = set_bad_rows_aside(t)
    rejected.write.parquet(f"{dest}/quarantine")
    documents = file_case_documents(accepted)
    documents.select(F.col("file_id").alias("doc_id"), "*").write.parquet(f"{dest}/index")
    return documents.sparkSession.read.parquet(f"{dest}/index")
