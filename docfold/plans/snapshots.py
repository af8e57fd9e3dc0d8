"""Index changes between two snapshots of the catalogue, built from the affected documents only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.differences import row_differences
from docfold.plans.changes import DELETE, UPSERT
from docfold.plans.documents import file_case_documents
from docfold.session import materialize
from docfold.sources.staging import Staging

_FILE_KEYED = ["file", "file_participant", "doi_files", "ar_file_info"]
#: Tables that files reach through a link table, by their key.
_LINKED = [("participant", "file_participant", "participant_id"), ("doi", "doi_files", "doi_id"),
           ("metadata_type", "ar_file_info", "metadata_type_id")]


def affected_files(earlier: Staging, later: Staging) -> DataFrame:
    """``file_id`` of all files with a row that differs, be it their own or one that they link to."""
    found = [row_differences(getattr(earlier, name), getattr(later, name), "file_id").select(F.col("row_key").alias("file_id"))
             for name in _FILE_KEYED]
    for name, links, key in _LINKED:
        changed = row_differences(getattr(earlier, name), getattr(later, name), key).select(F.col("row_key").alias(key))
        found += [getattr(t, links).join(changed, key, "left_semi").select("file_id") for t in (earlier, later)]
    return reduce(DataFrame.unionByName, found).distinct()


def snapshot_changes(earlier: Staging, later: Staging) -> DataFrame:
    """The change set ``(id, seq, op, doc)`` that turns the earlier snapshot's documents into the later one's.

    A document can differ only if one of its files is affected.  So the rows of all files that share a
    public id with an affected file, in either snapshot, are enough to build every document that
    changes; documents that come out equal are left out.  Two equal snapshots give no rows.
    """
    files = affected_files(earlier, later)
    ids = [t.file.join(files, "file_id", "left_semi").select("dl_file_id") for t in (earlier, later)]
    ids = materialize(ids[0].unionByName(ids[1]).dropna().distinct(), "affected-ids")
    documents = []
    for t in (earlier, later):
        wanted = t.file.join(ids, "dl_file_id", "left_semi").select("file_id")
        scoped = t.with_tables(**{name: getattr(t, name).join(wanted, "file_id", "left_semi") for name in _FILE_KEYED})
        docs = file_case_documents(scoped)
        documents.append(docs.select(F.col("file_id").alias("id"), F.struct(*docs.columns).alias("doc")))
    before, after = documents[0].withColumnRenamed("doc", "before"), documents[1]
    both = before.join(after, "id", "full").where(~F.col("before").eqNullSafe(F.col("doc")))
    gone = F.col("doc").isNull()
    return both.select("id", gone.cast("int").alias("seq"), F.when(gone, DELETE).otherwise(UPSERT).alias("op"), "doc")
