"""Search documents centred on participants instead of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.cleaning import clean_set
from docfold.operators.filters import filter_active
from docfold.plans.catalog import scoped_files
from docfold.session import materialize
from docfold.sources.staging import Staging, by_file

_TRAITS = ["sample_type", "tissue_type", "protocol", "sex", "age_binned", "tissue_source"]
_KINDS = ["access", "platform", "experimental_strategy", "data_category", "workflow_type",
          "data_format", "data_type"]


def participant_documents(t: Staging) -> DataFrame:
    """One document per participant code with its traits, kinds of data, publications and totals.

    Only files with an active release row of a known type and a public id count.  Participant rows
    that share a code merge.  Sets are sorted, without NULL and '', and NULL when nothing is left.
    ``files`` counts public ids; ``bytes`` adds up every stored file once.

    What a code touches is first reduced to distinct ids (files, participants, metadata types,
    DOIs), keyed by code and id together, so a code linked to a large share of all files spreads
    over many tasks.
    """
    types = (by_file(filter_active(t.ar_file_info).select("file_id", "metadata_type_id")
                     .join(t.metadata_type.select("metadata_type_id"), "metadata_type_id", "left_semi"))
             .groupBy("file_id").agg(F.collect_set("metadata_type_id").alias("types")))
    dois = (by_file(t.doi_files.select("file_id", "doi_id"))
            .groupBy("file_id").agg(F.collect_set("doi_id").alias("dois")))
    files = (scoped_files(t).where(F.col("dl_file_id").isNotNull())
             .join(types, "file_id").join(dois, "file_id", "left"))
    codes = t.participant.where(F.col("redcap_id").isNotNull()).select("participant_id", "redcap_id")
    links = (by_file(t.file_participant.select("file_id", "participant_id").join(codes, "participant_id"))
             .groupBy("file_id", "redcap_id").agg(F.collect_set("participant_id").alias("participants")))

    def each(kind: str, ids: str) -> Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<bigint>")), lambda i: _entry(kind, i))

    touched = F.concat(
        F.array(_entry("file", public_id=F.col("dl_file_id"), size=F.col("file_size"))),
        each("participant", "participants"), each("type", "types"), each("doi", "dois"))
    entries = materialize(
        links.join(files, "file_id").select("redcap_id", F.inline(touched))
        .groupBy("redcap_id", "kind", "id", "public_id").agg(F.sum("size").alias("size")),
        "participant_entries")

    def sets(kind: str, table: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
        return (entries.where(F.col("kind") == kind).select("redcap_id", F.col("id").alias(key))
                .join(table.select(key, *columns), key).groupBy("redcap_id")
                .agg(*[clean_set(F.collect_set(c)).alias(name) for c, name in columns.items()]))

    totals = (entries.where(F.col("kind") == "file").groupBy("redcap_id")
              .agg(F.count(F.lit(1)).alias("files"),
                   F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")))
    return (totals
            .join(sets("participant", t.participant, "participant_id", {c: c for c in _TRAITS}), "redcap_id")
            .join(sets("type", t.metadata_type, "metadata_type_id", {c: c for c in _KINDS}), "redcap_id")
            .join(sets("doi", t.doi, "doi_id", {"doi": "dois"}), "redcap_id", "left")
            .select("redcap_id", *_TRAITS, *_KINDS, "dois", "files", "bytes"))


def _entry(kind: str, id: Column | None = None, public_id: Column | None = None,
           size: Column | None = None) -> Column:
    """One thing that a participant code touches."""
    def typed(value: Column | None, type_name: str) -> Column:
        return (F.lit(None) if value is None else value).cast(type_name)

    return F.struct(F.lit(kind).alias("kind"), typed(id, "bigint").alias("id"),
                    typed(public_id, "string").alias("public_id"), typed(size, "bigint").alias("size"))
