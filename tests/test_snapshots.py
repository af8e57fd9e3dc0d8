"""Differences between two snapshots of the catalogue against full comparisons."""

from collections import Counter

from pyspark.sql import functions as F

from docfold import jobs
from docfold.plans.documents import file_case_documents
from docfold.plans.snapshots import snapshot_changes
from docfold.sources.copies import copy_differences, differing_buckets, land_copy
from docfold.sources.staging import Staging
from tests.golden import golden
from tests.support import canon


def altered(t, **tables):
    return Staging.from_frames({**t.tables(), **tables})


def later_tables(t):
    """Made-up corrections in every table of the catalogue."""
    tables = t.tables()
    edit = lambda name, key, value, column, new: tables[name].withColumn(
        column, F.when(F.col(key) == value, F.lit(new)).otherwise(F.col(column)))
    return {
        "data_file": edit("data_file", "file_id", 1, "file_name", "new name").where("file_id != 3"),
        "file_participant": tables["file_participant"].unionByName(tables["file_participant"].where("file_id = 7")),
        "participant": edit("participant", "participant_id", 2, "sex", "Male"),
        "doi": edit("doi", "doi_id", 2, "doi", None), "doi_files": tables["doi_files"].where("doi_id != 99"),
        "ar_file_info": tables["ar_file_info"].where("file_id != 11"),
        "metadata_type": edit("metadata_type", "metadata_type_id", 2, "platform", "")}


def documents(t):
    return {r["file_id"]: canon(r) for r in file_case_documents(t).collect()}


def assert_turns_into(earlier, later):
    before, after = documents(earlier), documents(later)
    changes = snapshot_changes(earlier, later).collect()
    assert len({r["id"] for r in changes}) == len(changes)
    assert {r["id"] for r in changes} == {i for i in before | after if before.get(i) != after.get(i)}
    for r in changes:
        assert (r["seq"], r["op"]) == ((1, "delete") if r["doc"] is None else (0, "upsert"))
        assert after.get(r["id"]) == canon(r["doc"])
    return changes


def test_snapshot_changes_equal_the_difference_of_two_builds(spark, odd):
    t = golden(spark)
    later = later_tables(t)
    for name in ("participant", "doi_files", "metadata_type"):
        assert_turns_into(t, altered(t, **{name: later[name]}))
    assert len(assert_turns_into(altered(t, **later), t)) > 3
    assert snapshot_changes(t, t).count() == 0
    dirty = jobs.staging(spark, odd)
    fewer = {name: table.where(F.col(table.columns[0]) % 10 != 3) for name, table in dirty.tables().items()}
    assert assert_turns_into(dirty, altered(dirty, **fewer))


def test_landed_copies_are_compared_bucket_by_bucket(spark, scratch):
    t = golden(spark)
    later = altered(t, **later_tables(t))
    for name, copy in (("a", t), ("b", later), ("c", t)):
        land_copy(copy, f"{scratch}/{name}", buckets=5)
    got = {(r["table_name"], r["row_key"]): tuple(r)[2:] for r in copy_differences(spark, f"{scratch}/a", f"{scratch}/b").collect()}
    want = {}
    for name, table in t.tables().items():
        sides = [Counter(map(canon, x.collect())) for x in (table, later.tables()[name])]
        for key in {row[0][1] for side in sides for row in side}:
            own = [Counter({row: n for row, n in side.items() if row[0][1] == key}) for side in sides]
            if own[0] != own[1]:
                counts = tuple(x.total() for x in own)
                want[name, key] = ("added" if not counts[0] else "lost" if not counts[1] else "changed", *counts)
    assert got == want and ("file_participant", 7) in got
    assert copy_differences(spark, f"{scratch}/a", f"{scratch}/c").count() == 0
    assert 0 < len(differing_buckets(spark, f"{scratch}/a", f"{scratch}/b")["data_file"]) <= 2  # only these are read
