"""Components and co-occurrence against brute force; approximations within their bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docfold import jobs
from docfold.operators.components import connected_components
from docfold.plans.graph import file_participant_components
from docfold.session import small_partitions
from tests.support import duck


def union_find_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, p in links:
        a, b = find(("f", f)), find(("p", p))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for f, _ in links:
        members[find(("f", f))].append(f)
    return {f: min(fs) for fs in members.values() for f in fs}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components_match_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    links = [(r.file_id, r.participant_id)
             for r in spark.read.parquet(f"{path}/file_participant.parquet").collect()]
    got = {r.file_id: r.component for r in jobs.file_participant_components(spark, path).collect()}
    assert got == union_find_components(links)


def test_components_of_a_chain_and_negative_ids(spark):
    # A long path (slow for plain label propagation) and negative ids, made up for the test.
    links = [(i, i) for i in range(-5, 40)] + [(i + 1, i) for i in range(-5, 39)] + [(100, 500)]
    df = spark.createDataFrame(links, "file_id bigint, participant_id bigint")
    got = {r.file_id: r.component for r in file_participant_components(df).collect()}
    assert got == union_find_components(links)
    assert set(got.values()) == {-5, 100}


def test_components_on_general_edges(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 7), (9, 8)], "a bigint, b bigint")
    roots = {r.vertex: r.root for r in connected_components(edges).collect()}
    assert roots == {1: 1, 2: 1, 3: 1, 7: 7, 8: 8, 9: 8}


def test_cooccurrence_matches_brute_force(spark, sf001):
    got = [tuple(r) for r in jobs.participant_cooccurrence_top_pairs(spark, sf001)
           .orderBy("rank").collect()]
    want = duck(sf001).execute("""
        WITH l AS (SELECT DISTINCT file_id, participant_id FROM file_participant)
        SELECT a.participant_id, b.participant_id, count(*) AS n
        FROM l a JOIN l b ON a.file_id = b.file_id AND a.participant_id < b.participant_id
        GROUP BY 1, 2 ORDER BY n DESC, 1, 2 LIMIT 100""").fetchall()
    assert [g[1:] for g in got] == [tuple(w) for w in want]
    assert [g[0] for g in got] == list(range(1, len(want) + 1))


def test_approx_distinct_public_ids(spark, sf001):
    est = jobs.approx_distinct_public_ids(spark, sf001).first().public_ids_estimate
    exact = spark.read.parquet(f"{sf001}/data_file.parquet").select("dl_file_id").distinct() \
        .where("dl_file_id IS NOT NULL").count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_participants_per_release(spark, sf001):
    est = {r.release_version: r.participants_estimate
           for r in jobs.approx_distinct_participants_per_release(spark, sf001).collect()}
    exact = {r.release_version: r.n for r in jobs.flat_catalog(spark, sf001)
             .where("release_version IS NOT NULL").groupBy("release_version")
             .agg(F.countDistinct("redcap_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_file_size_quantiles_ranks(spark, sf001):
    got = {r.data_format: r for r in jobs.approx_file_size_quantiles(spark, sf001).collect()}
    sizes = duck(sf001).execute("""
        SELECT m.data_format, f.file_size FROM data_file f
        JOIN (SELECT DISTINCT a.file_id, m.data_format FROM ar_file_info a
              JOIN metadata_type m ON m.metadata_type_id = a.metadata_type_id
              WHERE a.release_sunset_version IS NULL) m ON m.file_id = f.file_id
        WHERE f.file_size IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for fmt, size in sizes:
        groups[fmt].append(size)
    assert got.keys() == groups.keys()
    for fmt, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in [(0.5, got[fmt].p50), (0.9, got[fmt].p90), (0.99, got[fmt].p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (fmt, q)


def test_review_sample_is_reproducible_and_sized(spark, sf001):
    docs = jobs.search_documents(spark, sf001)
    n = docs.count()
    first = sorted(r.file_id for r in jobs.review_sample_documents(spark, sf001, 0.01, 5)
                   .collect())
    again = sorted(r.file_id for r in jobs.review_sample_documents(spark, sf001, 0.01, 5)
                   .repartition(3).collect())
    assert first == again and len(set(first)) == len(first)
    mean, sd = n * 0.01, (n * 0.01 * 0.99) ** 0.5
    assert abs(len(first) - mean) <= 4 * sd
    other = sorted(r.file_id for r in jobs.review_sample_documents(spark, sf001, 0.01, 6)
                   .collect())
    assert other != first


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_late_rows_scan_matches_reference_sql(spark, request, folder):
    from docfold.plans.quality import late_release_rows
    from docfold.plans.reference_sql import reference_sql
    from docfold.sources.staging import read_staging
    from tests.support import assert_same_bag
    path = request.getfixturevalue(folder)
    ar = read_staging(spark, path).ar_file_info
    assert_same_bag(late_release_rows(ar), duck(path), reference_sql("late_release_rows"))


def test_components_take_any_bigint(spark):
    low, high = -(2**63), 2**63 - 1
    links = spark.createDataFrame([(low, high), (high, high), (5, low), (7, low), (7, 7)],
                                  "file_id bigint, participant_id bigint")
    got = {tuple(r) for r in file_participant_components(links).collect()}
    assert got == {(low, low), (high, low), (5, 5), (7, 5)}


def test_partitions_grow_in_number_not_in_rows(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(n) for n in names]
    with pytest.raises(ValueError), small_partitions(spark, 50_000_000):
        assert spark.range(9).repartition("id").rdd.getNumPartitions() <= 50
        assert spark.conf.get(names[0]) == "50"
        raise ValueError
    assert [spark.conf.get(n) for n in names] == before
