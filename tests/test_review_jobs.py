"""Reviews, manifests and stream logs against reference SQL and plain Python."""

import csv
import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from docfold import jobs
from docfold.operators.cover import greedy_cover
from docfold.plans.review import field_rules, similar_participant_codes
from docfold.session import checkpoint_root
from docfold.sinks.manifests import COLUMNS, write_manifests

JOBS = ["hidden_document_values", "participant_singling_traits", "similar_participant_codes",
        "publication_manifests", "stream_index_actions", "stream_upload_sessions"]


def one_error(a, b):
    def shorter(x):
        return {x[:i] + x[i + 1:] for i in range(len(x))}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (replaced or b in swapped or a in shorter(b) or b in shorter(a))


def test_similar_codes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    codes = ["", "a", "b", "ab", "ba", "a🜁b", "ab🜁", "é", " ab", *["".join(rng.choice("01-") for _ in range(rng.randrange(2, 7))) for _ in range(150)]]
    frame = spark.createDataFrame([(c,) for c in [*codes, None, None]], "redcap_id string")
    count = Counter(codes)
    want = {(a, b, count[a], count[b]) for a in count for b in count if a.encode() < b.encode() and one_error(a, b)}
    got = [tuple(r) for r in similar_participant_codes(frame).collect()]
    assert set(got) == want and len(got) == len(want) > 100


def test_field_rules_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        a, b = rng.choice(["x", "y", None]), rng.choice(["1", "2", ""])
        c = f"{a}{b}" if rng.random() > 0.01 else "odd"
        rows.append((a, b, c, "same" if rng.random() > 0.004 else None, rng.choice("pq"), rng.randrange(1, 4)))
    fields = ["a", "b", "c", "d", "e"]

    def violations(determinants, dependent):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[fields.index(f)] for f in determinants)][row[fields.index(dependent)]] += row[5]
        return sum(g.total() - max(g.values()) for g in groups.values())

    allowed, want = 0.02 * sum(r[5] for r in rows), {}
    for dependent in fields:
        others = [f for f in fields if f != dependent]
        for size in range(len(others) + 1):
            for found in itertools.combinations(others, size):
                if not any(set(s) <= set(found) for s, d in want if d == dependent) and violations(found, dependent) <= allowed:
                    want[found, dependent] = violations(found, dependent)
    rules, breaking = field_rules(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, n long"), fields, "n", 0.02)
    got = {(tuple(x for x in r["determinants"].split(",") if x), r["dependent"]): r["violations"] for r in rules.collect()}
    assert got == want and ((), "d") in want and len(want) > 2
    broken = Counter()
    for r in breaking.collect():
        broken[tuple(x for x in r["determinants"].split(",") if x), r["dependent"]] += r["n"]
    assert broken == Counter({rule: n for rule, n in want.items() if n})
    assert field_rules(spark.createDataFrame([], "a string, b string, n long"), ["a", "b"], "n")[0].count() == 0


def test_one_manifest_file_per_publication(spark, odd, scratch):
    rows = jobs.publication_manifests(spark, odd, f"{scratch}/out")
    want = Counter(r["doi"] for r in rows.select("doi").collect())
    folders = list(Path(scratch, "out").glob("publication=*"))
    assert len(folders) == len(want)
    sizes = []
    for folder in folders:
        [file] = folder.glob("*.csv")
        lines = list(csv.reader(file.open()))
        assert lines[0] == COLUMNS and [int(x[0]) for x in lines[1:]] == list(range(1, len(lines)))
        sizes.append(len(lines) - 1)
    assert sorted(sizes) == sorted(want.values())
    assert write_manifests(rows.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("name", ["stream_index_actions", "stream_upload_sessions"])
def test_a_restart_repeats_nothing(spark, odd, scratch, name):
    first = sorted(map(str, getattr(jobs, name)(spark, odd, f"{scratch}/work").collect()))
    assert sorted(map(str, getattr(jobs, name)(spark, odd, f"{scratch}/work").collect())) == first


def check_cover(rows, links):
    """Every member is shown, and each position adds at least 80 % of the most that any group would add."""
    groups = defaultdict(set)
    for group, member in links:
        if group is not None and member is not None:
            groups[group].add(member)
    seen = set()
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    for _, group, new in rows:
        assert new == len(groups[group] - seen) >= 0.8 * max(len(g - seen) for g in groups.values()) and new > 0
        seen |= groups[group]
    assert seen == set().union(*groups.values())


def test_cover_shows_every_member_in_good_order(spark):
    rng = random.Random(3)
    links = [(f"g{rng.randrange(150)}", f"m{int(rng.paretovariate(0.7)) % 300}") for _ in range(2500)]
    links += [("hot", f"m{i}") for i in range(120)] + [("g1", None), (None, "nowhere"), *links[:50]]
    frame = spark.createDataFrame(links, "group string, member string")
    check_cover(sorted(map(tuple, greedy_cover(frame).collect())), links)
    assert greedy_cover(frame.limit(0)).count() == 0


def test_cover_leaves_small_groups_alone(spark):
    links = [(f"large{n}", f"m{n}-{i}") for n in range(2, 40) for i in range(n)]
    links += [(f"small{i}", f"s{i}") for i in range(3000)]
    before = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("docfold/cover-*/*"))
    rows = greedy_cover(spark.createDataFrame(links, "group string, member string")).collect()
    check_cover(sorted(map(tuple, rows)), links)
    stored = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("docfold/cover-*/*")) - before
    assert sum(spark.read.parquet(str(p)).count() for p in stored) < 4 * len(links)


def test_review_documents_cover_all_participants(spark, odd):
    links = [tuple(r) for r in jobs.flat_catalog(spark, odd).select("dl_file_id", "redcap_id").collect()]
    check_cover(sorted(map(tuple, jobs.covering_review_documents(spark, odd).collect())), links)
