"""Periodic runs against a search that tries every period at every place."""

import random

from docfold.llm.runs import periodic_runs, run_report
from tests.llm.support import WORD, frame, odd_texts, prose


def all_runs(words):
    """``(start, length, period)`` of every run, by plain comparison."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((*span, period) for span, period in found.items())


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_text(seed):
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(3)):
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 9)
        for i in range(start + period, min(len(words), start + rng.randrange(4, 70))):
            words[i] = words[i - period]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_brute_force(spark):
    texts = [*[periodic_text(i) for i in range(300)], *[t for t in odd_texts() if len(t or "") < 9000],
             "no " * 6, "no " * 5, "a b " * 3 + "a", "a b " * 4]
    rows = [*enumerate(texts), (None, "x " * 9), (3, periodic_text(3))]
    got = periodic_runs(frame(spark, rows)).collect()
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        want.append((i, [tuple(r) for r in runs], collapse(words, runs)))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in got), key=key) == sorted(want, key=key)
    assert sum(len(runs) for _, runs, _ in want) > 100


def test_very_long_periodic_text(spark):
    period = prose(1, 5000, 10**6)
    row = periodic_runs(frame(spark, [(1, f"{period} " * 5 + "end"), (2, "z " * 40_000)])).orderBy("doc_id").collect()
    assert [tuple(r) for r in row[0].runs] == [(0, 25_000, 5000)] and row[0].collapsed == period + " end"
    assert [tuple(r) for r in row[1].runs] == [(0, 40_000, 1)] and row[1].collapsed == "z"


def test_report_names_the_first_of_the_longest_runs(spark):
    rows = [(1, "a a a a a a - b b b b b b"), (2, "plain"), (3, None)]
    got = {r.doc_id: r for r in run_report(frame(spark, rows)).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[3].runs_sha256 and got[3].collapsed_sha256 is not None
    assert run_report(frame(spark, [])).count() == 0
