"""Hard negatives against a ranking of all rows, and the certainty of the estimates."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from docfold.llm import negatives
from docfold.llm.negatives import Anchors, hard_negatives, one_bit_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, target string, rank string"


def brute_force(rows, is_anchor, scale=256):
    best = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            new = (label, list(np.float32(vector).astype(float)))
            best[i] = min(best.get(i, new), new)
    width = max((len(v) for _, v in best.values()), default=0)
    whole = {i: [math.floor(scale * x) for x in v] + [0] * (width - len(v)) for i, (_, v) in best.items()}
    found = []
    for a in filter(is_anchor, best):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if best[i][0] == best[a][0]][:5]:
            near = [i for i in ranked if best[i][0] != best[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:5], 1)]
    return sorted(found)


def vectors(seed, count, width=20):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.6) for x in rng.choice(centres)], rng.randrange(4)) for i in range(count)]


def search(spark, rows):
    frame = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))


def test_equals_a_ranking_of_all_rows(spark, monkeypatch):
    rows = vectors(1, 700)
    rows += [(1000 + i, rows[30][1], i % 3) for i in range(60)]  # one very common vector
    rows += [(None, rows[0][1], 1), (2000, None, 1), (2010, rows[0][1], None), (2020, [1.0, None], 1),
             (2030, [float("nan")] * 20, 1), (2040, [float("inf")], 1), (2050, [], 1), (2060, [2.0], 2),
             (2070, [0.0] * 20, 3), rows[20], (20, rows[3][1], 0)]
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and search(spark, rows) == want
    monkeypatch.setattr(negatives, "ANCHORS", 20)  # several blocks of anchors
    assert search(spark, rows) == want


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [x * 1e5 for x in v], label) for i, v, label in vectors(2, 60, 3)]
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert want and search(spark, rows) == want


def test_without_rows_or_partners(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0], 1)]) == []
    assert search(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []


def test_intervals_hold_the_inner_products_and_rule_rows_out():
    rng = np.random.default_rng(4)
    rows, asked = np.floor(rng.normal(0, 32, (3000, 64))), np.floor(rng.normal(0, 32, (40, 64)))
    nothing = np.zeros(0, np.int64)
    anchors = Anchors(np.arange(40), np.zeros(40), asked, nothing, nothing, nothing, 5, True)
    low, high = anchors.intervals(*one_bit_codes(rows), np.arange(40))
    true = rows @ asked.T
    assert (low <= true).all() and (true <= high).all()
    assert (high < np.sort(true, axis=0)[-5]).mean() > 0.6
