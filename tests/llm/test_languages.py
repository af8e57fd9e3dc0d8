"""Language labels: exact probabilities on short texts, accuracy on texts of made-up languages."""

import itertools
import random

import numpy as np

from docfold.llm.languages import CHUNK, LanguageModel, fit_languages, label_languages
from tests.llm.support import frame, odd_texts

#: Syllables of three languages made up for these tests; they share some.
SYLLABLES = {"aa": "ka to mi re sha lo nu".split(), "bb": "grö vel ster ka unt äch mi".split(),
             "cc": "ção que los ri to ent lo".split()}


def speech(rng, language, count):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 5))) for _ in range(count))


def labelled(seed, count):
    rng = random.Random(seed)
    rows = [(i, rng.choice(list(SYLLABLES))) for i in range(count)]
    return [(i, speech(rng, lang, rng.randrange(5, 80)), lang, "s") for i, lang in rows]


def test_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b", "c"], *[np.zeros(0)] * 4, switch=rng.normal(0, 1, (3, 3)))
    scores, row = rng.normal(0, 2, (13, 3)), np.array([0] * 6 + [2] * 1 + [3] * 6)
    want = np.zeros((13, 3))
    for text in (0, 2, 3):
        at = np.nonzero(row == text)[0]
        for labels in itertools.product(range(3), repeat=len(at)):
            weight = np.exp(scores[at, labels].sum() + model.switch[labels[:-1], labels[1:]].sum())
            want[at, labels] += weight
    want /= want.sum(axis=1, keepdims=True)
    assert np.allclose(model.probabilities(scores, row), want)


def test_long_texts_are_labelled_as_one_sequence():
    rng = np.random.default_rng(2)
    model = LanguageModel(["a", "b"], *[np.zeros(0)] * 4, switch=np.array([[4.0, -3.0], [-2.0, 3.0]]))
    sizes = [1, CHUNK, CHUNK + 1, 7 * CHUNK + 5, 3]
    scores, row = rng.normal(0, 1, (sum(sizes), 2)), np.repeat(np.arange(len(sizes)), sizes)
    got, steps = model.probabilities(scores, row), np.exp(model.switch)
    for text in range(len(sizes)):
        odds = np.exp(scores[row == text])
        ahead, back = [odds[0]], [np.ones(2)]
        for x in odds[1:]:
            ahead.append((ahead[-1] @ steps) * x / ahead[-1].sum())
        for x in odds[:0:-1]:
            back.insert(0, steps @ (x * back[0]) / back[0].sum())
        both = np.array(ahead) * np.array(back)
        assert np.allclose(got[row == text], both / both.sum(axis=1, keepdims=True))


def test_accuracy_on_held_out_texts(spark):
    model = fit_languages(frame(spark, [*labelled(3, 300), (7, None, "aa", "s"), (8, "ka", None, "s"), (9, "12", "dd", "s")]))
    assert model.languages == ["aa", "bb", "cc"]
    rows = labelled(4, 400)
    truth = {r[0]: r[2] for r in rows}
    got = label_languages(frame(spark, rows), model).collect()
    assert sum(truth[r.doc_id] == r.lang_pred for r in got) >= 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in got)


def test_switches_within_a_text(spark):
    rng = random.Random(5)
    model = fit_languages(frame(spark, labelled(3, 300)))
    parts = [speech(rng, lang, 40) for lang in ("bb", "cc", "aa")]
    row = label_languages(frame(spark, [(1, ". ".join(parts))]), model).first()
    assert row.score < 0.5
    label = {i: s.lang for s in row.stretches for i in range(s.start, s.end)}
    edges = [0, len(parts[0]) + 2, len(parts[0]) + len(parts[1]) + 4]
    right = sum(label.get(start + i) == lang for start, part, lang in zip(edges, parts, ("bb", "cc", "aa"))
                for i, c in enumerate(part) if c != " ")
    assert right >= 0.95 * sum(len(p.replace(" ", "")) for p in parts)


def test_odd_rows(spark):
    model = fit_languages(frame(spark, labelled(3, 60)))
    texts = [*odd_texts(), "12 — 34 …", "日本", "x"]
    rows = [*enumerate(texts), (None, "ka to"), (1, "")]
    got = label_languages(frame(spark, rows), model).collect()
    assert len(got) == len(rows)
    by_text = {r.doc_id: r for r in got if r.doc_id not in (None, 1)}
    for i, text in enumerate(texts):
        if i != 1:
            letters = any(c.isalpha() for c in text or "")
            assert (by_text[i].lang_pred != "und") == letters and (by_text[i].score > 0) == letters
    empty = fit_languages(frame(spark, []))
    assert {(r.lang_pred, r.score) for r in label_languages(frame(spark, rows), empty).collect()} == {("und", 0.0)}
    assert label_languages(frame(spark, []), model).count() == 0
