"""Operators that compare documents: similar groups, repeats, leaks, shards and mixtures."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest

import docfold.llm.jaccard as jaccard
import docfold.llm.repeats as repeats
from docfold.llm.decontaminate import find_benchmark_overlaps
from docfold.llm.mixing import leaf_budgets, mix_sources
from docfold.llm.sharding import shard_documents
from tests.llm.support import WORD, frame, odd_texts, prose

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def changed(text: str, seed: int, words: int) -> str:
    out, rng = text.split(" "), random.Random(seed)
    for at in rng.sample(range(len(out)), words):
        out[at] = f"n{rng.randrange(10**6)}"
    return " ".join(out)


def linked_groups(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies():
    texts = [*odd_texts(), "ONE two", "one TWO", "É one two three", "é one two three"]
    for seed, size in enumerate((6, 12, 40, 150, 600)):
        base = prose(100 + seed, size)
        texts += [base, base.upper(), base + " tail", "head " + base]
        texts += [changed(base, i, max(1, size // 45)) for i in range(12)]
    notice = prose(7, 25)  # a passage that many otherwise different texts share
    return [*enumerate(texts + [notice + " " + prose(500 + i, 12 + i % 9) for i in range(40)])]


@pytest.mark.parametrize("shared", [jaccard.SHARED, 1.0])
def test_similar_groups_are_exact(spark, monkeypatch, shared):
    monkeypatch.setattr(jaccard, "SHARED", shared)  # 1.0: always leave one shingle out
    rows = near_copies()
    random.Random(1).shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame(spark, rows)).collect()}
    assert got == linked_groups(rows)


def test_similar_groups_with_null_and_repeated_ids(spark):
    text, other = prose(1, 80), prose(2, 80)
    got = jaccard.similar_groups(frame(spark, [(4, text), (4, text), (None, text), (None, other), (3, text + " x")])).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(4, 3): 2, (None, 3): 1, (None, None): 1, (3, 3): 1})
    assert jaccard.similar_groups(frame(spark, [(1, "x")]).limit(0)).count() == 0


def test_texts_with_the_same_id_are_told_apart(spark):
    rows, want = [], Counter()
    for i in range(0, 100, 5):
        words = prose(i, 200, 5000).split(" ")
        near = words[:165] + prose(i + 1, 35, 5000).split(" ")  # too far from the first text
        far = words[:150] + prose(i + 2, 15, 5000).split(" ") + near[165:]  # close to the second one only
        rows += [(i + 1, " ".join(words)), (i + 1, " ".join(far)), (i, " ".join(near))]
        want += Counter({(i + 1, i + 1): 1, (i + 1, i): 1, (i, i): 1})
    got = jaccard.similar_groups(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == want


def test_texts_with_a_common_passage_do_not_meet_in_the_index(spark):
    passage = prose(1, 400, 5000)
    texts = [f"{prose(i + 10, 500, 5000)} {passage} {prose(i + 5000, 200, 5000)}" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[0] + " end"]], "text string").coalesce(2)
    plan = {band: (jaccard.allocation(band, 301)[0], False) for band in range(12)}
    entries = jaccard._buckets(docs, 5, jaccard._crowds(docs, 5, plan), plan)
    sizes = [r["count"] for r in entries.groupBy("signature").count().collect()]
    assert max(sizes) <= 4 and sum(n > 1 for n in sizes) > 50  # the near-duplicate still meets its twin


def test_long_texts_with_a_common_passage_are_not_compared(spark):
    passage = prose(1, 700, 5000)
    texts = [f"{passage} {prose(i + 10, 1340, 5000)}" for i in range(4)]
    near = texts[0] + " " + prose(99, 30, 5000)  # more than 2048 shingles, where the first text has fewer
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, near])], "id long, text string, row long")
    sets = jaccard._summaries(docs, 5).select("id", "size", "parity")
    pairs = sets.crossJoin(sets.toDF("id_a", "size_a", "parity_a")).where("id < id_a").where(jaccard._may_be_similar())
    assert [(r.id, r.id_a) for r in pairs.collect()] == [(0, 4)]


def without_repeats(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        spans = sum(g and not b for g, b in zip(gone, b"\0" + gone))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("split_above", [repeats.SPLIT_ABOVE, 3])
def test_repeats_are_cut_to_the_byte(spark, monkeypatch, split_above):
    monkeypatch.setattr(repeats, "SPLIT_ABOVE", split_above)
    passage = prose(3, 40)
    texts = ["a" * 250, "ab" * 200, "b" * 99, "b" * 100, "b" * 101, "ü" * 120, "a" * 99 + "c" + "a" * 120, *odd_texts()]
    texts += [f"{prose(50 + i, 20)} {passage[i:len(passage) - i]} {prose(90 + i, 20)}" for i in range(20)]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:] for r in repeats.cut_repeats(frame(spark, rows)).collect()}
    assert got == without_repeats(rows)


def test_repeats_with_null_and_repeated_ids(spark):
    text, other = prose(1, 60), prose(2, 60)
    got = repeats.cut_repeats(frame(spark, [(None, text), (4, text), (5, other), (5, other), (-2, "")])).collect()
    assert Counter((r.doc_id, r.n_removed) for r in got) == Counter(
        {(None, 0): 1, (4, len(text)): 1, (5, 0): 2, (-2, 0): 1})
    assert repeats.cut_repeats(frame(spark, [(1, "x")]).limit(0)).count() == 0


def test_benchmark_passages_are_found_with_changed_words(spark):
    items = [(i, prose(300 + i, 14 + i * 3, 5000)) for i in range(12)] + [(50, None), (51, "too short")]
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(20, "too short"), (None, items[3][1])]
    for i, text in items[:12]:
        rows.append((100 + i, f"{prose(i, 50)}\n{text.upper()} {prose(i + 40, 30)}"))
        rows.append((200 + i, f"{prose(i, 5)} {changed(text, i, 1 + i // 4)}"))
        rows.append((300 + i, " ".join(text.split(" ")[:8]) + " " + prose(i, 60)))
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = find_benchmark_overlaps(frame(spark, rows), benchmark).collect()
    want = {(base + i, i) for base in (100, 200) for i in range(12)} | {(None, 3), (20, 51)}
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter(want)
    assert find_benchmark_overlaps(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_short_items_and_verbatim_excerpts_are_found(spark):
    items = [(n, prose(700 + n, n, 5000)) for n in range(1, 61)]
    rows = [(n, f"{prose(n, 20, 90)} {text} {prose(n + 99, 9, 90)}") for n, text in items]
    rows += [(100 + n, " ".join([prose(n, 30, 90), *items[59][1].split(" ")[20:20 + n], prose(n, 8, 90)])) for n in range(5, 17)]
    rows += [(200 + n, " ".join([*text.split(" ")[1:], "end"])) for n, text in items[:10]]  # one word short
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_overlaps(frame(spark, rows), benchmark).collect()}

    def overlaps(words, item):  # an item, or eleven words of it, stands in the text as it is
        n = min(len(item), 11)
        parts = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)}
        return any(tuple(words[i:i + n]) in parts for i in range(len(words) - n + 1))
    want = {(i, n) for i, text in rows for n, item in items if overlaps(text.split(" "), item.split(" "))}
    assert found == want and {(100 + n, 60) for n in range(11, 17)} <= want


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [prose(i // 4, 30) for i in range(400)] + ["hot"] * 150 + odd_texts()
    got = shard_documents(frame(spark, [(None if i == 9 else i, t) for i, t in enumerate(texts)]), 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(got) == len(texts) and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    split = defaultdict(set)
    for r in got:
        if r.doc_id is not None and r.doc_id < 400:
            split[r.doc_id // 4].add(r.shard)
    assert len(split) == 100 and all(len(s) == 1 for s in split.values())
    assert sorted(r.shard for r in shard_documents(frame(spark, [(1, "a"), (1, "a"), (2, None)]), 7).collect()) == [0, 1, 2]
    assert shard_documents(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_copies_share_a_shard_if_they_fit(spark):
    def split(sizes, single, shards):
        texts = [f"copy {k}" for k, size in enumerate(sizes) for _ in range(size)] + [f"single {i}" for i in range(single)]
        found = defaultdict(set)
        for r in shard_documents(frame(spark, [*enumerate(texts)]), shards).collect():
            found[texts[r.doc_id]].add(r.shard)
        return [sizes[k] for k in range(len(sizes)) if len(found[f"copy {k}"]) > 1]

    assert split([250, 200, 120, *[30] * 10], 1000, 7) == []
    assert split([6, 4, 4, 3, 3], 0, 2) == []  # fits only as 6 + 4 and 4 + 3 + 3
    assert split([300, 90, 40], 70, 5) == [300]


def test_moves_cut_as_few_links_as_the_best_placement(spark):
    def fewest_cut(sizes, singles, shards):
        """Fewest groups that any placement into equal shards must split."""
        total = sum(sizes) + singles
        quota = [total // shards + (s < total % shards) for s in range(shards)]
        best = len(sizes)
        for choice in itertools.product(range(-1, shards), repeat=len(sizes)):
            used = Counter()
            for size, shard in zip(sizes, choice):
                used[shard] += size
            if all(used[s] <= quota[s] for s in range(shards)):
                best = min(best, choice.count(-1))
        return best

    rng = random.Random(5)
    for shards in (2, 3, 3):
        sizes, singles = [rng.randint(2, 9) for _ in range(6)], rng.randint(3, 12)
        texts = [f"copy {k}" for k, size in enumerate(sizes) for _ in range(size)] + [f"single {i}" for i in range(singles)]
        found = defaultdict(set)
        for r in shard_documents(frame(spark, [*enumerate(texts)]), shards).collect():
            found[texts[r.doc_id]].add(r.shard)
        assert sum(len(s) > 1 for s in found.values()) == fewest_cut(sizes, singles, shards)


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 100), ("c", "q", 1000)],
                                   "domain string, source string, tokens long")
    weights = spark.createDataFrame([("a", None, 2.0), ("c", "q", 5.0), ("c", None, 0.0)],
                                    "domain string, source string, weight double")
    got = {r.source: r.budget for r in leaf_budgets(leaves, ["domain", "source"], weights, 600, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 490, "z": 100, "q": 0})
    got = {r.source: r.budget for r in leaf_budgets(leaves, ["domain", "source"], None, 5000, 2).collect()}
    assert got == pytest.approx({"x": 20, "y": 2000, "z": 200, "q": 2000})


def test_mixture_reads_prefixes_of_epochs(spark):
    rows = [(i, "a" if i < 900 else "b" if i < 950 else None, 10 if i % 7 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    got = mix_sources(docs, ["source"], "n", budget_share=0.5, max_epochs=4).collect()
    size = {s: sum(n or 0 for _, x, n in rows if x == s) for s in ("a", "b", None)}
    spent = Counter()
    for r in got:
        spent[r.source or None] += r.tokens * r.copies
    total = sum(size.values()) / 2
    share = total / 3
    small = min(share, 4 * size["b"])
    assert abs(spent["b"] - small) <= 10 and abs(spent[None] - min(share, 4 * size[None])) <= 10
    assert abs(sum(spent.values()) - total) <= 30
    copies = {r.copies for r in got if r.source == "b"}
    assert max(copies) - min(copies) <= 1
    assert mix_sources(docs.limit(0), ["source"], "n").count() == 0


def test_mixture_takes_any_level_names_and_ids(spark):
    rows = [(None if i % 3 else i % 9, "ab"[i % 2], "xy"[i % 4 // 2], 10) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, rest string, room string, n long")
    weights = spark.createDataFrame([("a", None, 3.0)], "rest string, room string, weight double")
    got = mix_sources(docs, ["rest", "room"], "n", weights=weights, budget_share=0.5).collect()
    spent = Counter()
    for r in got:
        spent[r.rest] += r.tokens * r.copies
    assert abs(spent["a"] - 750) <= 20 and abs(spent["b"] - 250) <= 20
