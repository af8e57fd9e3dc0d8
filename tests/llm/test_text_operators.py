"""Operators that judge each text: statistics, secrets, token counts, stored tokens, chat format."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from docfold.llm.chat import best_paths, format_reply_trees, formatted_threads, read_turns
from docfold.llm.quality import GRID, binomial_tail, controlled_cutoffs, quality_verdicts
from docfold.llm.secrets import scan_secrets
from docfold.llm.token_counts import UnigramCounter, count_tokens
from docfold.llm.token_store import pack, read_token_store, unpack, write_token_store
from tests.llm.support import WORD, frame, odd_texts, prose


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_statistics_of_odd_rows(spark):
    rows = [*enumerate(odd_texts()), (None, prose(3, 70)), (5, prose(1, 60)), (70, "# | <b>\n" * 9)]
    got = quality_verdicts(frame(spark, rows), frame(spark, [(5, ""), (None, "")])).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:7] for r in got), key=key) == sorted(
        ((i, *statistics(t)) for i, t in rows), key=key)
    assert all(r.kept != r.base_failed for r in got)  # too few labels to reject anything else


def test_cutoffs_keep_the_promised_share_of_good_documents(spark):
    rng = random.Random(5)
    rows = [(i, "en" if i % 2 else "", rng.random() ** 6 / 2, 0.0, 0.0, 0.05) for i in range(6000)]
    rules = ["symbols", "repeated_lines", "repeated_words", "long_words"]
    measured = spark.createDataFrame(rows, "id long, stratum string, " + ", ".join(f"{r} double" for r in rules))
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(measured, measured.where("id % 4 < 2")).collect()}
    assert len(cutoffs) == 8
    for stratum in ("en", ""):
        held_out = [r[2] for r in rows if r[1] == stratum and r[0] % 4 >= 2]
        cutoff = cutoffs[stratum, "symbols"]
        assert cutoff in GRID and sum(x > cutoff for x in held_out) <= 0.03 * len(held_out)
        assert cutoffs[stratum, "repeated_lines"] == GRID[0]


def test_rules_together_keep_the_promised_share(spark):
    rng = random.Random(6)
    rules = ["symbols", "repeated_lines", "repeated_words", "long_words"]
    rows = []
    for i in range(40_000):  # each rule has a tail of documents of its own
        values = [0.01] * 4
        values[rng.randrange(4)] += rng.random() ** 8
        rows.append((i, "en" if i % 2 else "de", *values))
    measured = spark.createDataFrame(rows, "id long, stratum string, " + ", ".join(f"{r} double" for r in rules))
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(measured, measured.where("id % 4 < 2")).collect()}
    for stratum in ("en", "de"):
        held_out = [r[2:] for r in rows if r[1] == stratum and r[0] % 4 >= 2]
        rejected = sum(any(x > cutoffs[stratum, r] for x, r in zip(values, rules)) for values in held_out)
        assert 0.005 * len(held_out) < rejected <= 0.02 * len(held_out)


def test_binomial_tail_is_exact():
    assert binomial_tail(0, 10, 0.5) == pytest.approx(1 / 1024)
    assert binomial_tail(1, 3, 0.1) == pytest.approx(0.9**3 + 3 * 0.1 * 0.9**2)
    assert binomial_tail(0, 0, 0.1) == 1.0


# The credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 10
RANDOM = "gT7kLq92XzPw4RbNc81VyHs3"


def test_secrets_by_owner(spark):
    rows = [(1, f'é password = "hunter2x" {KEY}', "en", "a"), (2, f"use {RANDOM} here", "en", "b"),
            (3, "API_KEY: abc\nTOKEN=" + "0123456789abcdef" * 2, "en", "c"), (4, None, None, None), (5, "", "en", "a"),
            *[(10 + i, "sample Zx81QwErTy55AsDfGh77Jk", "en", f"o{i}") for i in range(4)], (2, f"use {RANDOM} here", "en", "b")]
    got = scan_secrets(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert by[1].spans == "assign:2:22,access:24:48" and (by[1].n_assign, by[1].n_access, by[1].n_hex) == (1, 1, 0)
    assert by[3].spans == "assign:13:51,hex:19:51"
    assert by[3].base_sha256 == hashlib.sha256(by[3].spans.encode()).hexdigest()
    assert by[2].spans == "random:4:28" and by[2].n_owner_specific == 1
    assert by[10].spans == "" and by[10].n_widely_copied == 1
    assert by[4].base_sha256 == by[5].base_sha256 == hashlib.sha256(b"").hexdigest()


PIECES = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -1.5),
          ("▁ab", -3.0), ("aa", -2.0), ("aab", -3.0)]


@pytest.mark.parametrize("with_bytes", [False, True])
def test_token_counts_equal_the_tokenizer(with_bytes):
    pieces = PIECES + [(f"<0x{b:02X}>", -9.0) for b in range(256) if with_bytes]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, with_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    rng, counter = random.Random(2), UnigramCounter(pieces)
    texts = ["".join(rng.choice("aaabbb  ▁é日\n") for _ in range(rng.randrange(25))) for _ in range(4000)]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False))
             if counter.count(t) != len(e.ids)]
    assert wrong == []


@pytest.mark.parametrize("more", [[("▁▁", -2.5), ("▁▁▁▁", -3.0)], [("▁▁", -2.5), ("b▁a", -1.5)]])
def test_pieces_of_several_spaces(more):
    pieces = PIECES + more
    tokenizer = Tokenizer(models.Unigram(pieces, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    rng, counter = random.Random(4), UnigramCounter(pieces)
    texts = ["".join(rng.choice("aab     é\n") for _ in range(rng.randrange(25))) for _ in range(3000)]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False))
             if counter.count(t) != len(e.ids)]
    assert wrong == []


def test_token_counts_of_rows(spark):
    got = count_tokens(frame(spark, [(1, None), (2, ""), (None, "ab"), (3, "ab ab"), (3, "ab ab")]), PIECES).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 0), (2, 0), (None, 1), (3, 2), (3, 2)], key=str)


def test_planes_round_trip():
    import numpy as np

    for size in (0, 1, 65536, 65537, 200_001):
        ids = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
        assert (unpack(pack(ids)) == ids).all()


def test_token_store_gives_back_every_document(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), "It's HIS' they're <|endoftext|>x <|ENDOFTEXT|>", "Éa, b.c. d1! K K İ x_y 'S"]
    rows = [(99 - i, t) for i, t in enumerate(texts)]
    write_token_store(frame(spark, rows), scratch + "/store", path)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert sorted(map(tuple, read_token_store(spark, scratch + "/store").collect())) == want
    write_token_store(frame(spark, rows).limit(0), scratch + "/none", path)
    assert read_token_store(spark, scratch + "/none").count() == 0


# Turns made up for these tests; some imitate the markers of the format.
TURNS = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
         (2, 0, "a:b", None), (2, 1, None, "x"), (2, 2, "assistant", "\n\\h\\\\l<#: "), (2, 3, "assistant", "é" * 3),
         (3, None, "assistant", ""), (None, 0, "user", "hi"), (4, 0, "user", "same"), (4, 0, "user", "same"),
         *[(5, i, "assistant", f"t{i}") for i in range(70)]]


def test_threads_give_back_their_turns(spark):
    got = {r.conv_id: r for r in formatted_threads(
        spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 6
    for conv, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(learned), digest(learned))
        assert row.formatted_chars == len(row.formatted)
        assert re.search(r"(?<!\n)### ", row.formatted[1:]) is None


def test_best_branch_of_a_reply_tree(spark):
    nodes = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
             (1, 4, 2, "user", "more", 0.2), (1, 5, 9, "user", "orphan", None), (2, 1, 1, "user", "self", 1.0)]
    nodes = spark.createDataFrame(nodes, "tree long, node long, parent long, role string, text string, score double")
    paths = format_reply_trees(nodes, per_tree=None).withColumn("turns", read_turns("formatted"))
    got = {(r.tree, r.leaf): [t.text for t in r.turns] for r in paths.collect()}
    assert got == {(1, 3): ["q", "good"], (1, 4): ["q", "bad", "more"], (1, 5): ["orphan"], (2, 1): ["self"]}
    assert {(r.tree, r.leaf) for r in format_reply_trees(nodes).collect()} == {(1, 3), (2, 1)}


def test_only_the_best_paths_are_written_out(spark):
    # A made-up thread of 300 messages, each with a side reply.
    spine = [(1, 2 * i, 2 * i - 2 if i else None, "user", f"m{i}", 1.0) for i in range(300)]
    side = [(1, 2 * i + 1, 2 * i, "assistant", f"s{i}", 0.5 if i != 200 else 150.0) for i in range(300)]
    nodes = spark.createDataFrame(spine + side, "tree long, node long, parent long, role string, text string, score double")
    assert best_paths(nodes, 1).count() == 202
    row, = format_reply_trees(nodes.withColumn("extra", F.lit(1))).withColumn("turns", read_turns("formatted")).collect()
    assert (row.leaf, row.score) == (401, 351.0)
    assert [t.text for t in row.turns] == [*[f"m{i}" for i in range(201)], "s200"]
    assert format_reply_trees(nodes.limit(0)).count() == 0
