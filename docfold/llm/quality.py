"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Every document gets exact text statistics.  For each stratum (by default a language), half of the
labelled good documents lay out a path of cutoffs, from lenient to strict: at each step every rule
alone would reject the same small share of them.  The other half tests the steps in turn.  The cutoffs
are those of the strictest step for which the exact binomial test still shows, after correction for
all strata, that all rules together reject at most ``max_rejected`` of the good documents.  A
stratum with too few labels to show this for any step gets no cutoffs, so it rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.text import blocks, first_of_run, hashes, mix, window_hashes
from docfold.session import materialize

#: Measures that rise with poor quality, per row of ``text_statistics``.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, 100 * n_words)",
}
#: Cutoffs tried for every measure, from strict to lenient.
GRID = [round(0.01 * 1.12 ** i, 4) for i in range(41)]
#: Steps from lenient to strict cutoffs.
STEPS = 21
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    parts = []
    for block in blocks(texts):
        data, prefix = block.data, block.prefix()
        starts, ends = block.words()
        doc, n_words = block.rows_of(starts), block.count(starts)
        whole = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        chars = np.bincount(doc, whole[ends] - whole[starts], block.rows)

        line_starts, line_ends = block.spans(data != 10)
        words_before = np.searchsorted(starts, np.c_[line_starts, line_ends])
        filled = words_before[:, 1] > words_before[:, 0]
        line_doc = block.rows_of(line_starts[filled])
        keys = hashes(prefix, line_starts[filled], line_ends[filled])
        order = np.lexsort((keys, line_doc))
        repeated = order[~(first_of_run(keys[order]) | first_of_run(line_doc[order]))]

        windows = window_hashes(hashes(prefix, starts, ends), 3)
        at = np.nonzero(doc[2:] == doc[:len(windows)])[0]
        keys = mix(windows[at] + doc[at].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        new = first_of_run(keys[order])
        twice = at[order[~(new & np.r_[new[1:], True][:len(new)])]]
        covered = np.zeros(len(starts), bool)
        for i in range(3):
            covered[twice + i] = True

        parts.append([n_words, chars, block.count(np.nonzero(_SYMBOLS[data])[0]),
                      np.bincount(line_doc[repeated], minlength=block.rows),
                      np.bincount(doc[covered], minlength=block.rows),
                      np.bincount(line_doc, minlength=block.rows)])
    return [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)]


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns with exact counts of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words inside
    three-word windows that occur at least twice).  A null text counts as empty.
    """
    kept = docs.select(*[F.col(c) for c in keep or []], F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = _statistics(batch.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *map(pa.array, counts)],
                    [*batch.schema.names[:-1], *_COUNTS])

    schema = kept.drop("_text").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    return kept.mapInArrow(run, schema)


def binomial_tail(rejected: int, total: int, rate: float) -> float:
    """Exact chance of at most ``rejected`` rejections among ``total`` at the given rate."""
    term = total * math.log1p(-rate)
    logs = [term]
    for k in range(rejected):
        term += math.log((total - k) / (k + 1)) + math.log(rate) - math.log1p(-rate)
        logs.append(term)
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def _path(rows: pa.Table) -> pa.Table:
    """The path of one stratum: at step ``i`` each rule's cutoff is above all but ``i`` in ``STEPS`` shares.

    ``rows`` counts documents by rule and by the number of grid values below their measure.
    """
    counts = np.zeros((len(RULES), len(GRID) + 1))
    for row in rows.to_pylist():
        counts[list(RULES).index(row["rule"]), row["level"]] = row["n"]
    above = counts.sum(axis=1, keepdims=True) - np.cumsum(counts, axis=1)[:, :-1]  # beyond each grid value
    allowed = rows["max_rejected"][0].as_py() * np.arange(STEPS) / (STEPS - 1) * counts[0].sum()
    steps = [[GRID[int(np.argmax(x <= most))] if (x <= most).any() else math.inf for x in above] for most in allowed]
    return pa.table({"stratum": rows["stratum"][:1], "path": [steps]})


def controlled_cutoffs(measured: DataFrame, good: DataFrame, max_rejected: float = 0.02,
                       error: float = 0.05) -> DataFrame:
    """``(stratum, rule, cutoff)``: the strictest cutoffs shown to reject few good documents.

    ``measured`` has ``id``, ``stratum`` and a column per rule.  ``good`` lists the ``id`` of good
    documents; repeated ones count once and null ones not at all.  Tests walk from the most lenient
    step to stricter ones and stop at the first that fails (fixed-sequence testing), with ``error``
    shared among the strata (Bonferroni), so all guarantees hold together with probability
    ``1 - error``.  A null cutoff rejects nothing.  Only counts per stratum are combined: the
    labelled documents themselves stay spread.
    """
    labelled = measured.join(good.select("id"), "id", "left_semi")
    tested = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    grid = F.array(*[F.lit(c) for c in GRID])
    levels = (labelled.where(~tested).select("stratum", F.explode(F.create_map(
                  *[x for r in RULES for x in (F.lit(r), F.col(r))])).alias("rule", "value"))
              .groupBy("stratum", "rule", F.size(F.filter(grid, lambda c: c < F.col("value"))).alias("level"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("max_rejected", F.lit(max_rejected)))
    paths = materialize(levels.groupBy("stratum").applyInArrow(_path, "stratum string, path array<array<double>>"),
                        "cutoff-paths")
    strata = max(1, paths.count())

    within = lambda cutoffs: reduce(Column.__and__, [F.col(r) <= cutoffs[i] for i, r in enumerate(RULES)])
    passed = (labelled.where(tested).join(paths, "stratum")
              .groupBy("stratum", F.size(F.filter("path", within)).alias("passed")).agg(F.count(F.lit(1)).alias("n")))

    def strictest(rows: pa.Table) -> pa.Table:
        counts = np.bincount(rows["passed"].to_numpy(), rows["n"].to_numpy(), STEPS + 1).astype(int)
        rejected, steps = np.cumsum(counts)[:STEPS], 0
        while steps < STEPS and binomial_tail(int(rejected[steps]), int(counts.sum()), max_rejected) <= error / strata:
            steps += 1
        return pa.table({"stratum": rows["stratum"][:1], "steps": pa.array([steps], pa.int32())})

    chosen = passed.groupBy("stratum").applyInArrow(strictest, "stratum string, steps int")
    last = F.when(F.col("steps") > 0, F.get("path", F.col("steps") - 1))
    return paths.join(chosen, "stratum", "left").select("stratum", F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.get(last, F.lit(i)).alias("cutoff")) for i, rule in enumerate(RULES)])))


def quality_verdicts(docs: DataFrame, good: DataFrame, *, id: str = "doc_id", text: str = "text",
                     stratum: str = "lang", min_words: int = 50, max_rejected: float = 0.02,
                     error: float = 0.05, keep: list[str] | None = None) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every row of ``docs``, after ``keep`` columns.

    ``base_failed``: fewer than ``min_words`` words, or over half of them inside repeated
    windows.  ``kept``: not failed, and no measure above its stratum's cutoff.  Null and empty
    texts fail; repeated rows are judged alike; a null stratum is a stratum of its own.
    """
    keep = [id] if keep is None else keep
    docs = docs.select(F.struct(*keep).alias("row"), F.col(id).alias("id"), F.col(stratum).alias("stratum"),
                       F.col(text).alias("text"))
    counts = materialize(text_statistics(docs, "text", ["row", "id", "stratum"]), "text-statistics")
    measured = counts.withColumn("stratum", F.coalesce("stratum", F.lit(""))).withColumns(
        {rule: F.coalesce(F.expr(how), F.lit(0.0)) for rule, how in RULES.items()})
    cutoffs = (controlled_cutoffs(measured, good.select(F.col(id).alias("id")), max_rejected, error)
               .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")))
    limits = cutoffs.select("stratum", *[F.col(r).alias(f"max_{r}") for r in RULES])
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    within = F.lit(True)
    for rule in RULES:
        within &= F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return (measured.join(limits, "stratum", "left")
            .select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & within).alias("kept")))
