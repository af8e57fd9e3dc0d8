"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are equal),
at least ``LEAST`` words and ``POWER`` periods long, which no neighbouring word extends.

Each task builds a grammar of its texts by pairing word ids (Re-Pair): the pairs that occur most
often become new symbols, round after round, until no pair is worth a symbol; what is left of a
text is then paired up evenly.  Every run crosses the boundary between the two halves of some
symbol that holds all of it.  So the runs at the boundary of each symbol are computed once,
copied to all places that the symbol stands for, and those inside longer ones are left out.
Larsson and Moffat, "Off-line dictionary-based compression" (Proc. IEEE 2000), describe Re-Pair;
here, all pairs that outrank their overlapping neighbours are replaced in one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.text import Block, blocks, first_of_run, hashes

LEAST, POWER = 6, 4
#: Pairing by frequency ends when a round replaces less than this share of the symbols.
WORTH = 0.02
_PRIME = 2**31 - 1
_BASES = (1_103_515_245, 69_069_069)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Windows:
    """Compares windows of a sequence of ids by their fingerprints modulo a prime."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.parts = ids, []
        for base in _BASES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(ids):
                step = int(powers[-1]) * base % _PRIME
                powers = np.r_[powers, powers * step % _PRIME]
            sums = np.r_[0, np.cumsum((ids + 1) % _PRIME * powers[:len(ids)] % _PRIME)] % _PRIME
            self.parts.append((powers, sums))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the windows of ``size`` ids at ``a`` and at ``b >= a`` are equal."""
        same = np.ones(len(a), bool)
        for powers, sums in self.parts:
            left, right = sums[a + size] - sums[a], sums[b + size] - sums[b]
            same &= left % _PRIME * powers[b - a] % _PRIME == right % _PRIME
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many ids from ``a`` and ``b`` on (or before them) are equal, up to ``limit``."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (open_ := low < high).any():
            size = np.where(open_, (low + high + 1) // 2, low)
            same = self.equal(a - size * back, b - size * back, size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low


def symbols(ids: np.ndarray, row: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Each round of pairing: kind, start, middle and end of every new symbol in the texts."""
    symbol, start, end = ids, np.arange(len(ids)), np.arange(1, len(ids) + 1)
    fresh, by_frequency = int(ids.max(initial=0)) + 1, True
    while (together := row[1:] == row[:-1]).any():
        at = np.nonzero(together)[0]
        if by_frequency:
            pairs, kind, count = np.unique(symbol[at] * fresh + symbol[at + 1], return_inverse=True, return_counts=True)
            rank = np.empty(len(pairs), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(len(pairs))
            weight = np.full(len(row) + 1, -1)
            weight[at + 1] = np.where(count > 1, rank, -1)[kind]
            here = weight[1:-1]
            # In a stretch of one symbol, such as "a a a a", every other pair is taken.
            new = np.nonzero(first_of_run(here))[0]
            odd = (np.arange(len(here)) - np.repeat(new, np.diff(np.r_[new, len(here)]))) % 2
            taken = np.nonzero((here >= 0) & (odd == 0) & (here >= weight[:-2]) & (here >= weight[2:]))[0]
            by_frequency = len(taken) > WORTH * len(row)
        if not by_frequency:
            new = np.nonzero(first_of_run(row))[0]
            odd = (np.arange(len(row)) - np.repeat(new, np.diff(np.r_[new, len(row)]))) % 2
            taken = at[odd[at] == 0]
            kind = np.arange(len(taken))
        else:
            kind = np.unique(here[taken], return_inverse=True)[1]
        yield kind, start[taken], end[taken], end[taken + 1]
        symbol = symbol.copy()
        symbol[taken] = fresh + kind
        fresh += int(kind.max()) + 1
        end = end.copy()
        end[taken] = end[taken + 1]
        left = np.ones(len(row), bool)
        left[taken + 1] = False
        symbol, start, end, row = symbol[left], start[left], end[left], row[left]
        if fresh > 2**31:
            symbol = np.unique(symbol, return_inverse=True)[1]
            fresh = int(symbol.max()) + 1


def crossing_runs(windows: Windows, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, offset, length and period of the runs over the middle of each symbol.

    A run of four periods has two of them on one side of the middle, which limits the periods.
    """
    ids, found = windows.ids, []
    for right in (True, False):
        most = (end - middle if right else middle - start) // 2
        owner = np.repeat(np.arange(len(most)), most)
        period = np.arange(1, len(owner) + 1) - np.repeat(np.cumsum(most) - most, most)
        near = middle[owner] - (not right)
        hit = ids[near] == ids[near + (period if right else -period)]
        owner, period = owner[hit], period[hit]
        a = middle[owner] - (0 if right else 2 * period)
        hit = windows.equal(a, a + period, period)
        owner, period = owner[hit], period[hit]
        a = middle[owner] - (0 if right else period)
        back = windows.reach(a, a + period, a - start[owner], back=True)
        ahead = windows.reach(a, a + period, end[owner] - a - period)
        length = back + period + ahead
        crosses = (back if right else ahead) > 0
        hit = crosses & (length >= np.maximum(LEAST, POWER * period))
        found.append((owner[hit], (a - back - start[owner])[hit], length[hit], period[hit]))
    owner, offset, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, length, offset, owner))
    owner, offset, length, period = owner[order], offset[order], length[order], period[order]
    new = first_of_run(owner) | first_of_run(offset) | first_of_run(length)  # multiples of a period go
    return owner[new], offset[new], length[new], period[new]


def find_runs(ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of the texts ``row`` in a sequence of ids, by start."""
    windows, found = Windows(ids), [np.zeros((3, 0), np.int64)]
    for kind, start, middle, end in symbols(ids, row):
        long = end - start >= LEAST
        kind, start, middle, end = kind[long], start[long], middle[long], end[long]
        if not len(kind):
            continue
        _, one, kind = np.unique(kind, return_index=True, return_inverse=True)
        owner, offset, length, period = crossing_runs(windows, start[one], middle[one], end[one])
        count = np.bincount(owner, minlength=len(one))
        first = np.cumsum(count) - count
        place = np.repeat(np.arange(len(kind)), count[kind])
        of_place = np.arange(len(place)) - np.repeat(np.cumsum(count[kind]) - count[kind], count[kind])
        run = first[kind[place]] + of_place
        found.append(np.array([start[place] + offset[run], length[run], period[run]]))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reached = np.maximum.accumulate(start + length + period * (len(ids) + 1))
    whole = np.r_[True, reached[1:] > reached[:-1]][:len(start)]
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(block: Block, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    starts, ends = starts[kept], ends[kept]
    row = block.rows_of(starts)
    followed = np.r_[row[1:] == row[:-1], False][:len(row)]
    data = block.data.copy()
    data[ends[followed]] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    edge[ends + followed] -= 1  # a word that follows at once begins where this one's space ends
    inside = np.cumsum(edge, dtype=np.int8)[:len(data)] > 0
    bounds = np.r_[0, np.cumsum(inside)][block.bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), block.rows, [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])


def _of_block(block: Block) -> tuple[pa.Array, pa.Array]:
    starts, ends = block.words()
    row = block.rows_of(starts)
    ids = np.unique(hashes(block.prefix(), starts, ends), return_inverse=True)[1]
    start, length, period = find_runs(ids, row)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    text = _collapse(block, starts, ends, np.cumsum(change)[:-1] == 0)
    first_word = np.searchsorted(starts, block.bounds)
    owner = row[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first_word[owner]), pa.array(length), pa.array(period)], fields=list(_RUN))
    edges = np.searchsorted(owner, np.arange(block.rows + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), text


def periodic_runs(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in words, by start and
    period.  ``collapsed`` is the text with one period left of every run, its words joined by one
    space.  Null, empty and blank texts have no runs and an empty ``collapsed``; repeated rows and
    null ids are treated like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), *_of_block(block)], ["id", "runs", "collapsed"])

    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, "
                                 "runs array<struct<start long, length long, period long>>, collapsed string")
    return found.withColumnRenamed("id", id)


def run_report(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down.  Of equally long runs
    the first counts, then the one with the smaller period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return (periodic_runs(docs, id=id, text=text).withColumn("longest", longest).select(
        id, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
