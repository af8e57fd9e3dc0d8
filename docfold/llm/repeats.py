"""Remove passages of at least a given length that occur earlier in the corpus, byte by byte.

The passages are the equal groups that a suffix array cut off at that length would show.  The
suffixes are ordered by digits, most significant first, and after each pass only suffixes whose
digits so far occur again go on:

1. Sampling.  Of all suffixes only anchors are kept: places whose next ``CORE`` bytes have the
   smallest hash in some window of the wanted length.  Equal windows have equal anchors, so no
   repeat is missed.  The first digit is the hash of those bytes.
2. The second digit is the hash of everything around the anchor that a window through it can
   reach.  Where it occurred before, all these windows are repeats.
3. Where only the first digit is shared, the windows themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.llm.text import Block, blocks, first_of_run, hashes, mix
from docfold.session import materialize

#: Bytes of the first digit.
CORE = 32
#: Anchors in one group from which its windows are dealt out one by one instead of together.
SPLIT_ABOVE = 5000
_U = np.uint64
_POSITION_BITS = 40
_NO_ID = -(2**63)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over each value and the ``width - 1`` after it."""
    out, span = values.copy(), 1
    while span * 2 <= width:
        out[:-span] = pick(out[:-span], out[span:])
        span *= 2
    if width > span and len(out) > width - span:
        out[:-(width - span)] = pick(out[:-(width - span)], out[width - span:])
    return out


def anchors(block: Block, prefix: np.ndarray, length: int) -> np.ndarray:
    """Positions whose core has the smallest hash in some window that lies within one text."""
    last = len(block.data) - length + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    at = np.arange(len(block.data) - CORE + 1)
    core = hashes(prefix, at, at + CORE)
    reach = length - CORE + 1
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))[:len(at)]
    smallest = np.where(at + length <= ends, _sliding(core, reach, np.minimum), _U(0))
    return np.nonzero(_sliding(smallest[::-1], reach, np.maximum)[::-1] == core)[0]


def _keys(block: Block, prefix: np.ndarray) -> np.ndarray:
    """High bits that tell texts with the same id apart, for use above byte positions."""
    whole = hashes(prefix, block.bounds[:-1], block.bounds[1:])
    return (whole >> _U(_POSITION_BITS + 1)).astype(np.int64) << _POSITION_BITS


def _digits(docs: DataFrame, length: int) -> DataFrame:
    """``core``, ``around``, ``id`` and ``at`` of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), 1 << 19):
                prefix = block.prefix()
                at = anchors(block, prefix, length)
                row = block.rows_of(at)
                begin = np.maximum(at - (length - CORE), block.bounds[row])
                end = np.minimum(at + length, block.bounds[row + 1])
                around = mix(hashes(prefix, begin, end) + (at - begin).astype(_U))
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes(prefix, at, at + CORE).view(np.int64)), pa.array(around.view(np.int64)),
                    pa.array(ids[block.first + row]),
                    pa.array(_keys(block, prefix)[row] + at - block.bounds[row])],
                    ["core", "around", "id", "at"])

    return docs.mapInArrow(run, "core long, around long, id long, at long")


def _contexts(open_anchors: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes around the anchors whose windows must be compared, by ``core``.

    In very large groups each window gets a row of its own under the window's hash, so the group
    spreads over all tasks.
    """
    wanted = open_anchors.groupBy("id").agg(F.collect_list(F.struct("at", "core", "large")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                prefix, data = block.prefix(), block.data.tobytes()
                keys = _keys(block, prefix)
                for i in range(block.rows):
                    id, found = batch.column(0)[block.first + i].as_py(), batch.column(2)[block.first + i].values
                    low, high = int(block.bounds[i]), int(block.bounds[i + 1])
                    for at, core, large in zip(*[found.field(c).to_pylist() for c in ("at", "core", "large")]):
                        place = low + at - int(keys[i])
                        if not low <= place < high:
                            continue  # an anchor of another text with this id
                        begin, end = max(low, place - length + CORE), min(high, place + length)
                        if large:
                            starts = np.arange(begin, end - length + 1)
                            rows += [(h, id, at, place - s, None) for s, h in zip(starts.tolist(), hashes(
                                prefix, starts, starts + length).view(np.int64).tolist())]
                        else:
                            rows.append((core, id, at, place - begin, data[begin:end]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["key", "id", "at", "before", "bytes"])

    return docs.join(wanted, "id").select("id", "text", "found").mapInArrow(
        run, "key long, id long, at long, before int, bytes binary")


def _repeated_windows(contexts: DataFrame, length: int) -> DataFrame:
    """``id``, ``at``, ``before``, ``after``: the part around an anchor that repeated windows cover.

    All windows hold the anchor, so together they cover one stretch.  Rows arrive in the order
    of the corpus within each key.  From one batch to the next, only the first place of each
    window under the key at hand is carried.  A window over several anchors comes once for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_key, carried = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            key, before = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            alone = batch.column(4).is_null().to_numpy(zero_copy_only=False)
            parts, owners, starts = [key[alone].view(np.uint64)], [np.nonzero(alone)[0]], [np.zeros(alone.sum(), np.int64)]
            for block in blocks(batch.column(4)):
                prefix = block.prefix()
                count = np.maximum(np.diff(block.bounds) - length + 1, 0)
                owner = np.repeat(np.arange(block.rows), count)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                place = block.bounds[owner] + start
                parts.append(hashes(prefix, place, place + length))
                owners.append(owner + block.first)
                starts.append(start)
            window, owner, start = map(np.concatenate, (parts, owners, starts))
            mixed = mix(window + mix(key[owner].view(np.uint64)))
            id = batch.column(1).to_numpy()[owner]
            place = (batch.column(2).to_numpy() - before)[owner] + start
            if key[0] == carried_key:
                mixed, id, place = (np.r_[old, new] for old, new in zip(carried, (mixed, id, place), strict=True))
            order = np.lexsort((place, id, mixed))
            first = first_of_run(mixed[order])
            origin = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            again = np.zeros(len(mixed), bool)
            again[order] = (id[order] != id[origin]) | (place[order] != place[origin])
            again = again[len(again) - len(owner):]
            kept = order[first]
            if key[0] != key[-1]:
                current = np.r_[np.zeros(len(mixed) - len(owner), bool), key[owner] == key[-1]]
                kept = kept[current[kept]]
            carried_key, carried = key[-1], [mixed[kept], id[kept], place[kept]]
            low, high = np.full(len(key), length * 2), np.full(len(key), -1)
            np.minimum.at(low, owner[again], start[again])
            np.maximum.at(high, owner[again], start[again])
            hit = high >= 0
            yield pa.RecordBatch.from_arrays([
                batch.column(1).filter(pa.array(hit)), batch.column(2).filter(pa.array(hit)),
                pa.array((before - low)[hit].astype(np.int32)), pa.array((high + length - before)[hit].astype(np.int32))],
                ["id", "at", "before", "after"])

    ordered = contexts.repartition("key").sortWithinPartitions("key", "id", "at", F.desc("before"))
    return ordered.mapInArrow(run, "id long, at long, before int, after int")


def cut_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """What is left of every row's text without repeated passages.

    Texts are UTF-8 bytes.  A byte goes if a string of ``length`` bytes over it also starts
    earlier: in a row with a smaller id, or before in the same text.  Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes left.

    ``id`` is a whole number.  Rows with a null id come before all others.  Texts that share an
    id are ordered by hash; exactly repeated rows count as one text and get the same result.  A
    null text is empty.  ``length`` is at least twice ``CORE``.
    """
    source = docs.select(F.col(id).alias("own_id"), F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id"),
                         F.col(text).alias("text"))
    keyed = source.select("id", "text")
    group = Window.partitionBy("core")
    before = F.lag("around").over(group.orderBy("around", "id", "at"))
    previous = F.lag(F.struct("id", "at")).over(group.orderBy("around", "id", "at"))
    shared = (_digits(keyed, length)
              .select("*", before.alias("last"), previous.alias("previous"), F.min("around").over(group).alias("low"),
                      F.max("around").over(group).alias("high"), F.count(F.lit(1)).over(group).alias("size"))
              .withColumn("again", F.coalesce(F.col("last") == F.col("around"), F.lit(False)))
              .where("(again or low != high) and (previous is null or previous != struct(id, at) or not again)")
              .select("id", "at", "core", "again", (F.col("size") > SPLIT_ABOVE).alias("large")))
    shared = materialize(shared, "repeat-anchors")
    compared = _repeated_windows(_contexts(shared.where("not again"), keyed, length), length)
    covers = (shared.where("again").select("id", "at", F.lit(length - CORE).alias("before"), F.lit(length).alias("after"))
              .unionByName(compared).groupBy("id")
              .agg(F.collect_list(F.struct("at", "before", "after")).alias("covers")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, digests = [], [], [], []
            for block in blocks(batch.column(1)):
                keys = _keys(block, block.prefix())
                for i in range(block.rows):
                    low, high = block.bounds[i], block.bounds[i + 1]
                    found = batch.column(2)[block.first + i].values
                    change = np.zeros(high - low + 1, np.int32)
                    if found is not None:
                        at, back, on = (found.field(c).to_numpy() for c in ("at", "before", "after"))
                        at = at - keys[i]
                        own = (at >= 0) & (at < high - low)
                        np.add.at(change, np.maximum(at - back, 0)[own], 1)
                        np.add.at(change, np.minimum(at + on, high - low)[own], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    sizes.append(len(gone))
                    removed.append(int(gone.sum()))
                    spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
                    digests.append(hashlib.sha256(block.data[low:high][~gone].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)], pa.array(digests, pa.string())],
                [id, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = docs.select(id).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return (source.join(covers, "id", "left").select("own_id", "text", "covers")
            .mapInArrow(run, schema.add("kept_sha256", "string")))
