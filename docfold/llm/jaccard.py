"""Exact n-gram Jaccard join: groups of texts linked by a shared majority of their shingles.

Universe partitioning: all possible shingles are dealt into segments by hash, with more segments
for larger sets.  Two sets that differ in few shingles must agree on some segments, because each
difference can spoil only one.  So every document is indexed under as many of its segments as a
partner could spoil, plus one; documents that meet under a segment are compared exactly.

A document leaves out half of its segments: those that most other texts share, as counted before.
So texts with a passage in common do not meet under it unless it makes up most of them.  This loses
no pair, because all documents prefer segments in one order: of the segments that two similar texts
agree on, the first is among those that both are indexed under.  For size bands where whole segments
would bring too many chance meetings, fewer and larger segments are used, each indexed also with any
one shingle left out, so they tolerate one difference.

Documents with equal sets are one node.  Within a large bucket only a few pivots are compared
with the others; after each round, members that are already connected need no comparison.  Nor
do sets whose parities differ too much: each shingle that only one set has flips one bit, so the
bits that differ are a lower bound for the shingles that do.  Larger sets have more bits, or all of
them would be flipped at random and tell nothing of long texts that only share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.llm.text import Block, blocks, first_of_run, hashes, mix, window_hashes
from docfold.operators.components import connected_components
from docfold.session import materialize

#: Similar: intersection * MOST >= union * LEAST.
LEAST, MOST = 4, 5
#: Slots of the table of crowded segments, as a power of two, and how many segments it holds at most.
CROWD_BITS, CROWDED = 20, 1 << 17
#: Texts that go to a Python worker at a time.
BATCH = 1000
#: Segments that a task counts at a time.
COUNTED = 1 << 21
#: Bits in which a set's parities are kept; sets with as many shingles have more (see ``parities``).
PARITY_BITS = 512
#: Assumed chance that an unrelated document holds a given shingle that is not very common.
SHARED = 0.003
_U = np.uint64


def _by_row(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Order by row, then by the leading bits of each hash: equal hashes of a row are neighbours."""
    bits = _U(int(rows.max(initial=0)).bit_length() + 1)
    return np.argsort(rows.astype(np.uint64) << (_U(64) - bits) | found >> bits)


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, sorted; a shorter text is one shingle."""
    starts, ends = block.words()
    word = hashes(block.prefix(lower=True), starts, ends)
    row, count = block.rows_of(starts), block.count(starts)
    rows, found = [], []
    for size in range(1, words + 1):
        windows = window_hashes(word, size) + _U(size)
        at = np.nonzero(row[size - 1:] == row[:len(windows)])[0]
        at = at[count[row[at]] == size] if size < words else at
        rows.append(row[at])
        found.append(windows[at])
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = _by_row(rows, found)
    rows, found = rows[order], found[order]
    new = first_of_run(found) | first_of_run(rows)
    return rows[new], found[new]


def set_hashes(rows: np.ndarray, found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free hash of every row's set."""
    edges = np.searchsorted(rows, np.arange(count + 1))
    total = np.r_[_U(0), np.cumsum(mix(found * _U(3)))]
    return np.diff(edges), mix(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def parities(rows: np.ndarray, found: np.ndarray, size: np.ndarray) -> pa.Array:
    """For every row, whether an odd number of its shingles falls on each bit, as 64-bit numbers.

    A row has ``PARITY_BITS`` bits or, if it has as many shingles, the next power of two above their number.
    """
    bits = np.maximum(PARITY_BITS, 2 ** np.frexp(size.astype(float))[1].astype(np.int64))
    ends = np.cumsum(bits)
    often = np.bincount((ends - bits)[rows] + (found & (bits.astype(np.uint64) - _U(1))[rows]).astype(np.int64),
                        minlength=int(bits.sum()))
    words = np.packbits((often & 1).astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends] // 64, pa.int32()), pa.array(words))


def spoiled(size, partner):
    """Most differences that two similar sets of these sizes can have."""
    return (MOST - LEAST) * (size + partner) // (MOST + LEAST)


def allocation(band: int, documents: int) -> tuple[int, bool]:
    """Segments of a size band, and whether they are indexed with one shingle left out.

    A band holds sets of ``2**band`` shingles up to twice as many.  The cheaper way has fewer
    index entries and expected chance meetings with the band's other documents together.
    """
    largest = 2 ** (band + 1) - 1
    worst = spoiled(largest, largest * MOST // LEAST)
    whole, tolerant = 2 * (worst + 1), worst // 2 + 1
    meetings = lambda shared: documents * SHARED ** min(shared, 50)
    exact_cost = (worst + 1) * (1 + meetings(max(1.0, largest / whole)))
    tolerant_cost = (largest + tolerant) * (1 + meetings(max(1.0, largest / tolerant - 1)))
    return (tolerant, True) if tolerant_cost < exact_cost else (whole, False)


def _segments(rows: np.ndarray, found: np.ndarray, band: int, segments: int) -> tuple[np.ndarray, ...]:
    """Signature and number of shingles ``(row, segment)``, and value and place of every shingle."""
    value = mix(found + _U((band + 1) * 0x9E3779B97F4A7C15 % 2**64))
    segment = (value >> _U(20)) % _U(segments)
    local = np.cumsum(first_of_run(rows)) - 1
    count = int(local[-1]) + 1 if len(local) else 0
    slot = local * segments + segment.astype(np.int64)
    total = np.zeros(count * segments, np.uint64)
    np.add.at(total, slot, value)
    total += np.tile(mix(np.arange(segments, dtype=np.uint64) + _U(band << 32)), count)
    return mix(total).reshape(count, segments), np.bincount(slot, minlength=len(total)).reshape(count, segments), mix(total[slot] - value)


def _entries(rows: np.ndarray, found: np.ndarray, crowd: np.ndarray, size: np.ndarray, band: int,
             segments: int, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row and signature of the index entries of some rows under one band's partition."""
    owner = rows[first_of_run(rows)]
    signature, filled, without = _segments(rows, found, band, segments)
    if leave_out:
        return np.r_[np.repeat(owner, segments), rows], np.r_[signature.reshape(-1), without]
    size = size[owner]
    above = size >= 2 ** (band + 1)
    needed = spoiled(size, np.where(above, 2 ** (band + 1) - 1, size * MOST // LEAST)) + 1
    rank = crowd[(signature >> _U(64 - CROWD_BITS)).astype(np.int64)].astype(np.uint64) << _U(56)
    rank |= (_U(255) - np.minimum(filled, 255).astype(np.uint64)) << _U(48) | signature >> _U(16)
    order = np.argsort(rank, axis=1)
    chosen = np.arange(segments) < needed[:, None]
    return np.repeat(owner, needed), np.take_along_axis(signature, order, 1)[chosen]


def _by_band(rows: np.ndarray, size: np.ndarray, plan: dict) -> Iterator[tuple[np.ndarray, int]]:
    """Which shingles are indexed under which size band.

    That is every row under its own band, and under the next smaller one if a set of that band can
    be similar to it.
    """
    bands = np.where(size > 0, np.frexp(size.astype(float))[1] - 1, -1)
    of_shingle = bands[rows]
    for band in map(int, np.unique(of_shingle)):
        own = np.nonzero(of_shingle == band)[0]
        yield own, band
        if band - 1 in plan:
            yield own[size[rows[own]] * LEAST <= MOST * (2 ** band - 1)], band - 1


def index_entries(rows: np.ndarray, found: np.ndarray, size: np.ndarray, crowd: np.ndarray,
                  plan: dict[int, tuple[int, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and signature of all index entries of every row."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for own, band in _by_band(rows, size, plan):
        out.append(_entries(rows[own], found[own], crowd, size, band, *plan[band]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``row``, ``size``, ``node`` (set hash) and ``parity`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, found = shingle_sets(block, words)
                size, node = set_hashes(rows, found, block.rows)
                yield pa.RecordBatch.from_arrays([
                    *[c[block.first:block.first + block.rows] for c in (batch.column(0), batch.column(2))],
                    pa.array(size, pa.int64()), pa.array(node), parities(rows, found, size)],
                    ["id", "row", "size", "node", "parity"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, row long, size long, node long, parity array<long>")


def _fresh_sets(texts: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, shingles, sizes and set hashes of each block, without the sets that the task has seen."""
    sent = np.zeros(0, np.int64)
    for batch in texts:
        for block in blocks(batch.column(0)):
            rows, found = shingle_sets(block, words)
            size, node = set_hashes(rows, found, block.rows)
            fresh = np.zeros(block.rows, bool)
            fresh[np.unique(node, return_index=True)[1]] = True
            fresh &= ~np.isin(node, sent)
            sent = np.r_[sent, node[fresh]]
            own = fresh[rows]
            yield rows[own], found[own], size, node


def _crowds(docs: DataFrame, words: int, plan: dict) -> np.ndarray:
    """How crowded each slot of segment signatures is: a power of two of texts, 0 for few.

    Tasks report the segments that several of their texts share.  The driver gets the ``CROWDED`` most
    crowded at most; those beyond count as uncrowded, which costs comparisons but no pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, filled_up = np.zeros(COUNTED, np.uint64), 0

        def count() -> pa.RecordBatch:
            found = pending[:filled_up]
            found.sort()
            # A signature that occurs n times equals the one two places before it n - 2 times.
            found, more = np.unique(found[2:][found[2:] == found[:-2]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(more + 2)], ["signature", "texts"])

        for rows, found, size, _ in _fresh_sets(batches, words):
            for own, band in _by_band(rows, size, plan):
                segments, leave_out = plan[band]
                if not leave_out:
                    signature, filled, _ = _segments(rows[own], found[own], band, segments)
                    signature = signature[filled > 0]
                    while len(signature):
                        part = signature[:COUNTED - filled_up]
                        pending[filled_up:filled_up + len(part)] = part
                        filled_up, signature = filled_up + len(part), signature[len(part):]
                        if filled_up == COUNTED:
                            yield count()
                            filled_up = 0
        yield count()

    shared = docs.select("text").mapInArrow(run, "signature long, texts long").groupBy("signature").agg(
        F.floor(F.log2(F.sum("texts"))).cast("int").alias("level"))
    shared = materialize(shared, "crowded-segments")
    least, total = 64, 0
    for level, count in sorted(((r["level"], r["count"]) for r in shared.groupBy("level").count().collect()), reverse=True):
        total += count
        if total > CROWDED:
            break
        least = level
    crowd = np.zeros(1 << CROWD_BITS, np.uint8)
    slots = shared.where(F.col("level") >= least).select(
        F.shiftrightunsigned("signature", 64 - CROWD_BITS).alias("slot"), "level").toArrow()
    np.maximum.at(crowd, slots["slot"].to_numpy(), slots["level"].to_numpy().astype(np.uint8))
    return crowd


def _buckets(docs: DataFrame, words: int, crowd: np.ndarray, plan: dict) -> DataFrame:
    """``(signature, node)`` of all index entries; a set that a task has seen is not sent again."""
    shared = docs.sparkSession.sparkContext.broadcast(crowd)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, size, node in _fresh_sets(batches, words):
            owner, signature = index_entries(rows, found, size, shared.value, plan)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature.view(np.int64)), pa.array(node[owner])], ["signature", "node"])

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _similar(pairs: DataFrame, words: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar, by their exact shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                # A text stands in several pairs; its set is made once.
                nodes, one, at = np.unique(np.concatenate([part.column(i).to_numpy() for i in (0, 1)]),
                                           return_index=True, return_inverse=True)
                texts = pa.concat_arrays([part.column(2), part.column(3)]).take(pa.array(one))
                sets = []
                for block in blocks(texts):
                    rows, found = shingle_sets(block, words)
                    sets += np.split(found, np.searchsorted(rows, np.arange(1, block.rows)))
                close = []
                for a, b in zip(at[:part.num_rows], at[part.num_rows:]):
                    both = np.sort(np.concatenate([sets[a], sets[b]]))
                    equal = np.count_nonzero(both[1:] == both[:-1])
                    close.append(equal * MOST >= (len(both) - equal) * LEAST)
                yield part.select([0, 1]).filter(pa.array(close))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _flipped() -> Column:
    """How many parity bits differ; of two sets in neighbouring bands, the larger one's are folded in half."""
    one, other = F.col("parity"), F.col("parity_a")
    words = F.least(F.size(one), F.size(other))

    def folded(parity: Column) -> Column:
        halves = F.slice(parity, 1, words), F.slice(parity, words + 1, words)
        return F.when(F.size(parity) > words, F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))).otherwise(parity)

    differing = F.zip_with(folded(one), folded(other), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    least = PARITY_BITS // 64
    few = sum((F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(least)), F.lit(0))
    return F.when(F.greatest(F.size(one), F.size(other)) == least, few).otherwise(
        F.aggregate(differing, F.lit(0), lambda total, n: total + n))


def _may_be_similar() -> Column:
    """False only where sizes or parities rule similarity out."""
    size, partner = F.col("size"), F.col("size_a")
    return ((F.least(size, partner) * MOST >= F.greatest(size, partner) * LEAST)
            & (_flipped() * (MOST + LEAST) <= (size + partner) * (MOST - LEAST)))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send ``BATCH`` rows at a time to Python: whole texts are long, and tasks share an executor's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def similar_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                   words: int = 5) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    at least 0.8; ``component_id`` is the smallest id reachable over links.  Words are compared
    with A to Z in lower case.  A text with fewer words is one shingle; a null or blank text has
    none and is linked with nothing.  Equal texts are linked, repeated rows included; a row with
    a null id belongs to the group of its text but never names a group.
    """
    with _small_batches(docs.sparkSession):
        return _similar_groups(docs, id, text, words)


def _similar_groups(docs: DataFrame, id: str, text: str, words: int) -> DataFrame:
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("row"))
    rows = materialize(_summaries(docs, words), "shingle-sets")
    sizes = {int(r["band"]): r["count"] for r in rows.where("size > 0").groupBy(
        (F.length(F.bin("size")) - 1).alias("band")).count().collect()}
    plan = {band: allocation(band, n) for band, n in sizes.items()}

    order = Window.partitionBy("signature").orderBy("node")
    bucket = Window.partitionBy("signature")
    members = (_buckets(docs, words, _crowds(docs, words, plan), plan)
               .select("signature", "node", F.lag("node").over(order).alias("last"),
                       F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high"))
               .where("low != high and (last is null or last != node)"))
    members = materialize(members.select("signature", "node"), "shingle-buckets")
    # One text stands for each set.  Ids can repeat with other texts, so rows are told apart by both.
    chosen = (rows.join(members.select("node").distinct(), "node", "left_semi")
              .groupBy("node").agg(F.min("row").alias("row")))
    texts = materialize(docs.join(chosen, "row").select("node", "text").dropDuplicates(["node"]), "shingle-texts")

    sets = rows.groupBy("node").agg(F.first("size").alias("size"), F.first("parity").alias("parity"))
    labels, links, pivots = None, None, 3
    while True:
        ranked = members.withColumn("rank", F.row_number().over(order))
        pivot = ranked.where(F.col("rank") <= pivots).select(
            "signature", *[F.col(c).alias(f"{c}_a") for c in ranked.columns if c != "signature"])
        open_pair = F.col("rank") > F.col("rank_a")
        if labels is not None:
            open_pair &= (F.col("root") != F.col("root_a")) & _may_be_similar()
        pairs = ranked.join(pivot, "signature").where(open_pair)
        pairs = pairs.select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()
        found = _similar(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"), words)
        found = materialize(found, "shingle-links")
        if labels is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = materialize(connected_components(links), "shingle-groups")
        rest = (ranked.where(F.col("rank") > pivots).select("signature", "node")
                .join(labels.withColumnRenamed("vertex", "node"), "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
        open_buckets = rest.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        members = materialize(rest.join(open_buckets.select("signature"), "signature", "left_semi")
                              .join(sets, "node"), "shingle-buckets")
        if members.isEmpty():
            break
        pivots *= 4

    placed = rows.drop("parity").join(labels.withColumnRenamed("vertex", "node"), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    names = placed.where("size > 0").groupBy("root").agg(F.min("id").alias("name"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"))
