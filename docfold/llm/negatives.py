"""Hard negatives: for an anchor and one of its best matches, the closest rows of other labels.

Vectors are rotated and kept as one-bit codes: the signs of a vector, then the signs of what the
first code leaves of it, and so on, each with its alignment (the length along its code).  The inner
product of a row and an anchor is estimated from counts of common bits.  By Cauchy-Schwarz the
estimate is off by at most the length that the codes leave times the anchor's length beside the last
code, so it comes with an interval that always holds the true value.  Rows whose interval cannot
reach an anchor's best results are passed over; all others are scored exactly.
After Gao and Long, "RaBitQ" (SIGMOD 2024), with certain bounds instead of probable ones.

Anchors are searched for in blocks of bounded size.  Every task keeps the best results for each
anchor of the block over all its rows, and only those meet in the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.session import materialize, scratch_path

#: One-bit codes per vector, and bits per component of a rotated anchor.
LEVELS, PLANES = 3, 6
#: Expected number of anchors that are searched for at a time, and rows compared with them at a time.
ANCHORS, ROWS = 4096, 256
_FOUND = "target long, score long, partner long"


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Random sign flips and a Walsh-Hadamard transform, which keep inner products.

    The result is padded to a power of two, 64 at least.
    """
    width = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    out *= np.random.default_rng(3).choice([-1.0, 1.0], width)
    step = 1
    while step < width:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        step *= 2
    return out / np.sqrt(width)


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes ``(row, level, word)``; alignments of all levels, length left over and whole length."""
    rest = rotate(vectors)
    codes, sizes = [], []
    for _ in range(LEVELS):
        positive = rest >= 0
        along = np.abs(rest).mean(axis=1)
        codes.append(_pack(positive))
        sizes.append(along)
        rest = rest - np.where(positive, along[:, None], -along[:, None])
    sizes += [np.linalg.norm(rest, axis=1), np.linalg.norm(vectors, axis=1)]
    return np.stack(codes, axis=1), np.stack(sizes, axis=1)


class Anchors:
    """A block of anchors, rounded to bit planes, and the ranges in which results are wanted.

    Each target belongs to the anchor ``owner`` and wants the ``best`` highest scores with
    ``low <= 100 * score <= high``.
    """

    def __init__(self, ids, labels, vectors, owner, low, high, best: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.same_label, self.best = ids, labels, vectors, same_label, best
        self.owner, self.low, self.high = owner, low, high
        turned = rotate(vectors)
        top = 2 ** (PLANES - 1) - 1
        self.unit = np.maximum(np.abs(turned).max(axis=1), 1e-300) / top
        whole = np.rint(turned / self.unit[:, None])
        self.missed = np.linalg.norm(turned - whole * self.unit[:, None], axis=1)
        self.length = np.linalg.norm(whole, axis=1) * self.unit
        raised = (whole + top + 1).astype(np.int64)
        self.sums, self.offset, self.width = raised.sum(axis=1), top + 1, turned.shape[1]
        self.planes = [_pack((raised >> bit & 1).astype(bool)) for bit in range(PLANES)]
        self.found = np.zeros((3, 0), np.int64)  # target, score, partner

    def intervals(self, codes: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner products of rows with the chosen anchors."""
        estimate = np.zeros((len(codes), len(chosen)))
        for level in range(LEVELS):
            code, common = codes[:, level], np.zeros(estimate.shape, np.int32)
            for bit, plane in enumerate(self.planes):
                for word in range(code.shape[1]):
                    both = code[:, word, None] & plane[chosen, word]
                    common += np.bitwise_count(both).astype(np.int32) << bit
            balance = 2 * np.bitwise_count(code).sum(axis=1, dtype=np.int64) - self.width
            along = (2 * common - self.sums[chosen] - self.offset * balance[:, None]) * self.unit[chosen]
            estimate += sizes[:, level, None] * along
        beside = np.sqrt(np.maximum(self.length[chosen] ** 2 - along ** 2 / self.width, 0))
        slack = sizes[:, -2, None] * beside + sizes[:, -1, None] * self.missed[chosen]
        slack += 1e-9 * (1 + sizes[:, -1, None] * self.length[chosen])  # rounding
        return estimate - slack, estimate + slack

    def bars(self) -> tuple[np.ndarray, np.ndarray]:
        """Per anchor, the scores between which a row can still change a result."""
        low = self.low / 100
        target, score, _ = self.found
        count = np.bincount(target, minlength=len(low))
        worst = np.cumsum(count)[count == self.best] - 1
        low[count == self.best] = np.maximum(low[count == self.best], score[worst])
        bar, top = np.full(len(self.ids), np.inf), np.full(len(self.ids), -np.inf)
        np.minimum.at(bar, self.owner, low)
        np.maximum.at(top, self.owner, self.high / 100)
        return bar, top

    def compare(self, ids, labels, vectors, codes, sizes) -> None:
        """Take rows of one label into account."""
        chosen = np.nonzero((self.labels == labels[0]) == self.same_label)[0]
        bar, top = self.bars()
        least, most = self.intervals(codes, sizes, chosen)
        row, anchor = np.nonzero((most >= bar[chosen]) & (least <= top[chosen]) & (ids[:, None] != self.ids[chosen]))
        anchor = chosen[anchor]
        score = np.empty(len(row), np.int64)
        for i in range(0, len(row), 1 << 16):
            part = slice(i, i + (1 << 16))
            score[part] = inner_products(vectors[row[part]], self.vectors[anchor[part]])
        order = np.argsort(self.owner, kind="stable")
        count = np.bincount(self.owner, minlength=len(self.ids))
        pair = np.repeat(np.arange(len(row)), count[anchor])
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(count[anchor]) - count[anchor], count[anchor])
        target = order[(np.cumsum(count) - count)[anchor[pair]] + nth]
        score = score[pair]
        inside = (100 * score >= self.low[target]) & (100 * score <= self.high[target])
        new = np.array([target[inside], score[inside], ids[row[pair]][inside]])
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        self.found = found[:, np.arange(found.shape[1]) - first < self.best]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) ** 2 * a.shape[1] >= 2**53:
        a, b = (np.array([[int(x) for x in row] for row in side], object) for side in (a, b))
        return (a * b).sum(axis=1).astype(np.int64)
    return np.einsum("ij,ij->i", a, b).astype(np.int64)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def encode(rows: DataFrame, scale: int, width: int) -> DataFrame:
    """``id``, ``label``, ``vector`` (whole numbers), ``codes`` and ``sizes`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                vectors = np.zeros((part.num_rows, width))
                lists = part.column(2)
                counts = np.diff(lists.offsets.to_numpy())
                inside = np.arange(width) < counts[:, None]
                vectors[inside] = np.floor(scale * lists.flatten().to_numpy())
                codes, sizes = one_bit_codes(vectors)
                columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.size // len(x)).cast(pa.list_(kind))
                           for x, kind in ((vectors, pa.float64()), (codes.view(np.int64), pa.int64()), (sizes, pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *columns], ["id", "label", "vector", "codes", "sizes"])

    return rows.mapInArrow(run, "id long, label long, vector array<double>, codes array<long>, sizes array<double>")


def _search(rows: DataFrame, anchors: tuple, targets: tuple, best: int, same_label: bool) -> DataFrame:
    """The ``best`` partners of each target over all rows: ``target``, ``score``, ``partner``, ``rank``."""
    sent = rows.sparkSession.sparkContext.broadcast((*anchors, *targets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Anchors(*sent.value, best, same_label)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for label in np.unique(labels):
                own = batch.filter(pa.array(labels == label))
                for part in (own.slice(i, ROWS) for i in range(0, own.num_rows, ROWS)):
                    ids, same = (part.column(i).to_numpy() for i in (0, 1))
                    vectors, codes, sizes = (_matrix(part.column(i), len(ids)) for i in (2, 3, 4))
                    codes = codes.view(np.uint64).reshape(len(ids), LEVELS, -1)
                    block.compare(ids, same, vectors, codes, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in block.found], ["target", "score", "partner"])

    order = Window.partitionBy("target").orderBy(F.col("score").desc(), "partner")
    found = rows.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    found = materialize(found, "nearest")
    sent.destroy()
    return found


def hard_negatives(rows: DataFrame, is_anchor: Column, *, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   least: int = 80) -> DataFrame:
    """Per anchor and positive, the closest rows of other labels that are no closer than the positive.

    Components become ``floor(scale * x)``; a score is the inner product of these.  Higher scores
    come first, then smaller ids.  An anchor's positives are its first other rows of the same
    label; negatives have at least ``least`` percent of the positive's score and at most all of it.
    ``rank`` numbers the negatives of a positive from 1.

    Rows with a null id or label, or with a null vector or any null or non-finite component, take
    no part.  Of rows with one id, the one with the smallest label and vector counts.  Shorter
    vectors, empty ones included, end in zeros.  ``is_anchor`` is a condition on ``rows``.
    """
    spark = rows.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = (rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & usable)
            .select(F.col(id).cast("long").alias("id"), F.struct(
                F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = materialize(rows, "vectors")
    asked = rows.where("anchor").select("id")
    width, count = rows.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    coded = materialize(encode(rows.select("id", "label", "vector"), scale, max(width or 1, 1)), "vector-codes")
    blocks = -(-count // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=-1")
    for number in range(blocks):
        # About ANCHORS rows, and as many targets as these have positives, pass through the driver.
        here = coded.join(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number), "id", "left_semi")
        here = here.select("id", "label", "vector").toArrow().combine_chunks()
        if not here.num_rows:
            continue
        ids, labels = (here.column(i).to_numpy() for i in (0, 1))
        anchors = ids, labels, _matrix(here.column(2).combine_chunks(), len(ids))
        every = np.arange(len(ids)), np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        near = _search(coded, anchors, every, positives, same_label=True).toArrow()
        owner, score, partner = (near.column(c).to_numpy() for c in ("target", "score", "partner"))
        found = _search(coded, anchors, (owner, least * score, 100 * score), negatives, same_label=False)
        targets = spark.createDataFrame(pa.table({
            "target": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": partner, "positive_score": score}))
        (found.join(F.broadcast(targets), "target")
         .select("anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.parquet(f"{path}/block={number}"))
    return spark.read.schema(schema).parquet(path).drop("block")
