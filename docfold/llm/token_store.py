"""Token ids of a corpus in compressed binary chunks, with an index to read any part back.

Ids are cut into fixed-size blocks.  Each block is transposed into byte planes - all lowest
bytes, then all second bytes, and so on - and every plane is compressed with Zstandard on its
own: high bytes of small ids compress to almost nothing.  A chunk holds the blocks of some
whole documents and their index.  Chunks are rows of a Parquet table, so Spark's committed
writes keep the store whole when tasks are retried, on any storage.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
#: Distinct words whose ids one task keeps.
CACHED_WORDS = 500_000
_PLAIN = re.compile(r"([a-z]+)([^a-z\s']?)")
_CHUNK = "shard int, chunk int, n_ids long, docs array<struct<id:{id},n:int>>, planes array<binary>"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` model that ignores case and drops white space.

    Its pieces never reach over white space, so each distinct word is encoded once.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The word's ids as 32-bit numbers."""
        ids = self.known.get(word)
        if ids is None:
            # A letter run and the mark after it are separate pieces, so marks share the work.
            plain = _PLAIN.fullmatch(word.lower()) if word.isascii() else None
            if plain and plain[1] != word:
                ids = b"".join(self._word(part) for part in plain.groups() if part)
            elif plain:  # already in the form that the model itself gets
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = pc.list_flatten(words).dictionary_encode()
        pieces = [self._word(w) for w in coded.dictionary.to_pylist()]
        sizes = np.array([len(p) // 4 for p in pieces], np.int64)
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(pieces), np.uint32)
        code = coded.indices.to_numpy()
        length = sizes[code]
        ends = np.cumsum(length)
        ids = pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[code] - ends + length, length)]
        last = np.r_[0, ends][np.cumsum(per_text)]
        return ids, np.diff(last, prepend=0)


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so they share its known words."""
    return WordEncoder(model)


def pack(ids: np.ndarray) -> list[bytes]:
    """Byte planes of each block of ids, compressed one by one: four for every block."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return [squeeze(np.ascontiguousarray(plane)) for at in range(0, len(ids), BLOCK_IDS)
            for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]


def unpack(planes: list[bytes]) -> np.ndarray:
    read = zstandard.ZstdDecompressor().decompress
    parts = [np.stack([np.frombuffer(read(p), np.uint8) for p in planes[at:at + 4]], axis=1)
             for at in range(0, len(planes), 4)]
    return np.concatenate([np.zeros((0, 4), np.uint8), *parts]).reshape(-1).view("<u4")


def write_token_store(docs: DataFrame, path: str, tokenizer: str, *, id: str = "doc_id",
                      text: str = "text", end_id: int = 1) -> None:
    """Encode every whole text, end it with ``end_id`` and write the store in ``id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` file, read here and sent to the tasks.  A null
    text is empty; rows with a null id come first, rows with equal ids follow each other by text.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    kept = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    ordered = kept.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = _CHUNK.format(id=kept.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = _encoder(model.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint32)
            ends = np.cumsum(sizes + 1)
            first = 0
            while first < len(ends):
                begin = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + CHUNK_IDS, side="right")))
                docs_in = pa.StructArray.from_arrays(
                    [batch.column(0)[first:last], pa.array(sizes[first:last] + 1, pa.int32())], ["id", "n"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()),
                    pa.array([int(ends[last - 1] - begin)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), docs_in),
                    pa.array([pack(ids[begin:ends[last - 1]])], pa.list_(pa.binary()))],
                    ["shard", "chunk", "n_ids", "docs", "planes"])
                first, chunk = last, chunk + 1

    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from its stored ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit numbers.
    """
    store = spark.read.parquet(path)
    sums = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = sums.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (store.select("shard", "chunk", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("chunk_start"))
              .join(shards, "shard").select("shard", "chunk", (F.col("shard_start") + F.col("chunk_start")).alias("first")))
    kind = store.schema["docs"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs_in, ids = batch.column(2)[i].values, unpack(batch.column(3)[i].as_py())
                ends = np.cumsum(docs_in.field("n").to_numpy()).astype(np.int64)
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                same = lambda column: pa.array(np.repeat(column[i].as_py(), len(ends)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [same(batch.column(0)), same(batch.column(1)), docs_in.field("id"), pa.array(starts),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["shard", "chunk", "id", "at", "n_tokens", "ids_crc32"])

    read = store.select("shard", "chunk", "docs", "planes").mapInArrow(
        run, f"shard int, chunk int, id {kind}, at long, n_tokens long, ids_crc32 long")
    return read.join(chunks, ["shard", "chunk"]).select(
        F.col("id").alias(id), (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
