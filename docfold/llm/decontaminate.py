"""Find documents that contain passages of a benchmark, even with some words replaced.

Spaced seeds: each mask covers eleven consecutive words but reads only six of them.  Two
passages that differ in a few words still agree on some mask at some place.  Equal mask hashes
are only hits; around each hit the aligned words of document and benchmark item are compared.
Items shorter than a seed are found by the hash of all their words.

Everything runs as Spark SQL expressions.  A bit table of fixed size, filled from the benchmark,
drops nearly all document positions before the join and never a true hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words read (1) and skipped (0) by each seed.
MASKS = ["11010010011", "10110100101", "11100010101", "10011011001"]
SPAN = len(MASKS[0])
#: Words compared before and after a hit.
MARGIN = 5
#: Bits of the table that positions are tested against, as a power of two.
TABLE_BITS = 23
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A to Z in lower case; null and blank texts have none."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), *_LOWER), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, at: Column) -> list[Column]:
    return [F.xxhash64(F.lit(m), *[F.get(words, at + i) for i, read in enumerate(mask) if read == "1"])
            for m, mask in enumerate(MASKS)]


def _positions(words: DataFrame) -> DataFrame:
    return words.where(F.size("words") >= SPAN).select(
        "id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at"))


def _bit_table(keys: DataFrame) -> Column:
    """A one-value query: the table as an array of 64-bit numbers, whatever the number of keys."""
    slots = 1 << (TABLE_BITS - 6)
    bit = F.pmod("key", F.lit(1 << TABLE_BITS))
    filled = keys.select(F.shiftright(bit, 6).alias("slot"), F.expr(
        f"shiftleft(1L, int(pmod(key, {1 << TABLE_BITS}) & 63))").alias("bits")
        ).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(slots).withColumnRenamed("id", "slot").join(filled, "slot", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "slot", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))),
        lambda x: x["bits"]).alias("bits")).scalar()


def _known(table: Column, key: Column) -> Column:
    """Whether the table has the key's bit: always true for a key that it was filled with."""
    slot = F.pmod(key, F.lit(1 << TABLE_BITS))
    return F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(id, item, equal, compared)`` for items with fewer words than a seed that stand whole in a text."""
    keys = items.where(F.size("words").between(1, SPAN - 1)).select(
        F.col("id").alias("item"), F.size("words").alias("n"), F.xxhash64("words").alias("key"))
    lengths = [r["n"] for r in keys.select("n").distinct().collect()]  # SPAN - 1 values at most
    table = _bit_table(keys)

    def windows(n: int) -> Column:
        key = lambda i: F.struct(F.lit(n).alias("n"), F.xxhash64(F.slice("words", i + 1, F.lit(n))).alias("key"))
        return F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), key)).otherwise(F.array())

    runs = [windows(n) for n in lengths]
    if not runs:
        return keys.select("item", "item", "n", "n").toDF("id", "item", "equal", "compared")
    places = docs.select("id", F.inline(F.concat(*runs))).where(_known(table, F.col("key")))
    return places.distinct().join(keys, ["key", "n"]).select(
        "id", "item", F.col("n").alias("equal"), F.col("n").alias("compared"))


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id",
                            text: str = "text", item: str = "item_id", item_text: str = "text",
                            min_equal: float = 0.8) -> DataFrame:
    """``(id, item, equal_words, compared_words)`` for each document and item that overlap.

    They overlap if, at some hit, at least ``min_equal`` of the item's words up to ``MARGIN``
    before and after the seed stand at the same places in the document, or all ``SPAN`` words under
    the seed do.  The row shows the best such place.  An item with fewer than ``SPAN`` words overlaps
    with the documents that hold all of it in a row; one without words overlaps with nothing.
    Null and blank texts overlap with nothing; repeated rows count once.
    """
    whole = (benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("_text"))
             .distinct().select("id", word_hashes(F.col("_text")).alias("words")))
    items = _positions(whole)
    start = F.greatest(F.col("at") - MARGIN, F.lit(0))
    keys = items.select(
        F.col("id").alias("item"), (F.col("at") - start).alias("before"),
        F.slice("words", start + 1, F.col("at") - start + SPAN + MARGIN).alias("wanted"),
        F.explode(F.array(*_seeds(F.col("words"), F.col("at")))).alias("key"))
    table = _bit_table(keys)
    texts = docs.select(F.col(id).alias("id"), word_hashes(F.col(text)).alias("words"))
    places = _positions(texts)
    seeds = places.select("id", "words", "at", *[
        s.alias(f"s{m}") for m, s in enumerate(_seeds(F.col("words"), F.col("at")))])
    any_known = _known(table, F.col("s0"))
    for m in range(1, len(MASKS)):
        any_known |= _known(table, F.col(f"s{m}"))
    first = F.greatest(F.col("at") - MARGIN, F.lit(0))
    hits = seeds.where(any_known).select(
        "id", (F.col("at") - first).alias("lead"),
        F.slice("words", first + 1, F.col("at") - first + SPAN + MARGIN).alias("around"),
        F.explode(F.array(*[f"s{m}" for m in range(len(MASKS))])).alias("key"))
    same = F.transform("wanted", lambda w, i: F.coalesce(
        F.get("around", i - F.col("before") + F.col("lead")) == w, F.lit(False)))
    found = (hits.join(keys, "key").select("id", "item", "before", same.alias("same"))
             .select("id", "item", F.size(F.filter("same", lambda x: x)).alias("equal"), F.size("same").alias("compared"),
                     F.forall(F.slice("same", F.col("before") + 1, F.lit(SPAN)), lambda x: x).alias("unbroken"))
             .where(F.col("unbroken") | (F.col("equal") >= min_equal * F.col("compared"))).drop("unbroken"))
    return (found.unionByName(_short_items(texts, whole)).groupBy("id", "item")
            .agg(F.max(F.struct("equal", "compared")).alias("best"))
            .select(F.col("id").alias(id), F.col("item").alias(item),
                    F.col("best.equal").alias("equal_words"), F.col("best.compared").alias("compared_words")))
