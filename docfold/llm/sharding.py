"""Shards of equal row counts that keep equal texts together, by balanced label propagation.

Rows start in shards drawn by hash.  In each round every group of equal texts moves as a whole
towards the shard that holds most of its rows and still has room for it.  A shard takes the
largest groups first until its quota is spent, and the others move on in the next round.  Texts
that occur once have no links to lose, so they give way and fill the shards up in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.operators.numbering import with_position
from docfold.session import materialize

#: What makes two texts equal: hash, checksum and size.
SAME = ["hash", "crc", "size"]
#: Slices of the equally large groups that ask for one shard; only one slice is ranked by row.
SLICES = 4096


def _spread_rows(count: int, room: list[int], block: int) -> list[tuple[int, int, int]]:
    """Runs ``(block, rows, shard)`` for ``count`` rows, most room first; takes them from ``room``."""
    runs = []
    while count:
        shard = room.index(max(room))
        part = min(count, room[shard])
        runs.append((block, part, shard))
        room[shard] -= part
        count -= part
    return runs


def _pack(groups: dict[int, int], room: list[int], spread: bool) -> tuple[int, list[tuple[int, int, int]]]:
    """Number of groups without a shard of their own, and ``(group size, rows, shard)`` of all runs.

    ``groups`` counts the groups by size.  They go to the emptiest shard if ``spread``, else to the
    first with room for them.  Groups that fit nowhere are cut where a shard is full.
    """
    room, runs, homeless = list(room), [], 0
    for size, left in sorted(groups.items(), reverse=True):
        taken = [0] * len(room)
        while left and max(room) >= size:
            shard = room.index(max(room)) if spread else next(s for s, r in enumerate(room) if r >= size)
            # Many groups are spread in portions that shrink, not one by one.
            some = min(room[shard] // size, -(-left // (2 * len(room))) if spread else left)
            taken[shard] += some
            room[shard] -= some * size
            left -= some
        runs += [(size, some * size, shard) for shard, some in enumerate(taken) if some]
        homeless += left
        runs += _spread_rows(left * size, room, size)
    return homeless, runs


def _propagate(groups: DataFrame, room: list[int]) -> tuple[DataFrame, list[int], int]:
    """Move whole groups into shards until none is left that fits; ``groups`` has ``SAME``, ``n``, ``held``.

    ``held`` maps shards to the rows of the group that started there.  Returns the groups with
    their ``shard`` (null if none had room), the rows settled in each shard, and how many groups
    have no shard.  In every round each shard that is asked takes at least its largest group.
    """
    settled, done, moving, turn = [0] * len(room), [], groups, 0
    while True:
        left = F.array(*[F.lit(r - s).cast("long") for r, s in zip(room, settled)])
        # Among shards that hold equally many of its rows, a group tends to the emptier ones.
        choices = F.transform(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda s: F.when(
            F.get(left, s) >= F.col("n"), F.struct(
                F.coalesce(F.try_element_at("held", s), F.lit(0)).alias("rows"),
                F.pmod(F.xxhash64("hash", F.lit(turn), s), F.get(left, s)).alias("pull"), s.alias("shard"))))
        asking = (moving.withColumn("shard", F.array_max(choices)["shard"])
                  .withColumn("slice", F.pmod(F.xxhash64("crc", "hash"), F.lit(SLICES))))
        cell = ["shard", "n", "slice"]
        ahead = Window.partitionBy("shard").orderBy(F.desc("n"), "slice").rowsBetween(
            Window.unboundedPreceding, -1)
        queue = (asking.where("shard is not null").groupBy(cell).agg(F.sum("n").alias("rows"))
                 .withColumn("ahead", F.coalesce(F.sum("rows").over(ahead), F.lit(0))).drop("rows"))
        within = F.row_number().over(Window.partitionBy(cell).orderBy(SAME))
        asked = (asking.join(queue, cell, "left").withColumn("place", within)
                 .withColumn("settled", F.coalesce(
                     F.col("ahead") + F.col("place") * F.col("n") <= F.get(left, F.col("shard")), F.lit(False)))
                 .select(*SAME, "n", "held", "shard", "settled"))
        asked = materialize(asked, "shard-round")
        taken = asked.where("settled").groupBy("shard").agg(F.sum("n").alias("rows")).collect()
        moving = asked.where("not settled").drop("shard", "settled")
        if not taken:
            homeless = moving.withColumn("shard", F.lit(None).cast("int"))
            placed = reduce(DataFrame.unionByName, [*done, homeless])
            return placed.drop("held"), settled, moving.count()
        done.append(asked.where("settled").drop("settled"))
        for row in taken:
            settled[row["shard"]] += row["rows"]
        turn += 1


def shard_documents(docs: DataFrame, shards: int = 24, *, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Place every row in one of ``shards`` shards, rows with equal texts in the same one.

    Row counts differ by one at most.  A group of equal texts is split only if it is larger than a
    shard, or if larger groups leave no shard with room for it.  Should the moves leave such a
    group, packing all groups by size is tried too, and the result that splits fewer is taken.
    ``slot`` numbers the rows of a shard from 0 without gaps.
    ``size`` is the text's UTF-8 bytes plus 8, ``text_crc32`` its checksum.  A null text has size
    8 and the checksum of an empty one; null ids and repeated rows are placed like others.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(id).alias("id"), (F.octet_length(body).cast("long") + 8).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"), F.xxhash64(body).alias("hash"),
        F.monotonically_increasing_id().alias("node")), "shard-rows")
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    groups = materialize(
        rows.groupBy(*SAME, start.alias("shard")).agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(SAME).agg(F.sum("rows").alias("n"), F.map_from_entries(
            F.collect_list(F.struct("shard", "rows"))).alias("held")), "shard-groups")
    sizes = {r["n"]: r["groups"] for r in groups.groupBy("n").agg(F.count(F.lit(1)).alias("groups")).collect()}
    small, larger = divmod(sum(n * count for n, count in sizes.items()), shards)
    quota = [small + (shard < larger) for shard in range(shards)]

    # Fewer groups than shards are larger than a shard: they are cut first, into whole shards.
    room, free = list(quota), []
    oversized = [n for n, count in sizes.items() if n > quota[0] for _ in range(count)]
    for n in sorted(oversized, reverse=True):
        free += _spread_rows(n, room, -1)
    linked = groups.where("n > 1")
    placed, settled, homeless = _propagate(linked.where(F.col("n") <= quota[0]), room)
    room = [r - s for r, s in zip(room, settled)]
    runs = [(shard, settled[shard], shard) for shard in reversed(range(shards))]
    runs += free + _spread_rows(sum(room), room, -1)
    blocks, alone = placed.select(*SAME, "n", F.coalesce("shard", F.lit(-1)).alias("block")), -1
    blocks = blocks.unionByName(linked.where(F.col("n") > quota[0]).select(*SAME, "n", F.lit(-1).alias("block")))
    if homeless:
        split, packed = min((_pack(sizes, quota, spread) for spread in (True, False)), key=lambda p: p[0])
        if split < homeless + len(oversized):
            runs, blocks, alone = packed, linked.select(*SAME, "n", F.col("n").alias("block")), 1

    # Rows are numbered block by block, so that every run is one range of positions.
    places, first, filled = [], 1, [0] * shards
    for block, count, shard in runs:
        places.append(f"({block}, {first}, {first + count}, {shard}, {filled[shard] - first})")
        first += count
        filled[shard] += count
    places = docs.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(places)} AS places(run_block, first, beyond, shard, shift)")
    grouped = rows.join(blocks, SAME, "left").withColumns({
        "n": F.coalesce("n", F.lit(1)), "block": F.coalesce("block", F.lit(alone))})
    numbered = with_position(grouped, [F.desc("block"), F.desc("n"), *map(F.col, SAME), F.col("node")])
    at = F.col("position")
    return numbered.join(places, (F.col("block") == F.col("run_block")) & (at >= F.col("first"))
                         & (at < F.col("beyond"))).select(
        F.col("id").alias(id), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), (at + F.col("shift")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
