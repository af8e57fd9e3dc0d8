"""Few groups that together hold every member: the greedy set cover, in parallel rounds.

The greedy cover takes the group with the most new members, again and again.  Here each round
takes all groups at once that still add at least 80 % of the round's largest number: a member
that several of them hold counts only for the first, and who falls short waits.

A group can only lose new members from round to round.  So its last known number is an upper bound,
and a group is looked at again only when that bound comes near the largest number.  Most groups are
small and are never touched again before everything is shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.numbering import with_position
from docfold.session import scratch_path


def greedy_cover(links: DataFrame) -> DataFrame:
    """``(position, group, new_members)`` of groups that hold every member of ``(group, member)``.

    ``new_members`` counts the members that no earlier position holds.  It is at least 80 % of what
    any other group would add there.  Repeated links count once; links without a group or member
    are left out.  The members of one group must fit a row.
    """
    spark = links.sparkSession
    known, shown = scratch_path(spark, "cover-groups"), scratch_path(spark, "cover-shown")

    def store(members: DataFrame, step: int) -> None:
        sized = members.groupBy("group").agg(F.collect_set("member").alias("members"))
        sized.select("group", "members", F.size("members").alias("size"), F.lit(step).alias("step")) \
            .write.mode("append").parquet(known)

    store(links.select("group", "member").dropna(), 0)
    groups = spark.read.parquet(known)
    missing = groups.select(F.explode("members").alias("member")).distinct().count()
    limits, turn = [], 0  # limits: from which size on each step took groups that earlier steps had stored
    while missing:
        taken = F.array(*[F.lit(min(limits[i:], default=2 ** 31 - 1)) for i in range(len(limits) + 1)])
        waiting = spark.read.parquet(known).where(F.col("size") < F.get(taken, F.col("step")))
        most = waiting.agg(F.max("size")).first()[0]
        limits.append(-(-most * 4 // 5))
        step = len(limits)
        left = waiting.where(F.col("size") >= limits[-1]).select("group", F.explode("members").alias("member"))
        if turn:
            left = left.join(spark.read.parquet(shown).select("member"), "member", "left_anti")
        store(left, step)
        large = spark.read.parquet(known).where(F.col("step") == step)
        if large.agg(F.max("size")).first()[0] != most:
            continue  # the bound was too high: others may add as much
        held = large.where(F.col("size") >= limits[-1]).select(F.explode("members").alias("member"), F.struct(
            F.col("size").cast("bigint").alias("size"), F.xxhash64("group").alias("tie"), "group").alias("rank"))
        first = held.groupBy("member").agg(F.max("rank").alias("rank"))
        chosen = first.groupBy("rank").agg(F.count(F.lit(1)).alias("own")).where(F.col("own") >= limits[-1])
        held.join(chosen, "rank", "left_semi").groupBy("member").agg(F.max("rank").alias("rank")) \
            .withColumn("turn", F.lit(turn)).write.mode("append").parquet(shown)
        missing -= spark.read.parquet(shown).where(F.col("turn") == turn).count()
        turn += 1
    if not turn:
        return spark.createDataFrame([], "position long, group string, new_members long")
    found = spark.read.parquet(shown).groupBy("turn", "rank").agg(F.count(F.lit(1)).alias("new_members"))
    return with_position(found, [F.asc("turn"), F.desc("rank")]).select("position", "rank.group", "new_members")
