"""Graph reports over the file-participant links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.components import connected_components
from docfold.operators.ranking import top_n
from docfold.session import materialize, small_partitions


def file_participant_components(file_participant: DataFrame) -> DataFrame:
    """Per linked file, the smallest file id of its component through shared participants.

    Every link row counts, whether or not its ids exist in the other tables.  Each participant is
    stood in for by its smallest file, so the graph holds file ids only; a link without a
    participant joins its file to nothing.
    """
    links = file_participant.select("file_id", "participant_id")
    first = links.groupBy("participant_id").agg(F.min("file_id").alias("first"))
    edges = links.join(first, "participant_id", "left").select(
        F.col("file_id").alias("a"), F.coalesce("first", "file_id").alias("b"))
    with small_partitions(links.sparkSession, links.count()):
        return materialize(connected_components(edges).toDF("file_id", "component"), "file-components")


def participant_cooccurrence_top_pairs(file_participant: DataFrame, n: int = 100,
                                       probe: int = 200) -> DataFrame:
    """The ``n`` participant pairs sharing the most files (ties by p1, then p2).

    Exact, with pruning: a pair can share at most min(degree) files.  Pairs among the
    ``probe`` participants of highest degree are counted first; the ``n``-th best of those
    counts is a lower bound on the ``n``-th best overall, so afterwards only participants
    whose degree reaches that bound are paired, and only within the files they share.
    """
    links = file_participant.select("file_id", "participant_id").distinct()
    degree = links.groupBy("participant_id").agg(F.count(F.lit(1)).alias("degree"))

    def pair_counts(members: DataFrame) -> DataFrame:
        left = members.select("file_id", F.col("participant_id").alias("p1"))
        right = members.select("file_id", F.col("participant_id").alias("p2"))
        return (left.join(right, "file_id").where(F.col("p1") < F.col("p2"))
                .groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("shared_files")))

    order = [F.col("shared_files").desc(), F.col("p1").asc(), F.col("p2").asc()]
    heads = top_n(degree, [F.col("degree").desc(), F.col("participant_id").asc()], probe)
    probe_pairs = pair_counts(links.join(F.broadcast(heads.select("participant_id")),
                                         "participant_id"))
    bound = (top_n(probe_pairs, order, n).agg(
        F.when(F.count(F.lit(1)) >= n, F.min("shared_files")).otherwise(F.lit(1))
        .alias("bound")).scalar())
    heavy = degree.where(F.col("degree") >= bound).select("participant_id")
    pairs = pair_counts(links.join(heavy, "participant_id", "left_semi"))
    return top_n(pairs, order, n).select("rank", "p1", "p2", "shared_files")
