"""Conversations from reply trees, in a text format that gives back every turn.

A reply tree holds messages that each answer one parent.  Every root-to-leaf path is a possible
conversation; the best-scored paths are written out.  In the format, a turn reads
``### role: text </turn>`` and a newline.  ``\\``, ``#``, ``<`` and, in roles, ``:`` are replaced
by two-character codes inside messages, so no message can forge a marker and the original
comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.session import materialize

#: Replaced strings and their codes, in the order of escaping; undone in reverse order.
CODES = [("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c")]
_TURN = r"(?s)### ([^:]*): ([^#<]*) </turn>\n"


def escape(text: Column) -> Column:
    for plain, code in CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _climbs(nodes: DataFrame) -> list[DataFrame]:
    """Tables ``(tree, node, to, gained)`` of the climbs by 1, 2, 4, ... replies towards the root.

    ``gained`` is the score of the nodes climbed to.  Replies have higher node numbers than what
    they answer; a null, unknown or higher parent marks a root, so replies never form a cycle.
    Each self-join doubles the distance covered: a thread of a thousand replies takes ten.
    """
    known = nodes.select("tree", F.col("node").alias("to"), F.col("score").alias("gained"))
    climb = materialize(nodes.where(F.col("parent") < F.col("node"))
                        .select("tree", "node", F.col("parent").alias("to")).join(known, ["tree", "to"])
                        .select("tree", "node", "to", "gained"), "reply-climbs")
    climbs = []
    while not climb.isEmpty():
        climbs.append(climb)
        ahead = climb.select("tree", F.col("node").alias("to"), F.col("to").alias("beyond"), F.col("gained").alias("more"))
        climb = materialize(climb.join(ahead, ["tree", "to"]).select(
            "tree", "node", F.col("beyond").alias("to"), (F.col("gained") + F.col("more")).alias("gained")), "reply-climbs")
    return climbs


def best_paths(nodes: DataFrame, per_tree: int | None) -> DataFrame:
    """``(tree, leaf, total, node, up)`` for every node on the way from the best leaves to their root.

    ``nodes`` has ``tree``, ``node``, ``parent`` and ``score``.  Leaves are ranked by the summed score
    of their path before any path is written out, so a tree with many long branches stays small.
    """
    climbs = _climbs(nodes)
    leaves = nodes.select("tree", F.col("node").alias("leaf"), F.col("node").alias("at"), F.col("score").alias("total"))
    if climbs:
        answered = climbs[0].select("tree", F.col("to").alias("leaf")).distinct()
        leaves = leaves.join(answered, ["tree", "leaf"], "left_anti")
    for climb in reversed(climbs):  # the longest climbs first: together they end at the root
        leaves = leaves.join(climb.withColumnRenamed("node", "at"), ["tree", "at"], "left").select(
            "tree", "leaf", F.coalesce("to", "at").alias("at"),
            (F.col("total") + F.coalesce("gained", F.lit(0.0))).alias("total"))
    if per_tree is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
        leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    paths = materialize(leaves.select("tree", "leaf", "total", F.col("leaf").alias("node"), F.lit(0).alias("up")),
                        "reply-paths")
    for k, climb in enumerate(climbs):
        further = paths.join(climb, ["tree", "node"]).select(
            "tree", "leaf", "total", F.col("to").alias("node"), (F.col("up") + 2 ** k).alias("up"))
        paths = materialize(paths.unionByName(further), "reply-paths")
    return paths


def format_reply_trees(nodes: DataFrame, per_tree: int | None = 1,
                       learn_from: str = "assistant") -> DataFrame:
    """``(tree, leaf, score, formatted, loss_mask)``: the best paths of each tree as text.

    ``nodes`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``role``, ``text`` and
    ``score``.  Paths rank by their summed score, ties by leaf; ``per_tree=None`` keeps all.
    ``loss_mask`` lists start and end code points of the messages to learn from.  A null role
    or text is empty, a null score zero, and a null tree is a tree of its own.
    """
    nodes = nodes.withColumns({"tree": F.struct(F.col("tree")),
                               "score": F.coalesce("score", F.lit(0.0)).cast("double")})
    parts = nodes.select(
        "tree", "node", (F.col("role") == learn_from).alias("learn"),
        F.concat(F.lit("### "), escape(F.coalesce("role", F.lit(""))), F.lit(": ")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = best_paths(nodes, per_tree).join(parts, ["tree", "node"])
    whole = turns.groupBy("tree", "leaf", "total").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("up")).alias("at"), "head", "body", "learn"))).alias("turns"))
    end = " </turn>\n"
    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(end))
    starts = F.aggregate("lengths", F.array(F.lit(0)), lambda seen, n: F.concat(
        seen, F.array(F.element_at(seen, -1) + n)))
    marked = F.zip_with("turns", F.slice("starts", 1, F.size("turns")), lambda t, s: F.struct(
        t["learn"].alias("learn"), (s + F.length(t["head"])).alias("start"),
        (s + F.length(t["head"]) + F.length(t["body"])).alias("end")))
    return (whole.withColumn("lengths", lengths).withColumn("starts", starts)
            .select(F.col("tree.tree").alias("tree"), "leaf", F.col("total").alias("score"),
                    F.array_join(F.transform("turns", lambda t: F.concat(
                        t["head"], t["body"], F.lit(end))), "").alias("formatted"),
                    F.transform(F.filter(marked, lambda m: m["learn"]), lambda m: F.struct(
                        m["start"].alias("start"), m["end"].alias("end"))).alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    found = lambda group: F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group))
    return F.zip_with(found(1), found(2), lambda role, text: F.struct(
        unescape(role).alias("role"), unescape(text).alias("text")))


def thread_nodes(conversations: DataFrame) -> DataFrame:
    """Reply-tree nodes of plain threads given as ``conv_id``, ``turn``, ``role``, ``text``.

    Each row answers the one before it.  Rows with the same turn number follow each other by
    role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
            .select(F.col("conv_id").alias("tree"), "node",
                    F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def formatted_threads(conversations: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted text gives back.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` and
    ``loss_chars`` the text under the loss mask; both are read from the formatted text.
    """
    out = format_reply_trees(thread_nodes(conversations)).withColumn("turns", read_turns("formatted"))
    learned = unescape(F.array_join(F.transform("loss_mask", lambda m: F.substring(
        F.col("formatted"), m["start"] + 1, m["end"] - m["start"])), ""))
    return (out.withColumn("learned", learned)
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256)
                    .alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "formatted"))
