"""Mix sources to target weights along a tree of domains, languages and sources.

A token budget runs down the tree.  Children share their parent's budget by weight; a child
that cannot use its share leaves the rest to its siblings, and only what all siblings together
cannot use goes back to the parent's own siblings.  Each leaf then reads its documents in a
seeded order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.session import materialize

#: Slices of a leaf's seeded order; only the slice in which the budget ends is read row by row.
SLICES = 4096


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: DataFrame | None, total: float,
                 max_epochs: float) -> DataFrame:
    """``levels``, ``tokens`` and ``budget`` of every leaf of the tree.

    ``leaves`` has the tokens of each leaf.  ``weights`` has the level columns and ``weight``; a
    row whose lower levels are null sets the weight of the inner node that the others name.
    Nodes without a weight count 1, negative weights 0.  Within one parent, children fill up in
    order of capacity per weight: those that cannot use their share are met first, and the
    running sums give what is left for the others.
    """
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, above = levels[:depth], levels[:depth - 1]
        level = leaves.groupBy(path).agg((F.sum("tokens") * max_epochs).alias("room"))
        if weights is not None:
            own = weights
            for name in levels[depth:]:
                own = own.where(F.col(name).isNull())
            own = own.groupBy(path).agg(F.max("weight").alias("weight"))
            level = level.join(own, path, "left")
        else:
            level = level.withColumn("weight", F.lit(None).cast("double"))
        level = level.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(0.0)))
        level = (level.join(budgets, above) if above else level.withColumn("given", F.lit(float(total))))
        full = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = full.orderBy(F.try_divide("room", "weight").asc_nulls_last(), *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("room"))).over(before), F.lit(0.0))
        share = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        level = level.withColumn("pace", F.try_divide(left, share))
        # The pace falls below a child's capacity at the first child that can use its full share.
        first_able = F.min(F.when(F.col("pace") * F.col("weight") < F.col("room"), F.struct(
            F.try_divide("room", "weight").alias("ratio"), (-F.col("pace")).alias("slowing")))).over(full)
        budgets = level.withColumn("pace", -first_able["slowing"]).select(*path, F.when(
            F.col("weight") == 0, 0.0).otherwise(F.least(
                "room", F.coalesce(F.col("pace") * F.col("weight"), F.col("room")))).alias("given"))
    return leaves.join(budgets.withColumnRenamed("given", "budget"), levels)


def mix_sources(docs: DataFrame, levels: list[str], tokens: str, *, id: str = "doc_id",
                weights: DataFrame | None = None, budget_share: float = 0.8,
                max_epochs: float = 4.0, seed: int = 1) -> DataFrame:
    """``id``, ``levels``, ``tokens`` and ``copies`` of every row that the mixture reads.

    The budget is ``budget_share`` of all tokens.  ``copies`` is in how many epochs a row is
    read: a leaf reads whole epochs first, then the shortest prefix of the seeded order that
    spends the rest.  Rows of equal ids keep the order of their position in the stored input.  A
    null level is a branch of its own; null, zero or negative token counts cost nothing.
    """
    names, levels = levels, [f"_level{i}" for i in range(len(levels))]  # level names may be any
    if weights is not None:
        weights = weights.select(*[F.col(n).alias(c) for n, c in zip(names, levels)], "weight")
    rows = materialize(docs.select(
        F.col(id).alias("_id"),
        *[F.coalesce(F.col(n).cast("string"), F.lit("")).alias(c) for n, c in zip(names, levels)],
        F.greatest(F.coalesce(F.col(tokens), F.lit(0)), F.lit(0)).cast("long").alias("tokens"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_order", F.xxhash64(F.lit(seed), "_id")), "mixture-rows")
    rows = rows.withColumn("_slice", F.pmod(F.shiftright("_order", 40), F.lit(SLICES)))
    slices = materialize(rows.groupBy(*levels, "_slice").agg(F.sum("tokens").alias("tokens")),
                         "mixture-slices")
    leaves = slices.groupBy(levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * budget_share
    budgets = leaf_budgets(leaves, levels, weights, total, max_epochs)
    plan = budgets.select(
        *levels, F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0)).alias("epochs"),
        F.coalesce(F.col("budget") - F.col("tokens") * F.floor(F.try_divide("budget", "tokens")),
                   F.lit(0.0)).alias("rest"))
    leaf = Window.partitionBy(*levels)
    before = leaf.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
              .join(plan, levels)
              .select(*levels, "_slice", "epochs", "rest", "start",
                      (F.col("start") + F.col("tokens") <= F.col("rest")).alias("inside"),
                      (F.col("start") >= F.col("rest")).alias("beyond")))
    placed = rows.join(slices, [*levels, "_slice"])
    settled = placed.where(F.col("inside") | F.col("beyond")).withColumn(
        "extra", F.col("inside").cast("long"))
    running = Window.partitionBy(*levels, "_slice").orderBy("_order", "_row").rowsBetween(
        Window.unboundedPreceding, -1)
    cut = placed.where(~(F.col("inside") | F.col("beyond"))).withColumn("extra", (
        F.col("start") + F.coalesce(F.sum("tokens").over(running), F.lit(0)) < F.col("rest"))
        .cast("long"))
    return (settled.unionByName(cut).withColumn("copies", F.col("epochs").cast("long") + F.col("extra"))
            .where(F.col("copies") > 0).select(
                F.col("_id").alias(id), *[F.col(c).alias(n) for n, c in zip(names, levels)], "tokens", "copies"))
