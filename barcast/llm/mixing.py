"""Choosing documents so that a corpus follows target weights.

Sources form a tree, such as domain, language and source. A token budget is handed down
it: the children of a node share its budget by their weights, no child gets more than its
documents give in the allowed number of epochs, and what a short child can't use goes to
its siblings. Only what all siblings together can't use goes to those of the parent,
because a node's own limit is the sum over its leaves.

Each leaf then takes as many full epochs as its budget allows and, for the rest, the
first documents of one more epoch in a seeded random order. That prefix ends at a hash
value, found in two steps: from token totals of hash ranges, and document by document
only in the range where the budget ends. So a leaf that holds a third of all rows is never
sorted as a whole, and choosing documents is a filter on each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barcast.functions.joins import sized_broadcast
from barcast.llm.staging import checkpointed

RANGE_DOCS = 4096  # documents in a hash range of a leaf, on average


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """Weight of a row's value at a level; values that are not named weigh 1."""
    pairs = [F.lit(x) for name, weight in weights.get(level, {}).items() for x in (name, float(weight))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0)) if pairs else F.lit(1.0)


def leaf_budgets(
    leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]], max_epochs: int, levels: tuple[str, ...]
) -> DataFrame:
    """``leaves`` (a row per leaf: ``levels`` and ``tokens``) with the ``budget`` of each.

    ``weights`` gives the weight of values by level; others weigh 1. A subtree of weight 0
    gets nothing.
    """
    allowed = F.lit(True)
    for level in levels:
        allowed &= _weight(level, weights) > 0
    shared = leaves.withColumn("most", F.when(allowed, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    shared = shared.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        # A rising water level fills the children with the least room for their weight first.
        order = Window.partitionBy(*parent).orderBy("fill", level)
        earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (
            shared.groupBy(*node)
            .agg(F.sum("most").alias("most"), F.first("budget").alias("of_parent"))
            .withColumn("weight", F.when(F.col("most") > 0, _weight(level, weights)).otherwise(0.0))
            .withColumn("fill", F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)))
            .withColumn("height", F.coalesce(F.try_divide(F.col("of_parent") - earlier, open_weight), F.lit(0.0)))
            .withColumn("full", F.col("fill") <= F.col("height"))
            # The first child that doesn't fill up sets the level of all such children; later ones compute less.
            .withColumn("height", F.max(F.when(~F.col("full"), F.col("height"))).over(Window.partitionBy(*parent)))
        )
        given = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * F.greatest("height", F.lit(0.0)))
        shared = shared.drop("budget").join(nodes.select(*node, given.alias("budget")), list(node))
    return shared.drop("most")


def _order(seed: int, epoch: Column) -> Column:
    """Place of a document in an epoch, spread evenly over all bigint values."""
    return F.xxhash64("id", F.lit(seed), epoch)


def draw(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    weights: dict[str, dict[str, float]],
    budget_share: float,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Rows of ``docs`` chosen for a corpus with target weights, once for each ``epoch``.

    ``levels`` names the tree's levels from the top and gives each row's value (null is a
    value of its own), ``tokens`` a row's length. The corpus gets ``budget_share`` of all
    tokens of ``docs``, or less if ``max_epochs`` of the documents with a weight don't give
    that. No leaf exceeds its budget; it misses it by less than one document. Rows with equal
    ids are chosen together. The result has the columns of ``docs`` and ``epoch``, from 1; a
    column of that name is replaced.
    """
    names = tuple(levels)
    keys = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in levels.items()]
    lengths = checkpointed(docs.select(F.col(id_col).alias("id"), *keys, F.coalesce(tokens, F.lit(0)).alias("tokens")))

    leaves = checkpointed(lengths.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")))
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    full = F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0))
    plan = leaf_budgets(leaves, budget, weights, max_epochs, names).withColumn("full", full.cast("int"))
    plan = plan.withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
    plan = checkpointed(plan.withColumn("ranges", F.ceil(F.col("docs") / RANGE_DOCS)).drop("tokens", "docs", "budget"))

    place = _order(seed, F.col("full"))
    part = F.least(F.floor((place / F.lit(2.0**64) + 0.5) * F.col("ranges")), F.col("ranges") - 1)
    placed = lengths.join(sized_broadcast(plan), list(names)).select(
        *names, "tokens", "rest", place.alias("place"), part.alias("range")
    )
    totals = placed.groupBy(*names, "range").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    upto = F.sum("sum").over(Window.partitionBy(*names).orderBy("range"))
    # The range in which the rest of the budget ends; none if it covers the whole leaf.
    last = totals.withColumn("before", upto - F.col("sum")).where("before <= rest and before + sum > rest")
    last = last.select(*names, "range", "before")
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    cuts = (
        placed.join(sized_broadcast(checkpointed(last)), [*names, "range"])
        .withColumn("upto", running)
        .groupBy(*names)
        .agg(
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("cut"),
            (F.min("place") - 1).alias("before_range"),
        )
        .select(*names, F.coalesce("cut", "before_range").alias("cut"))
    )
    plan = checkpointed(plan.select(*names, "full").join(cuts, list(names), "left"))

    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), *keys)
    epochs = F.col("full") + F.when(place <= F.col("cut"), 1).otherwise(0)
    chosen = packed.join(sized_broadcast(plan), list(names)).withColumn("epochs", epochs).where("epochs > 0")
    rows = chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "epoch"], "epoch")


def length_class(text: str | Column, long_from: int = 4000) -> Column:
    """Domain of a text by its use in training: ``long`` from ``long_from`` characters, or ``short``."""
    return F.when(F.length(text) >= long_from, "long").otherwise("short")
