"""Mix sources to target weights: budgets go down a tree of levels, token prefixes come from seeded epochs.

A node's budget is shared among its children by weight.  A child that cannot use
its share, since all it holds times the allowed epochs is less, takes what it can,
and the rest goes to its siblings; only what a whole subtree cannot use leaves it
for the next subtree.  A leaf then takes whole epochs and the first tokens of one
more, in an order seeded for that epoch.  Everything is windows and joins over one
row per node, and histograms over the documents; no group is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import staged
from scorebook.session import new_work_dir

#: Rows of a leaf are divided into so many parts, so that a join by shuffle spreads a large leaf.
PARTS = 32
BIN_BITS = 12
ORDER_BITS = 62


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    share: float,
    weights: dict[tuple[str, ...], float] | None = None,
    tokens: Column | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Choose documents so that the tokens of each node of a tree follow the target weights.

    ``levels`` names the tree's levels from the top, each with the expression that
    gives a row's value (null is a value of its own).  ``weights`` maps a node's path
    to its weight among its siblings; nodes without one weigh 1, and a weight of 0
    leaves a node out.  The budget is ``share`` of all tokens.  ``tokens`` measures a
    row, by default a quarter of the UTF-8 bytes of ``text``, rounded up; null counts as none.

    Returns ``doc`` (the row), the path ``node``, ``tokens`` and ``epoch``: a row
    appears once for each epoch that includes it.  A leaf stays within its budget, by
    less than its next document.  Rows with the same id come in together or not at all.
    A leaf without any tokens comes once if it has a budget.  An empty table gives an
    empty result.
    """
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4) if tokens is None else tokens
    path = F.array(*[F.coalesce(value.cast("string"), F.lit("\0")) for value in levels.values()])
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"),
        path.alias("node"),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
        F.col(id_column).alias("id"),
    )
    sizes = staged(rows.select("node", "tokens", "id"))
    leaves = staged(sizes.groupBy("node").agg(F.sum("tokens").alias("held")))
    budgets = leaf_budgets(leaves, len(levels), share, weights or {}, max_epochs).where("budget > 0")
    whole = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held"))).otherwise(1)
    rest = F.when(F.col("held") > 0, F.floor(F.col("budget") - F.col("whole") * F.col("held"))).otherwise(0)
    plan = staged(
        budgets.withColumn("whole", whole.cast("int")).select(F.col("node").alias("leaf"), "whole", rest.cast("long").alias("room"))
    )
    cuts = staged(_cuts(_in_order(sizes, plan, seed)))
    ordered = _in_order(rows, plan.join(cuts.select(F.col("leaf").alias("of"), "upto"), F.col("leaf") == F.col("of"), "left"), seed)
    last = F.col("whole") - F.when(F.col("order") < F.coalesce("upto", F.lit(0)), 0).otherwise(1)
    return ordered.where(last >= 0).select("doc", "node", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("epoch"))


def _in_order(rows: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Add each row's leaf, and its place in the order that is seeded for the leaf's last epoch."""
    parts = _measured(leaves.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    same = (F.col("node") == F.col("leaf")) & (F.pmod(F.hash("id"), F.lit(PARTS)) == F.col("part"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "id"), 64 - ORDER_BITS)
    return rows.join(parts, same).drop("part").withColumn("order", order)


def _measured(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back, so that Spark knows its size and chooses the join by it.

    Stored plainly, it takes about as much on disk as in memory."""
    path = new_work_dir(df.sparkSession, "mix")
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaf_budgets(
    leaves: DataFrame, depth: int, share: float, weights: dict[tuple[str, ...], float], max_epochs: int
) -> DataFrame:
    """``node``, ``held`` and ``budget`` of each leaf, from its path ``node`` and the tokens it has."""
    spark = leaves.sparkSession
    given = spark.createDataFrame(
        [(list(path), float(weight)) for path, weight in weights.items()], "at array<string>, weight double"
    )
    total = leaves.agg(F.sum("held").alias("budget")).select(F.array().cast("array<string>").alias("parent"),
                                                             (F.col("budget") * share).alias("budget"))
    # What lies under an excluded node can use no budget, so it must not count in the capacity of the nodes above.
    for level in sorted({len(path) for path, weight in weights.items() if weight <= 0}):
        excluded = given.where((F.col("weight") <= 0) & (F.size("at") == level))
        leaves = leaves.join(excluded, F.slice("node", 1, level) == F.col("at"), "left_anti")
    for level in range(1, depth + 1):
        nodes = (
            leaves.groupBy(F.slice("node", 1, level).alias("path"))
            .agg((F.sum("held") * max_epochs).cast("double").alias("most"))
            .join(given, F.col("path") == F.col("at"), "left")
            .select("path", "most", F.coalesce("weight", F.lit(1.0)).alias("weight"))
            .withColumn("of", F.slice("path", 1, level - 1))
            .join(total, F.col("of") == F.col("parent"))
        )
        total = _share_out(nodes).select(F.col("path").alias("parent"), "budget")
    return leaves.join(total, F.col("node") == F.col("parent")).select("node", "held", "budget")


def _share_out(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weight; what a full child leaves goes to its siblings.

    In the order of capacity per weight, a child is full as long as the children
    before it and itself are; the others divide what remains.
    """
    siblings = Window.partitionBy("of")
    order = siblings.orderBy(F.col("most") / F.col("weight"), "path")
    earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    is_full = F.col("most") * F.col("others") <= F.col("weight") * (F.col("budget") - F.col("earlier"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return (
        nodes.withColumn("earlier", earlier)
        .withColumn("others", others)
        .withColumn("full", is_full)
        .withColumn("part", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / open_weight))
        .select("path", F.least("part", "most").alias("budget"))
    )


def _cuts(rows: DataFrame) -> DataFrame:
    """For each ``leaf`` the order ``upto`` which its rows fit into its ``room`` of tokens.

    Two histograms of the order find the narrow range in which the room runs out; only
    that range is sorted.  Leaves whose room covers all rows, or none, are treated alike.
    """
    rows = rows.select("leaf", "tokens", "order", "room")
    for level in (1, 2):
        width = ORDER_BITS - level * BIN_BITS
        binned = rows.withColumn("bin", F.shiftright("order", width))
        running = Window.partitionBy("leaf").orderBy("bin")
        bins = binned.groupBy("leaf", "bin").agg(F.sum("tokens").alias("size"), F.first("room").alias("room"))
        full = bins.withColumn("until", F.sum("size").over(running)).where("until > room").groupBy("leaf")
        cut = _measured(
            full.agg(F.min(F.struct("bin", (F.col("room") - F.col("until") + F.col("size")).alias("room"))).alias("cut"))
        ).select(F.col("leaf").alias("of"), "cut")
        rows = (
            rows.drop("room")
            .join(cut, (F.col("leaf") == F.col("of")) & (F.shiftright("order", width) == F.col("cut.bin")))
            .select("leaf", "tokens", "order", F.col("cut.room").alias("room"))
        )
    used = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order"))  # equal orders count together
    return rows.withColumn("used", used).where("used > room").groupBy("leaf").agg(F.min("order").alias("upto"))
