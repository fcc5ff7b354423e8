"""Pairs of items that often stand in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import shuffle_partitions, stored, temporary_tables

# Items whose pairs one row makes.
BLOCK = 128
# Pairs that one task makes, and different ones that it counts, so that it holds them in memory.
PAIRS_PER_TASK = 500_000


def frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """``(item_a, item_b, baskets, similarity)`` of pairs in at least ``min_baskets`` baskets.

    ``baskets`` has ``basket``, a unique id, and ``items``, its different items. Only items
    that are frequent enough themselves form pairs. Each basket is dealt into blocks of
    items, and every two blocks meet under a key of their own, so the pairs of one very
    long basket are made in many tasks. Pairs far outnumber the items, so their number, not
    the size of the input, decides how many tasks count them; until then numbers stand for
    the items. ``similarity`` is the share of the baskets with both items among those with
    either.
    """
    spark = baskets.sparkSession
    with temporary_tables(spark) as keep:
        items = baskets.select("basket", F.posexplode("items").alias("at", "item"))
        # The counts are stored, so that the rows of a very frequent item can be split in the join.
        frequent = stored(items.groupBy("item").agg(F.count("*").alias("n"))
                          .filter(F.col("n") >= min_baskets)
                          .withColumn("id", F.monotonically_increasing_id()), "frequent-items")
        blocks = stored(
            items.join(frequent, "item")
            .groupBy("basket", F.floor(F.col("at") / BLOCK).cast("int").alias("block"))
            .agg(F.collect_list("id").alias("ids")), "item-blocks")
        size = F.col("size").cast("double")
        made = (blocks.groupBy("basket").agg(F.sum(F.size("ids")).alias("size"))
                .agg(F.sum(size * (size - 1) / 2)).first()[0] or 0)
        tasks = int(made / PAIRS_PER_TASK) + 1

        last = blocks.groupBy("basket").agg(F.max("block").alias("last")).filter("last > 0")
        long = blocks.join(last, "basket")
        first = long.select("basket", F.col("ids").alias("xs"), F.col("block").alias("i"),
                            F.explode(F.sequence("block", "last")).alias("j")).filter("i < j")
        second = long.select("basket", F.col("ids").alias("ys"), F.col("block").alias("j"),
                             F.explode(F.sequence(F.lit(0), "block")).alias("i"))
        across = first.join(second, ["basket", "i", "j"]).select("xs", "ys")
        # Without ys, the items of a block meet those that follow in the same block.
        within = blocks.select(F.col("ids").alias("xs"), F.lit(None).alias("ys"))
        pairs = (within.union(across).repartition(tasks)
                 .select("xs", "ys", F.posexplode("xs").alias("at", "x"))
                 .select("x", F.explode(F.coalesce(
                     "ys", F.slice("xs", F.col("at") + 2, BLOCK))).alias("y"))
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        with shuffle_partitions(spark, tasks):
            counts = stored(pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))
                            .filter(F.col("baskets") >= min_baskets), "pair-counts")

        x, y = (frequent.select(F.col("id").alias(k), F.col("item").alias(f"item_{k}"),
                                F.col("n").alias(f"n_{k}")) for k in ("a", "b"))
        either = F.col("n_a") + F.col("n_b") - F.col("baskets")
        return keep(counts.join(x, "a").join(y, "b").select(
            F.least("item_a", "item_b").alias("item_a"),
            F.greatest("item_a", "item_b").alias("item_b"),
            "baskets", (F.col("baskets") / either).alias("similarity")), "frequent-pairs")
