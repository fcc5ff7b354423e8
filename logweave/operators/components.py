"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stored, temporary_tables


def with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest b of each a.

    The minima are stored before the join, so that both of its sides have a shuffle
    of their own: only then can adaptive execution split the rows of a hub over
    several tasks.
    """
    return edges.join(stored(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest"), "a")


def _upper_ends(edges: DataFrame) -> DataFrame:
    """Every node a with a smaller neighbour: the smallest one, b, and whether it is a's only neighbour.

    In ``edges`` (a, b), which may repeat, b is the smaller end.
    """
    ends = edges.select("a", "b").union(edges.select("b", F.lit(None)))
    return ends.groupBy("a").agg(
        F.min("b").alias("b"), F.max("b").alias("last"), F.max(F.isnull("b")).alias("has_larger")
    ).filter("b IS NOT NULL").select("a", "b", F.expr("b = last AND NOT has_larger").alias("hangs"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, of one type).

    A component is named by its smallest node. Each round first sets aside the nodes
    that hang on one smaller node, since they belong wherever that one does. It then
    connects every remaining node's larger neighbours, then its smaller ones, to the
    smallest node it knows, which turns any graph into stars, and so into hanging nodes,
    in about log(nodes) rounds. Later rounds only carry what is still undecided. A hub is
    never gathered in one place: minima are aggregated before the shuffle, and the joins
    that bring them back can be split. Links with a null end and links of a node to
    itself add nothing. ``links`` are read twice, so store them if they are costly.
    """
    with temporary_tables(links.sparkSession) as keep:
        edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b"))
        set_aside = []
        while True:
            ends = stored(_upper_ends(edges), "ends")
            set_aside.append(ends.filter("hangs").select("a", "b"))
            edges = stored(edges.join(ends.filter("NOT hangs").select("a"), "a", "left_semi"), "links")
            if edges.isEmpty():
                break
            both = with_smallest(edges.union(edges.select("b", "a")))
            edges = stored(both.filter("b > a").select(
                F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(), "links")
            # Here a > b for every edge: link each node's smaller neighbours to the smallest.
            stars = with_smallest(edges).select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                F.struct("a", F.col("m").alias("b")))).alias("edge"))
            edges = stored(stars.select("edge.*").filter("a <> b").distinct(), "links")
        # What was set aside last hangs on the smallest nodes; the rest follows in reverse order.
        *earlier, last = set_aside
        found = keep(last.toDF("node", "component"), "components")
        for hanging in reversed(earlier):
            placed = hanging.join(found.toDF("b", "component"), "b", "left").select(
                F.col("a").alias("node"), F.coalesce("component", "b").alias("component"))
            found = found.union(keep(placed, "components"))
        return found.union(found.select("component", "component").distinct())
