"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

The score of two rows is the inner product of their vectors. Anchors are taken in blocks of
bounded size, each against all rows. The anchors of a block are joined by a minimum spanning
tree. For a row v, the score at an anchor differs from that at its parent by at most the
length of the edge between them times the norm of v. So the scores of the parent, or their
bounds, bound those of the child, and only rows whose bounds overlap the child's window get an
exact score. The window of positives begins at the least score among the best so far. That of
negatives is given by the positives' scores, and its lower end rises with the best so far.

Each task passes on only its best rows for each anchor, so no anchor's rows are gathered.

Defined cases: rows with a NULL id, label or vector take no part. Rows that repeat an id are one
row, that with the smallest label and vector. Equal scores are in order of id. An anchor
without a positive has no negatives either. Empty tables give an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.vectors import matrix
from logweave.session import stored, stored_folder, temporary_tables

# Anchors of a block, about, and rows that are bounded at once.
BLOCK_ANCHORS = 1024
ROWS_AT_ONCE = 2048
SCORES = "anchor_id long, row_id long, score long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, length of the edge) of a minimum spanning tree, parents first.

    The first point is the root; its parent is -1.
    """
    points = points.astype(float)
    away = np.full(len(points), np.inf)
    parent = np.full(len(points), -1)
    left, tree, at = np.ones(len(points), bool), [], 0
    for _ in range(len(points)):
        tree.append((at, int(parent[at]), 0.0 if parent[at] < 0 else float(away[at])))
        left[at] = False
        length = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        nearer = left & (length < away)
        away[nearer], parent[nearer] = length[nearer], at
        at = int(np.where(left, away, np.inf).argmin())
    return tree


class AnchorBlock:
    """Anchors with their labels and spanning tree."""

    def __init__(self, ids: list[int], labels: list[int], vectors: np.ndarray):
        self.ids, self.labels = np.array(ids, np.int64), np.array(labels, np.int64)
        # Inner products of whole numbers are exact as floats below 2^53.
        self.vectors = vectors.astype(float)
        self.tree = spanning_tree(vectors)

    def scores(self, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, exact scores) for the rows that ``wanted`` picks by their bounds."""
        norms = np.sqrt((rows ** 2).sum(axis=1))
        low, high = np.empty((2, len(self.ids), len(rows)))
        for at, parent, length in self.tree:
            if parent < 0:
                low[at] = high[at] = rows @ self.vectors[at]
            else:
                # One more than the bound outweighs what rounding may take from it.
                reach = length * norms + 1
                low[at], high[at] = low[parent] - reach, high[parent] + reach
            found = np.flatnonzero(wanted(at, low[at], high[at]))
            exact = rows[found] @ self.vectors[at]
            low[at, found] = high[at, found] = exact
            yield at, found, exact.astype(np.int64)


def _best(block: AnchorBlock, batches: Iterator[pa.RecordBatch], same_label: bool,
          windows: list[list[tuple[int, int]]], count: int) -> Iterator[pa.RecordBatch]:
    """The task's ``count`` best rows in each window (least and greatest score) of each anchor."""
    none = np.array([], np.int64)
    kept = [(none, none)] * len(block.ids)
    least = [np.array([low for low, _ in w], np.int64) for w in windows]
    most = [np.array([high for _, high in w], np.int64) for w in windows]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if not len(least[at]):
                    return np.zeros(len(ids), bool)
                label = labels == block.labels[at]
                return ((label if same_label else ~label) & (ids != block.ids[at])
                        & (high >= least[at].min()) & (low <= most[at].max()))

            for at, found, exact in block.scores(matrix(part.column("vector")).astype(float), wanted):
                if not len(found):
                    continue
                scores = np.r_[kept[at][0], exact]
                row_ids = np.r_[kept[at][1], ids[found]]
                order = np.lexsort((row_ids, -scores))
                scores, row_ids = scores[order], row_ids[order]
                stays = np.zeros(len(scores), bool)
                for w in range(len(least[at])):
                    first, end = np.searchsorted(-scores, [-most[at][w], 1 - least[at][w]])
                    end = min(end, first + count)
                    stays[first:end] = True
                    if end - first == count:
                        least[at][w] = scores[end - 1]
                kept[at] = scores[stays], row_ids[stays]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(block.ids, [len(scores) for scores, _ in kept])),
         pa.array(np.concatenate([row_ids for _, row_ids in kept] or [none])),
         pa.array(np.concatenate([scores for scores, _ in kept] or [none]))],
        ["anchor_id", "row_id", "score"])


def _block_negatives(rows: DataFrame, block: AnchorBlock, positives: int, negatives: int,
                     percent: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    anything = [[(-(1 << 62), 1 << 62)]] * len(block.ids)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    found = stored(
        rows.mapInArrow(lambda b: _best(block, b, True, anything, positives), SCORES)
        .withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives),
        "positives")

    # A few scores for each anchor of the block tell its windows.
    windows = {anchor: [] for anchor in block.ids.tolist()}
    for anchor, score in found.select("anchor_id", "score").distinct().collect():
        low, high = -(-percent[0] * score // 100), percent[1] * score // 100
        if low <= high:
            windows[anchor].append((low, high))
    in_order = [windows[anchor] for anchor in block.ids.tolist()]
    near = rows.mapInArrow(lambda b: _best(block, b, False, in_order, negatives), SCORES)
    pairs = near.select("anchor_id", F.col("row_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        found.select("anchor_id", F.col("row_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), "anchor_id")
    share = 100 * F.col("negative_score")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id"))
    return (pairs.filter(share.between(percent[0] * F.col("positive_score"),
                                       percent[1] * F.col("positive_score")))
            .withColumn("rank", rank).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the best negatives with a score in a window under the positive's.

    ``rows`` has vec_id, label and ``vector``, whole numbers of one length; ``is_anchor`` is a
    condition on vec_id. An anchor's positives are its ``positives`` highest-scoring other rows of
    its label. Of the rows of other labels whose score is between the two ``percent`` of the
    positive's, the ``negatives`` highest-scoring ones are returned.
    """
    spark = rows.sparkSession
    with temporary_tables(spark) as keep:
        whole = stored(rows.select("vec_id", "label", "vector").dropna().groupBy("vec_id")
                       .agg(F.min(F.struct("label", "vector")).alias("row"))
                       .select("vec_id", "row.*"), "vectors")
        anchors = whole.filter(is_anchor)
        blocks = -(-anchors.count() // BLOCK_ANCHORS)
        folder = stored_folder(spark, "negatives")
        spark.createDataFrame([], RESULT).write.parquet(folder)
        for number in range(blocks):
            own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
            own = own.orderBy("vec_id").collect()
            if own:
                block = AnchorBlock([r.vec_id for r in own], [r.label for r in own],
                                    np.array([r.vector for r in own], np.int64))
                _block_negatives(whole, block, positives, negatives, percent).write.mode(
                    "append").parquet(folder)
        return keep(spark.read.schema(RESULT).parquet(folder), "hard-negatives")
