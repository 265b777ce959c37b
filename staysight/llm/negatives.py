"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Vectors are dealt to shards, and each shard is packed into an R-tree by sort-tile-recursion: sorted and
cut along one coordinate after the other, so that every leaf holds neighbours.  A node knows its
minimum bounding box and thereby, from the coordinates' intervals, the least and the greatest inner
product a vector inside can have with an anchor.  A best-first queue opens the most promising box
next, and leaves closed what lies outside the wanted scores or strictly below the k-th best so far.

Scores are inner products of whole numbers, hence exact: components are scaled by ``SCALE`` and rounded down.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
MOST = 4096.0  # larger components leave a vector out, as its scores might not be exact
LEAF, CHILDREN = 256, 8  # vectors in a leaf, nodes under a node
# Vectors in a shard: the least that are worth a task, and the most that one task holds.
LEAST_SHARD, MOST_SHARD, SHARDS = 4096, 200_000, 1000
BLOCK = 50_000  # anchors that meet a shard at once

FOUND = "anchor_id long, number int, score long, vec_id long"


def sort_tile(rows: np.ndarray, vectors: np.ndarray, coordinates: np.ndarray) -> list[np.ndarray]:
    """Leaves of at most ``LEAF`` of the ``rows``, cut along one of the ``coordinates`` after the other."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not len(coordinates):
        return [rows]
    slabs = math.ceil(leaves ** (1 / len(coordinates)))
    size = -(-leaves // slabs) * LEAF
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    return [leaf for start in range(0, len(rows), size) for leaf in sort_tile(rows[start:start + size], vectors, coordinates[1:])]


class RTree:
    """Bounding boxes of the vectors, level by level from the leaves to the root; labels are packed first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")
        leaves = [leaf for label in np.unique(labels) for leaf in sort_tile(np.flatnonzero(labels == label), vectors, widest)]
        rows = np.concatenate(leaves)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.starts = np.cumsum([0, *map(len, leaves)])
        starts, label = self.starts[:-1], labels[rows[self.starts[:-1]]]
        level = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts), label, label
        self.levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), CHILDREN)
            level = tuple(side.reduceat(part, starts) for side, part in zip((np.minimum, np.maximum) * 2, level))
            self.levels.append(level)

    def search(self, anchor: int, vector: np.ndarray, label: int, same: bool, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[int, int, int]]:
        """(number, score, id) of the k best scores in each window [low, high], among vectors of the same
        label or of all others; equal scores rank by id, and the anchor itself takes no part."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        floor = low.copy()  # a window takes no lower score any more
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in low]
        queue = [(-np.inf, len(self.levels), 0)]
        while queue:
            most, level, node = heapq.heappop(queue)
            if -most < floor.min():
                break
            if level:
                part = slice(node * CHILDREN, (node + 1) * CHILDREN) if level < len(self.levels) else slice(None)
                lower, upper, first, last = (side[part] for side in self.levels[level - 1])
                greatest, least = upper @ up + lower @ down, lower @ up + upper @ down
                open_ = ((greatest[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)
                open_ &= (first <= label) & (label <= last) if same else (first != label) | (last != label)
                for child in np.flatnonzero(open_).tolist():
                    heapq.heappush(queue, (-greatest[child], level - 1, part.start + child if part.start else child))
                continue
            part = slice(self.starts[node], self.starts[node + 1])
            scores, ids = self.vectors[part] @ vector, self.ids[part]
            for number, top in enumerate(best):
                met = np.flatnonzero((scores >= floor[number]) & (scores <= high[number]) & (ids != anchor))
                if len(met):
                    found, own = np.append(top[0], scores[met]), np.append(top[1], ids[met])
                    order = np.lexsort((own, -found))[:k]
                    best[number] = found[order], own[order]
                    if len(order) == k:
                        floor[number] = found[order[-1]]
        return [(number, score, own) for number, top in enumerate(best) for score, own in zip(*top)]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, with zeros after the shorter ones."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def usable(vectors: DataFrame, anchor: Column) -> DataFrame:
    """(vec_id, label, vector, anchor) of all complete rows, one for each id."""
    exact = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MOST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & exact) \
        .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), anchor.alias("anchor")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def best_scores(index: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``FOUND`` with a ``rank`` from 1: the k best of ``index`` in each window of each of the ``anchors``.

    ``anchors`` has columns (anchor_id, label, vector, low, high), the last two arrays of scores.
    """
    rows, asked = index.count(), anchors.count()
    shards = max(1, min(-(-rows // LEAST_SHARD), max(SHARDS, -(-rows // MOST_SHARD))))
    blocks = max(1, -(-asked // BLOCK))
    dealt = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = index.select(dealt("vec_id", shards).alias("shard"), every(blocks).alias("block"), "vec_id", "label", "vector")
    right = anchors.select(every(shards).alias("shard"), dealt("anchor_id", blocks).alias("block"), *anchors.columns)

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            width = max(own["vector"].str.len().max(), asked["vector"].str.len().max())
            tree = RTree(own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"], width))
            for row, vector in zip(asked.itertuples(), matrix(asked["vector"], width)):
                low, high = np.array(row.low, np.float64), np.array(row.high, np.float64)
                found += [(row.anchor_id, *hit) for hit in tree.search(row.anchor_id, vector, row.label, same, low, high, k)]
        return pd.DataFrame(found, columns=["anchor_id", "number", "score", "vec_id"])

    met = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``anchor`` holds.

    An anchor's positives are the ``positives`` best-scoring other vectors of its label.  For each
    come the ``negatives`` best-scoring vectors of other labels whose score is between
    ``least_percent`` of the positive's and the positive's itself.  Fewer are given where there
    are no more; equal scores rank by id.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with any component that is null, not finite or beyond
    ``MOST``, take no part.  Of rows that share an id one counts, that of the lowest label, then
    vector.  Vectors of different length are compared over the components both have.  Every
    anchor is compared with all rows, in blocks.
    """
    index = usable(vectors, anchor).checkpoint()
    anchors = index.where("anchor").select("vec_id", "label", "vector").toDF("anchor_id", "label", "vector")
    anything = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = best_scores(index, anything, True, positives).select("anchor_id", "rank", "score", "vec_id").checkpoint()
    least = F.ceil((F.col("score") * least_percent).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("double")
    windows = near.withColumn("window", F.struct("rank", least.alias("low"), F.col("score").cast("double").alias("high"))) \
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list("window")).alias("windows"))  # no more than ``positives``
    asked = anchors.join(windows, "anchor_id").select(*anchors.columns, F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    found = best_scores(index, asked, False, negatives) \
        .select("anchor_id", (F.col("number") + 1).alias("number"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")) \
        .join(found, ["anchor_id", "number"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
