"""Mines hard negatives: vectors almost as close to an anchor as one of its positives, but of another label.

Vectors are dealt into blocks of bounded size, each packed into an R-tree by
sorting and tiling.  The box around a few neighbouring vectors bounds their
inner products with an anchor, coordinate by coordinate.  A search takes boxes
from a queue, best first, and passes over those that lie outside every score
window it looks for or cannot beat what it has found.  Results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.storage import stored

VECTORS_PER_BLOCK = 32_768
ANCHORS_PER_BLOCK = 4_096
VECTORS_PER_BOX = 128
BOXES_PER_NODE = 16


def _tiles(vectors: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Sort-tile-recursive packing: halves along the widest coordinate until ``size`` rows are left."""
    if len(rows) <= size:
        return [rows]
    held = vectors[rows]
    widest = np.argmax(held.max(axis=0) - held.min(axis=0))
    rows = rows[np.argsort(held[:, widest], kind="stable")]
    # Whole boxes on the left, so that all but the last are full.
    middle = -(-len(rows) // size) // 2 * size
    return _tiles(vectors, rows[:middle], size) + _tiles(vectors, rows[middle:], size)


class Tree:
    """A packed R-tree of two levels over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        tiles = _tiles(vectors, np.arange(len(vectors)), VECTORS_PER_BOX)
        order = np.concatenate(tiles)
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.cumsum([0] + [len(x) for x in tiles])
        self.low = np.minimum.reduceat(self.vectors, self.starts[:-1])
        self.high = np.maximum.reduceat(self.vectors, self.starts[:-1])
        nodes = np.arange(0, len(tiles), BOXES_PER_NODE)
        self.node_low, self.node_high = np.minimum.reduceat(self.low, nodes), np.maximum.reduceat(self.high, nodes)

    def search(self, anchor: np.ndarray, own_id: int, own_label: int, same: bool,
               windows: Sequence[tuple], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best vectors with a score inside each window, ties to the smaller id.

        Only rows with the anchor's label count if ``same``, else only those with another; its own id never does.
        """
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        worst = [low for low, _ in windows]  # what a score must reach to matter, by window
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        nodes = zip(self.node_high @ up + self.node_low @ down, self.node_low @ up + self.node_high @ down, strict=True)
        # (best score first, its least score, node or -1, box or -1)
        queue = [(-most, least, node, -1) for node, (most, least) in enumerate(nodes)]
        heapq.heapify(queue)
        take = 1

        def wanted(most, least) -> bool:
            return any(most >= bar and least <= high for bar, (_, high) in zip(worst, windows, strict=True))

        while queue and -queue[0][0] >= min(worst):
            boxes = []
            while queue and len(boxes) < take:
                most, least, node, box = heapq.heappop(queue)
                if not wanted(-most, least):
                    continue
                if box >= 0:
                    boxes.append(box)
                    continue
                inside = slice(node * BOXES_PER_NODE, (node + 1) * BOXES_PER_NODE)
                mosts, leasts = self.high[inside] @ up + self.low[inside] @ down, self.low[inside] @ up + self.high[inside] @ down
                for i, bounds in enumerate(zip(mosts, leasts, strict=True), inside.start):
                    heapq.heappush(queue, (-bounds[0], bounds[1], node, i))
            if not boxes:
                break
            take *= 2  # few steps where boxes overlap too much to be passed over
            rows = np.concatenate([np.arange(self.starts[i], self.starts[i + 1]) for i in boxes])
            rows = rows[((self.labels[rows] == own_label) == same) & (self.ids[rows] != own_id)]
            scores = (self.vectors[rows] @ anchor).astype(np.int64)
            for i, (_, high) in enumerate(windows):
                fit = (scores >= worst[i]) & (scores <= high)
                ids = np.concatenate([found[i][0], self.ids[rows[fit]]])
                kept = np.concatenate([found[i][1], scores[fit]])
                best = np.lexsort((ids, -kept))[:k]
                found[i] = ids[best], kept[best]
                if len(best) == k:
                    worst[i] = kept[best[-1]]
        return found


def _matrix(column: pa.ChunkedArray, wide: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lengths), wide), np.int64)
    matrix[np.arange(wide) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _search_blocks(vectors: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best of each anchor's windows among all vectors: ``anchor_id``, ``window`` (its place), ``id``, ``score``."""
    blocks = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    parts = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(held) and len(asked):
            wide = max(int(np.diff(x["vector"].combine_chunks().offsets.to_numpy()).max()) for x in (held, asked))
            stock, wish = _matrix(held["vector"], wide), _matrix(asked["vector"], wide)
            # Whole numbers are exact as floats up to 2**53; beyond, Python's own are slower and never too small.
            largest = int(max(1, abs(stock).max())) * int(max(1, abs(wish).max())) * max(1, wide)
            kind = np.float64 if largest < 2**53 else object
            tree = Tree(stock.astype(kind), held["id"].to_numpy(), held["label"].to_numpy())
            wish = wish.astype(kind)
            for i, (own, label, windows) in enumerate(zip(*(asked[x].to_pylist() for x in ("id", "label", "windows")), strict=True)):
                spans = [(-np.inf if x["low"] is None else x["low"], np.inf if x["high"] is None else x["high"]) for x in windows]
                for window, (ids, scores) in enumerate(tree.search(wish[i], own, label, same, spans, k)):
                    rows += [(own, window, *x) for x in zip(ids.tolist(), scores.tolist(), strict=True)]
        names = ("anchor_id", "window", "id", "score")
        return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})

    held = dealt(vectors, "block", blocks, "part", parts).groupBy("block", "part")
    asked = dealt(anchors, "part", parts, "block", blocks).groupBy("block", "part")
    found = held.cogroup(asked).applyInArrow(search, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """``negatives`` hard negatives for each of an anchor's ``positives`` best vectors of its own label.

    ``vectors`` has ``id``, ``vector`` (an array of whole numbers; short ones
    count as filled up with zeros) and ``label``, a whole number.  Scores are
    inner products with the anchor and must fit 64 bits.  A negative has another
    label and scores from ``least_percent`` to ``most_percent`` of the positive's
    score.  Higher scores come first, ties by the smaller id.

    Rows with a null id, label, vector or component take no part.  Of rows that
    repeat an id, the one with the smallest vector counts.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores; a
    positive without negatives has no row.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = (vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
            .where(usable).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("first")).select("id", "first.*"))
    rows = stored(rows, "labelled-vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    anyone = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    close = stored(_search_blocks(rows, anchors.withColumn("windows", anyone), True, positives), "positives")

    score = F.col("score").cast("decimal(20,0)")
    window = F.struct("rank", F.ceil(score * least_percent / 100).cast("long").alias("low"),
                      F.floor(score * most_percent / 100).cast("long").alias("high"))
    windows = close.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    hard = _search_blocks(rows, anchors.join(windows, "id"), False, negatives)
    positive = close.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
    return (hard.join(positive, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
