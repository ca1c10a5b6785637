"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor vector, rows of its own label with the highest inner products are
its positives.  Rows of other labels that score almost as high as a positive are
hard negatives.

All rows are dealt by label into slabs of bounded size.  A slab is packed into a
tree of boxes by sorting and tiling: each level is sorted along the coordinate
in which it spreads most and cut into equal tiles.  The sides of a box give an
interval for each term of an inner product, and so bounds for all scores inside.
A search takes the box with the highest bound first and leaves out boxes outside
the wanted scores, of unwanted labels, or strictly below the worst result kept.
Every block of anchors meets every slab, and the best results of all slabs are
merged.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import written

SLAB_ROWS, BLOCK_ANCHORS = 32_768, 16_384
_LEAF_ROWS, _TILES = 256, 8
# Components become whole numbers after scaling, so that scores are exact.
_SCALE = 256
_MOST = (1 << 62) - 1


class PackedTree:
    """Boxes around the rows of a slab, packed by sorting and tiling."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.low, self.high, self.labels_low, self.labels_high, self.children, self.rows = [], [], [], [], [], []
        self._order: list[np.ndarray] = []
        self._placed = 0
        self._pack(np.arange(len(ids)), labels, vectors)
        order = np.concatenate(self._order)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _pack(self, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
        inside, node = vectors[rows], len(self.low)
        self.low.append(inside.min(axis=0))
        self.high.append(inside.max(axis=0))
        self.labels_low.append(labels[rows].min())
        self.labels_high.append(labels[rows].max())
        self.children.append([])
        self.rows.append(slice(self._placed, self._placed + len(rows)))
        if len(rows) <= _LEAF_ROWS:
            self._order.append(rows)
            self._placed += len(rows)
        else:
            widest = np.argmax(self.high[node] - self.low[node])
            tiles = np.array_split(rows[np.argsort(inside[:, widest], kind="stable")], min(_TILES, -(-len(rows) // _LEAF_ROWS)))
            self.children[node] = [self._pack(tile, labels, vectors) for tile in tiles]
        return node

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have in each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, least: np.ndarray, greatest: np.ndarray, lows: list, highs: list,
             same_label: bool, count: int) -> list[list[tuple[int, int]]]:
        """For each window of wanted scores, (-score, id) of the ``count`` best rows, higher scores and smaller ids first."""
        found: list[list[tuple[int, int]]] = [[] for _ in lows]
        floors = list(lows)
        queue = [(-greatest[0], 0)]
        while queue:
            bound, node = heappop(queue)
            if -bound < min(floors):
                break
            if same_label and not self.labels_low[node] <= label <= self.labels_high[node]:
                continue
            if not same_label and self.labels_low[node] == label == self.labels_high[node]:
                continue
            wanted = [k for k, (floor, high) in enumerate(zip(floors, highs)) if floor <= -bound and least[node] <= high]
            if not wanted:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heappush(queue, (-greatest[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ anchor
            fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)
            for k in wanted:
                at = np.flatnonzero(fits & (scores >= floors[k]) & (scores <= highs[k]))
                if len(at):
                    found[k] = sorted(found[k] + list(zip((-scores[at]).astype(np.int64).tolist(), self.ids[rows][at].tolist())))[:count]
                    if len(found[k]) == count:
                        floors[k] = max(floors[k], -found[k][-1][0])
        return found


def _vectors(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _searched(same_label: bool, count: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        result: list[tuple[int, int, int, int]] = []
        if rows.num_rows and anchors.num_rows:
            vectors, queries = _vectors(rows), _vectors(anchors)
            # Sums below 2^53 are exact in floating point, which is much quicker.
            most = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0)) * vectors.shape[1]
            if most < 1 << 53:
                vectors, queries = vectors.astype(float), queries.astype(float)
            tree = PackedTree(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors)
            columns = [anchors.column(c).to_pylist() for c in ("anchor_id", "label", "windows")]
            for start in range(0, len(queries), 1024):
                least, greatest = tree.bounds(queries[start:start + 1024])
                for i, (low, high) in enumerate(zip(least, greatest), start):
                    anchor_id, label, windows = (c[i] for c in columns)
                    found = tree.best(anchor_id, label, queries[i], low, high, [w["low"] for w in windows], [w["high"] for w in windows], same_label, count)
                    result += [(anchor_id, w["of"], vec_id, -score) for w, best in zip(windows, found) for score, vec_id in best]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*result) if result else [()] * 4)], names=["anchor_id", "of", "vec_id", "score"])
    return search


def _best(slabs: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for every anchor and window over all slabs: anchor_id, of, vec_id, score, rank."""
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
    places = slabs.select("width", F.col("slab").alias("met")).distinct()
    left = slabs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("width", "slab", "block")
    right = dealt.join(places, "width").groupBy("width", "met", "block")
    found = left.cogroup(right).applyInArrow(_searched(same_label, count), "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   high_percent: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``embeddings`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (integer); ``is_anchor`` chooses the anchors among its rows.
    Components are scaled by 256 and rounded down; scores are inner products of
    these whole numbers and must fit in 62 bits.  An anchor's positives are the
    ``positives`` best other rows of its label; for each, the ``negatives`` best
    rows of other labels are returned that score at least ``low_percent`` and at
    most ``high_percent`` of the positive.  Equal scores are ordered by vec_id.
    Rows with a null label, a null or empty vector, or a null or non-finite
    component take no part; of rows with one vec_id the least counts.  Vectors of
    different lengths are not compared.  An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size(vector) > 0)
    rows = (embeddings.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .select("vec_id", F.col("label").cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x * _SCALE)).alias("vector"), is_anchor.alias("anchor"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r"))
            .select("vec_id", "r.*", F.size("r.vector").alias("width")))
    rows = written(rows, "scaled-vectors")
    count, anchor_count = rows.agg(F.count("*"), F.count_if("anchor")).first()
    # Rows of a label stand together, so that most slabs are skipped in the search for positives.
    slabs = written(rows.drop("anchor").repartitionByRange(-(-max(count, 1) // SLAB_ROWS), "width", "label", F.get("vector", F.lit(0)), "vec_id")
                    .withColumn("slab", F.spark_partition_id()), "slabs")
    blocks = -(-max(anchor_count, 1) // BLOCK_ANCHORS)

    def window(of, low, high):
        return F.struct(of.cast("long").alias("of"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "width")
    every_score = F.array(window(F.lit(0), F.lit(-_MOST), F.lit(_MOST)))
    near = written(_best(slabs, anchors.withColumn("windows", every_score), blocks, True, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    exact = F.col("positive_score").cast("decimal(19,0)")
    of_positive = window(F.col("positive_id"), F.ceil(exact * low_percent / 100), F.floor(exact * high_percent / 100))
    windows = near.groupBy("anchor_id").agg(F.collect_list(of_positive).alias("windows"))
    found = _best(slabs, anchors.join(windows, "anchor_id"), blocks, False, negatives)
    return found.select("anchor_id", F.col("of").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
