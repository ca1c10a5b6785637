"""Near-duplicate vectors: every pair with a cosine of at least a threshold.

Vectors are scaled to length one and turned so that their dimensions stand in
order of variance.  They are dealt into tiles of bounded size, and every pair
of tiles is compared by one task.  Products are summed over the leading
dimensions first; what the others can still add is at most the product of the
two remaining lengths, so most pairs are given up early.  A task returns link
counts and one link per vector that keeps its tiles' components together,
never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.session import written
from tallyframe.sources.tables import read_table

TILE_VECTORS = 8_192
_ROWS = 256
# How far rounding may move a product of turned unit vectors.
_SLACK = 1e-12
# Share of a block's pairs up to which the remaining dimensions are summed pair by pair.
_FEW = 1 / 64


def _unit(batch: pa.RecordBatch, at: int, width: int) -> np.ndarray:
    vectors = batch.column(at).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(width: int):
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                vectors = _unit(batch, 0, width)
                total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])
    return moments


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes of the vectors' second moments, greatest first, as columns.

    The driver receives width * width sums, whatever the number of vectors.
    """
    sums = vectors.select("vector").mapInArrow(_moments(width), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    matrix = np.zeros(width * width)
    for cell, value in sums.collect():
        matrix[cell] = value
    return np.linalg.eigh(matrix.reshape(width, width))[1][:, ::-1]


def _turned(axes: np.ndarray):
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.ascontiguousarray(_unit(batch, 2, len(axes)) @ axes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 names=["vec_id", "copies", "vector", "turned"])
    return turn


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(i, j, product) of all pairs of unit rows whose product reaches the threshold, a block of rows at a time.

    Products up to _SLACK below the threshold are given too, as rounding may have put them there.
    """
    width = a.shape[1]
    steps = sorted({0, width // 2, width * 3 // 4, width})
    rest_a, rest_b = ({k: np.linalg.norm(x[:, k:], axis=1) for k in steps} for x in (a, b))
    for start in range(0, len(a), _ROWS):
        rows = a[start:start + _ROWS]
        first = steps[1]
        products = rows[:, :first] @ b[:, :first].T
        i, j = np.nonzero(products + np.outer(rest_a[first][start:start + _ROWS], rest_b[first]) >= threshold - _SLACK)
        if len(i) > _FEW * products.size:
            products += rows[:, first:] @ b[:, first:].T
            i, j = np.nonzero(products >= threshold - _SLACK)
            yield i + start, j, products[i, j]
            continue
        sums = products[i, j]
        i = i + start
        for k, until in zip(steps[1:], steps[2:]):
            sums = sums + np.einsum("ij,ij->i", a[i, k:until], b[j, k:until])
            still = sums + rest_a[until][i] * rest_b[until][j] >= threshold - _SLACK
            i, j, sums = i[still], j[still], sums[still]
        yield i, j, sums


def _merge(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the components of every x with those of its y; ``parent`` names each node's smallest one."""
    while len(x):
        of_x, of_y = parent[x], parent[y]
        apart = of_x != of_y
        if not apart.any():
            break
        x, y, of_x, of_y = x[apart], y[apart], of_x[apart], of_y[apart]
        np.minimum.at(parent, np.maximum(of_x, of_y), np.minimum(of_x, of_y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _compared(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
        tiles = table.column("tile").to_numpy()
        ids, copies = (table.column(c).to_numpy() for c in ("vec_id", "copies"))
        rows = np.frombuffer(b"".join(table.column("turned").to_pylist()), np.float64).reshape(len(ids), -1)
        given = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        own = tiles[0] == tiles[-1] and table.column("left")[0].as_py() == table.column("right")[0].as_py()
        split = 0 if own else int(np.searchsorted(tiles, tiles[0], "right"))
        left = rows if own else rows[:split]
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if own or split < len(ids):
            for i, j, product in similar_pairs(left, rows[split:], threshold):
                j = j + split
                # Where rounding could decide, the cosine of the vectors as they were given does.
                close = np.flatnonzero(product < threshold + _SLACK)
                x, y = given[i[close]], given[j[close]]
                product[close] = np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
                i, j = i[product >= threshold], j[product >= threshold]
                if own:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                parent = _merge(parent, i, j)
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "linked": ids[parent[found]]})
    return compare


def _links_of_width(distinct: DataFrame, width: int, threshold: float) -> DataFrame:
    """(vec_id, links, linked) of all tile pairs among vectors of one length."""
    turned = distinct.select("vec_id", "copies", "vector").mapInArrow(
        _turned(principal_axes(distinct, width)), "vec_id long, copies long, vector array<double>, turned binary")
    tiles = -(-distinct.count() // TILE_VECTORS)
    partner = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    cells = (turned.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")).withColumn("partner", partner)
             .withColumn("left", F.least("tile", "partner")).withColumn("right", F.greatest("tile", "partner")).drop("partner"))
    return written(cells.groupBy("left", "right").applyInArrow(_compared(threshold), "vec_id long, links long, linked long"), "vector-links")


def similar_vector_groups(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``embeddings`` needs ``vec_id`` (long, unique, not null) and ``embedding``
    (array of numbers); other columns are ignored.  n_links counts the other
    vectors with a cosine of at least ``threshold``, component_id is the
    smallest vec_id reachable over such links and kept marks that vector.
    Vectors of different lengths are not linked, nor are those that are null,
    empty or zero or hold a null or non-finite number.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    every = embeddings.select("vec_id", vector.alias("vector"))
    usable = every.where(F.col("vector").isNotNull() & F.coalesce(sound, F.lit(False)))
    # Equal vectors are compared once and stand for all their copies.
    usable = usable.withColumn("same", F.sha2(F.array_join("vector", ",").cast("binary"), 256))
    distinct = written(usable.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
                       "distinct-vectors")
    widths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    if not widths:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    parts = [_links_of_width(distinct.where(F.size("vector") == width), width, threshold) for width in sorted(widths)]
    found = reduce(DataFrame.unionByName, parts)

    groups = connected_components(found, "vec_id", "linked").withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = (distinct.select("same", "vec_id", "copies").join(links, "vec_id", "left").join(groups, "vec_id", "left")
              .where("copies > 1 or links is not null")
              .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component")))
    members = usable.select("vec_id", "same").join(linked, "same")
    return every.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def similar_vector_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored vectors."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
