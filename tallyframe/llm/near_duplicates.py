"""Near-duplicate documents by a chosen-path set similarity join.

Two documents are linked when the Jaccard similarity of their five-word
shingle sets reaches a threshold.  Finding such pairs:

1.  Every document gets minwise tokens: the smallest value of its set under
    many hash orders.  Documents with equal sets are joined at once and stand
    for each other from here on.
2.  Each of several independent trees sends the documents down a path.  A
    node chooses one or two token positions from its own hash, and a document
    moves to the child named by its token there, so two documents stay
    together with a chance that grows with their similarity.  Nodes with few
    documents stop; larger ones branch again, until the depth limit.
3.  Within a final node all documents are compared by their sketches (one
    byte for the smallest hash in each of 512 equal ranges).  First a spanning
    forest of the most similar pairs is confirmed on the full sets, then all
    other promising pairs whose documents are still apart.
4.  Confirmed links are joined into components.

A node still too large at the depth limit is first dealt into blocks,
differently in every tree, which joins documents that are nearly all alike.
Others may be linked only through one document, such as many edited copies of
one original, and blocks keep most of them from it.  So the large nodes of the
first level are then searched again for documents outside their largest
component: with few of them each is compared with all others, with many the
node branches anew, now on the sketches.  This is repeated with the joined
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.shingles import jaccard_parts, mix, shingle_set
from tallyframe.session import written
from tallyframe.sources.tables import read_table

# Hash orders, each giving a token to branch on.
_TOKENS = 32
_rng = np.random.default_rng(20_011)
_FACTORS = _rng.integers(0, 1 << 31, (_TOKENS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, (_TOKENS, 1), dtype=np.uint32)
# Lower ends of the hash ranges that a sketch has one byte for.
_RANGES = np.arange(512, dtype=np.uint64) << np.uint64(55)
# Pairs estimated up to so many standard errors, and a little more for sketches that
# hold nearly all hashes, below the threshold are still confirmed exactly.
_ERRORS, _SLACK = 3.1, 0.005
# Levels a crowded node may branch on sketches; what is left then is compared as it is.
_SKETCH_LEVELS = 64


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under every hash order."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i:i + 2048] ^ _MASKS) * _FACTORS).min(axis=1) for i in range(0, len(short), 2048)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One byte per hash range: 0 without a hash there, else 1 to 255 from the smallest one."""
    at = np.searchsorted(hashes, _RANGES)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (least >> np.uint64(55) == _RANGES >> np.uint64(55))
    return np.where(filled, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def estimated_similarity(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of every sketch row with one sketch."""
    either = ((sketches | one) != 0).sum(axis=1)
    return ((sketches == one) & (one != 0)).sum(axis=1) / np.maximum(either, 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, prints, tokens, sketches = [], [], [], [], []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            found = shingle_set(text.as_py())
            ids.append(doc_id.as_py())
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            tokens.append(minwise_tokens(found).view(np.int32) if len(found) else None)
            sketches.append(sketch(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
            pa.array(tokens, pa.list_(pa.int32())), pa.array(sketches, pa.binary()),
        ], names=["doc_id", "n_shingles", "same", "tokens", "sketch"])


def _children(nodes: DataFrame, threshold: float) -> DataFrame:
    """Move every (node, document) row to the children its tokens name at the node's chosen positions."""
    first = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(_TOKENS))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(_TOKENS - 1)), F.lit(_TOKENS))
    more = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * (1 / threshold - 1))
    places = F.when(more, F.array(first, second)).otherwise(F.array(first))
    return nodes.withColumn("place", F.explode(places)).withColumn(
        "node", F.xxhash64("node", "place", F.get("tokens", F.col("place").cast("int")))).drop("place")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(node, ids, labels, sizes, sketches, nodes) of each node from batches sorted by node; a node may span batches.

    The last gives all nodes of every document.
    """
    kept: list[tuple[np.ndarray, ...]] = []

    def joined():
        return kept[0][0], *(np.concatenate(x) for x in zip(*(k[1:] for k in kept)))

    for batch in batches:
        if not batch.num_rows:
            continue
        node = batch.column(0).to_numpy(zero_copy_only=False)
        ids, labels, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, len(_RANGES))
        nodes = np.empty(len(node), object)
        for i, held in enumerate(batch.column(5)):
            nodes[i] = held.values.to_numpy()
        edges = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1), len(node)]
        for i, j in zip(edges[:-1], edges[1:]):
            if kept and kept[0][0] != node[i]:
                yield joined()
                kept = []
            kept.append((node[i], ids[i:j], labels[i:j], sizes[i:j], sketches[i:j], nodes[i:j]))
    if kept:
        yield joined()


def _likeness(threshold: float, sizes: np.ndarray, sketches: np.ndarray, i: int, start: int = 0) -> np.ndarray:
    """Estimated similarity of row i with the rows from ``start`` on; 0 if the threshold is out of reach.

    Sets whose sizes differ too much cannot reach it.  Otherwise a sketch is a
    draw without replacement from both sets' hashes, so its error also shrinks
    with the share of them that it holds.
    """
    drawn = np.maximum(((sketches[start:] | sketches[i]) != 0).sum(axis=1), 1)
    same = estimated_similarity(sketches[start:], sketches[i])
    every = np.maximum((sizes[start:] + sizes[i]) / (1 + threshold), drawn)
    error = np.sqrt(threshold * (1 - threshold) / drawn * (1 - drawn / every))
    too_far = same < threshold - _ERRORS * error - _SLACK
    same[too_far | (np.minimum(sizes[start:], sizes[i]) < threshold * np.maximum(sizes[start:], sizes[i]))] = 0
    return same


_PAIRS = "a long, b long, label long, other_label long"


def _pair_batch(ids: np.ndarray, labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """The documents of rows i and j, and their labels; the smaller one of each comes first."""
    return pa.RecordBatch.from_arrays([pa.array(least(x[i], x[j])) for x in (ids, labels) for least in (np.minimum, np.maximum)],
                                      names=["a", "b", "label", "other_label"])


def _node_forest(threshold: float):
    """The most similar pairs that would join a node's labels, one fewer than the labels they join.

    This is a spanning forest grown from one document after another, so a group
    of copies gives as many pairs as it has members, however alike they all are.
    """
    def pairs(batches):
        for _, ids, labels, sizes, sketches, _ in _groups(batches):
            best, towards, left = np.zeros(len(ids)), np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
            a, b = [], []
            for _ in range(len(ids)):
                i = int(np.argmax(np.where(left, best, -1)))
                if 0 < best[i] <= 1:
                    a.append(towards[i])
                    b.append(i)
                left[i] = False
                same = _likeness(threshold, sizes, sketches, i)
                same[labels == labels[i]] = 2  # joined already
                nearer = left & (same > best)
                best[nearer], towards[nearer] = same[nearer], i
            if a:
                yield _pair_batch(ids, labels, np.array(a), np.array(b))
    return pairs


def _node_pairs(threshold: float):
    """All pairs of one node whose sketches agree enough and whose labels differ.

    A pair that shares several nodes is given by the first of them only.
    """
    def pairs(batches):
        for node, ids, labels, sizes, sketches, nodes in _groups(batches):
            names, of, times = np.unique(labels, return_inverse=True, return_counts=True)
            if len(names) < 2:
                continue
            # One end of every such pair is outside the most frequent label, so only those rows are gone through.
            order = np.argsort(of == times.argmax(), kind="stable")
            ids, labels, sizes, sketches, nodes = ids[order], labels[order], sizes[order], sketches[order], nodes[order]
            a, b = [], []
            for i in range(len(ids) - times.max()):
                same = _likeness(threshold, sizes, sketches, i, i + 1)
                same[labels[i + 1:] == labels[i]] = 0
                near = np.flatnonzero(same) + i + 1
                near = near[[np.intersect1d(nodes[i], nodes[j])[0] == node for j in near]] if len(near) else near
                a.append(np.full(len(near), i))
                b.append(near)
            if sum(map(len, a)):
                yield _pair_batch(ids, labels, np.concatenate(a), np.concatenate(b))
    return pairs


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
            [shingle_set(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], names=["doc_id", "hashes"])


def _confirm(threshold_percent: int, columns: list[str]):
    def confirm(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                common, union = jaccard_parts(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                keep.append(100 * common >= threshold_percent * union)
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))
    return confirm


def _confirmed(texts: DataFrame, pairs: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs that reach the threshold on the full shingle sets."""
    involved = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-documents")
    sets = written(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, hashes binary"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("of_b")), "b"))
    return both.select(*pairs.columns, "of_a", "of_b").mapInArrow(_confirm(threshold_percent, pairs.columns), pairs.schema)


def _final_nodes(distinct: DataFrame, threshold: float, trees: int, node_limit: int, depth: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """(tree, node, doc_id) rows of all trees' final nodes holding two documents or more.

    If nodes are too large at the depth limit, their blocks and the large nodes
    of the first level follow, else None twice.
    """
    level = distinct.select("doc_id", "tokens", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"))
    level = level.withColumn("node", F.xxhash64("tree"))
    final = crowded = None
    for step in range(1, depth + 1):
        level = _children(level, threshold)
        sizes = written(level.groupBy("node").count().where("count > 1"), "node-sizes")
        large = written(sizes.where(F.col("count") > node_limit), "large-nodes")
        done = level.join(sizes.where(F.col("count") <= node_limit), "node").select("tree", "node", "doc_id")
        final = done if final is None else final.unionByName(done)
        if large.isEmpty():
            return final, None, None
        level = written(level.join(large, "node"), "branching")
        crowded = level.select("node", "doc_id") if crowded is None else crowded
        if step < depth:
            level = level.drop("count")
    block = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("count") / node_limit))
    return final, level.select("tree", F.xxhash64("node", block).alias("node"), "doc_id"), crowded


def sketch_children(nodes: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, child node) for every child that the rows' sketches name at their nodes' chosen hash ranges.

    An empty range is read as the next filled one, so two documents agree with a
    chance of about their similarity, however short they are.
    """
    count = np.uint64(len(_RANGES))
    node = nodes.view(np.uint64)
    first = mix(node + np.uint64(1)) % count
    second = (first + np.uint64(1) + mix(node + np.uint64(2)) % (count - np.uint64(1))) % count
    more = np.flatnonzero(mix(node + np.uint64(3)) % np.uint64(1_000_000) < int(1_000_000 * (1 / threshold - 1)))
    row = np.concatenate([np.arange(len(node)), more])
    place = np.concatenate([first, second[more]])
    at = place.astype(np.int64)
    while len(empty := np.flatnonzero(sketches[row, at] == 0)):
        at[empty] = (at[empty] + 1) % len(_RANGES)
    token = (place << np.uint64(32)) + (at.astype(np.uint64) << np.uint64(8)) + sketches[row, at]
    return row, mix(node[row] + mix(token + np.uint64(1))).view(np.int64)


def _branched(threshold: float):
    def branch(batches):
        for batch in batches:
            if batch.num_rows:
                sketches = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, len(_RANGES))
                row, child = sketch_children(batch.column(0).to_numpy(zero_copy_only=False), sketches, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(child), batch.column(1).take(pa.array(row)), batch.column(2).take(pa.array(row))],
                                                 names=["node", "doc_id", "label"])
    return branch


def _outsider_tiles(crowded: DataFrame, sketches: DataFrame, threshold: float, node_limit: int) -> tuple[DataFrame, bool]:
    """(node, doc_id, label) rows of bounded groups in which documents outside a crowded node's largest component meet all others.

    ``crowded`` has node, doc_id and label, the document's component.  Nodes with
    more than ``node_limit`` such outsiders branch until they have fewer; the
    second value tells whether any did, which may part some pairs.
    """
    level, tiles = crowded, None
    for step in range(_SKETCH_LEVELS + 1):
        held = written(level.groupBy("node", "label").count().groupBy("node").agg(
            F.sum("count").alias("size"), F.max_by("label", F.struct("count", "label")).alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders")).where("outsiders > 0"), "outsiders")
        most = node_limit if step < _SKETCH_LEVELS else 1 << 62
        many = held.where(F.col("outsiders") > most)
        # Every tile holds one part of the outsiders and one part of all documents.
        parts, blocks = F.ceil(F.col("outsiders") / node_limit), F.ceil(F.col("size") / node_limit)
        part, block = F.pmod(F.xxhash64("doc_id", F.lit(1)), parts), F.pmod(F.xxhash64("doc_id", F.lit(2)), blocks)
        as_any = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.xxhash64("node", p, "block"))
        as_outsider = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: b != F.col("block")),
                                  lambda b: F.xxhash64("node", "part", b))
        dealt = level.join(held.where(F.col("outsiders") <= most), "node").withColumns({"part": part, "block": block}).select(
            F.explode(F.when(F.col("label") == F.col("main"), as_any).otherwise(F.concat(as_any, as_outsider))).alias("node"), "doc_id", "label")
        tiles = dealt if tiles is None else tiles.unionByName(dealt)
        if many.isEmpty():
            return tiles, step > 0
        level = written(level.join(many.select("node"), "node").join(sketches, "doc_id").select("node", "doc_id", "label", "sketch").mapInArrow(
            _branched(threshold), "node long, doc_id long, label long"), "branching")
    return tiles, True


def near_duplicate_groups(documents: DataFrame, threshold_percent: int = 85, trees: int = 12, node_limit: int = 1024,
                          depth: int = 6) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``documents`` needs ``doc_id`` (long, unique, not null) and ``text``; other
    columns are ignored.  Documents are linked when 100 * intersection >=
    ``threshold_percent`` * union of their shingle sets; ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks that document.
    A null, empty or blank text has an empty set and is linked with nothing.
    An empty table gives an empty result.

    More ``trees`` raise the chance that a pair just above the threshold is
    met: with 12, over 99.9 % of such pairs when their nodes stop at the second
    level, more for closer pairs.
    """
    threshold = threshold_percent / 100
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = written(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, same binary, tokens array<int>, sketch binary"), "sketches")
    distinct = written(described.where("same is not null").groupBy("same").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "tokens", "sketch"), "doc_id").alias("d"), F.count("*").alias("copies"))
        .select("same", "copies", "d.*"), "distinct-sets")
    final, blocks, crowded = _final_nodes(distinct, threshold, trees, node_limit, depth)
    final = written(final, "final-nodes")
    nodes = final if blocks is None else written(final.unionByName(blocks), "all-nodes")
    labels, tried = distinct.select("doc_id", F.col("doc_id").alias("label")), None

    def labelled(rows):
        """The rows of nodes that hold documents of different components, with their components."""
        named = written(rows.select("node", "doc_id").join(labels, "doc_id"), "labelled-nodes")
        mixed = named.groupBy("node").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        return named.join(mixed.select("node"), "node", "left_semi")

    def join_up(rows, find_pairs):
        """Confirm the pairs found in the nodes of ``rows`` and join their components; false if no link was new."""
        nonlocal labels, tried
        placed = rows.groupBy("doc_id").agg(F.min("label").alias("label"), F.collect_list("node").alias("nodes"))
        described_rows = placed.join(distinct.select("doc_id", "n_shingles", "sketch"), "doc_id").select(
            F.explode("nodes").alias("node"), "doc_id", "label", "n_shingles", "sketch", "nodes")
        found = described_rows.repartition("node").sortWithinPartitions("node").mapInArrow(find_pairs, _PAIRS).dropDuplicates(["a", "b"])
        # At first every document is its own component, so the labels say nothing that the ids do not.
        ends = ("a", "b") if tried is None else ("label", "other_label")
        found = written(found.select("a", "b") if tried is None else found.join(tried, ["a", "b"], "left_anti"), "near-pairs")
        if found.isEmpty():
            return False
        tried = found.select("a", "b") if tried is None else tried.unionByName(found.select("a", "b"))
        links = written(_confirmed(texts, found, threshold_percent), "near-links")
        if links.isEmpty():
            return False
        # Only the components that a link touches are joined, not their documents one by one.
        joined = connected_components(links, *ends).withColumnRenamed("node", "label")
        labels = written(labels.join(joined, "label", "left").select("doc_id", F.coalesce("component", "label").alias("label")), "near-labels")
        return True

    # The first tree joins most copies, so that the others only look for pairs between components.
    join_up(nodes.where("tree = 1").withColumn("label", F.col("doc_id")), _node_forest(threshold))
    join_up(labelled(nodes.where("tree > 1")), _node_forest(threshold))
    join_up(labelled(final), _node_pairs(threshold))
    turn, again = 0, crowded is not None
    while again:
        # Each turn branches in its own way, so a pair parted in one can meet in the next.
        anew = labelled(crowded.withColumn("node", F.xxhash64("node", F.lit(turn))))
        tiles, parted = _outsider_tiles(anew, distinct.select("doc_id", "sketch"), threshold, node_limit)
        again = join_up(tiles, _node_pairs(threshold)) and parted
        turn += 1

    groups = distinct.join(labels, "doc_id").where("copies > 1 or label <> doc_id").select("same", F.col("label").alias("component"))
    return described.select("doc_id", "n_shingles", "same").join(groups, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
