"""Packing of documents into as few fixed-length token sequences as possible.

Documents are encoded, closed with a separator token and cut only where they
are longer than a sequence.  The pieces, a few numbers each, are dealt into
groups of bounded size.  Each group is packed best fit first, longest piece
first, and then improved by local search: pieces move between underfull
sequences, or are exchanged one for one or two for one, whenever that raises
the sum of squared fills, which empties the emptiest sequences.  What is left
underfull in all groups is packed again together, until that saves no sequence.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import written
from tallyframe.llm.tokens import token_ids
from tallyframe.sources.tables import read_table

# Pieces packed by one task at a time.
GROUP_PIECES = 20_000
# Underfull sequences searched together; a group's are dealt anew into such blocks until nothing is gained.
_SEARCHED = 64

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than the capacity."""
    first = n_tokens % capacity or capacity
    starts = [0, *range(first, n_tokens, capacity)]
    return [(s, (e - s)) for s, e in zip(starts, [*starts[1:], n_tokens])]


def _encoded(tokenizer_path: str, capacity: int, separator: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), separator).astype("<u4")
                rows += [(doc_id, k, start, length, zlib.crc32(ids[start:start + length]))
                         for k, (start, length) in enumerate(cut_pieces(len(ids), capacity))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return encode


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            bins.append([i])
            left, b = capacity - lengths[i], len(bins) - 1
        else:
            left, b = room.pop(at)
            bins[b].append(i)
            left -= lengths[i]
        if left:
            insort(room, (left, b))
    return bins


def _better(a: list[int], b: list[int], lengths: list[int], capacity: int) -> tuple[list[int], list[int]] | None:
    """The best exchange of none, one or two pieces for none or one between two bins, if it raises squared fill.

    Pieces of equal length are alike here, so a bin has few different ones to try.
    """
    fill_a, fill_b = sum(lengths[i] for i in a), sum(lengths[i] for i in b)
    if fill_a < fill_b:
        a, b, fill_a, fill_b = b, a, fill_b, fill_a
    room, best, chosen = capacity - fill_a, 0, None
    alike: dict[int, list[int]] = {}
    for i in b:
        alike.setdefault(lengths[i], []).append(i)
    takes = {n: (held[0],) for n, held in alike.items()}
    for n, held in alike.items():
        for m, others in alike.items():
            if n < m or n == m and len(held) > 1:
                takes.setdefault(n + m, (held[0], others[-1]))
    sizes = sorted(takes)
    for out, given in {0: (), **{lengths[i]: (i,) for i in a}}.items():
        at = bisect_right(sizes, out + room) - 1  # the most that fits in place of what is given
        if at >= 0 and sizes[at] - out > best:
            best, chosen = sizes[at] - out, (given, takes[sizes[at]])
    if not chosen:
        return None
    given, taken = chosen
    return [*(i for i in a if i not in given), *taken], [*(i for i in b if i not in taken), *given]


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Improve bins by moves and exchanges until nothing raises squared fill or no bin can be saved any more.

    All underfull bins are searched in blocks: in turn the emptiest together, and
    the emptiest dealt among the fuller ones.
    """
    def fill(b: list[int]) -> int:
        return sum(lengths[i] for i in b)

    full, left, idle, turn = [], bins, 0, 0
    while idle < 2:
        full += [b for b in left if fill(b) == capacity]
        left = sorted((b for b in left if b and fill(b) < capacity), key=fill)
        if sum(capacity - fill(b) for b in left) < capacity:
            break
        count = -(-len(left) // _SEARCHED)
        blocks = [left[k::count] if turn % 2 else left[k * _SEARCHED:(k + 1) * _SEARCHED] for k in range(count)]
        idle, turn = idle + 1, turn + 1
        for block in blocks:
            for i in range(len(block)):
                for j in range(i + 1, len(block)):
                    if block[i] and block[j] and (found := _better(block[i], block[j], lengths, capacity)):
                        block[i], block[j] = found
                        idle = 0
        left = [b for block in blocks for b in block]
    return full + [b for b in left if b]


def _packed(capacity: int):
    def pack(group):
        group = group.sort_values(["doc_id", "piece", "start"], ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        full = np.empty(len(group), bool)
        for k, members in enumerate(local_search(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = k, at
                at += lengths[i]
            full[members] = at == capacity
        return group.assign(sequence=sequence, offset=offset, full=full)
    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (doc_id, piece, start, length, ids_crc32) a sequence_id and an offset."""
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    done, left, step, before = [], pieces, 0, None
    while True:
        groups = max(-(-left.count() // GROUP_PIECES), 1)
        dealt = left.select(*result[:5], F.pmod(F.xxhash64("doc_id", "piece", F.lit(step)), F.lit(groups)).alias("group"))
        # Numbers of different steps and groups never meet: a group has fewer sequences than twice its mean size.
        number = F.lit(step) * (1 << 50) + F.col("group") * GROUP_PIECES * 2 + F.col("sequence")
        packed = written(dealt.groupBy("group").applyInPandas(
            _packed(capacity), f"{_PIECES}, group long, sequence long, offset long, full boolean").withColumn("sequence_id", number), "packed")
        used, underfull = packed.where("offset = 0").agg(F.count("*"), F.count_if(~F.col("full"))).first()
        if before is not None and used >= before:
            done.append(left)  # packing these again saved nothing, so they stay where they were
        elif groups == 1 or not underfull:
            done.append(packed)
        else:
            done.append(packed.where("full"))
            left, before, step = packed.where("not full"), underfull, step + 1
            continue
        return reduce(DataFrame.unionByName, [d.select(*result) for d in done])


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored.  A document is its ids followed by ``separator``, so a null or
    empty text is one token long.  Only documents longer than ``capacity`` are
    cut, and all their pieces but the first are full.  ``start`` counts the
    document's ids before the piece, ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit numbers, and ``offset`` is its place in the
    sequence, without gaps from 0.  An empty table gives an empty result.
    """
    pieces = written(documents.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_path, capacity, separator), _PIECES), "pieces")
    return pack_pieces(pieces, capacity)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
