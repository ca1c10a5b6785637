"""Encoding to SentencePiece ids that keeps every piece's place in the source text.

The model's compiled character map rewrites the text, longest prefix first, and
records which source character each rewritten one comes from.  Adding up the
lengths of the pieces gives their places in the rewritten text, which the record
projects to byte spans of the source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyframe.sources.tables import read_table

# A long text is encoded in parts, cut at a blank between plain letters, which neither a character map nor a piece joins.
PART_CHARS = 1 << 20
_CUT = re.compile("(?<=[a-zA-Z]) (?=[a-zA-Z])")
_MARK = "▁"
_BATCH_ROWS = 500


class PieceEncoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        ids = range(self.processor.vocab_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        self.sizes = np.array([len(p) for p in pieces])
        self.is_byte = np.array([self.processor.is_byte(i) for i in ids])
        # Bytes that go on with a character: 10 in their first two bits.
        self.goes_on = np.array([bool(b) and 0x80 <= int(p[1:-1], 16) < 0xC0 for p, b in zip(pieces, self.is_byte)])
        self.parted = self.processor.normalize("a")[0] == _MARK and not any(_MARK in p.lstrip(_MARK) for p in pieces)

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        start = 0
        while self.parted and len(text) - start > PART_CHARS and (cut := _CUT.search(text, start + PART_CHARS)):
            yield start, text[start:cut.start()]
            start = cut.end()
        yield start, text[start:]

    def _sources(self, part: str) -> np.ndarray:
        """The source character of every rewritten one, then the source's length."""
        if self.processor.normalize(part) == _MARK + part.replace(" ", _MARK):  # Only blanks were rewritten.
            return np.concatenate(([0], np.arange(len(part) + 1)))
        return np.array(self.processor.normalize(part, with_offsets=True)[1], np.int64)

    def _lengths(self, ids: np.ndarray) -> np.ndarray:
        """Characters of the rewritten text that each piece stands for; of a character's bytes the last has it."""
        last = ~np.append(self.goes_on[ids[1:]], False)
        return np.where(self.is_byte[ids], last, self.sizes[ids])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text and the first and end byte in the source of every piece."""
        all_ids, starts, ends = [], [], []
        for at, part in self._parts(text):
            ids = np.array(self.processor.encode(part), np.int32)
            if self.is_byte.any():
                source = self._sources(part) + at
                if at:
                    source[0] = at - 1  # The mark put before a later part stands for the blank it was cut at.
                places = np.concatenate(([0], np.cumsum(self._lengths(ids)))) if len(ids) else np.zeros(1, np.int64)
                first, end = source[places[:-1]], source[places[1:]]
            else:  # Unknown characters have no pieces whose lengths could be added up.
                first, end = np.array(self.processor.encode(part, return_type="offset_mapping")["offsets"], np.int64).reshape(-1, 2).T + at
            all_ids.append(ids)
            starts.append(first)
            ends.append(end)
        ids, starts, ends = map(np.concatenate, (all_ids, starts, ends))
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            before = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
            starts, ends = before[starts], before[ends]
        return ids, starts, ends


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per Python worker."""
    return PieceEncoder(path)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), kind))


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: doc_id, ids, starts, ends.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are encoded each for itself.  ``model_path`` is a
    SentencePiece model that every executor can open.  ``ids`` equals what its
    library gives without begin and end; piece i was made from the UTF-8 bytes
    ``starts[i]`` to ``ends[i]`` of the text.  Of a character written as several
    byte pieces only the last has a span.  A null or empty text has no pieces.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_ROWS):
                rows = batch.slice(at, _BATCH_ROWS)
                ids, starts, ends = zip(*(encoder.encode(t.as_py() or "") for t in rows.column(1)))
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids, pa.int32()), _lists(starts, pa.int64()), _lists(ends, pa.int64())],
                                                 names=["doc_id", "ids", "starts", "ends"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; no ids (or null) give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_encoder(model_path).processor
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_ROWS):
                rows = batch.slice(at, _BATCH_ROWS)
                texts = [processor.decode(ids.as_py() or []) for ids in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([t or "" for t in texts], pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the text decoded from them, to compare two encoders' results."""
    return decode_pieces(encode_pieces(documents, model_path), model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def piece_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all stored documents by the SentencePiece model in ``TOKENIZER_DIR``."""
    return piece_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
