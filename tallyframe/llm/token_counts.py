"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tokens import token_ids
from tallyframe.sources.tables import read_table


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are counted each for itself.  ``tokenizer_path`` is a
    ``tokenizers`` JSON file that every executor can open.  Counts leave out
    begin and end tokens; huge texts are encoded in spliced chunks, never cut.
    A null or empty text has no bytes and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [len(encoder.encode(t.as_py())) for t in batch.column(2)], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all stored documents by the byte-level tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path)
