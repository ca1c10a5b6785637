"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept.  Quality rules drop poor
lines and documents, one document of each near-duplicate group stays, sources,
languages and topics are mixed to flattened weights, and what is left is
packed into sequences of 2,048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.line_quality import line_quality
from tallyframe.llm.mixing import mix_documents
from tallyframe.llm.near_duplicates import near_duplicate_groups
from tallyframe.llm.packing import pack_documents
from tallyframe.session import written
from tallyframe.sources.tables import read_table


def _set_aside(docs: DataFrame, needed: set[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with columns that a stage has no use for renamed, so that none is taken for the stage's own; and how to get each back."""
    names = {c: c if c in needed else f"own_{c}" for c in docs.columns}
    return docs.withColumnsRenamed(names), {c: F.col(name).alias(c) for c, name in names.items()}


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed.

    Null, empty and blank texts go; n_chars, if there is one, is counted anew.
    """
    renamed, columns = _set_aside(docs, {"text"})
    columns["text"] = F.col("cleaned").alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.length("cleaned").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return line_quality(renamed).where("kept").select(*columns.values())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group linked by a similarity of 80 % or more.

    Documents without text are like no other and stay.
    """
    dropped = written(near_duplicate_groups(docs, threshold_percent=80).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample of the documents with flattened source, language and topic weights.

    A null source or language counts as a value of its own.
    """
    renamed, columns = _set_aside(docs, {"doc_id", "text", "source", "lang"})
    return mix_documents(renamed).select(*columns.values())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences; a null text is packed as an empty one."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", clean), ("near duplicates", drop_near_duplicates), ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; every stage but the last is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
