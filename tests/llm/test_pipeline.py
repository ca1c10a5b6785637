"""Every stage of the document pipeline on small rows with nulls and clashing column names, and all of them in order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The boat number {0} left port {0} early, and by noon {0} all the nets were full. Nobody on shore {0} had seen such a catch before."


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents: prose, a menu above prose, a bare menu, and rows without text.
    rows = [(i, PROSE.format(f"{i}x{i * 7}"), ("en", None)[i % 2], ("web", "books", None)[i % 3], 0) for i in range(40)]
    rows += [(50, "Home | About | Contact\n" + PROSE.format("fifty"), "en", "web", 0), (51, "Home\nAbout\nContact\n" * 5, "en", "web", 0),
             (52, None, "en", "web", 0), (53, "", None, None, None), (54, PROSE.format("fifty"), "en", "web", 0)]
    made = spark.createDataFrame(rows, SCHEMA)
    return made.withColumns({c: F.concat(F.lit("own "), "doc_id") for c in ("kept", "n_words", "cleaned", "probability", "topic", "n_tokens", "component_id")})


def keeps_own_columns(found, documents):
    assert found.columns == documents.columns
    return all(r[c] == f"own {r.doc_id}" for r in found.collect() for c in ("kept", "n_words", "cleaned", "probability", "topic", "n_tokens", "component_id"))


def test_poor_lines_and_documents_go(spark, documents):
    found = corpus_pipeline.clean(spark, documents, "")
    texts = {r.doc_id: r.text for r in found.collect()}
    assert set(texts) == {*range(40), 50, 54} and texts[50] == PROSE.format("fifty")
    assert found.where("n_chars <> length(text)").count() == 0 and keeps_own_columns(found, documents)
    assert corpus_pipeline.clean(spark, documents.drop("n_chars"), "").count() == 42


def test_one_of_each_group_and_rows_without_text_stay(spark, documents):
    found = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert {r.doc_id for r in found.collect()} == {*range(40), 50, 51, 52, 53} and keeps_own_columns(found, documents)


def test_mixing_samples_whole_rows(spark, documents):
    found = corpus_pipeline.mix(spark, documents, "")
    assert 0 < found.count() < documents.count() and found.exceptAll(documents).count() == 0 and keeps_own_columns(found, documents)


def test_stages_in_order_pack_only_what_was_kept(spark, documents, tmp_path):
    documents.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= {*range(40), 50} and len(pieces) > 10
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    documents.limit(0).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
