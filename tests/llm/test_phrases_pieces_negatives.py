"""Collocations, SentencePiece encoding and hard negatives against brute-force versions and the library itself."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pyspark.sql import functions as F
from tallyframe.llm import hard_negatives as negatives
from tallyframe.llm import pieces
from tallyframe.llm.collocations import collocations

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _phrases_by_hand(rows, least, top):
    """Every language's phrases of two or three words, counted and scored one by one."""
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, held in counts.items():
        n = sum(c for p, c in held.items() if len(p) == 1)
        scored = []
        for phrase, a in held.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and c >= least and 100 * c >= 50 * a for p, c in held.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (held[phrase[:k]] * held[phrase[k:]]), k, held[phrase[:k]], held[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result |= {(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return result


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_a_plain_count(spark, top):
    rng = random.Random(4)
    words = ["New", "york", "new", "the", "é", "É", "a\tb", "x,", "y.", "z\n", "the the", "\x1c", "漢 字", "--"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", " , \n"), ("de", "the " * 500), ("it", "solo")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count long, phrase string").repartition(3)
    got = [tuple(r) for r in collocations(table, least=3, top=top).collect()]
    assert len(got) > 20 and len(got) == len(set(got)) and set(got) == _phrases_by_hand(rows, 3, top)
    assert collocations(table.limit(0)).collect() == []


TEXTS = ["", None, " ", "  a  b ", "plain words, and more.", "▁already ▁▁marked", "漢字 𠀀🙂\tx\r\n", "ﬁne Ａ ㍿ é", "a" * 500, "<s> </s> <unk> <0x41>", "\x00 ﻿"]


def test_pieces_and_spans_equal_the_library(spark):
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choice(["the ", "wörd", " ", "  ", "漢", "🙂", "\n", "1", "é ", "in"]) for _ in range(200)) for _ in range(40)]
    library = SentencePieceProcessor(model_file=MODEL)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = pieces.encode_pieces(rows, MODEL)
    for row in encoded.collect():
        proto = library.encode_as_proto(texts[row["doc_id"]] or "")
        assert [(p.id, p.begin, p.end) for p in proto.pieces] == list(zip(row["ids"], row["starts"], row["ends"]))
    for row in pieces.decode_pieces(encoded, MODEL).collect():
        assert row["text"] == library.decode(library.encode(texts[row["doc_id"]] or ""))
    assert pieces.piece_digests(rows.limit(0), MODEL).collect() == []


def test_long_texts_are_rewritten_in_parts(monkeypatch):
    monkeypatch.setattr(pieces, "PART_CHARS", 50)
    text = "some words to  cut and é 漢字 others. " * 30
    ids, starts, ends = pieces.PieceEncoder(MODEL).encode(text)
    want = SentencePieceProcessor(model_file=MODEL).encode_as_proto(text).pieces
    assert [(p.id, p.begin, p.end) for p in want] == list(zip(ids, starts, ends))


def test_a_compiled_character_map_is_followed(tmp_path):
    with open(MODEL, "rb") as f:
        model = ModelProto.FromString(f.read())
    # The same pieces with the map of a compatibility normaliser, which joins, splits and drops characters.
    model.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec)
    path = str(tmp_path / "mapped.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    encoder, library = pieces.PieceEncoder(path), SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        got = encoder.encode(text or "")
        assert [(p.id, p.begin, p.end) for p in library.encode_as_proto(text or "").pieces] == list(zip(*got))


@pytest.mark.parametrize("slab,leaf,scale", [(32_768, 256, 1), (60, 8, 1), (60, 8, 1e6)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, slab, leaf, scale):
    monkeypatch.setattr(negatives, "SLAB_ROWS", slab)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", slab // 4)
    monkeypatch.setattr(negatives, "_LEAF_ROWS", leaf)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    rows = [(i, ((centres[i % 5] + rng.normal(size=6)) * scale).round(1).tolist(), int(i % 4)) for i in range(300)]
    rows += [(300 + i, rows[8][1], i % 4) for i in range(20)]
    odd = [(900, None, 1), (910, [1.0] * 6, None), (920, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (930, [float("nan")] * 6, 1), (940, [], 1), (950, [1.0, 2.0], 1)]
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    want = set()
    for anchor in range(0, 320, 10):
        scored = sorted((-sum(x * y for x, y in zip(whole[anchor][0], v)), i, label) for i, (v, label) in whole.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == whole[anchor][1]][:5]:
            fits = [s for s in scored if s[2] != whole[anchor][1] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            want |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, vector string").repartition(3)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == want
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
