"""Document operators against brute-force versions, over small rows with odd ones among them."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyframe.llm import components, licences, mixing, near_duplicates, packing
from tallyframe.llm.line_quality import line_quality
from tallyframe.llm.shingles import shingle_set
from tallyframe.llm.token_counts import token_counts
from tallyframe.llm.tokens import spliced_ids

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, lang string, component_id string, kept string, words string"


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = ["alpha", "beta.", "gamma", "delta", "été", "über", "omega", "rho", "sigma", "tau.", "phi", "chi"]
    base = [" ".join(rng.choices(vocabulary, k=120)) + "." for _ in range(6)]
    texts = dict(enumerate(base))
    for i, text in enumerate(base):
        for k in (1, 2, 3, 9):
            words = text.split()
            for at in rng.sample(range(120), k):
                words[at] = f"new{at}"
            texts[100 * (i + 1) + k] = " ".join(words)
    texts |= {1000: None, 1001: "", 1002: " \n\t ", 1003: "short text", 1004: "SHORT  Text", 1005: base[0].upper(), 1006: base[0],
              1007: "one two three four five. " * 30, 1008: "Home | About | Contact\nThis line stays as it is a whole sentence, and long enough.",
              1009: "All Rights Reserved. all rights reserved; Licensed under CC BY 4.0, GNU General Public License",
              1010: "Released under the\nMIT License.", 1011: "<|endoftext|> 漢字 🙂   x" * 5, 1012: "no-end " * 9_000}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en" if i % 2 else "de", "x", "y", "z") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(spark, documents):
    sets = {i: set(shingle_set(t.encode() if t else None).tolist()) for i, t in TEXTS.items()}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if linked and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (component[i] == i) for i, r in got.items())
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).collect() == []


def test_crowded_nodes_are_dealt_into_blocks(documents):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    blocks = {tuple(r) for r in near_duplicates.near_duplicate_groups(documents, trees=24, node_limit=6, depth=2).collect()}
    assert whole == blocks


def _edited_copies(count: int) -> list[tuple[int, str]]:
    """An original, with id 0, and copies 87 % like it but only 76 % like each other."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for k in range(1, count + 1):
        words = list(original)
        for at in rng.sample(range(5, 295, 10), 4):
            words[at] = f"copy{k}at{at}"
        rows.append((k, " ".join(words)))
    return rows


def test_copies_linked_only_through_their_original_stay_together(spark):
    star = spark.createDataFrame(_edited_copies(500), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(star, node_limit=32).groupBy("component_id").count().collect()
    assert [tuple(g) for g in groups] == [(0, 501)]


def test_components_of_chains_and_repeated_links(spark):
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(10, 40)]
    links = spark.createDataFrame(chain + chain[:5] + [(2, 1), (1, 2), (7, 7), (8, None), (3, 1)], "a long, b long")
    got = sorted(tuple(r) for r in components.connected_components(links, "a", "b").collect())
    assert got == [(1, 1), (2, 1), (3, 1)] + [(i, 10) for i in range(10, 41)]
    assert components.connected_components(links.limit(0), "a", "b").collect() == []


def test_small_star_deals_links_out_no_more_than_twice(spark):
    links = spark.range(100).selectExpr("id + 1 AS node", "id AS low").hint("merge")
    plan = components._small_star(links)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") <= 2


def test_pipeline_drops_a_copy_that_is_82_percent_alike(spark):
    words = [f"w{i}" for i in range(300)]
    copy = [f"new{i}" if i in range(10, 70, 10) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "another text")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_quality_measures_equal_a_plain_count(documents):
    for row in line_quality(documents).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))


def test_navigation_lines_go_and_prose_stays(documents):
    rows = {r["doc_id"]: r for r in line_quality(documents).collect()}
    assert rows[1008]["cleaned"] == TEXTS[1008].split("\n")[1] and rows[1008]["kept"]
    assert rows[0]["cleaned"] == TEXTS[0] and rows[0]["kept"] and not rows[1000]["kept"]


def test_wrapped_lines_and_other_scripts_are_prose(spark):
    texts = [
        "The committee met on a cold morning in the old town hall to\ndiscuss the bridge that had been closed since the great flood of\nthe year before, and nobody left until the plan was agreed.",
        "यह एक साधारण वाक्य है जो यहाँ समाप्त होता है।\nदूसरा वाक्य भी यहाँ अपने अंत पर पहुँचता है।", "هل تعرف الطريق إلى المدينة القديمة من هنا يا صديقي العزيز؟",
        "Home\nAbout us\nContact\nProducts and services\nLatest news and blog posts\nJobs and careers at our company",
    ]
    got = {r["doc_id"]: r for r in line_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i]["cleaned"] for i in range(3)] == texts[:3] and got[3]["cleaned"] == ""
    assert got[0]["kept"] and got[1]["kept"] and got[2]["kept"]


def test_a_university_is_no_licence(spark):
    texts = ["She studied under the MIT economist for two years", "made under the Apache tribe"]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in got] == ["", ""]


def test_licence_phrases_and_notices(documents):
    rows = {r["doc_id"]: r for r in licences.licence_notices(documents).collect()}
    assert len(rows) == len(TEXTS)
    assert (rows[1009]["n_base"], rows[1009]["first_word"], rows[1009]["last_word"], rows[1009]["base_labels"]) == (4, 0, 13, "cc-by,gpl,reserved")
    assert (rows[1010]["labels"], rows[1010]["n_base"], rows[1010]["first_word"]) == ("mit", 0, None)
    assert rows[1000]["n_words"] == 0 and rows[0]["score"] == 0


def test_notices_are_found_with_one_word_dropped_added_or_changed(spark):
    rows = [("mit", "Released under the terms of the MIT License"), ("apache", "Licensed under the Apache License 2.0"), ("", "Released under the Other License")]
    for label, notice in licences.NOTICES:
        words = re.findall(r"[A-Za-z0-9]+", notice)
        for i, word in enumerate(words):
            rows.append((label, " ".join([*words[:i], "other", *words[i:]])))
            if word.lower() not in ("apache", "nc", "mit", "mozilla"):
                rows += [(label, " ".join([*words[:i], *new, *words[i + 1:]])) for new in ([], ["other"])]
    texts = spark.createDataFrame([(i, f"Some text before. {t}. Some text after.") for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"].split(",") for r in licences.licence_notices(texts).collect()}
    assert [row for i, row in enumerate(rows) if row[0] not in got[i]] == []


def test_token_counts_equal_the_library(documents):
    tokenizer = Tokenizer.from_file(PATH)
    for row in token_counts(documents, PATH).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_spliced_chunks_equal_the_whole_text():
    tokenizer, rng = Tokenizer.from_file(PATH), random.Random(1)
    pieces = ["a", " ", "  ", "\n", "<|endoftext|>", "the", "'s", "é", "漢", "🙂", "1", "..", "<|end"]
    for _ in range(60):
        text = "".join(rng.choice(pieces) * rng.choice([1, 1, 1, 40]) for _ in range(200))
        ids = spliced_ids(tokenizer, text, chunk=rng.choice([10, 80, 400]), overlap=rng.choice([1, 16, 64]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(documents):
    tokenizer, capacity = Tokenizer.from_file(PATH), 256
    rows = packing.pack_documents(documents, PATH, capacity).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in TEXTS.items()}
    held, sequences = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert r["length"] == capacity or r["piece"] == 0
        held[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert held == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= capacity
    assert packing.pack_documents(documents.limit(0), PATH).collect() == []


def test_local_search_empties_a_bin():
    lengths = [6, 6, 4, 3, 3, 2]
    assert len(packing.local_search([[0, 3], [1, 4], [2, 5]], lengths, 12)) == 2


def test_local_search_reaches_all_bins():
    """Best fit puts equal lengths together and fills no bin, though 4 + 3 + 3 would fill every one."""
    lengths = [4] * 400 + [3] * 800
    start = packing.best_fit(lengths, 10)
    packed = packing.local_search(start, lengths, 10)
    assert sorted(i for b in packed for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 10 for b in packed)
    assert len(start) == 467 and len(packed) <= 401
    assert len(packing.local_search([[i] for i in range(900)], [3] * 900, 2048)) == 2


def test_groups_are_packed_again_until_nothing_is_saved(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    lengths = [1 + i * 37 % 90 for i in range(400)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, 100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    held = collections.Counter()
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == held[r["sequence_id"]]
        held[r["sequence_id"]] += r["length"]
    assert max(held.values()) <= 100 and len(held) <= 1.02 * sum(lengths) / 100 + 1


def test_scarce_values_are_kept_whole_and_the_others_meet_their_targets(spark):
    """One source holds most tokens, so the flattened targets of the small ones are above what they have."""
    kinds = [("big", "en", 6_000), ("big", "de", 2_000), ("mid", "en", 900), ("mid", "de", 600), ("tiny", "de", 40), (None, "en", 60)]
    rows = [(f"{k}-{i}", s, lang, "t", 10) for k, (s, lang, n) in enumerate(kinds) for i in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string, lang string, topic string, n_tokens long")
    kept = collections.Counter(r["source"] for r in mixing.mix_documents(docs).select("source").collect())
    assert kept["tiny"] == 40 and kept[None] == 60
    # Of 5,760 documents to keep, what the scarce ones leave is shared in the ratio 8,000 ** 0.7 to 1,500 ** 0.7, if there are enough.
    assert kept["mid"] == pytest.approx(min(1_500, 5_660 * 1_500 ** 0.7 / (1_500 ** 0.7 + 8_000 ** 0.7)), rel=0.05)
    assert sum(kept.values()) == pytest.approx(5_760, rel=0.03)


def test_raked_weights_meet_every_target(spark):
    from pyspark.sql import functions as F
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 5), ("b", "x", 3), ("b", "y", 2)], "source string, lang string, tokens long")
    raked = mixing.rake(cells, {"source": F.lit(0.5), "lang": F.when(F.col("lang") == "x", 0.7).otherwise(0.3)}, 1e-6)
    for margin, want in (("source", {"a": 0.5, "b": 0.5}), ("lang", {"x": 0.7, "y": 0.3})):
        got = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum("weight")).collect()}
        assert got == pytest.approx(want, abs=1e-5)


def test_mixing_is_repeatable_and_keeps_rows_whole(documents):
    first, again = ({r["doc_id"] for r in mixing.mix_documents(documents).collect()} for _ in range(2))
    assert first == again and first <= set(TEXTS) and len(first) > 5
    assert mixing.mix_documents(documents.limit(0)).collect() == []
