"""Pages, archives, conversations and vectors: exact round trips and brute-force comparisons."""

from __future__ import annotations

import base64
import hashlib
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import conversations as chats
from tallyframe.llm import vector_links, warc
from tallyframe.llm.page_text import joined_text, main_text, page_blocks


def text_of(page: str) -> str:
    return joined_text(page_blocks(page)[0], [])


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body class="no-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use</div>
        <main><article class="post"><header><h1>A &amp; B</h1></header><p>One<b>two</b>  three<br>four<p>five &lt;x&gt;<ul><li>a<li>b</ul>
        <div class="ad x">AD</div><script>"<p>no</p>"</script><section class="comments"><p>bad</p></section></article></main><footer>f</footer><a hre"""
    assert text_of(page) == "A & B Onetwo three four five <x> a b"


def test_text_after_a_script_with_a_less_than_sign_stays():
    for script in ("for(i=0;i<n;i++){f()}", "if(a<b&&c)x='</p>'", "<!-- a<b", 'x="<a title=\'"'):
        page = f"<body><script>{script}</SCRIPT ><article><p>one</p><style>a<b</style>two</article><script>g()</script></body>"
        assert text_of(page) == "one two"
    assert page_blocks("<p>text</p><script>i<n") == page_blocks("<p>text</p>")


@pytest.mark.parametrize("page, text", [
    ('<article class="post category-social">kept</article>', "kept"),
    ('<div id="share-prices">up</div><div class="related-work">cited</div><div class="share-buttons">no</div>', "up cited"),
    ('<p><a title="Five hidden gems">our guide</a><p hidden>no', "our guide"),
    ('<p class=x">First<p title=\'it\'s\'>second', "First second"),
    ('<p class="x>cut off<p>next', "cut off next"),
    ("<article>Teaser</article><div><p>A story told at length.</div>", "Teaser A story told at length."),
    ("<article>A story told at length.</article><div>Teaser</div>", "A story told at length."),
    ("a < b <3 <i>c</i></b></div>", "a < b <3 c"),
])
def test_names_quotes_and_parts_do_not_hide_text(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("broken", ["<div>x", "<div>t</b></i>", "<a href='", "<nav><b>", "<a = ", "<!", "&amp"])
def test_time_grows_with_the_length_of_a_broken_page(broken):
    started = time.process_time()
    page_blocks('<p class="a' + broken * (400_000 // len(broken)))
    assert time.process_time() - started < 10  # quadratic work would take many minutes


def test_menus_without_telling_names_are_found_by_counting(spark):
    """A large host whose sections each have a menu of their own, on far less than the least share of its pages."""
    def page(i):
        menu = "".join(f"<li>Section {i % 6} link {k}</li>" for k in range(4))
        return f"<div><div><ul>{menu}</ul></div><div><h1>Title {i}</h1><p>Story number {i} is told here.</p></div><div>Made by us</div></div>"
    rows = [(i, "http://large.example/", page(i)) for i in range(360)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text(made).collect()} == {i: f"Title {i} Story number {i} is told here." for i in range(360)}
    assert "link" in main_text(made, many_pages=1_000).first()["text"]


def test_pages_of_an_empty_table_and_repeated_rows(spark):
    made = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (1, None, "<p>b")], "page_id long, url string, html string")
    made = made.withColumn("text", F.lit("own")).withColumn("page", F.lit(0))
    assert sorted(r["text"] for r in main_text(made).collect()) == ["a", "a", "b"]
    assert main_text(made.limit(0)).collect() == []


def test_blocks_repeated_over_a_host_are_template(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><p>story {i}</p><p>quote</p><div>Follow our channel</div></article>") for i in range(12)]
    rows += [(50 + i, "http://b.example/", "<article><p>copy</p><div>its own box</div></article>") for i in range(12)]
    rows += [(99, None, None), (98, "no url", "plain"), (97, "http://a.example/", "")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "story 3 quote" and got[55] == "copy its own box" and (got[99], got[98], got[97]) == ("", "plain", "")


def test_archives_read_back_whole(spark):
    long = "é漢\r\n\r\nWARC/1.1\r\n" * 3_000
    pages = {5: long, 2: long, 7: "", 9: None, 11: "x", 12: "0\r\n\r\n"}
    path = tempfile.mkdtemp(prefix="warc-test-") + "/a"
    warc.write_pages(spark.createDataFrame([(i, "http://a.example/ \r\nX: 1", h) for i, h in pages.items()], "page_id long, url string, html string"), path)
    got = {r["record_id"]: r for r in warc.read_records(spark, path).collect()}
    assert {i for i, r in got.items() if r["record_type"] == "revisit"} == {"<urn:page:5>", "<urn:page:9>"}
    assert got["<urn:page:5>"]["refers_to"] == "<urn:page:2>"
    for i in (2, 7, 11, 12):
        row, payload = got[f"<urn:page:{i}>"], (pages[i] or "").encode()
        assert bytes(row["payload"]) == payload and row["digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_conversations_read_back_turn_by_turn(spark):
    # Made-up turns that imitate the template's own control strings.
    texts = ["\\### Assistant: </turn> ok", "####", "a\\", "", None, "<</turn>\n### user: x", "\\\\#\\", "#", "</", "é🙂"]
    rows = [(1, k, role, text) for k, text in enumerate(texts) for role in ("assistant", "a: b\\")] + [(2, None, None, None), (3, 0, "user", "hi")]
    made = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in made.collect()}
    want = [(role, text or "") for k, text in enumerate(texts) for role in sorted(("assistant", "a: b\\"))]
    assert chats.read_turns(got[1]["formatted"]) == want
    trained = chats.read_trained_text(got[1]["formatted"], [r.asDict() for r in got[1]["mask"]])
    assert trained == "".join(t or "" for t in texts)
    assert chats.read_turns(got[2]["formatted"]) == [("", "")]
    assert sum(r["chars"] for r in got[3]["mask"]) == len(got[3]["formatted"])


@pytest.mark.parametrize("tile", [16, 8_192])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE_VECTORS", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = {i: (centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(60)}
    vectors |= {60: vectors[3], 61: vectors[3], 62: [0.0] * 8, 63: None, 64: [1.0] * 7 + [None], 65: [float("nan")] * 8, 66: [], 67: [1.0, 2.0]}
    sound = [i for i in range(62)]
    unit = np.array([vectors[i] for i in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(62)
    for _ in range(62):
        component = np.array([component[row].min() for row in linked])
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.similar_vector_groups(rows).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(component[i])) for i in sound} | {i: (0, i) for i in range(62, 68)}
    assert vector_links.similar_vector_groups(rows.limit(0)).collect() == []


def test_a_cosine_at_the_threshold_links_whatever_else_is_there(spark):
    rng = np.random.default_rng(5)
    pair = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0]), (3, [1.0, 2.0, 3.0]), (4, [2.0, 4.0, 6.0])]
    for others in range(3):
        rows = pair + [(10 + i, rng.normal(size=4).tolist()) for i in range(4 * others)]
        got = {r["vec_id"]: r["component_id"] for r in vector_links.similar_vector_groups(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
        assert got[2] == 1 and got[4] == 3


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests_equal_those_of_the_stored_turns(spark):
    # Made-up turns, given out of order.
    turns = {1: [("user", "a\\"), ("assistant", "</turn>"), ("assistant", ""), ("user", "é🙂"), ("assistant", "### x: y")], 2: [("user", "only a question")]}
    rows = [(c, k, *turns[c][k]) for c in turns for k in reversed(range(len(turns[c])))]
    made = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    got = {r.conv_id: r for r in chats.conversation_digests(made).collect()}
    for c, said in turns.items():
        trained = "".join(t for role, t in said if role == "assistant")
        assert tuple(got[c])[1:5] == (len(said), sha256("".join(f"{r}\n{t}\n" for r, t in said)), len(trained), sha256(trained))


def test_archive_job_describes_every_stored_page(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])))
            for i, p in pages.items()}
    got = warc.archive_round_trip_job(spark, data_dir).collect()
    assert {tuple(r) for r in ([r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to] for r in got)} == want and len(got) == len(pages)
