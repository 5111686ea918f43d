"""Operators on single texts: extraction, chat format, token counts, packing."""

from __future__ import annotations

import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import chat_format, edit_counts, html_text, packing
from logweave.llm.tokens import encode

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "a", "word " * 3000, "x" * 5000, "don't  stop\n\n now ", "ñandú ½ 日本語 <|endoftext|>", None]


def test_ids_equal_those_of_the_tokenizers_library():
    own = Tokenizer.from_file(TOKENIZER)
    for text in filter(None, ODD_TEXTS):
        assert encode(TOKENIZER, text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once_within_all_limits(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS * 3)] + [(0, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=50)
    pieces = packing.pack(docs, TOKENIZER, limits).collect()
    expected = sorted(encode(TOKENIZER, t or "").tolist() + [0] for _, t, _ in rows)
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        whole[p["doc_id"]].append(p)
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == [0, *np.cumsum([p["length"] for p in held])[:-1]]
        assert sum(p["length"] for p in held) <= 64 and len(held) <= 4
        assert sum(p["loss_tokens"] for p in held) <= 50
    assert sum(p["length"] for p in pieces) == sum(map(len, expected))
    for doc in range(1, len(ODD_TEXTS) * 3):
        own = sorted(whole[doc], key=lambda p: p["start"])
        ids = b"".join(p["ids"] for p in own)
        assert zlib.crc32(ids) == zlib.crc32(np.array(encode(TOKENIZER, rows[doc][1] or "").tolist() + [0], "<u4").tobytes())


def test_packing_an_empty_table_gives_no_rows(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_edits_count_like_encoding_the_edited_text():
    rng = np.random.default_rng(1)
    text = " ".join("".join(rng.choice(list("abcde' \n1,é"), 6)) for _ in range(800))
    tree = edit_counts.TokenTree(text, TOKENIZER)
    assert tree.tokens == len(encode(TOKENIZER, text))
    for _ in range(150):
        start, removed = int(rng.integers(0, len(text) + 5)), int(rng.integers(0, 60))
        added = "".join(rng.choice(list("ab 's\n"), int(rng.integers(0, 12))))
        tree.edit(start, removed, added)
        start = min(start, len(text))
        text = text[:start] + added + text[start + removed :]
        assert tree.text() == text and tree.tokens == len(encode(TOKENIZER, text)) and tree.chars == len(text)


def test_edit_counts_of_odd_rows(spark):
    schema = "doc_id long, text string, edits array<struct<start:int,removed:int,added:string>>"
    rows = [(1, None, None), (2, "", [(0, 9, "new text")]), (3, "old text", [None, (None, None, None)])]
    got = {r["doc_id"]: r for r in edit_counts.count_after_edits(spark.createDataFrame(rows, schema), TOKENIZER).collect()}
    assert (got[1]["tokens"], got[1]["edited_tokens"]) == (0, 0)
    assert got[2]["edited_tokens"] == 2 and got[3]["edited_tokens"] == got[3]["tokens"] == 2


def test_chats_come_back_from_their_format(spark):
    # Made-up turns that imitate the template's own strings.
    turns = [
        (1, 1, "assistant", r"\l </turn> ok <turn user>"), (1, 0, "user", "a\nb"), (1, 2, "assistant", None),
        (2, 0, None, "é" * 40000), (2, 0, None, "é" * 40000), (None, 0, "user", "x"), (3, None, "us>er", ""),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.format_chats(frame).collect()}
    assert chat_format.parse(got[1]["formatted"]) == [("user", "a\nb"), ("assistant", turns[0][3]), ("assistant", "")]
    assert chat_format.learned_text(got[1]["formatted"], got[1]["loss_start"], got[1]["loss_end"]) == turns[0][3]
    assert chat_format.parse(got[2]["formatted"]) == [("", "é" * 40000)] * 2
    assert chat_format.parse(got[3]["formatted"]) == [("us>er", "")] and len(got) == 4
    assert chat_format.format_chats(frame.limit(0)).count() == 0


# Made-up pages.
PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; title</h1><p>One  <b>bold</b> word
more<br>next<script>var a = "</p>";</script></p><div class="comments"><p>First!</p></div></article>
<form><label>Mail</label></form><aside>More</aside><footer>end</footer></body></html>"""


@pytest.mark.parametrize("url", ["http://a.example/1", None])
def test_marked_article_is_taken_without_what_surrounds_it(spark, url):
    rows = [(1, url, PAGE), (2, url, None), (3, url, ""), (4, url, "plain < text"), (1, url, PAGE)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [
        (1, "Head & title\nOne bold word more\nnext"), (1, "Head & title\nOne bold word more\nnext"),
        (2, ""), (3, ""), (4, "plain < text"),
    ]


def test_text_repeated_over_a_host_is_taken_out_of_unmarked_pages(spark):
    chrome = "<div>Read all our news every day here</div>"
    rows = [(i, "http://b.example/x", f"{chrome}<p>Story {i} tells of item{i} and place{i}</p>{chrome}") for i in range(20)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i} tells of item{i} and place{i}" for i in range(20)}


def test_a_phrase_that_many_articles_use_stays_in_their_text(spark):
    texts = [f"Story{i} by name{i} says at the end of the day item{i} beats place{i} near town{i} since year{i}" for i in range(20)]
    rows = [(i, "http://b.example/x", f"<p>{text}</p>") for i, text in enumerate(texts)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict(enumerate(texts))


def test_a_menu_on_few_pages_of_a_large_host_is_taken_out(spark):
    # 3 of 400 pages have the menu, far fewer than one for each group of pages.
    menu = "<div>Chess results and tables of the local league</div>"
    rows = [(i, "http://b.example/x", f"<p>Story{i} tells of item{i} and place{i}</p>{menu if i % 150 == 7 else ''}") for i in range(400)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story{i} tells of item{i} and place{i}" for i in range(400)}


def test_an_article_under_several_addresses_keeps_its_text(spark):
    rows = [(i, f"http://b.example/x?{i}", "<p>One story that is found under all of these addresses</p>") for i in range(200)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {"One story that is found under all of these addresses"} and len(got) == 200


def test_text_that_many_marked_articles_share_stays_in_them(spark):
    texts = [f"Story{i} tells of item{i}\nWrite to us if you like this story" for i in range(100)]
    rows = [(i, f"http://b.example/{i}", f"<b>{i}</b><article><p>{t.replace(chr(10), '<p>')}</article>") for i, t in enumerate(texts)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict(enumerate(texts))


def test_a_notice_inside_most_marked_articles_of_a_host_is_taken_out(spark):
    # Every article has the notice; a third of them share a passage.
    notice = "Write to us if you like this story"
    passage = "It was the longest and coldest winter that anyone could remember"
    own = [f"Story{i} tells at length of item{i} and place{i} where name{i} met other{i} in year{i}" for i in range(150)]
    texts = [f"{text}\n{passage}" if i % 3 == 0 else text for i, text in enumerate(own)]
    rows = [(i, f"http://b.example/{i}", f"<article><p>{t.replace(chr(10), '<p>')}<p>{notice}</article>") for i, t in enumerate(texts)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict(enumerate(texts))


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="site has-sidebar"><article>Real <b>text</b></article></div>', ["Real text"]),
        ('<article class="post comments-open">Real</article><aside><article>Card</article></aside>', ["Real"]),
        ('<article><p class="share">Share this<p>Real<ul><li class="ad">Ad<li>item</ul></article>', ["Real", "item"]),
        ('<article><section id="privacy">a</section><p id="related-work">b</p><p class="related">no</p></article>', ["a", "b"]),
        ('<div class="sidebar"><article>all there is</article></div>', ["all there is"]),
        ('<main><p>t</p><section class="comments"><article>c</article></section></main>', ["t"]),
        ("""<article><a title="x>y" href='a>b'>l</a> 1 < 2 &amp; &lt;b> <p>it"s</article>""", ["l 1 < 2 & <b>", 'it"s']),
        ("<article><table><tr><td class=ad>x<td>y<tr><th>z</table>w</article>", ["y", "z", "w"]),
    ],
)
def test_markup_declares_what_is_no_part_of_an_article(page, text):
    assert html_text.page_blocks(page) == (True, text)


@pytest.mark.parametrize("part", ["<a ", '<a "', '<a ">"', "<p><b>", "</i><i>", "<li><div>", "<!-- "])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(n):
        start = time.process_time()
        html_text.page_blocks(part * n)
        return time.process_time() - start

    assert seconds(100_000) < 0.2 + 40 * seconds(10_000)


def test_long_white_space_is_encoded_like_any_other():
    plain = Tokenizer.from_file(TOKENIZER)
    for space in (" ", "\n", " \n\u3000", "\t "):
        for text in (space * 30_000, f"a{space * 30_000}b {space * 20_000}", f"{space * 51_000}\n1"):
            assert encode(TOKENIZER, text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(encode(TOKENIZER, "a" + " " * 1_000_000 + "b")) == 1_000_001
