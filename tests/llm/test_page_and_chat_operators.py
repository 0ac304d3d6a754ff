"""Archives, URL verdicts, page texts and chat formatting. All pages and chats here are made up."""

from __future__ import annotations

import re
import time
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from disruptext.llm import chat, main_text, url_filter, warc

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_archives_survive_records_inside_payloads(spark, tmp_path):
    pages = [
        (1, "http://a/", "x" * 3000),
        (2, "u", "a\r\n\r\n" + RECORD * 2 + "tail"),
        (3, None, ""),
        (4, "a\r\nb", "\r\n\r\nWARC/1.1\r\n\r\nWARC/1."),
        (6, "u", "x" * 3000),
        (7, "u", "\r\n\r\n" + RECORD * 3),
        (8, "u", "end\r\n\r\n"),
        (9, "u", "\r\n\r\n" + RECORD[:-4]),
    ] * 3
    path = str(tmp_path / "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, payload string")
    warc.write_warc(warc.assign_types(frame).coalesce(2), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        records = warc.read_warc(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    responses = sorted((int(r["record_id"]), bytes(r["payload"]).decode()) for r in records if r["record_type"] == "response")
    assert responses == sorted((i, p) for i, _, p in pages if i != 1)
    revisits = [r for r in records if r["record_type"] == "revisit"]
    assert [(r["record_id"], r["refers_to"], r["payload_bytes"]) for r in revisits] == [("1", "6", 3000)] * 3


def test_url_rules_and_terms(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    expected = {
        "https://www.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://a.net/es/2#t": ("a.net", "/es/2", "net/es/", "block"),
        "http://casino.org": ("casino.org", "", None, "block"),
        "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
        "http://free-free.org/": ("free-free.org", "/", None, "allow"),
        "http://freedom-betsy.org/": ("freedom-betsy.org", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in expected], "url string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == expected
    assert {r["verdict"] for r in url_filter.judge_urls(pages, strict=(), soft=()).collect()} == {"allow"}


HARMLESS = """
https://shop.org/track?ref=x https://farm.org/free-range https://www.nhs.uk/pills/free-advice https://essex.gov.uk/adult-education
https://nobelprize.org/prizes/winner https://museum.org/nude-paintings/12 https://sussexpost.org/ https://cookies.org/popular-dishes
https://music.org/album/track/7 https://uni.edu/gambling-addiction-help
""".split()
HARMFUL = """
https://pornhub.com/ https://onlinecasino.org/en https://a.org/p%6Frn https://a.org/best%20online+casino https://poker-bonus.net/
https://a.org/Free_Spins/now https://b.org/click?to=free%2Dbets https://payday.org/loans https://ads.tracker.org/b.gif https://casino777.org
""".split()


def test_url_vocabulary_equals_a_plain_search(spark):
    urls = [*HARMLESS, *HARMFUL, "", "%", "%ff%fe", "a" * 100_000 + " casino", "https://a.org/bets-bet-betting"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    verdicts = {r["url"]: r["verdict"] for r in rows}
    assert {u for u in HARMLESS if verdicts[u] != "allow"} == set() == {u for u in HARMFUL if verdicts[u] != "block"}

    def plain(url: str, terms: list[str]) -> int:
        text = re.sub(r"[\W_]+", " ", unquote(url).lower())
        forms = [[f.replace("_", " ") for f in term.split("/")] for term in terms]
        return sum(any(re.search(f"(?<![a-z]){f}(?![a-z])", text) for f in some) for some in forms)

    for r in rows:
        assert (r["strict_hits"], r["soft_hits"]) == (plain(r["url"], url_filter.STRICT), plain(r["url"], url_filter.SOFT)), r["url"][:80]
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A &amp; B</h1></header><p>First  paragraph
 with <b>bold</b> text.</p><div class="ad">Buy!</div><p>Short.<p>Last one, unclosed &eacute;
<form><input><button>Send</button></form><section id="comments"><p>Nice article, I read all of it with pleasure.</p></section></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    text = "A & B\n\nFirst paragraph with bold text.\n\nShort.\n\nLast one, unclosed é"
    assert main_text.main_text(PAGE) == text
    without_article = PAGE.replace("article>", "div>")
    assert "First paragraph" in main_text.main_text(without_article) and "Buy" not in main_text.main_text(without_article)
    assert main_text.main_text("<article><p>cut off in a ta</p><p cla") == "cut off in a ta"
    assert main_text.main_text("<p>one<br>two</p>" * 3) == "\n\n".join(["one two"] * 3)
    rows = spark.createDataFrame([(None, 1), ("", 1), ("<nav>x</nav>", 1), (PAGE, 1)], "html string, main_text int")
    assert [r["main_text"] for r in main_text.extract_main_text(rows).collect()] == ["", "", "", text]


def test_all_parts_of_an_article_are_kept():
    long, more = "<p>" + "A long story. " * 30 + "</p>", "<p>" + "It goes on. " * 25 + "</p>"
    teaser = "<article><p>" + "Read this too. " * 20 + "</p></article>"
    for page in (f"<div>{long}</div><div>{more}</div>", f"<article>{long}</article><article>{more}</article>", f"<main>{long}{more}{teaser}</main>"):
        text = main_text.main_text(f"<body><nav>Home</nav>{page}</body>")
        assert text.count("A long story.") == 30 and text.count("It goes on.") == 25 and "Home" not in text


def test_layout_names_and_open_heads_hide_nothing():
    story = "<p>" + "A long story. " * 30 + "</p>"
    for start in ("<body><div class='layout has-sidebar'>", "<body><article class='post category-notices'>", "<head><title>No</title><body>", "<head><title>No</title>"):
        assert main_text.main_text(f"<html>{start}{story}") == ("A long story. " * 30).strip()
    for name in ("cookie-notice", "x site-footer", "related-posts", "ad_12", "widget"):
        assert "Buy" not in main_text.main_text(f"<body><div class='{name}'>Buy</div>{story}")


def test_end_tags_may_be_left_out():
    story = "<p>" + "A long story. " * 30
    for start in ("<p class='share'>Share", "<ul><li class=ad>Buy<li>One</ul>", "<dl><dt class=ad>Buy<dd>Two</dl>", "<table><tr><td class=ad>Buy<td>Three</table>"):
        text = main_text.main_text(f"<body><div>{start}{story}")
        assert "A long story." in text and "Buy" not in text and "Share" not in text


def test_furniture_inside_an_article_is_left_out():
    story = "<p>" + "A long story. " * 30 + "</p>"
    for name in ("user-comments", "reader-comments", "comment-body", "newsletter-signup", "ad-slot", "readerComments"):
        assert main_text.main_text(f"<article>{story}<div class='{name}'>Nice, I like it.</div></article>") == ("A long story. " * 30).strip()
    for name in ("my-comments-theme", "page-with-newsletter-box on"):
        assert "A long story." in main_text.main_text(f"<body><div class='{name}'>{story}</div>")


def test_running_text_chooses_the_region(monkeypatch):
    """A page whose markup names nothing: only the ratios tell its menus from its story."""
    links = "<div>" + "".join(f"<div><b><i><a href='/{k}'>Part {k}</a></i></b></div>" for k in range(12)) + "</div>"
    page = f"<body>{links}<div><h2>Title</h2>" + "".join(f"<p>{'Some words of a story. ' * 5}</p>" for _ in range(9)) + f"</div>{links}"
    text = main_text.main_text(page)
    assert text.startswith("Title\n\nSome words") and text.count("story") == 45 and "Part" not in text
    right = main_text.running_text
    monkeypatch.setattr(main_text, "running_text", lambda ratios: ~right(ratios))
    assert "Part" in main_text.main_text(page)


def test_very_long_pages_take_seconds():
    start = time.process_time()
    assert main_text.main_text("<p>Story</p>" + "<div>a" * 100_000).count("a") > 99_000
    assert main_text.main_text("<ul>" + "<li><b>a" * 100_000).count("a") > 99_000
    assert time.process_time() - start < 60


def test_smoothing_and_clusters():
    import numpy as np

    assert np.allclose(main_text.smooth(np.full(9, 4.0)), 4)
    assert main_text.running_text(np.array([1.0, 2, 90, 100, 95, 1])).tolist() == [False, False, True, True, True, False]


@pytest.fixture
def rows(spark):
    tricky = ["\\### assistant: </turn> ok", "\\\\h", "", " ", "\\e###", "### x: y </turn>\n", chat.PROBE]
    data = [(1, k, "user" if k % 2 else "assistant", t) for k, t in enumerate(tricky)]
    data += [(2, None, None, None), (2, 0, "a:b\\c", "first"), (2, 0, "a:b\\c", "first"), (None, 1, "assistant", "alone")]
    return spark.createDataFrame(data, "conv_id long, turn int, role string, text string")


def test_marked_turns_are_read_back(rows):
    found = {r["conv_id"]: [(m["role"], m["text"]) for m in r["messages"]] for r in chat.marked_turns(chat.format_conversations(rows)).collect()}
    one = [(r["role"], r["text"]) for r in rows.where("conv_id = 1").orderBy("turn").collect()]
    assert found == {1: one, 2: [("", ""), ("a:b\\c", "first"), ("a:b\\c", "first")], None: [("assistant", "alone")]}


def test_any_template_is_located_and_rewriting_is_detected(rows):
    def upper(messages):
        return "<<" + "".join(f"[{m['role']}]{m['text']}|" for m in messages)

    def last_only(messages):
        return "".join("..." for _ in messages[:-1]) + "".join(m["text"] for m in messages[-1:])

    for r in chat.format_conversations(rows.where("conv_id = 2"), upper, trained=("a:b\\c",)).collect():
        texts = [r["formatted"][t["text_start"] : t["text_end"]] for t in r["turns"]]
        assert texts == ["", "first", "first"] and [t["trained"] for t in r["turns"]] == [False, True, True]
    rewritten = chat.format_conversations(rows.where("conv_id = 2"), last_only).first()
    assert rewritten["rewrites_history"] and rewritten["turns"] is None
    assert chat.format_conversations(rows.where(F.lit(False))).count() == 0


def test_a_very_long_conversation_takes_seconds():
    messages = [{"role": ("user", "assistant")[k % 2], "text": f"Turn {k} ###"} for k in range(10_000)]
    start = time.process_time()
    found = chat.locate_turns(messages, chat.marked_template, ("assistant",))
    assert time.process_time() - start < 60
    assert found["formatted"] == "".join(chat.marked_template([m]) for m in messages)
    last = found["turns"][-1]
    assert last["trained"] and found["formatted"][last["text_start"] : last["text_end"]] == "Turn 9999 \\h"
