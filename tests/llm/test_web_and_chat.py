import hashlib
import time

import pytest

from regforge.llm.chat_format import escape, format_conversations, read_back, unescape
from regforge.llm.html_extraction import extract_main_text, main_text
from regforge.llm.url_filter import Rule, judge_urls, split_url

PARAGRAPH = "Some prose, with commas; and a full stop. " * 5


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a>Home</a></nav><article><h1>T&eacute;</h1><p>a<b>b</b>\n c<br>d</article><footer>f</footer>", "Té ab c d"),
    (f"<div class='ad'>Buy</div><div><p>{PARAGRAPH}<p>Short.</div><ul><li>x<li>y</ul>", f"{PARAGRAPH}Short."),
    (f"<main><p>{PARAGRAPH}</p><ul><li>one<li>two</ul><section id=comments><p>{PARAGRAPH}</section></main>",
     f"{PARAGRAPH}one two"),
    ("<article><script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no --><p>yes</p></article>", "yes"),
    ("<article><p title='a > b'>x</p></div></article><aside>no</aside>", "x"),
])
def test_main_text(html, expected):
    assert main_text(html) == expected


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (None, "u", "<p>x</p>", 6), (1, "u", "<p>é</p>", 7)],
                                  "page_id long, url string, html string, text int")
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [
        ("1", "", 0), ("1", "é", 1), ("None", "x", 1)]
    assert extract_main_text(pages.limit(0)).count() == 0


RULES = [Rule("net", "/", "block"), Rule("Example.net", "/en/", "allow"), Rule("example.com", "/de/", "block")]


def test_url_rules_match_brute_force(spark):
    urls = [None, "", "example.net/en/", "http://example.net", "http://example.net/", "HTTP://A.Example.NET/en/x?y#z",
            "https://example.net/EN/", "https://badexample.com/de/", "https://m.example.com/de/1", "x://net?/en/",
            "x://a.b.c.net/q#/", "x://.net/", "x://com/de/"]
    pages = spark.createDataFrame([(k, url, "host") for k, url in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for k, url in enumerate(urls):
        host, path = split_url(url)
        fits = [r for r in RULES if ("." + host).endswith("." + r.host.lower()) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (found[k].host, found[k].path) == (host, path)
        assert (found[k].rule, found[k].verdict) == (
            (best.host.lower() + best.path, best.verdict) if best else (None, "allow")), url
    assert {r.verdict for r in judge_urls(pages, [], default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.parametrize("text", ["", "<|end|>", r"<\|end|>", r"<\\|", "<<||", "<", r"\\", "a<|b<\\"])
def test_escaping_round_trip(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


# The chat turns below are made up for the test.
def test_conversations_read_back(spark):
    turns = [(1, 0, "system", "<|end|>\n"), (1, 1, "user", "Hi"), (1, 2, "assistant", "<|user|>\nHo <"),
             (2, 0, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x"), (None, 5, "a|b\\", "y"),
             *((3, k, ("user", "assistant")[k % 2], "é" * k) for k in range(9000))]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, loss int")
    found = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[c].in_order for c in (1, 2, 3)] == [True, False, True]
    assert read_back(format_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><p>{}</p></body>',
    '<body class="sidebar-right"><div class="menu"><p>Home</p></div><p>{}</p></body>',
    '<article class="post comments-closed"><p>{}</p></article>',
    '<div class="post no-comments"><p>{}</p></div>',
    '<div class="page widget-area"><div class="share">Share</div><main><p>{}</p></main></div>',
    '<svg class="icon" aria-label="a > b"/><p>{}</p>',
    '<svg-icon name="x"></svg-icon><p>{}</p>',
    '<svg-icon class="share"/><p>{}</p><svg><text>drawn</text></svg>',
])
def test_main_text_survives_names_and_drawings_around_it(page):
    text = "The river rose again, and the old bridge held. Nobody had expected it."
    assert main_text(page.format(text)) == text


def test_ratios_alone_drop_a_menu_without_telling_names():
    links = "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(12))
    article = "".join(f"<p>Sentence {k} of the story, told at some length, goes on and on.</p>" for k in range(8))
    page = f"<body><div class='x1'><ul>{links}</ul></div><div class='x2'>{article}</div></body>"
    text = main_text(page)
    assert "Topic" not in text and text.count("Sentence") == 8


@pytest.mark.parametrize("page,length", [
    ("<div>" * 100_000 + "text", 4), ('<a "' * 100_001 + ">x", 1), ("<div>" * 50_000 + "</p>" * 50_000 + "x", 1),
    ("<!--" * 100_000 + ">", 0), ("<ul>" + "<div><li>x" * 50_000, 99_999),
])
def test_odd_pages_take_time_in_proportion_to_their_length(page, length):
    began = time.process_time()
    assert len(main_text(page)) == length
    assert time.process_time() - began < 10
