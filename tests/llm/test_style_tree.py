from __future__ import annotations

import html
import math
import re

import pytest

from millrace.llm import queries
from millrace.llm.page_outline import parse_outline
from millrace.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    outline_pages,
    build_site_style_tree,
)
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import to_multiset, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def collect_page_texts(spark, pages, pruning=PruningConfig()):
    pages_df = with_conflicting_columns(
        table(spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA)
    )
    result = collect_by_id(extract_main_text(pages_df, pruning))
    return [result[n].text for n in range(len(pages))]


def get_text_blocks(page):
    return [
        text
        for _, text in sorted(
            block for node in parse_outline(page) for block in node[-1]
        )
    ]


def make_plain_page(number, slogan="Everything about rivers and their mills"):
    """Build a page with no tags or classes marking boilerplate. The last subtree varies slightly per page."""
    return f"""<div><div><a>Home</a></div><div><a>Archive</a></div></div><div>{slogan}</div>
        <div><p>{generate_text(number, 60)}<p>A refrain.<p>{generate_text(-number - 1000, 40)}</div>
        <div><div>{generate_text(77, 50, "bb")}</div><div>visitor {number}</div></div>"""


def article(number):
    return f"{generate_text(number, 60)} A refrain. {generate_text(-number - 1000, 40)}"


@pytest.mark.parametrize("page_count", [2, 400])
def test_entropy_removes_boilerplate_without_markup_hints(any_session, page_count):
    urls = ["https://Mills.example/", "http://user@mills.example:80/x?y"]
    pages = [(urls[n % 2], make_plain_page(n)) for n in range(page_count)]
    result = collect_page_texts(any_session, pages, PruningConfig(use_markup=False))
    assert result == [article(n) for n in range(page_count)]


def test_detects_boilerplate_per_host(spark):
    pages = [
        *((f"https://a.example/{n}", make_plain_page(n)) for n in range(3)),
        *(
            (f"https://b.example/{n}", make_plain_page(n, f"headline {n}"))
            for n in range(3)
        ),
        *(
            (url, make_plain_page(n))
            for n, url in enumerate(["https://c.example", None, None, "junk"])
        ),
    ]
    result = collect_page_texts(spark, pages)
    assert result[:6] == [
        *map(article, range(3)),
        *(f"headline {n} {article(n)}" for n in range(3)),
    ]
    assert result[6:] == [
        " ".join(get_text_blocks(make_plain_page(n))) for n in range(4)
    ]


def test_importance_equals_style_and_sentence_entropy(spark):
    bodies = ["aaaa<p></p>", "aaaa<p></p>", "bbbb<ul></ul>", "cccc<ol></ol>"]
    rows = [
        (n, "//site", f"<section>{body}</section>") for n, body in enumerate(bodies)
    ]
    section = (
        build_site_style_tree(outline_pages(table(spark, rows, PAGES_SCHEMA)))
        .filter("chars > 0")
        .first()
    )
    style_entropy = -sum(prob * math.log(prob, 4) for prob in (0.5, 0.25, 0.25))
    assert section[1:] == pytest.approx(
        (4, 3, 4, style_entropy, 1 - 0.5 * math.log(2, 4))
    )


def make_semantic_page(number, story_id):
    return f"""<html><head><title>T</title><script>"</p>"</script></head><body class="has-sidebar">
        <form><header><h1>Site</h1></header><nav><li>Home<li>News</nav>
        <div class="cookieNotice">Accept</div><div class="content-sidebar-wrap">
        <article><header><h1>Story {story_id}</h1></header><p>{generate_text(story_id, 50)}
        <div class="ad">{generate_text(number + 50, 9)}</div><div>Please tell your friends</div></article>
        <aside>{generate_text(number + 60, 20)}</aside></div><div>{generate_text(number + 70, 12)}</div>
        <div id="comments"><article>{generate_text(number + 80, 300)}</article></div>
        <footer>&copy; us</footer></form>"""


def test_markup_hints_remove_boilerplate_when_entropy_is_inconclusive(spark):
    pages = [
        ("//alone", make_semantic_page(0, 0)),
        *(("//copies", make_semantic_page(n, 1)) for n in range(9)),
        *(("//large", make_semantic_page(n, n)) for n in range(9)),
    ]
    stories = [f"Story {n} {generate_text(n, 50)}" for n in range(9)]
    stories_with_boilerplate = [
        f"{story} Please tell your friends" for story in [stories[0], *[stories[1]] * 9]
    ]
    assert collect_page_texts(spark, pages) == stories_with_boilerplate + stories


def test_keeps_content_with_modifier_classes_and_removes_inline_ads(spark):
    cases = {
        '<article class="post comments-open"><h1>Mills</h1><p>turn</article>': "Mills turn",
        '<div class="sidebar-layout"><article><p>weir</article><aside>more</aside></div>': "weir",
        '<div class="layout-sidebar"><p>race</p><div class="menu menu-open">Home</div>': "race",
        '<article><p>up <a class="ad">Buy <b>now</b></a> <a>and</a> down</article>': "up and down",
        '<article><p>a <span class="promo"><span>new</span> offer</span> b</article>': "a b",
        "<article><p>a <span hidden><span>not</span> shown</span>b</article>": "a b",
        '<article><p>a <span class="promo">left open<p>b</article>': "a b",
        '<article><pre>x <span class="comment"># why</span></pre></article>': "x # why",
    }
    assert collect_page_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a&amp;b &lt;c&gt;&#233;&nbsp; \n d</p>", ["a&b <c>é d"]),
        (
            "<p><b>un</b>broken<br>line<p>b<div>c</div>d",
            ["unbroken line", "b", "c", "d"],
        ),
        ("a<script>x</p></script><style>y</style><!-- z -->b", ["ab"]),
        ("<p>a <span hidden>b</span><i style='display: none'>c</i>d", ["a d"]),
        ("<ul><li>a<li><p>b<li>c</ul></div></span>d", ["a", "b", "c", "d"]),
        # Synthetic, deliberately malformed HTML.
        ("\ufeff<![bogus[ x ]]>1 < 2 &#" + "9" * 5000 + ";<a href='", ["1 < 2 \ufffd"]),
        ("AT&T", ["AT&T"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_text_blocks(page, blocks):
    assert get_text_blocks(page) == blocks


def test_handles_edge_case_pages_duplicate_rows_and_empty_input(spark):
    long_text = generate_text(1, 250_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "//a", f"<p>{long_text}"),
        *[(3, "//b", "<p>x")] * 2,
    ]
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "//a", long_text),
        *[(3, "//b", "x")] * 2,
    ]
    result = extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert to_multiset(result) == to_multiset(expected)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_query_extracts_articles_from_sample_data(spark, data_root, scale):
    result = collect_by_id(queries.page_main_texts(spark, str(data_root / scale)))
    pages = spark.read.parquet(str(data_root / scale / "pages.parquet")).collect()
    assert len(result) == len(pages)
    for page in pages:
        markup = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        assert result[page.page_id][1:4] == (page.url, text, len(text))
