"""Tests for main-text extraction and boilerplate removal on synthetic sites."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import queries
from tallyfit.llm.html_blocks import parse_outline
from tallyfit.llm.site_templates import extract_main_text
from tallyfit.session import session_settings
from tallyfit.sources.tables import read_table
from tests.llm.corpus import generate_text
from tests.support import assert_rows, collect_rows, get_sample_data_dir, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
MARKUP_CASES = {
    "<p>a &amp;amp; b&nbsp;&#x263A;\n c<b>d</b> <i>e<p> f<br>g": [
        "a &amp; b ☺ cd e",
        "f",
        "g",
    ],
    '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c --><p>a<span hidden>h</span>b': [
        "ab"
    ],
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f<input></form><footer>f": [
        "a"
    ],
    '<div class="cookieNotice">c</div><div class="shadow has-sidebar">a</div><div role="banner">b</div>': [
        "a"
    ],
    '<form><div class="ad-wrap"><main><h1>t</h1><p>a<div class="ad">x</div><p>b</main></div></form>': [
        "t",
        "a",
        "b",
    ],
    '<p>x<article><header><h1>t</h1></header><p>a</article><div id="comments"><article>long reply': [
        "t",
        "a",
    ],
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>1 < 2": [
        *"abcdef",
        "1 < 2",
    ],
    "<div><p>the real story</div><article>teaser</article>": [
        "the real story",
        "teaser",
    ],
    '<h2 id="related-work">Work</h2><pre>x <span class="comment"># y</span></pre><a class="ad">z': [
        "Work",
        "x # y",
    ],
    "": [],
}


def make_non_semantic_page(host, body):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return f"<div><div><a>Home</a> of {host}</div><div>About</div></div><div>{body}<p>Thanks for reading</div>Imprint"


def extract_page_texts(spark, pages, **options):
    rows = [(i, url, markup) for i, (url, markup) in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(table(spark, PAGE_SCHEMA, *rows), **options).collect()
        )
    ]


@pytest.mark.parametrize(("markup", "expected"), MARKUP_CASES.items())
def test_extracts_content_blocks_from_single_page(markup, expected):
    page = parse_outline(markup)
    assert [page["blocks"][position] for position in page["content"]] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <![ <!-- &# &#xD800; x p h1 nav article main svg li = '".split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_markup(pieces):
    page = parse_outline("".join(pieces))
    assert all(
        0 <= first <= last < len(page["blocks"]) for _, first, last in page["subtrees"]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_boilerplate_removal_is_scoped_to_each_host(spark, broadcast_limit):
    bodies = [generate_text(30, seed) for seed in range(10)]
    pages = [
        (f"https://u@A.test:80/{i}", make_non_semantic_page("a", f"<p>{body}"))
        for i, body in enumerate(bodies[:7])
    ]
    pages += [
        ("http://a.test?q", make_non_semantic_page("a", f"<p>{body}<p>Seldom said"))
        for body in bodies[7:]
    ]
    pages += [("http://b.test/", "<p>Thanks for reading<p>Imprint")]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = extract_page_texts(spark, pages)
    assert actual == [
        *bodies[:7],
        *(f"{body}\nSeldom said" for body in bodies[7:]),
        "Thanks for reading\nImprint",
    ]


def test_removes_non_semantic_menu_with_varying_entries(spark):
    def make_page(i):
        menu = "".join(
            f'<li><a href="/{i}">topic {i} {entry}</a> ' for entry in range(3 + i)
        )
        return f'<ul>{menu}</ul><div><p>story {i}<p><a href="/">source {i}</a><p>end {i}</div>'

    actual = extract_page_texts(
        spark, [("http://a.test/", make_page(i)) for i in range(4)]
    )
    assert actual == [f"story {i}\nsource {i}\nend {i}" for i in range(4)]


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>{menu}</nav><article><p>{story}</p>{own}</article>",
        "<nav>{menu}</nav><main>{own}<p>{story}</main>",
        '<div>{menu}</div><div role="main">{own}<p>{story}</div>',
        "<div>{menu}</div><div><p>{story}</p>{own}</div>",
    ],
)
def test_removes_menu_but_preserves_article_link_list(spark, layout):
    def make_link_list(names):
        return "<ul>{}</ul>".format(
            "".join(f'<li><a href="/">{name}</a>' for name in names)
        )

    pages, expected = [], []
    for i in range(6):
        topics, sources = (
            [f"{kind} {i} {entry}" for entry in range(3)]
            for kind in ("topic", "source")
        )
        pages.append(
            (
                "http://a.test/",
                layout.format(
                    menu=make_link_list(topics),
                    story=f"story {i}",
                    own=make_link_list(sources),
                ),
            )
        )
        expected.append(
            "\n".join(
                [*sources, f"story {i}"]
                if "{own}<p>" in layout
                else [f"story {i}", *sources]
            )
        )
    assert extract_page_texts(spark, pages) == expected


def test_link_list_signature_depends_on_ancestors():
    menu = "<ul>{}</ul>".format('<li><a href="/">x</a>' * 3)
    assert (
        parse_outline(f"<nav>{menu}</nav>")["subtrees"][-1]
        != parse_outline(f"<div>{menu}</div>")["subtrees"][-1]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    bodies = [generate_text(30, seed) for seed in (0, 0, 0, 0, 0, 0, 1, 2)]
    pages = [
        ("http://a.test/", make_non_semantic_page("a", f"<p>{body}") + f"<footer>{i}")
        for i, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages) == bodies


def test_blocks_in_article_tags_are_removed_only_if_on_nearly_all_pages(spark):
    bodies = [f"story {i}" + "\nA common remark" * (i < 4) for i in range(8)]
    pages = [
        (
            "http://a.test/",
            "<article>{}<p>Tell a friend".format(body.replace("\n", "<p>")),
        )
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == bodies


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_section_footers_on_large_hosts_except_inside_article_tags(
    spark, broadcast_limit
):
    section_sizes = {"news": 1000, "sport": 1000, "arts": 999}
    stories = [
        (section, f"{section} story {i}")
        for section, size in section_sizes.items()
        for i in range(size)
    ]
    pages = [
        ("http://a.test/", f"<p>{story}<p>The {section} desk<p>Imprint")
        for section, story in stories
    ]
    expected = [
        story + "\nThe arts desk" * (section == "arts") for section, story in stories
    ]
    pages += [
        pages[0],
        ("http://a.test/", None),
        ("http://a.test/", "<article>Ask<p>The news desk"),
    ]
    pages += [("http://b.test/", "The news desk")]
    expected += [expected[0], "", "Ask\nThe news desk", "The news desk"]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert extract_page_texts(spark, pages) == expected


def test_handles_edge_case_pages(spark):
    long_page = "".join(f"<p>{i}" for i in range(50_000))
    pages = [(None, f"<p>same<p>{i}") for i in range(4)]
    pages += [("::", None), ("", "<div>" * 20_000 + "deep"), ("x", long_page)]
    assert extract_page_texts(spark, pages) == [
        *(f"same\n{i}" for i in range(4)),
        "",
        "deep",
        "\n".join(map(str, range(50_000))),
    ]

    duplicate_pages = table(
        spark,
        f"{PAGE_SCHEMA}, text int, host int, blocks int",
        *[(None, "http://a.test", "<p>a", 1, 2, 3)] * 4,
    )
    assert_rows(
        extract_main_text(duplicate_pages), [(None, "http://a.test", "a", 1, 0)] * 4
    )
    assert_rows(extract_main_text(table(spark, PAGE_SCHEMA)), [])


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_rows(read_table(spark, get_sample_data_dir("sf0.01"), "pages"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    texts = queries.page_texts(spark, get_sample_data_dir("sf0.01"))
    assert_rows(texts.select("page_id", "url", "text", "n_chars"), expected)
    assert texts.filter("n_template_blocks > 0").count() > len(pages) / 2
