"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from floorpulse.llm import queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.html_text import extract_text, extract_main_text

LONG_PARAGRAPH = " ".join(["The pump in the old hall was out of order for a week."] * 4)
SHORT_PARAGRAPH = (
    "It was mended by the night shift, and it has been running without a fault since."
)
KEYWORDS = " ".join(["pumps valves bearings"] * 10)
NAV_MENU_HTML = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'


def to_html_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "page, kept",
    [
        (
            [NAV_MENU_HTML, LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH, NAV_MENU_HTML],
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        ([NAV_MENU_HTML, "Short.", NAV_MENU_HTML, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        (["Login", LONG_PARAGRAPH, "Print"], [LONG_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, "Short.", SHORT_PARAGRAPH, "Print", NAV_MENU_HTML],
            [LONG_PARAGRAPH, "Short.", SHORT_PARAGRAPH],
        ),
        (
            [NAV_MENU_HTML, SHORT_PARAGRAPH, NAV_MENU_HTML, LONG_PARAGRAPH],
            [LONG_PARAGRAPH],
        ),
        (
            [NAV_MENU_HTML, "Login", "<h1>Pump</h1>", "By Sam", LONG_PARAGRAPH],
            ["Pump", "By Sam", LONG_PARAGRAPH],
        ),
        ([KEYWORDS, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        ([NAV_MENU_HTML, SHORT_PARAGRAPH, NAV_MENU_HTML], [SHORT_PARAGRAPH]),
        ([NAV_MENU_HTML, "Short."], []),
    ],
)
def test_classifies_ambiguous_blocks_by_adjacent_blocks(page, kept):
    assert extract_main_text(to_html_paragraphs(*page)) == "\n\n".join(kept)


@pytest.mark.parametrize(
    "opening",
    [
        "nav",
        "aside",
        "footer",
        "form",
        "script",
        "style",
        "div hidden",
        'div style="display: none"',
        'div class="top ad-slot"',
        'div id="cookieNotice"',
        'section class="comments"',
        'div role="complementary"',
    ],
)
def test_removes_boilerplate_elements_containing_prose(opening):
    boilerplate = (
        f"<{opening}><p>{SHORT_PARAGRAPH} {SHORT_PARAGRAPH}</p></{opening.split()[0]}>"
    )
    for page in (
        to_html_paragraphs(LONG_PARAGRAPH, boilerplate),
        f"<article>{LONG_PARAGRAPH}{boilerplate}</article>",
    ):
        assert extract_main_text(page) == LONG_PARAGRAPH


def test_extracts_entire_article_element_and_ignores_outside_text():
    article = f"<article><header><h1>Pump</h1></header>{to_html_paragraphs(KEYWORDS, 'End.')}</article>"
    page = f'<body class="nav-open"><form>{NAV_MENU_HTML}{article}<p>{LONG_PARAGRAPH}</p></form>'
    assert extract_main_text(page) == f"Pump\n\n{KEYWORDS}\n\nEnd."


def test_infers_container_from_title_without_article_tag():
    article = f"<h1>Pump</h1><div>{to_html_paragraphs('By Sam', LONG_PARAGRAPH, KEYWORDS, 'End.')}</div>"
    page = f"<body>{NAV_MENU_HTML}<div>{article}</div><div><p>{SHORT_PARAGRAPH} {SHORT_PARAGRAPH}</p></div><p>Print</p>"
    assert extract_main_text(page).split("\n\n") == [
        "Pump",
        "By Sam",
        LONG_PARAGRAPH,
        KEYWORDS,
        "End.",
    ]
    page_with_intro = f"<body>{NAV_MENU_HTML}<div><h1>Pump</h1><p>{SHORT_PARAGRAPH}</p></div><div>{LONG_PARAGRAPH}</div>"
    assert extract_main_text(page_with_intro).split("\n\n") == [
        "Pump",
        SHORT_PARAGRAPH,
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize("opening", ["form", 'div class="sidebar-left"'])
def test_full_page_wrapper_is_not_boilerplate(opening):
    assert (
        extract_main_text(
            f"<{opening}>{NAV_MENU_HTML}<h1>Pump</h1><p>{LONG_PARAGRAPH}</p>"
        )
        == f"Pump\n\n{LONG_PARAGRAPH}"
    )


def test_ignores_articles_in_sidebars_and_comments():
    other_article = (
        f"<article><h1>Other</h1><p>{SHORT_PARAGRAPH} {SHORT_PARAGRAPH}</p></article>"
    )
    main_article = f'<article class="post comments-open"><h1>Pump</h1><p>{LONG_PARAGRAPH}</p></article>'
    page = f'<main><aside>{other_article}</aside>{main_article}<div id="comments">{other_article}</div></main>'
    assert extract_main_text(page) == f"Pump\n\n{LONG_PARAGRAPH}"


def test_handles_entities_whitespace_and_unclosed_tags():
    page = """<title>T</title><script>var t="</p>";</script><article><p class=ad>Buy
        <p><b>A&amp;B &lt;i&gt;<br>caf&eacute;&#33;<!-- <p>no --><p> un<i>cut</i>&nbsp;\n x """
    assert extract_main_text(page) == "A&B <i> café!\n\nuncut x"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from('< > </ <![ <!-- & &# ; " = / p a li h1 main 55296 x'.split())
    )
)
def test_malformed_html_does_not_raise(parts):
    extract_main_text("<article>" + "".join(parts)).encode()


def test_extract_text_handles_edge_cases(spark):
    deeply_nested_page = "<article>" + "<div>x" * 30_000
    pages = [
        None,
        "",
        "<",
        to_html_paragraphs(LONG_PARAGRAPH),
        to_html_paragraphs(LONG_PARAGRAPH),
        deeply_nested_page,
        f"&#{'9' * 5000};",
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    actual = sorted(extract_text(pages_df.withColumn("text", lit(1))).collect())
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n\n".join("x" * 30_000),
        "",
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        stripped_blocks = (
            block.replace("<br>", " ").replace("<b>", "") for block in blocks
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in stripped_blocks))
        )

    pages = read_corpus(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(expected)
