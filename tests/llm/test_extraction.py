"""Test main-text extraction on synthetic HTML pages with different layouts."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import jobs
from counterweight.llm.extraction import extract_content_blocks, main_text
from tests.llm.corpus import apply_column_function
from tests.support import read_arrow

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, its market and its school stood in water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge will stay closed until engineers have seen it."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Great post, really, I mean it! Thanks, and please, please write more of these, soon.</p>"
    * 9
)
TEASER_HTML = "<article><p>Also today: the old bakery on the square opens its doors again after ten years.</p></article>"
LINKS_HTML = "<ul>" + "<li><a href='/'>Another story, worth reading</a>" * 8 + "</ul>"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Flood</h1>
        <p>By a reporter</p></header>{ARTICLE_HTML}<footer>Filed under news.</footer></article><section>{COMMENTS_HTML}</section>
        </main><aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}</footer>""",
    "class names": f"""<div class="cookie-notice">{COMMENTS_HTML}</div><div class="page has-sidebar"><div id=content>
        <h1>Flood</h1><div class="entry"><p>{FIRST_PARAGRAPH}<div class="ad">Buy now, and save!</div><p>{SECOND_PARAGRAPH}</div></div>
        <div id="comments"><article>{COMMENTS_HTML}</article></div></div>""",
    "no hints": f"""<div class=a1>{LINKS_HTML}</div><div class=q>We use cookies.</div><div class=zx><h1>Flood</h1>{ARTICLE_HTML}
        </div><div class=k><div><p>Nice one.</p></div><div><p>Thanks, all.</p></div></div><div>(c) 2020</div>""",
    "long comments without hints": f"<div class=zx><h1>Flood</h1>{ARTICLE_HTML}</div><div class=k><div>{COMMENTS_HTML}</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td class=b><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td class=c>Imprint.</table>",
    "form around all": f"<form><div>{LINKS_HTML}</div><div class=x><h1>Flood</h1>{ARTICLE_HTML}<button>Send</button></div></form>",
    "split article": f"<article><h1>Flood</h1><div><div><p>{FIRST_PARAGRAPH}</div></div>{LINKS_HTML}<section>{SECOND_PARAGRAPH}</section>",
    "names that run together": f"""<article><div class=cookieBar>We use cookies.</div><h1>Flood</h1>
        <div class=commentary>{ARTICLE_HTML}</div><ol class=commentlist><li>{COMMENTS_HTML}</ol></article>""",
    "comments under a heading": f"<main><h1>Flood</h1>{ARTICLE_HTML}<section><h2>9 Comments</h2>{COMMENTS_HTML}</section></main>",
    "comments as microdata": f"<article><h1>Flood</h1>{ARTICLE_HTML}<article itemprop=comment>{COMMENTS_HTML}</article></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Flood, a story</title><body>{LAYOUTS[layout]}"
    assert (
        " ".join(extract_content_blocks(page))
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("headline", ["<h1>Flood</h1>", "<h2>Flood</h2>"])
@pytest.mark.parametrize("container", ["main", "div"])
def test_prefers_long_article_over_teaser(container, headline):
    paragraph = " ".join(
        [
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            FIRST_PARAGRAPH,
        ]
    )
    article_html = f"<{container}>{headline}{f'<p>{paragraph}</p>' * 10}</{container}>"
    assert (
        extract_content_blocks(article_html + TEASER_HTML)
        == extract_content_blocks(TEASER_HTML + article_html)
        == ["Flood", *[paragraph] * 10]
    )


def test_keeps_short_article_with_headline():
    article_html = f"<h1>Flood</h1>{ARTICLE_HTML}"
    for page in (
        f"<main>{article_html}</main>{TEASER_HTML}",
        f"<article>{article_html}</article><div>{COMMENTS_HTML * 99}</div>",
    ):
        assert extract_content_blocks(page)[:3] == [
            "Flood",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
        ]


def test_smoothing_keeps_short_blocks_within_article():
    short_blocks_html = "<h2 id=related-work>Then</h2><ul><li>one<li>two</ul><blockquote><p>Wet</blockquote>"
    short_blocks_html += "<table><tr><td>1<td>2</table>"
    page = f"<div class=top>Hello</div><div class=x>{ARTICLE_HTML}{short_blocks_html}</div>"
    assert extract_content_blocks(page) == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Then",
        "one",
        "two",
        "Wet",
        "1",
        "2",
    ]


def test_keeps_text_before_comments_heading():
    assert extract_content_blocks(f"<div>{ARTICLE_HTML}<h2>Comments</h2></div>")[
        :2
    ] == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a&amp;b &lt;p&gt; &#233;&#x4e2d;&nbsp;&amp;lt; 1 < 2",
            "a&b <p> é中 &lt; 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken<br>line\n\t <a href=x title='a>b'>link</a>.",
            "unbroken line link.",
        ),
        (
            "<p>a<!-- <p>b --><script>x='</p>'</script><style>p{}</style>c<svg><g><text>d</text></g></svg>e",
            "ace",
        ),
        (
            "<p>a<span hidden>b<span>c</span></span> d<div style='display: none'><p>e</div><p>f",
            "a d f",
        ),
        ("<p><b>open<p>next</div></i><p>end <a href='", "open next end"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert " ".join(extract_content_blocks(markup)) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "p div a svg span h1 li td header article form script body br".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [
                    f"<{tag}>",
                    f"</{tag}>",
                    f"<{tag}/>",
                    f"<{tag} hidden href=x>",
                    "Text. ",
                    "<",
                ]
            )
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks("".join(fragments))
    )


def test_main_text_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "plain text",
        f"<nav>{ARTICLE_HTML}</nav>",
        "<div>" * 30_000 + ARTICLE_HTML,
        f"<article>{ARTICLE_HTML * 9000}",
    ] * 2
    article_text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    assert (
        apply_column_function(spark, main_text, pages)
        == ["", "", "plain text", "", article_text, " ".join([article_text] * 9000)] * 2
    )
    assert apply_column_function(spark, main_text, []) == []


def test_page_articles_returns_full_article_text(spark, data):
    expected = []
    for page in read_arrow(data, "pages").to_pylist():
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(
            html.unescape(
                " ".join(
                    fragment.partition(">")[2] for fragment in article_html.split("<")
                )
            ).split()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.page_articles(spark, data).collect()) == sorted(expected)
