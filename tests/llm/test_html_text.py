"""Tests for main text extraction from synthetic pages with various layouts."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns, words
from tillbook.llm.html_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
    find_dense_ranges,
)

FIRST, SECOND, ASIDE = (" ".join(words(count, count)) for count in (60, 50, 25))
LINKS = "".join(f"<li><a href='/{word}'>{word}</a>" for word in words(40, "menu"))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
PAGE_LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>var a = "</p><p>{ASIDE}";</script></head>
        <header>{ASIDE}</header><nav>{LINKS}</nav><article>{BODY}<form>{ASIDE}</form></article>
        <aside>{FIRST * 3}</aside><footer>{ASIDE}</footer>""",
    "named": f"""<body class="comments-open"><div id="cookieNotice">{FIRST}</div>
        <div class="post has-sidebar">{BODY}</div><div class="comments"><p>{FIRST * 3}</div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div>{ASIDE}</div><div>{BODY}</div>
        <div><div><b>Reader</b><p>{ASIDE}</p></div></div><div>&copy; Site</div>""",
    "table": f"<table><tr><td><p>{ASIDE}<td>{BODY}<tr><td>Imprint</table>",
    "interrupted": "<main>"
    + BODY.replace(
        "<p>Short", f"<div class=ad>{ASIDE}</div><p hidden>x</p><!-- <p>y --><p>Short"
    ),
    "divisions": "<div>" + BODY.replace("p>", "div>") + f"</div><div><p>{ASIDE}</div>",
    "sections": f"<section>{BODY}</section><section><p>{ASIDE}</p></section>",
    "teasers": f"<div>{BODY}</div>" + f"<article><p>{ASIDE}</p></article>" * 2,
    "lone_teaser": f"<div>{BODY}</div><article><p>{ASIDE}</p></article>",
    "lone_teaser_above": f"<article><h3>Next</h3><p>{ASIDE}.</p></article><div>{BODY}</div>",
    "lone_teaser_in_main": f"<main><div>{BODY}</div><article><p>{ASIDE}.</p></article></main>",
    "lone_teaser_within": "<div>"
    + BODY.replace("<p>End", f"<article>{ASIDE}</article><p>End"),
    "commented": f"""<main><article>{BODY}<p><a>Share</a> &middot; <a>Print</a></article>
        <div><p>{FIRST * 3}</div></main>""",
    "misnamed": f"<div class='sidebar-layout'><article>{BODY}</article></div>",
    "misnamed_with_imprint": f"<article class='share-enabled'>{BODY}</article><div>Imprint</div>",
    "misnamed_with_advert": f"""<div class='sidebar-layout'><div>{BODY}<p class=ad>{ASIDE}</div>
        <div class=sidebar>{FIRST * 3}</div></div>""",
    "page_in_a_form": f"""<form><nav>{LINKS}</nav><div>{BODY}</div><label>Search</label>
        <div id=footer>{FIRST}</div></form>""",
    "headline_in_banner": f"<div id=banner><h1>Site</h1><p>Motto</p></div><div>{BODY}</div>",
    "headline_in_notice": f"<div id=consent><h1>Privacy</h1><p>{FIRST}</div><div>{BODY}</div>",
    "nested_comments": f"<article>{BODY}<section><article><p>{FIRST * 3}</article></section>",
    "sibling_comments": f"<article>{BODY}</article><article><h3>Reader</h3><p>{FIRST * 3}",
    "nested_story": f"<article><article>{BODY}</article></article><div>{ASIDE}</div>",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_full_article_without_boilerplate(design):
    assert extract_page_text(PAGE_LAYOUTS[design]) == ARTICLE


@pytest.mark.parametrize(
    "inset", ["<table><tr><td>a<td>b</table>", "<div><p>a<p>b</div>"]
)
def test_nested_block_does_not_truncate_untagged_article(inset):
    html = f"<div><p>{ASIDE}</div><div>{BODY}{inset}<p>Last.</p></div><div><p>Imprint</div>"
    assert extract_page_text(html) == f"{ARTICLE}\na\nb\nLast."


@pytest.mark.parametrize("counts", [(50, 330, 150), (3000, 50, 60), (50, 60, 3000)])
@pytest.mark.parametrize(
    "layout",
    [
        "<section>{}</section><section>{}</section><section>{}</section>",
        "<div>{}</div><div class=ad><p>Buy now.</div><div class=rest>{}{}</div>",
        "<div><div>{}</div></div><div>{}</div><div><div><div>{}</div></div></div>",
        "<div>{}</div><div><section>{}</section><section>{}</section></div>",
        "<section>{}<section>{}</section></section><section><div>{}</div></section>",
    ],
    ids=["sections", "around_an_advert", "wrappers", "grouped_sections", "subsections"],
)
def test_extracts_untagged_article_with_uneven_sections_without_boilerplate(
    layout, counts
):
    lead, middle, ending = (" ".join(words(count, count)) for count in counts)
    article_html = layout.format(
        f"<h1>Title</h1><p>{lead}</p>", f"<p>{middle}</p>", f"<p>{ending}</p>"
    )
    comments = f"<div><b>Reader</b><p>{ASIDE}.</p></div>" * 2
    html = f"<div><p>{ASIDE}.</div>{article_html}<div class=talk>{comments}</div><div>Imprint</div>"
    assert extract_page_text(html) == f"Title\n{lead}\n{middle}\n{ending}"


def test_keeps_article_sections_below_density_threshold():
    parts = [
        "<h1>Title</h1><p>Lead.",
        f"<p>{FIRST}",
        "<p>Short",
        f"<p>{SECOND}",
        "<p>End.",
    ]
    html = "".join(f"<section>{part}</section>" for part in parts)
    assert extract_page_text(html) == f"Title\nLead.\n{FIRST}\nShort\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    ("outside", "inside", "lines"),
    [
        (f"<h1>Title</h1><p>{ASIDE}", f"<p>{FIRST}", ["Title", ASIDE, FIRST]),
        (f"<h2>Title</h2><p>{FIRST}", f"<p>{ASIDE}", ["Title", FIRST, ASIDE]),
        (BODY, f"<h1>Other</h1><p>{ASIDE}", [ARTICLE, "Other", ASIDE]),
        (BODY, f"<p>{ASIDE}<p>More.", [ARTICLE, ASIDE, "More."]),
        (BODY, f"<h3>Next</h3><p>{FIRST}", [ARTICLE, "Next", FIRST]),
    ],
    ids=[
        "lead_outside",
        "no_headline",
        "two_headlines",
        "several_paragraphs",
        "long_paragraph",
    ],
)
def test_keeps_tagged_and_untagged_text_when_main_content_is_ambiguous(
    outside, inside, lines
):
    assert extract_page_text(
        f"<div>{outside}</div><article>{inside}</article>"
    ) == "\n".join(lines)


def test_short_main_element_is_not_treated_as_teaser():
    assert (
        extract_page_text(f"<div>{BODY}</div><main><p>{ASIDE}</main>")
        == f"{ARTICLE}\n{ASIDE}"
    )


def test_drops_banners_and_notices_even_with_headlines():
    assert extract_page_text("<div id=banner><h1>Site</h1><p>Motto</p></div>") == ""
    notice = f"<div id=consent><h1>Privacy</h1><p>{FIRST}</div>"
    assert extract_page_text(f"{notice}<div>{ASIDE}</div>") == ASIDE
    assert extract_page_text(f"{notice}<article>Short.</article>") == "Short."


def test_decodes_entities_and_normalises_whitespace():
    html = "<P title='a>b'> Fish &amp;\n <b>ch</b>ips &lt;p&gt; &#233; 1 < 2<BR>next&nbsp;line"
    assert extract_page_text(html) == "Fish & chips <p> é 1 < 2\nnext line"


def test_dense_range_spans_from_density_rise_to_drop():
    lengths = np.array([30, 0, 0, 0, 5, 100, 0, 0, 4, 0, 0, 0, 30, 30, 30])
    assert find_dense_ranges(lengths, LineBlockConfig()) == [(4, 11), (12, 17)]


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a b='", "<!--", "<script ", "&#9", "9", "<"]
)
def test_parses_long_malformed_markup_without_hanging(piece):
    assert extract_page_text(f"<p>{FIRST} &#" + piece * 100_000).startswith(FIRST)


@given(
    st.lists(
        st.sampled_from(["<", ">", "</", "p", "a ", "article", "=", '"', "&#", "<!--"])
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_handles_edge_case_pages(spark):
    rows = [
        (1, BODY),
        (1, BODY),
        (None, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (4, "<p>😀" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    actual = extract_main_text(pages_df.selectExpr("*", "0 AS text")).collect()
    assert [row.text for row in actual[:5]] == [ARTICLE, ARTICLE, "", "", ""]
    assert actual[5].n_chars == 99_999 and actual[5].key == "mine"
    assert extract_main_text(pages_df.limit(0)).collect() == []
