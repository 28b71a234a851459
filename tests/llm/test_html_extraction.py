"""Tests for HTML article extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.html_extraction import extract_articles, extract_main_text
from footfall.llm.queries import page_articles
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import to_multiset, make_text

ONE, TWO, NOISE = (
    f"{make_text(seed, 30)}, {make_text(-seed - 9, 20)}." for seed in (1, 2, 3)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\n{TWO}"
LINKS = "<ul>" + f"<li><a href='/'>{NOISE}</a>" * 9 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><footer>{NOISE}",
        f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>Imprint</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
        f"<div>{BODY}</div><div id='userComments'>{f'<article><p>{NOISE}</article>' * 20}</div>",
        f"<article><h1>Title</h1><p>{ONE}<div class='x ad-slot'>{NOISE}</div><p>{TWO}{LINKS}",
        f"<div><h1>Title</h1><div><p>{ONE}</div><aside>{NOISE}</aside><div><p>{TWO}</div></div>",
        f"<article><header><h1>Title</h1><p>By</header><section><div><p>{ONE}</div></section>{TWO}",
        f"<body class='has-sidebar'><form><div>{BODY}</div><div role='alert'>{NOISE}</div></form>",
        f"<div class='cookie-notice'>{NOISE}</div><nav><a href='/'>Never closed<div>{BODY}",
        f"<title>T</title><script>a='</p><p>{NOISE}'</script><!-- <p>x -->{BODY}<p hidden>{NOISE}",
        f"<article>{BODY}<form><p>{NOISE}<button>Go</button></form></article><p>Imprint",
        f"<div class='a'>{NOISE}</div><div class='b'>{BODY}</div><div class='c'><p>{NOISE}</div>",
        f"<div><div><h1>Title</h1></div><div class='entry'><p>{ONE}<p>{TWO}</div></div>",
        f"<div class='post comments-open'>{BODY}</div><ol class='comments'>{f'<li>{NOISE}' * 9}",
        "<div>" * 20_000 + BODY,
    ],
    ids=lambda page: page[:30],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == TEXT


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><h2 id='related-work'> A&nbsp;&amp;amp;\n B </h2><p><b>un</b>broken<br>line"
        "<p>see <a href='/'>this long link</a><ul><li>x &lt; y<li>&#233;</ul>bare"
        "<pre>a  <span class='comment'>b</span></pre><table><tr><td>1<td>2</table></article>"
    )
    blocks = [
        "A &amp; B",
        "unbroken line",
        "see this long link",
        "x < y",
        "é",
        "bare",
        "a b",
    ]
    assert extract_main_text(page).split("\n\n") == [*blocks, "1", "2"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<p> </p> <div> </div> <a <b> </b> <li> <td> <nav> <h1> </h2> <!-- <![x".split(),
                " ",
            ]
            + [
                "<svg/>",
                "</",
                ">",
                "href='",
                "x,",
                "&",
                "&#xD800;",
                "&#" + "9" * 5000,
                "\x00",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_main_text("".join(fragments))
    assert all(
        block == " ".join(block.split())
        for block in text.encode().decode().split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{ONE}" * 5000
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINKS}</nav>"),
        (3, "🙂"),
        (3, "🙂"),
        (4, long_page),
    ]
    pages = create_literal_df(spark, rows, "id long, html string").selectExpr(
        "*", "'mine' AS text"
    )
    expected_texts = ["", "", "", "🙂", "🙂", "\n\n".join([ONE] * 5000)]
    expected = Counter(
        (i, text, len(text)) for (i, _), text in zip(rows, expected_texts)
    )
    assert to_multiset(extract_articles(pages).drop("html")) == expected
    assert extract_articles(pages.limit(0)).collect() == []


def test_sample_page_output_matches_article_element_text(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(page_articles(spark, sample_dir)) == expected
