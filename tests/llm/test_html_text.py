"""Tests for rendering HTML as plain text. The malformed markup is synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import html_text, queries
from loglantern.llm.html_text import render
from tests.building import make_df
from tests.comparing import assert_same_rows, rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<br>four<div>five</div><div>six</div>": (
        "Title\n\nOne two\n\nThree\nfour\n\nfive\nsix"
    ),
    "in<b>line</b> <i> and </i> <a href='x>y'>link</a>, 1 < 2": "inline and link, 1 < 2",
    "<b><p>mis</b>nested</p></div>end": "misnested\n\nend",
    "&lt;b&gt; &amp;amp; &#x41;&copy;&nbsp;&nbsp;z": "<b> &amp; A©  z",
    "a<pre>\n x  <b>y</b>\n\n\tz</pre>b": "a\n\n x  y\n\n\tz\n\nb",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<br>f</ol><li>g</ul>h": (
        "* a\n* b\n  c\n  9. d\n  10. e\n      f\n* g\n\nh"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>": "a\n  b\nc\n\n  d\n  e",
    "<table><caption>Stock<tr><th>Name<th>Count<tr><td>Gooseberry<td align=right>7</table>": (
        "Stock\nName        Count\nGooseberry      7"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f</table>": (
        "a  bb      c\n   d       e\nwide cell  f"
    ),
    "<table><tfoot><td>z<thead><td>a<br>bcd<td><table><td>1<td>2</table></thead>stray</table>": (
        "stray\na    1  2\nbcd\nz"
    ),
    "<head><title>t</title><script>if (a<b) '</p>'</script><p>a<!-- b -->c<style>x</style>": "ac",
    "<p hidden>a<p style='DISPLAY: none !important'>b<p>c<template>d</template>": "c",
    "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>": "b",
    "<style>.x, #y {display:none} @media print {p {display:none}} i {display:block}</style>"
    "<p class='w x'>a<p id=y>b<p>c<i>d</i><p class=x style=display:block>e": "c\nd\n\ne",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<svg><defs/><text>a</text></svg><noscript>b</noscript> <input value=c>d<b": "a d",
    "<ol type=a start=26><li>x<li>y<li type=I>z<li value=0>w</ol>": "z. x\naa. y\nXXVIII. z\n0. w",
    "<ol style='list-style: lower-roman inside' start=1994><li>x<ul><li>y</ul></ol>": (
        "mcmxciv. x\n         * y"
    ),
    "<style>nav ul {list-style-type: none}</style><nav><ul><li>a<li>b</ul></nav><li>c": (
        "a\nb\n\n* c"
    ),
}

# CSS_CASCADE_CASES maps each stylesheet to the letters of this page that remain visible.
STYLED_PAGE = (
    "<body class=js><div class='x y'>a<p id=k lang=en>b<b class=y>c</b></p></div>"
    "<p class=y style=display:block>d"
)
CSS_CASCADE_CASES = {
    "P.y {visibility:hidden}": "abc",
    "div .y {display:none}": "abd",
    "div > .y {display:none}": "abcd",
    "html .js>.x.y * > b {display:none}": "abd",
    "[lang='en'] {display:none} [lang=de], [title] {display:block}": "ad",
    ".y {display:none} .x {display:block}": "abd",
    ".x {display:block} .y {display:none}": "d",
    "#k {display:none} div.x p {display:block}": "ad",
    "p {display:none ! important} #k {display:block}": "a",
    "@media screen {b {display:none} @media (max-width: 9px) {p {display:none}}}": "abd",
    "p:hover, div + p, p::after, div >, [lang^=e], b {display:none}": "abd",
    "} @import 'x'; /* p {display:none} */ b {display:none} p {": "abd",
}

VISIBLE_TAGS = "a b br caption dd div h1 h2 li ol option p pre select table tbody td th tr ul".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("sheet", CSS_CASCADE_CASES)
def test_css_cascade_uses_specificity_then_source_order(sheet):
    assert (
        "".join(render(f"<style>{sheet}</style>{STYLED_PAGE}")[1].split())
        == CSS_CASCADE_CASES[sheet]
    )


@settings(deadline=None, max_examples=300)
@given(st.text("pb.#*[]='\" >,:{}@", max_size=16))
def test_arbitrary_selectors_do_not_raise(selector):
    assert render(f"<style>{selector}{{display:none}}</style>{STYLED_PAGE}")[
        1
    ].endswith("d")


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(
        f"<{slash}{tag}> w{index} " for index, (slash, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td>", "</p>"]
)
def test_deeply_nested_and_wide_pages_preserve_all_text(opening):
    assert render("<table>" + f"{opening}x" * 3000)[1].count("x") == 3000


def test_extract_text_handles_edge_case_rows(spark):
    html_inputs = [
        None,
        "",
        "<title> A &amp;\n B </title>",
        f"a&#{'9' * 5000};\0b",
        "<!-- open",
    ]
    schema = "page_id bigint, url string, html string, text string, page string"
    pages_df = make_df(
        spark, [{"html": markup, "text": "mine"} for markup in html_inputs * 2], schema
    )
    expected = [(None, "")] * 3 + [("A & B", ""), (None, "a�b")]
    assert_same_rows(
        html_text.extract_text(pages_df), [(None, None, *row) for row in expected * 2]
    )
    assert rows(html_text.extract_text(make_df(spark, [], schema))) == []


def test_sample_pages_render_only_body_text(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    texts_df = queries.page_texts(spark, sample_dir)
    joined_rows = rows(texts_df.join(pages_df, "page_id").select("html", "text"))
    assert len(joined_rows) == pages_df.count()
    for page, text in joined_rows:
        body = page.partition("<body>")[2].replace("<li>", "*")
        assert "".join(text.split()) == "".join(
            html.unescape(re.sub("<[^>]*>", "", body)).split()
        )
