"""Layout of visible text on made-up pages."""

import time

import pytest

from alertlens.llm.pages import page_texts, visible_text

PAGES = [
    ("<p>One<p>Two <b>bold</b>\n  word<br>next", "One\n\nTwo bold word\nnext"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z", "- a\n- b\n  1. x\n  2. y\n\nz"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>after", "name       n\nlong name  1\n\nafter"),
    ("<head><title>t</title></head><body>a<script>var t='</p>';</script>b<style>p{}</style></body>", "ab"),
    ("<div hidden>no</div><span style='DISPLAY : none'>no<i>no</i></span>yes<p style='visibility:hidden'>no</p>", "yes"),
    ("<pre> a\n   b</pre>", " a\n   b"),
    ("a &amp; b &lt;c&gt; &eacute; 1 < 2", "a & b <c> é 1 < 2"),
    ("x<!-- <p>no --> y<!DOCTYPE html>", "x y"),
    ("text <a href='unended", "text"),
    ("</p></div>stray</b>", "stray"),
    ("<h1>T</h1><div>a</div><div>b</div>", "T\n\na\nb"),
    ("<dl><dt>k<dd>v</dl>", "k\n  v"),
    ("<a href=\"x\"\">one</a> <a href='y'>two</a>", "one two"),
    ("<table><tr><td width=10\">a<td>b</table><p class=don't>c", "a  b\n\nc"),
    ("<a \"b>c</a> <i x=y=\"z>d</i> <i x='1'=\"2>e</i>", "c d e"),
    ("<a title = \"1 > 0\" rel='>'>f</a><a x=>g</a>", "fg"),
    ("<p class=don't hidden>no</p><p class=\"a\"\" style=display:none>no</p><p title='a hidden word'>yes", "yes"),
    ("<html><head><title>T</title><h1>Hi</h1><p>text", "Hi\n\ntext"),
    ("<head><meta charset=utf-8><style>p{}</style>\n text <b>and</b> more<title>no</title>", "text and more"),
    ("<head hidden><link rel=x><noframes>no</noframes><template><p>no</p></template><div>a</div></head>b", "a\nb"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>aaaa<td>bb<td>dd</table>", "both      c\naaaa  bb  dd"),
    ("<table><tr><td rowspan=2>two<td>a<tr><td>b<tr><td>x<td>c</table>", "two  a\n     b\nx    c"),
    ("<table><tr><td>a<td>" + "w" * 50 + "<td>b<tr><td>c<td>d<td>e</table>", "a  " + "w" * 50 + "  b\nc  d  e"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>!", "yes\n!"),
    ("<i style=visibility:hidden>no <b style=visibility:visible>yes</b> no</i>!", "yes!"),
    ("<div style='visibility:hidden;display:none'><p style='visibility:visible'>no</p></div>x", "x"),
    ("", ""), (None, None),
]


@pytest.mark.parametrize("html,text", PAGES)
def test_layout(html, text):
    assert visible_text(html) == text


def test_deep_long_and_broken_pages_end_soon():
    began = time.time()
    visible_text("<div>" * 50_000 + "x" + "</div>" * 50_000)
    visible_text("<a \"" * 50_000)
    visible_text("<b>" * 50_000 + "<p>" * 20_000 + "y" * 10**6)
    assert time.time() - began < 20


def test_texts_stay_in_proportion_to_their_pages():
    spans = "<tr><td rowspan=9999 colspan=100>a" * 30 + "<tr><td>x<td colspan=1000>y<td>z" * 3000
    cell = "<td>" + "<br>".join("ab" for _ in range(20_000))
    pages = ["<tr><td>" + "w" * 20_000 + "<tr><td>a<td>b" * 2000, spans, "<td>" + "<td>".join(["word" * 5] * 200) + cell,
             "<blockquote>x" * 20_000, "<ul><li>x" * 20_000, "<dl><dd>" * 5000 + "a<br>" * 20_000]
    for page in pages:
        began = time.time()
        text = visible_text("<table>" + page if "<t" in page else page)
        assert len(text) < 25 * len(page) and time.time() - began < 10


def test_every_stored_page_has_its_words(spark, data_root):
    rows = page_texts(spark.read.parquet(f"{data_root}/odd/pages.parquet")).collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/odd/pages.parquet").count()
    assert not any(tag in (r.text or "") for r in rows for tag in ("<p>", "track(", "margin:0"))
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string, text int")).count() == 0
