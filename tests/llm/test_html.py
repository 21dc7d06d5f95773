import pytest

from fleetstream.llm.html import page_texts, visible_text

CASES = {
    "paragraphs": ("<p>One  two\n three<p>four", "One two three\n\nfour"),
    "inline": ("a<b>b</b> <i> c</i>d<br>e", "ab cd\ne"),
    "head": ("<html><head><title>T</title><style>p{}</style><p>x", "x"),
    "scripts": ("<script>if (a < b) '</p>'</script>x<style><!-- p --></style >y", "xy"),
    "comments": ("a<!-- <b> -->b<!doctype html>c<!-->d", "abcd"),
    "entities": ("&lt;b&gt; &amp; &eacute;&nbsp;x", "<b> & é\xa0x"),
    "hidden": ('<div hidden>a</div><div style="color:red;DISPLAY : none">b</div><div>c</div>'
               '<input type=text value=">">', "c"),
    "lists": ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><ol start=9><li>x<li>y</ol>",
              "- a\n- b\n  - c\n- d\n\n9. x\n10. y"),
    "table": ("<table><tr><th>Name<th>Qty<tr><td>pie<td>12<tr><td>long name<td>3</table>end",
              "Name       Qty\npie        12\nlong name  3\n\nend"),
    "cell with lines": ("<table><tr><td>a<br>b<td>c</table>", "a  c\nb"),
    "hidden row": ("<table><tr hidden><td>a<tr><td>b<td hidden>c</table>", "b"),
    "unclosed table": ("<table><tr><td>A</td></tr><p>rest of <b>the</b> page<p>end", "rest of the page\n\nend\n\nA"),
    "form in a table": ("<table><form><tr><td>a<td>b</tr></form><tr><td>c</table>d", "a  b\nc\n\nd"),
    "text between cells": ("x<table>one<tr>two<td>a</td>three<td>b</table>", "xonetwothree\n\na  b"),
    "cells without a row": ("<table><tr><td>a</tr><td>b<td>c</table>", "a\nb  c"),
    "table in a table": ("<table><tr><td>a</tr><table><tr><td>b</table>c", "a\n\nb\n\nc"),
    "template in a table": ("<table><template><tr><td>t</template><tr><td>a</table>", "a"),
    "formula": ("so <math><semantics><mrow><mi>x</mi><mo>&lt;</mo><mn>2</mn></mrow>"
                "<annotation>x \\lt 2</annotation></semantics></math>, thus", "so x<2, thus"),
    "drawing": ("<svg viewBox='0 0 9 9'><title>t</title><defs><text>d</text></defs><desc/><path d='M0'/>"
                "<g><text x=1>Jan</text><text>F<tspan>eb</tspan></text></g><g display=none><text>h</text></g>"
                "<text><![CDATA[a>b]]></text></svg>, end", "Jan Feb a>b, end"),
    "unclosed drawing": ("<svg><defs><g><p>rest<desc>x</desc>", "restx"),
    "page in a drawing": ("<svg><foreignObject><div>a<p>b</div></foreignObject><text>c</svg>d", "a\n\nb\n\ncd"),
    "visible in hidden": ('<div style="visibility:hidden">a<b style="visibility: visible">b</b>c<table><tr><td>d'
                          '<td style="visibility:visible">e</table></div>f', "b\n\n  e\n\nf"),
    "hidden row of a table": ('<table><tr style="visibility:hidden"><td>a<td style="visibility:visible">b'
                              '<tr><td>c<td>d</table>', "   b\nc  d"),
    "options": ("Size <select><option>S<option selected>M</option><option>L</select> or<select><optgroup label=g>"
                "<option>one<option>two</select>, any of <select multiple><option>x<option>y</select>",
                "Size M or one , any of x y"),
    "buttons": ("<input value=typed><input type=Submit value='Go &gt;'><input type=hidden value=h>next", "Go > next"),
    "ruby": ("<ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>", "漢kan"),
    "columns of a cell": ("<table><tr><th colspan=2>Long heading<th>C<tr><td>a<td>b<td>c</table>",
                          "Long heading  C\na  b  c"),
    "rows of a cell": ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>",
                       "a  b  c\n   d  e\nf  g  h"),
    "odd spans": ("<table><tr><td colspan=-1 rowspan=x>a<td colspan=99999999999>b<tr><td rowspan=0>c<td>d</table>",
                  "a  b\nc  d"),
    "preformatted": ("x<pre>a\n  b\n\nc</pre>y", "x\n\na\n  b\n\nc\n\ny"),
    "stray end tags": ("</p>a</div></b>b", "ab"),
    "unclosed": ("<div><b>a</div>b<p title='x", "a\nb"),
    "empty": ("", ""),
    "text only": ("1 < 2 & 3 > 2", "1 < 2 & 3 > 2"),
}


@pytest.mark.parametrize("name", CASES)
def test_rendering(name):
    html, text = CASES[name]
    assert visible_text(html) == text


def test_deep_and_long_pages_are_rendered_whole():
    assert visible_text("<div>" * 50_000 + "x").strip() == "x"
    assert visible_text("<table><tr><td>" * 3000 + "x").strip() == "x"
    assert visible_text("<p>word</p>" * 50_000).count("word") == 50_000
    assert visible_text("<b" + "<" * 100_000 + " a='") is not None


def test_tables_in_deep_pages_lose_no_word():
    for depth in range(500, 516):
        text = visible_text("<div>" * depth + "<table><tr><td>one</td></tr><td>two<p>three</table> four")
        assert sorted(text.split()) == ["four", "one", "three", "two"]


def test_odd_numbers():
    assert visible_text("<ol start='--5'><li>a</ol>") == "1. a"
    assert visible_text(f"<ol start='{'9' * 5000}'><li>a</ol>").endswith(". a")
    assert visible_text(f"&#{'0' * 5000}65; &#{'9' * 5000}; &#x41;") == "A \ufffd A"


def test_unclosed_scripts_take_linear_time():
    assert visible_text("x<script>" + "</script " * 300_000) == "x"


def test_tables_for_layout_stay_in_proportion():
    wide = "<tr><td>" + "w" * 100_000 + "<td>b</tr>" + "<tr><td>a<td>b</tr>" * 1000
    text = visible_text(f"<table>{wide}</table>")
    assert text.split("\n")[1:] == ["a  b"] * 1000 and len(text) < 110_000
    tall = "<td>c" * 500 + "<td>" + "line<br>" * 10_000
    text = visible_text(f"<table><tr>{tall}</table>")
    assert text.count("line") == 10_000 and text.count("c") == 500 and len(text) < 100_000


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None), (2, None, "")],
                                  "page_id long, url string, html string")
    rows = sorted(page_texts(pages.selectExpr("*", "url AS text")).collect(), key=str)
    assert [tuple(r) for r in rows] == [(1, "u", "a"), (1, "u", "a"), (2, None, ""), (None, None, None)]
    assert page_texts(pages.where("false")).count() == 0
    damaged = pages.limit(1).selectExpr("page_id", "url", "CAST(X'3C703E61FF' AS STRING) AS html")
    assert page_texts(damaged).first().text == "a\ufffd"
