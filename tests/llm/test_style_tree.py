"""Tests for page outlines and main-text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.llm import queries
from barlake.llm.page_outline import Outline
from barlake.llm.style_tree import extract_main_text, outline_pages, site_style_tree
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, add_conflicting_columns

# This markup has no semantic hints, so boilerplate can only be detected by comparing pages from the same site.
NON_SEMANTIC_PAGE = """<div>Welcome to the daily gazette, your source of everything</div>
<div><h2>Story {n}</h2><p>{text}</p><p>Said on every page, but within the story.</p></div>
<div><p>All of this belongs to the gazette and its many owners, who keep every right to it.</p><h6>No. {n}</h6></div>"""
SEMANTIC_PAGE = """<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookie-notice">Accept?</div>
<div class="has-sidebar"><article><header><h1>Title {n}</h1></header><p>{text}</p><div class="ad">Buy {n}</div>
<form><label>Mail</label></form></article><aside>Also {n}</aside><div>Unnamed teaser {n}</div></div>
<section class="comments"><article><p>Reader {n} says {text}</p></article></section><footer>Imprint</footer>"""


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a &amp;\n b<br>c&#233;<b>d</b><p><i>&lt;p&gt;", ["a & b céd", "<p>"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<div title="a > b">1 < 2</span></p></div></div>end', ["1 < 2", "end"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            ["one", "two", "a", "b"],
        ),
        ("<p>kept<script>never closed", ["kept"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5_000, ["deep �"]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_malformed_html(markup, blocks):
    assert [text for _, text in Outline("site", markup).blocks] == blocks


def test_node_importance_equals_entropy(spark):
    rows = [
        (n, "http://a.test", f"<div><h1>same</h1>{f'<p>{n}</p>' * (1 + n % 2)}</div>")
        for n in range(4)
    ]
    tree = {
        row.key: row
        for row in site_style_tree(outline_pages(pages(spark, rows))).collect()
    }
    root, div, heading, paragraphs = (
        tree[node.key] for node in Outline("a.test", rows[0][2]).nodes
    )
    assert (root.presentation, div.presentation, div.n_styles) == pytest.approx(
        (0, 0.5, 2)
    )
    assert (heading.content, paragraphs.content) == pytest.approx((0.5 / 5, 4.5 / 5))


def test_removes_boilerplate_and_preserves_articles(spark):
    cases = []
    for n in range(6):
        article_text = (
            f"Story {n}\n\n{prose(n, 20)}\n\nSaid on every page, but within the story."
        )
        cases.append(
            (
                f"https://Gazette.test/{n}",
                NON_SEMANTIC_PAGE.format(n=n, text=prose(n, 20)),
                article_text,
            )
        )
    for n, url in enumerate(
        ["http://blog.test/1", "http://blog.test/2", "http://alone.test", None, "???"]
    ):
        cases.append(
            (url, SEMANTIC_PAGE.format(n=n, text=prose(n)), f"Title {n}\n\n{prose(n)}")
        )
    cases += [("http://copies.test", "<p>The one page.</p>", "The one page.")] * 50
    mirrored_page = SEMANTIC_PAGE.format(n=0, text="Same.")
    cases += [
        ("http://mirror.test", f"{mirrored_page}<nav>{n}</nav>", "Title 0\n\nSame.")
        for n in range(30)
    ]
    cases += [
        ("http://long.test", f"<p>{prose(1, 60_000)}", prose(1, 60_000)),
        ("http://blog.test", None, ""),
    ]
    cases += [(None, "", ""), ("http://menu.test", "<nav>Only a menu</nav>", "")]

    rows = [(i // 2 or None, url, markup) for i, (url, markup, _) in enumerate(cases)]
    expected = [
        (page_id, url, text) for (page_id, url, _), (_, _, text) in zip(rows, cases)
    ]
    assert_same_rows(
        extract_main_text(add_conflicting_columns(pages(spark, rows))), expected
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_article_text(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_text(spark, sample_dir), expected)
