"""Tests for main text extraction from synthetic web pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, generate_text
from tests.support import read_table_rows
from triage_prep.llm import jobs, page_differencing
from triage_prep.llm.html_lines import FURNITURE, read_lines
from triage_prep.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from triage_prep.operators import joins

# Synthetic page templates. Only the first three use semantic tags or descriptive class names.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{other}</a></nav><main><article>
        <header><h1>{title}</h1></header><p>{first}</p><div>Read on below</div><p>{second}</p>
        <article><p>{other}</p></article></article><aside>{other}</aside></main>
        <form><label>Mail</label><p>{other}</p></form><footer>{other}</footer>""",
    "named": """<body class=sidebar><div class="cookie-notice">{other}</div><form id=page>
        <div class="left-sidebar layout"><div class=post><h1>{title}</h1><p>{first}
        <div class=ad-slot>{other}</div><p>{second}</div><div id=sidebar><p>{other}</p></div>
        <ol class=comments><li>{other}<li>{other}</ol></div></form>""",
    "teasers": """<a name=top><main><header><h1>{title}</h1></header><div><p>{first}<p>{second}
        </div></main><h2>More news</h2><article><p>{other}</p></article>""",
    "bare": """<div><p>Welcome to the site</p><p>{title}</p><p>{first}</p><p>Subscribe today</p>
        <p>{second}</p><p>All rights reserved</p></div>""",
    "obscure": """<div class=a><a href=/1>{other}</a> | <a href=/2>More</a></div>
        <div class=b>{other}</div><div class=c>We use cookies</div>
        <div class=d><h1>{title}</h1><div class=e>{first}</div><div class=e>{second}</div></div>
        <div class=f><h3>Readers say</h3><p>{other} {other}</p></div>""",
    "tables": """<table><tr><td>Home<br>About us<td><b>{title}</b><br>{first}<br><br>{second}
        <tr><td>Printed on recycled electrons</table>""",
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_content_lines(markup):
    return [line.text for line in read_lines(markup) if line.role != FURNITURE]


def test_decodes_character_references_of_any_length():
    references = (
        f"&#{'0' * 5000}65; &#{'1' * 5000}; &#x{'f' * 5000}; &#128512; &#0; &#66C &#;"
    )
    assert extract_content_lines(f"<p>{references}</p>") == [
        "A \ufffd \ufffd 😀 \ufffd BC &#;"
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_value in enumerate(left):
        for j, right_value in enumerate(right):
            length_if_skipped = max(lengths[i][j + 1], lengths[i + 1][j])
            lengths[i + 1][j + 1] = max(
                length_if_skipped, lengths[i][j] + (left_value == right_value)
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1][-1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<P> a\n b&amp;c &#8364;&lt;p&gt; <b>d</b>e<p>f<br>g",
            ["a b&c €<p> de", "f", "g"],
        ),
        (
            '<script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            '<p title="a>b" class=it\'s>1 < 2 <span hidden>x</span><button>y</button>',
            ["1 < 2"],
        ),
        ("<ul><li class=ad>no<li>yes</ul></div></b><svg/>more", ["yes", "more"]),
        ("kept<script>never closed", ["kept"]),
        pytest.param("<div>" * 20_000 + "deep" + "<a <" * 20_000, ["deep"], id="deep"),
    ],
)
def test_extracts_lines_from_edge_case_markup(markup, lines):
    assert extract_content_lines(markup) == lines


def test_extracts_articles_from_every_template_across_run_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(page_differencing, "RUN_PAGES", 2)
    rows, expected = [], {}
    for host, template in TEMPLATES.items():
        for _ in range(7):
            page_id = len(rows)
            sizes = {"title": 4, "first": 30, "second": 20, "other": 15}
            parts = {
                name: generate_text(f"{page_id}{name}", size)
                for name, size in sizes.items()
            }
            rows.append(
                (
                    page_id,
                    f"https://{host}.example/news/{page_id}",
                    template.format(**parts),
                )
            )
            expected[page_id] = "{title}\n{first}\n{second}".format(**parts)
    result = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert {page_id: row.text for page_id, row in result.items()} == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_diffs_against_nearest_distinct_pages_on_same_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    rows = [
        (0, "http://a.example/blog/1", "<p>blog frame<p>one"),
        (
            1,
            "https://A.example:8080/blog/1?print",
            "<p>blog frame<p>one<nav>printed</nav>",
        ),
        (2, "http://a.example/blog/2#top", "<p>blog frame<p>two"),
        (3, "http://b.example/blog/1", "<p>blog frame<p>three"),
        (4, None, "<p>blog frame<p>four"),
        (5, None, "<p>blog frame<p>five"),
        (6, "http://c.example/", None),
        (7, "http://c.example/menu", "<nav>only a menu</nav>"),
    ]
    rows += [
        (10 + i, f"//d/{i // 3}/{i}", f"<p>in {i // 3}<p>own {i}") for i in range(6)
    ]
    result = (
        extract_main_text(pages(spark, [*rows, rows[0]])).orderBy("page_id").collect()
    )
    unpaired = [f"blog frame\n{word}" for word in ("three", "four", "five")]
    sections = [f"own {i}" for i in range(6)]
    assert [row.text for row in result] == [
        "one",
        "one",
        "one",
        "two",
        *unpaired,
        "",
        "",
        *sections,
    ]


def test_very_long_page_is_not_truncated(spark):
    lines = [f"line {number}" for number in range(30_000)]
    rows = [
        (0, "//a/0", "<p>".join(["top", *lines, "end"])),
        (1, "//a/1", "top<p>short<p>end"),
    ]
    assert collect_by_id(extract_main_text(pages(spark, rows)), "page_id")[
        0
    ].text == "\n".join(lines)


def test_page_texts_match_article_elements(spark, data_dir):
    result = collect_by_id(jobs.page_texts(spark, data_dir), "page_id")
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        assert result[page["page_id"]][1:4] == (page["url"], text, len(text))
