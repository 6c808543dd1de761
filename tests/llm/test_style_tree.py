"""Tests for main text extraction from HTML. All pages are synthetic."""

import random

import pytest

from bellwright.llm.html_layout import Layout
from bellwright.llm.style_tree import extract_main_text
from tests.llm.corpora import table, words

SCHEMA = "page_id BIGINT, url STRING, html STRING"

# No semantic tags or class names distinguish the article from the boilerplate.
UNLABELLED_TEMPLATE = (
    "<body><div class=a><div>Example News, since 1901</div><p>Home</p><p>About</p></div>"
    "<div class=b><div class=c><h1>{title}</h1>{paragraphs}<div class=d>Tell a friend</div></div>"
    "<div class=e>{advert}</div></div><div class=f>"
    + "All rights reserved. " * 100
    + "</div>"
)
COMMENTS_TEMPLATE = (
    "<ul><li><a href=/>{advert}</a></ul><p>{advert}</p>"
    "<div><h1>{title}</h1>{paragraphs}</div><div><div>{paragraphs}</div></div>"
)
LABELLED_TEMPLATE = (
    "<form><div class='page has-sidebar'><header><h1>{advert}</h1></header><nav>{advert}</nav>"
    "<article><header><h1>{title}</h1></header>{paragraphs}<div class='ad-slot'>{advert}</div>"
    "<footer>{advert}</footer></article><aside>{advert}</aside>"
    "<section id=comments><article>{paragraphs}</article></section></div></form>"
)


def generate_page(rng: random.Random, template: str) -> tuple[str, str]:
    sizes = [6, 5, *(rng.randint(3, 60) for _ in range(rng.randint(1, 6)))]
    advert, title, *paragraphs = (" ".join(words(rng, size)) for size in sizes)
    paragraphs_html = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = template.format(title=title, paragraphs=paragraphs_html, advert=advert)
    return html, "\n".join([title, *paragraphs])


def test_removes_boilerplate_and_keeps_articles(spark, either_plan):
    rng = random.Random(1)
    pages_by_host = {
        "hot.example": [generate_page(rng, UNLABELLED_TEMPLATE) for _ in range(60)],
        "small.example": [generate_page(rng, UNLABELLED_TEMPLATE) for _ in range(4)],
        "forum.example": [generate_page(rng, COMMENTS_TEMPLATE) for _ in range(6)],
        "labelled.example": [generate_page(rng, LABELLED_TEMPLATE) for _ in range(5)],
        "single.example": [generate_page(rng, LABELLED_TEMPLATE)],
        "copies.example": [generate_page(rng, LABELLED_TEMPLATE)] * 5,
        "bare-copies.example": [
            generate_page(rng, "<div><h1>{title}</h1>{paragraphs}</div>")
        ]
        * 5,
    }
    pages_by_host["hot.example"] += pages_by_host["hot.example"][:1] * 30
    cases = [
        (f"https://{host}/", *page)
        for host, pages in pages_by_host.items()
        for page in pages
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    extracted = sorted(extract_main_text(table(spark, rows, SCHEMA)).collect())
    assert [row.text for row in extracted] == [article for _, _, article in cases]


def test_removes_boilerplate_from_rare_layout_on_large_host(spark, either_plan):
    rng = random.Random(3)
    common_template = (
        "<div class=g><h1>{title}</h1>{paragraphs}</div><div class=h>Example News</div>"
    )
    pages = [generate_page(rng, UNLABELLED_TEMPLATE) for _ in range(6)]
    pages += [generate_page(rng, common_template) for _ in range(900)]
    rows = [
        (page_id, "https://hot.example/", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    extracted = sorted(extract_main_text(table(spark, rows, SCHEMA)).collect())
    assert [row.text for row in extracted] == [article for _, article in pages]


def test_boilerplate_only_page_is_not_treated_as_duplicate(spark):
    rng = random.Random(4)
    boilerplate = "<div class=a>Example News</div>"
    template = boilerplate + "<div class=b><h1>{title}</h1>{paragraphs}</div>"
    pages = [(boilerplate, ""), *(generate_page(rng, template) for _ in range(8))]
    rows = [
        (page_id, "https://a.example/", html) for page_id, (html, _) in enumerate(pages)
    ]
    extracted = sorted(extract_main_text(table(spark, rows, SCHEMA)).collect())
    assert [row.text for row in extracted] == [article for _, article in pages]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a &amp;lt; <b>b</b>c&#x1F600;<br>d\n e<p> <p>f", ["a &lt; bc😀 d e", "f"]),
        ("<title>t</title><script>x='</p>'</script>a<!-- <p>b -->c<style>p{}", ["ac"]),
        (
            "<div title='a>b'>1 < 2<div>in</div>out</div></div></p>end",
            ["1 < 2", "in", "out", "end"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><a href='",
            list("abcde"),
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=["inline", "unshown", "nested", "unclosed", "deep", "numbers"],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Layout(html, 0).blocks] == blocks


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = " ".join(words(random.Random(2), 300_000))
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "<p>no address", "no address"),
        (None, "not a url", "plain text", "plain text"),
        *[(4, "http://b.example/", "<p>twice", "twice")] * 2,
        (5, "http://a.example/", f"<p>{long_text}", long_text),
    ]
    extracted_df = extract_main_text(table(spark, [row[:3] for row in rows], SCHEMA))
    assert extracted_df.collect() == [
        (page_id, url, text) for page_id, url, _, text in rows
    ]
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0
