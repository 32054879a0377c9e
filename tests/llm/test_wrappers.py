"""Articles found by the pages of a host alone, and pages of odd shapes. All pages are made up."""

import random
import re
import time

import pytest

from vellum.llm.main_text import Place, alignment, extract_main_text

PAGE = ('<html><body><div><div><a href="/">{menu}</a></div></div><div>{advert}</div><div>{article}<div>Read all our terms.</div></div>'
        "<div>{comment}</div><div>All rights reserved by the owner of this site.</div></body></html>")


def made_up_pages(n):
    """Pages without any tag or class that names its purpose, and their articles."""
    draw = random.Random(n)
    words = lambda k: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(k))
    rows, articles = [], {}
    for i in range(n):
        parts = [words(draw.randint(10, 40)) for _ in range(draw.randint(2, 7))]
        page = PAGE.format(menu=words(2), advert=words(4), article="".join(f"<div>{p}</div>" for p in parts), comment=words(5))
        rows.append((i, f"http://h{i % 2}.example/{i}", page, 7))
        articles[i] = "\n".join(parts)
    return rows, articles


def test_the_template_tells_articles_apart(spark):
    rows, articles = made_up_pages(40)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template int").repartition(5)
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "template", "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == articles


@pytest.mark.parametrize("n", [4, 400])
def test_sequences_of_any_length_are_aligned_alike(n):
    places = [Place(f"div part{i}") for i in range(n)]
    assert alignment([places[-1], *places[:-1]], places) == (n - 1, [(i + 1, i) for i in range(n - 1)])


@pytest.mark.parametrize("body", ["<div>" * 5_000 + "deep" + "</div>" * 5_000, "<div>".join(f"row {i}</div>" for i in range(10_001))[:-6],
                                  "<form><input></form>\n" * 5_000 + "<p>deep</p>", "<ul>" * 2_000 + "<li>deep"])
def test_deep_and_wide_pages_take_seconds(spark, body):
    rows = [(i, "http://h.example/", f"<body><p>Page {i}</p>{body}</body>".replace("deep", f"deep{i}").replace("row", f"row{i}")) for i in range(6)]
    begun = time.time()
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert time.time() - begun < 40
    assert all(re.search("deep|row. 9999", r["text"]) for r in found)


def test_no_pages_and_repeated_ones(spark):
    rows = [(1, None, "<p>One</p>"), (1, None, "<p>One</p>"), (None, "no url", ""), (3, "http://h", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", "", "One", "One"]
    assert extract_main_text(pages.limit(0)).count() == 0
