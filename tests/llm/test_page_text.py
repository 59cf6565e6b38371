"""Article text from made-up pages of common layouts, and from malformed ones."""

from __future__ import annotations

import time

import pytest

from helioflux.llm.page_text import extract_pages, main_text

LONG = " ".join(["The quick brown fox jumps over the lazy dog, and then it rests for a while."] * 6)


@pytest.mark.parametrize("page, text", [
    (f'<div class="content-with-sidebar"><p>{LONG}</p></div><div class="sidebar">x</div>', LONG),
    (f'<article><h1 class="article-header">Head</h1><p class="share-price">Up, by 3.</p><p>{LONG}</p></article>',
     f"Head Up, by 3. {LONG}"),
    (f'<article><p title="a hidden gem">gem</p><div><p>{LONG}</p></div><p><a href="x">one link</a></p></article>',
     f"gem {LONG} one link"),
    (f'<div><div><p>{LONG}</p></div><h2>Short</h2><div><p>One sentence of its own, which is not long at all.. ..</p>'
     '</div></div><div class="footer">no</div>', f"{LONG} Short One sentence of its own, which is not long at all.. .."),
    (f'<article><p hidden>no</p><p style="display: none">no</p><p aria-hidden="true">no</p><p>{LONG}</p></article>', LONG),
    ("", ""), (None, ""), ("<p></p>", ""), ("plain, text &amp; more", "plain, text & more")])
def test_layouts(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<a" * 500_000, "<p>x</p><a " + "x" * 1_000_000, '<p class="' + "x y " * 250_000, '<a ">" ' * 140_000, "<!" * 500_000,
    "<section>" * 110_000 + LONG, "<p><div>" * 120_000 + LONG, "<i>" * 140_000 + "</b>" * 140_000, "< " * 500_000 + ">"])
def test_malformed_pages_of_a_megabyte_end_soon(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 30


def test_every_row_has_its_text(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, "u", page, "clash"), (1, "u", page, "clash"), (2, None, None, None), (None, "v", " \n", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_pages(pages).collect()), key=str)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_pages(pages.filter("false")).count() == 0
