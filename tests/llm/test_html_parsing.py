"""Pages with missing end tags, made up for the tests."""

from __future__ import annotations

import time

import pytest

from patronage.llm import html_extraction

ARTICLE = "".join(f"<p>This is paragraph {k} of the article, with enough words in it to matter to anyone.</p>" for k in range(5))


@pytest.fixture(scope="module")
def model():
    return html_extraction.fit_page_model()


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><article>{}</article>",  # no end of the head, no body
    "<html><body><button>Menu<article>{}</article></body>",
    "<html><body><noscript>On<article>{}</article></body>",
    "<body><div><button>Menu</div><article>{}</article><div><button>Top</button></div>",  # ends with the element around it
    "<body><div><svg><g><div>z</div></g></svg></div><article>{}</article><!-- <p>left open</p>",
])
def test_unclosed_elements_hide_no_article(model, page):
    text = html_extraction.main_texts(model, [page.format(ARTICLE)])[0]
    assert text.count("\n") == 4 and text.startswith("This is paragraph 0") and text.endswith("anyone.")


@pytest.mark.parametrize("piece", ["<x>", "<p><b>", "</i>", "<button>", "<a \"", "<!"])
def test_parsing_time_grows_with_the_page(piece):
    begun = time.perf_counter()
    html_extraction.parse_page(piece * 50_000 + ">")
    assert time.perf_counter() - begun < 15  # an hour if each tag looked at all others
