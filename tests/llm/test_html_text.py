"""Pages whose article is hard to tell from what surrounds it. All pages are made up."""

from __future__ import annotations

import pytest

from blotter.llm.html_text import main_text

LONG = "A sentence of the article with a good many words in it. " * 8
LINKS = "".join(f"<li><a href=/{i}>Read more number {i}</a></li>" for i in range(12))


@pytest.mark.parametrize("html, text", [
    (f"<body><form action=/><h1>Title</h1><div><p>{LONG}</p><p>End.</p></div><input name=x></form></body>", f"Title {LONG}End."),
    (f"<body><article><p>{LONG}</p><form><label>Your mail</label><button>Send</button></form></article></body>", LONG),
    (f"<body><div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><h2>Next</h2><p>Short.</p></div><p>Bye.</p></div></body>", f"Title {LONG}{LONG}Next Short. Bye."),
    (f"<body><ul>{LINKS}</ul><div><h1>Title</h1><div><p>{LONG}</p></div></div><div><ul>{LINKS}</ul></div></body>", f"Title {LONG}"),
    ("<body><form><input></form></body>", ""),
    (None, ""),
], ids=["page in a form", "form in an article", "sections", "lists of links", "only a form", "null"])
def test_whole_article_and_nothing_else(html, text):
    assert main_text(html) == text.strip()


def test_repeated_and_unclosed_blocks():
    assert main_text(f"<p>{LONG}<p>{LONG}<div><b>End") == f"{LONG}{LONG}End"
