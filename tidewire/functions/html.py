"""Main text of an HTML page, as an Arrow-batched pandas UDF.

The standard library's event parser reads each page once.  Elements that
carry no article text are skipped with their content (comments, scripts,
styles, noscript, navigation, header, footer, title and anything whose class
has the token ``ad``); script and style bodies are raw text, so a string like
``"</p>"`` inside a script cannot end it.  An element left open ends where its
parent ends.  Block boundaries start new lines; other tags vanish without a
separator.  Lines are white-space collapsed and trimmed, and empty lines are
dropped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd

from tidewire.functions.udf import vectorized

SKIPPED = frozenset({"script", "style", "noscript", "nav", "header", "footer", "title"})
BLOCKS = frozenset({"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "br", "article", "section"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "param", "source", "track", "wbr"})
_SPACES = re.compile(r"\s+")


class _MainText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []
        self.parts: list[str] = []

    def _skipping(self) -> bool:
        return bool(self.stack) and self.stack[-1][1]

    def handle_starttag(self, tag, attrs):
        skip_here = self._skipping() or tag in SKIPPED or any(
            name == "class" and value and "ad" in value.split() for name, value in attrs)
        if tag in BLOCKS and not self._skipping():
            self.parts.append("\n")
        if tag not in VOID:
            self.stack.append((tag, skip_here))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS and not self._skipping():
            self.parts.append("\n")

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                if tag in BLOCKS and not self._skipping():
                    self.parts.append("\n")
                return

    def handle_data(self, data):
        if not self._skipping():
            self.parts.append(data)


def main_text(page: str | None) -> str | None:
    if page is None:
        return None
    parser = _MainText()
    parser.feed(page)
    parser.close()
    lines = (_SPACES.sub(" ", line).strip() for line in "".join(parser.parts).split("\n"))
    return "\n".join(line for line in lines if line)


@vectorized("string")
def page_text(pages: pd.Series) -> pd.Series:
    """Readable main text of each HTML page."""
    return pages.map(main_text, na_action="ignore")
