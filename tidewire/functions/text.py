"""Text cleaning as Spark column expressions.

Patterns are Java regular expressions written to behave like the Python
patterns the indexing pipelines were specified with: white space is the set
Python's ``str.isspace`` accepts (it includes the no-break space and the
information separators), and ``.`` stops only at ``\\n``.  Only HTML entity
decoding needs Python (``html.unescape`` implements the HTML5 rules); it runs
as an Arrow-batched pandas UDF on just the strings that contain ``&``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.functions.udf import vectorized

# Characters Python treats as white space (str.isspace), as a Java class body.
WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{WS_CHARS}]"
NOT_WS = f"[^{WS_CHARS}]"

TAG = r"<[^>]*>"

# Cleaning presets of the document cleaner, as Java patterns.
# page noise: case-insensitive "loading" at a word start with optional spaces and dots,
#   or runs of " -- - " dash groups (possessive so very long dash runs cannot overflow the stack)
PAGE_NOISE = rf"(?i)\bloading{WS}*\.*{WS}*|(?:{WS}*--{WS}*-{WS}*)++"
# strict: tags, tabs, newline runs, &nbsp; and anything but ASCII letters, digits and white space
STRICT = rf"(?d)<.*?>|\t|\n+|&nbsp;|[^a-zA-Z0-9{WS_CHARS}]"
# noise test: as strict, but hyphens are kept
NOISE_TEST = rf"(?d)<.*?>|\t|\n+|&nbsp;|[^a-zA-Z0-9{WS_CHARS}-]"
# markup only: tags, tabs, newline runs and &nbsp;
MARKUP = r"(?d)<.*?>|\t|\n+|&nbsp;"

PRESETS = {"none": None, "page_noise": PAGE_NOISE, "strict": STRICT, "markup": MARKUP}


def _unescape_value(value):
    return html.unescape(value)


@vectorized("string")
def html_unescape(texts: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric) by the HTML5 rules."""
    return texts.map(_unescape_value, na_action="ignore")


@vectorized("array<string>")
def html_unescape_all(values: pd.Series) -> pd.Series:
    """``html_unescape`` over every element of an array column."""
    def one(arr):
        if arr is None:
            return None
        return [None if v is None else html.unescape(v) for v in arr]
    return values.map(one)


def decode_entities(col: Column) -> Column:
    """Entity-decode only the strings that contain ``&``; the rest never leave the JVM."""
    has_amp = F.instr(col, "&") > 0
    return F.coalesce(html_unescape(F.when(has_amp, col)), col)


def collapse_all_whitespace(col: Column) -> Column:
    """Every white-space run becomes one space."""
    return F.regexp_replace(col, f"{WS}+", " ")


def trim_whitespace(col: Column) -> Column:
    """Trim Python white space (not only spaces) from both ends."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def strip_markup(col: Column) -> Column:
    """Tags removed without separator, entities decoded, white space collapsed and trimmed."""
    no_tags = F.regexp_replace(col, TAG, "")
    return trim_whitespace(collapse_all_whitespace(decode_entities(no_tags)))


def collapse_extra_whitespace(col: Column) -> Column:
    """Runs of two or more white-space characters (newlines included) become one space."""
    return F.regexp_replace(col, f"{WS}{WS}+", " ")


def drop_empty_lines(col: Column) -> Column:
    """Remove lines that are empty or white space only."""
    lines = F.split(col, "\n")
    kept = F.filter(lines, lambda line: ~line.rlike(f"^{WS}*$"))
    return F.when(col.isNull(), None).otherwise(F.array_join(kept, "\n"))


def clean_document(col: Column, preset: str | None = "page_noise",
                   collapse: bool = True, empty_lines: bool = True) -> Column:
    """The indexing cleaner: collapse white space, drop empty lines, remove a pattern, trim."""
    out = col
    if collapse:
        out = collapse_extra_whitespace(out)
    if empty_lines:
        out = drop_empty_lines(out)
    pattern = PRESETS.get(preset, preset) if preset else None
    if pattern:
        out = F.regexp_replace(out, pattern, "")
    return trim_whitespace(out)


def clean_strict(col: Column) -> Column:
    """Filing element cleaning: strict pattern removed, white-space runs collapsed, trimmed."""
    return trim_whitespace(collapse_all_whitespace(F.regexp_replace(col, STRICT, "")))


def is_noise(col: Column) -> Column:
    """True when removing the noise-test pattern leaves exactly the empty string."""
    return F.regexp_replace(col, NOISE_TEST, "") == ""


def decode_utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))
