from pyspark.sql import functions as F

from tidewire.functions import text as TX
from tidewire.functions.html import main_text
from tidewire.operators.filings import issuer_symbol


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r.o for r in df.select(fn(F.col("t")).alias("o")).collect()]


def test_strip_markup_examples_and_idempotence(spark):
    values = ["<p>A&#39;s</p>  <p>B</p>", "<p>x</p><p>y</p>", "a &nbsp;b", None, "  &amp;lt; ", "&apos;x&apos"]
    once = _apply(spark, TX.strip_markup, values)
    assert once[:4] == ["A's B", "xy", "a b", None]
    assert once[5] == "'x&apos"  # HTML5: apos needs its semicolon
    twice = _apply(spark, TX.strip_markup, once[:4])
    assert twice == once[:4]


def test_page_noise_cleaning(spark):
    out = _apply(spark, lambda c: TX.clean_document(c, "page_noise"),
                 ["Loading... x -- - y reloading loadings", "-" * 60000, "a\n\n  \nb\n"])
    assert out[0] == "xy reloading s"
    assert out[1] == ""
    assert out[2] == "a b"


def test_noise_test_keeps_hyphen_and_space(spark):
    out = _apply(spark, TX.is_noise, ["<b>!</b>", "-", " ", "ok"])
    assert out == [True, False, False, False]


def test_strict_cleaning(spark):
    out = _apply(spark, TX.clean_strict, ["<b>Hi</b>,\tthere!\n\nFine  é"])
    assert out == ["HithereFine"]


def test_issuer_symbol_empty_versus_absent(spark):
    out = _apply(spark, issuer_symbol, ["x<issuerTradingSymbol>AB\n</issuerTradingSymbol>"
                                        "<issuerTradingSymbol>Z</issuerTradingSymbol>",
                                        "<issuerTradingSymbol></issuerTradingSymbol>", "none",
                                        "<issuerTradingSymbol>open"])
    assert out == ["AB\n", "", None, None]


def test_main_text_rules():
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav>N</nav><!-- c -->'
            '<article><h1>Head &amp; x</h1><p>One  two</p><div class="x ad">AD<p>in ad</p></div>'
            '<script>var s="</p>";</script><p>Three<br>four<p>five</article><footer>F</footer></body></html>')
    assert main_text(page) == "Head & x\nOne two\nThree\nfour\nfive"
    assert main_text("<div><span>a</span><b>b</b></div><p>unclosed <i>c") == "ab\nunclosed c"
