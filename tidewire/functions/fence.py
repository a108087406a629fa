"""An evaluation fence: columns computed once and then referenced, never re-inlined.

The optimizer substitutes a projected expression into every later filter and
projection that references it, so an expensive parse referenced by several
fields would run once per reference.  Passing the row through a one-element
``inline`` generator makes the columns generator outputs, which the optimizer
cannot substitute; everything above the fence reads the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column evaluated once below this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
