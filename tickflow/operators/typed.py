"""Metrics-stage parsing of typed ticks, which stops at the first bad measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import parse_measure

STRICT_ORDER = ["price", "ask", "bid", "volume", "size", "rfq_volume"]


def with_strict_measures(typed: DataFrame, parsed: bool = False) -> DataFrame:
    """Replace the six measures by doubles parsed in the fixed order.

    The first measure that is null or does not parse is named in
    ``failed_at``; it and every later measure become null.  With
    ``parsed=True`` the measures are already doubles (null where they do
    not parse) and only the stopping rule is applied.
    """
    values = {m: (F.col(m) if parsed else parse_measure(F.col(m))) for m in STRICT_ORDER}
    staged = typed.withColumns({f"_{m}": values[m] for m in STRICT_ORDER})
    first_bad = F.least(*[F.when(F.col(f"_{m}").isNull(), F.lit(i)) for i, m in enumerate(STRICT_ORDER)])
    staged = staged.withColumn("_first_bad", first_bad)
    cols = {
        m: F.when(F.col("_first_bad").isNull() | (F.col("_first_bad") > F.lit(i)), F.col(f"_{m}"))
        for i, m in enumerate(STRICT_ORDER)
    }
    failed_at = F.when(F.col("_first_bad") == 0, F.lit(STRICT_ORDER[0]))
    for i, m in enumerate(STRICT_ORDER[1:], start=1):
        failed_at = failed_at.when(F.col("_first_bad") == i, F.lit(m))
    cols["failed_at"] = failed_at
    return staged.withColumns(cols).drop("_first_bad", *[f"_{m}" for m in STRICT_ORDER])
