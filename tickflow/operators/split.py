"""Row selection on a computed flag without re-evaluating its inputs.

``DataFrame.filter`` on a column computed by an expensive projection (JSON
decoding, number and time parsing) is pushed below that projection by the
optimizer, which inlines the whole expression into the predicate: every
row is then parsed twice, and the generated code can outgrow the JVM's
method size limit.  The helpers here pass rows through a generator
(``inline`` of a zero- or one-element array of structs).  The optimizer
does not push predicates on a generator's output below it, so parsing
happens once, and later filters on the decoded columns stay after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true; later filters are not pushed below."""
    row = F.struct(*[F.col(c) for c in df.columns])
    rows = F.filter(F.array(row), lambda _: F.coalesce(condition, F.lit(False)))
    return df.select(F.inline(rows))


def settle(df: DataFrame) -> DataFrame:
    """All rows of ``df``; later filters are evaluated on the computed columns."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
