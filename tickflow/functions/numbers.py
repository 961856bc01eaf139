"""Measure parsing with the rules of Java's ``Double.parseDouble``.

Ticker fields carry numbers as text.  A text is a number when, after
dropping leading and trailing characters up to U+0020, it is an optional
sign followed by a decimal literal (``5.``, ``.5``, ``1e3``, optional
``d``/``f`` suffix), a hexadecimal float (``0x1p3``) or exactly ``NaN`` or
``Infinity``.  Spark's own cast to double accepts more (``inf``, ``nan``,
``infinity`` in any case), so a regular expression guards it first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() removes: every code point up to U+0020.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"

# The grammar of Java floating-point literals, as accepted by Double.parseDouble.
NUMBER_PATTERN = (
    r"^[+-]?("
    r"NaN|Infinity"
    r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
    r")$"
)


def strip_control(text: Column) -> Column:
    """Drop leading and trailing characters with code point up to U+0020."""
    return F.regexp_replace(text, _EDGE, "")


def parse_measure(text: Column) -> Column:
    """Text to DOUBLE, or null when the text is not a Java floating-point literal.

    Overflow gives an infinity (``1e999``); ``NaN`` and ``Infinity`` pass.
    """
    trimmed = strip_control(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
