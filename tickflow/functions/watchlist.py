"""Watchlist text splitting with the poller's rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.numbers import strip_control


def watchlist_items(text: Column) -> Column:
    """ARRAY of trimmed items of a comma-separated watchlist text.

    Splits at every comma and drops trailing empty items before trimming, as
    Java's ``String.split`` does: a text of only commas has no items, an
    empty text has one empty item, a null text has none.  Inner empty items
    and repeats stay; each item loses characters up to U+0020 at both ends.
    """
    only_commas = text.rlike(r"^,+\z")
    parts = F.split(F.regexp_replace(text, r",+\z", ""), ",")
    items = F.transform(parts, lambda item: strip_control(item))
    return F.when(text.isNull() | only_commas, F.array().cast("array<string>")).otherwise(items)
