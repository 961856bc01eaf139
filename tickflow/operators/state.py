"""Pair state: the latest price, quote, volume, size, RFQ volume and spread per pair.

All state operators work on an *update* frame with one row per tick:

* ``pair`` and ``_key``, a scalar that orders the ticks of a pair by arrival;
* ``price``, ``ask``, ``bid``, ``volume``, ``size``: the value the tick writes,
  or null when the tick leaves that measure alone;
* ``complete``: whether the tick also writes ``rfq_volume`` and ``spread``
  (which are null otherwise).

A pair gets state at its first complete tick.  After that, each measure
holds the value of the latest tick that wrote it, and ``rfq_volume`` and
``spread`` those of the latest complete tick, so a partial tick leaves the
spread stale.  The latest arrival wins whatever its exchange time.

Because "latest writer wins" is associative, the fold is a hash aggregate
of ``max_by`` over the arrival key: partial aggregates are formed map side,
so a pair holding a third of all ticks costs one small row per task, and
repeated rows change nothing.  The history and sampling operators use the
same per-chunk summaries and carry them forward over time chunks, so no
single task sorts all ticks of a hot pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["price", "ask", "bid", "volume", "size"]
STATE_COLUMNS = ["pair", "price", "ask", "bid", "volume", "size", "rfq_volume", "spread"]
WRITTEN = [*MEASURES, "rfq_volume", "spread"]
DEFAULT_CHUNK_SECONDS = 3600


def updates_from_strict(typed: DataFrame, key: Column) -> DataFrame:
    """Update rows from typed ticks parsed in the metrics stage's strict order."""
    complete = F.col("failed_at").isNull()
    return typed.withColumns(
        {
            "_key": key,
            "complete": complete,
            "rfq_volume": F.when(complete, F.col("rfq_volume")),
            "spread": F.when(complete, F.col("ask") - F.col("bid")),
        }
    )


def updates_from_accepted(ticks: DataFrame, key: Column) -> DataFrame:
    """Update rows from accepted ticks: complete exactly when rfq_volume is present."""
    complete = F.col("rfq_volume").isNotNull()
    return ticks.withColumns(
        {
            "_key": key,
            "complete": complete,
            "spread": F.when(complete, F.col("ask") - F.col("bid")),
        }
    )


def _last_written(key: Column) -> list[Column]:
    """Per written column, the value of the latest row that wrote it."""
    aggs = [F.max_by(m, F.when(F.col(m).isNotNull(), key)).alias(m) for m in MEASURES]
    aggs += [F.max_by(c, F.when(F.col("complete"), key)).alias(c) for c in ("rfq_volume", "spread")]
    aggs.append(F.max(F.col("complete")).alias("registered"))
    return aggs


def fold_state(updates: DataFrame) -> DataFrame:
    """One row per pair with state, after applying every update."""
    return (
        updates.filter(F.col("pair").isNotNull())
        .groupBy("pair")
        .agg(*_last_written(F.col("_key")))
        .filter(F.col("registered"))
        .select(*STATE_COLUMNS)
    )


def stored_state_as_updates(state: DataFrame, key_type: str) -> DataFrame:
    """A stored state table as complete updates that precede every tick."""
    return state.select(
        "pair",
        *MEASURES,
        "rfq_volume",
        "spread",
        F.lit(True).alias("complete"),
        F.lit(-1).cast(key_type).alias("_key"),
    )


def _chunk(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def state_history(
    updates: DataFrame,
    order: list[str],
    ts_col: str,
    keep: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """The state of each update's pair right after that update, from registration on.

    Ticks are cut into (pair, time chunk) groups.  Each group is summarised
    by an aggregate, the summaries are carried forward per pair over chunks
    (one small row per active chunk), and each tick combines the running
    values inside its chunk with the carry-in of earlier chunks.  A hot pair
    is therefore spread over as many tasks as it has chunks.
    """
    pairs = updates.filter(F.col("pair").isNotNull()).withColumn(
        "_chunk", _chunk(F.col(ts_col), chunk_seconds)
    )
    summary = pairs.groupBy("pair", "_chunk").agg(*_last_written(F.col("_key")))
    before = Window.partitionBy("pair").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "pair",
        "_chunk",
        *[F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}") for c in WRITTEN],
        F.max("registered").over(before).alias("_in_registered"),
    )
    running = Window.partitionBy("pair", "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = pairs.select(
        *keep,
        "pair",
        "_chunk",
        *[F.last(c, ignorenulls=True).over(running).alias(f"_at_{c}") for c in WRITTEN],
        F.max("complete").over(running).alias("_at_registered"),
    )
    joined = local.join(carry, ["pair", "_chunk"], "left")
    registered = F.coalesce(F.col("_at_registered"), F.lit(False)) | F.coalesce(
        F.col("_in_registered"), F.lit(False)
    )
    return joined.filter(registered).select(
        *keep,
        "pair",
        *[F.coalesce(F.col(f"_at_{c}"), F.col(f"_in_{c}")).alias(c) for c in WRITTEN],
    )


def state_spans(
    updates: DataFrame,
    ts_col: str,
    start: Column,
    end: Column,
    period_seconds: int,
) -> DataFrame:
    """Stretches of marks of a fixed grid over which a pair's state stays the same.

    Marks are the instants in [start, end] that are whole multiples of the
    period since the epoch; a tick counts for a mark when its ``ts_col`` is
    at most the mark.  Returns ``first_mark`` and ``last_mark``, counted in
    periods since the epoch, plus the state columns of registered pairs.

    Ticks are summarised per (pair, mark interval); ticks before the first
    mark collapse into it.  The summaries (at most one per pair and mark)
    are carried forward, and each one covers the marks up to the pair's next
    active interval.
    """
    period_us = period_seconds * 1_000_000
    first_mark = F.ceil(F.unix_micros(start) / F.lit(period_us)).cast("bigint")
    last_mark = F.floor(F.unix_micros(end) / F.lit(period_us)).cast("bigint")
    mark_of = F.greatest(F.ceil(F.unix_micros(F.col(ts_col)) / F.lit(period_us)).cast("bigint"), first_mark)
    rows = updates.filter(
        F.col("pair").isNotNull() & (F.unix_micros(F.col(ts_col)) <= last_mark * F.lit(period_us))
    ).withColumn("_mark", mark_of)
    summary = rows.groupBy("pair", "_mark").agg(*_last_written(F.col("_key")))
    upto = Window.partitionBy("pair").orderBy("_mark").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("pair").orderBy("_mark")
    carried = summary.select(
        "pair",
        "_mark",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in WRITTEN],
        F.max("registered").over(upto).alias("registered"),
        F.lead("_mark").over(nxt).alias("_next"),
    ).filter(F.col("registered") & (F.col("_mark") <= last_mark))
    until = F.least(F.coalesce(F.col("_next") - 1, last_mark), last_mark)
    return carried.select(F.col("_mark").alias("first_mark"), until.alias("last_mark"), *STATE_COLUMNS)


def state_marks(
    updates: DataFrame,
    ts_col: str,
    start: Column,
    end: Column,
    period_seconds: int,
) -> DataFrame:
    """The state of every pair at each mark of a fixed grid, carried across silence.

    Returns ``sample_time`` plus the state columns, one row per mark of
    ``state_spans`` and registered pair.
    """
    spans = state_spans(updates, ts_col, start, end, period_seconds)
    marks = spans.withColumn("_at", F.explode(F.sequence("first_mark", "last_mark")))
    return marks.select(
        F.timestamp_seconds(F.col("_at") * F.lit(period_seconds)).alias("sample_time"),
        *STATE_COLUMNS,
    )


def stale_spreads(state: DataFrame) -> DataFrame:
    """Pairs whose reported spread differs from their current ask minus bid.

    Spark's equality treats NaN as equal to NaN, which is the rule wanted.
    """
    current = F.col("ask") - F.col("bid")
    return state.filter(~F.col("spread").eqNullSafe(current)).select(
        "pair", "ask", "bid", "spread", current.alias("current_spread")
    )
