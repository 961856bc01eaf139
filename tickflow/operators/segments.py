"""Per-key running comparisons over time chunks, without one task per key.

Several reports compare each row with the rows of the same key that came
before it (the previous row, the greatest earlier value).  A window over
the key alone would send every row of a hot key to one task.  Instead rows
are grouped by (key, time chunk): inside a chunk a window does the work,
and the value carried in from earlier chunks comes from a per-chunk
summary that is a hash aggregate, followed by a window over at most one
row per key and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600
TARGET_CHUNK_ROWS = 2_000_000


def chunk_of(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def fit_chunk_seconds(
    df: DataFrame,
    key: str,
    ts_col: str,
    target_rows: int = TARGET_CHUNK_ROWS,
    longest: int = DEFAULT_CHUNK_SECONDS,
) -> int:
    """A chunk length in whole seconds such that no (key, chunk) is far above ``target_rows``.

    Counts rows per key and hour (a small aggregate) and shortens the chunk
    in proportion to the busiest hour, down to one second.  A key that
    sends a third of all rows within one hour is then still cut into many
    chunks.
    """
    busiest = (
        df.groupBy(key, chunk_of(F.col(ts_col), longest).alias("_hour"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if not busiest or busiest <= target_rows:
        return longest
    return max(1, int(longest * target_rows // busiest))


def with_previous(
    df: DataFrame,
    key: str,
    ts_col: str,
    order: list[str],
    order_key: Column,
    columns: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value in the previous row of the key.

    ``order`` must sort rows the way ``order_key`` (a scalar) does, and
    ``ts_col`` must not decrease along that order.  ``has_prev`` tells
    whether a previous row exists.
    """
    staged = df.withColumn("_chunk", chunk_of(F.col(ts_col), chunk_seconds)).withColumn("_ok", order_key)
    last_rows = staged.groupBy(key, "_chunk").agg(
        *[F.max_by(c, F.col("_ok")).alias(c) for c in columns]
    )
    prev_chunk = Window.partitionBy(key).orderBy("_chunk")
    carry = last_rows.select(
        key,
        "_chunk",
        F.lit(True).alias("_carry_exists"),
        *[F.lag(c).over(prev_chunk).alias(f"_in_{c}") for c in columns],
        F.lag("_chunk").over(prev_chunk).alias("_in_chunk"),
    )
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    with_local = staged.select(
        "*",
        F.row_number().over(local).alias("_pos"),
        *[F.lag(c).over(local).alias(f"_lag_{c}") for c in columns],
    )
    joined = with_local.join(carry, [key, "_chunk"], "left")
    first = F.col("_pos") == 1
    out = joined.withColumns(
        {f"prev_{c}": F.when(first, F.col(f"_in_{c}")).otherwise(F.col(f"_lag_{c}")) for c in columns}
    ).withColumn("has_prev", ~first | F.col("_in_chunk").isNotNull())
    return out.drop(
        "_chunk", "_ok", "_pos", "_carry_exists", "_in_chunk",
        *[f"_in_{c}" for c in columns], *[f"_lag_{c}" for c in columns],
    )


def with_prior_max(
    df: DataFrame,
    key: str,
    ts_col: str,
    order: list[str],
    column: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``prior_max``: the greatest ``column`` among earlier rows of the key."""
    staged = df.withColumn("_chunk", chunk_of(F.col(ts_col), chunk_seconds))
    chunk_max = staged.groupBy(key, "_chunk").agg(F.max(column).alias("_chunk_max"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(key, "_chunk", F.max("_chunk_max").over(before).alias("_in_max"))
    local = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = staged.withColumn("_local_max", F.max(column).over(local))
    joined = with_local.join(carry, [key, "_chunk"], "left")
    return joined.withColumn("prior_max", F.greatest("_local_max", "_in_max")).drop(
        "_chunk", "_local_max", "_in_max"
    )


def with_recent(
    df: DataFrame,
    key: str,
    ts_col: str,
    order: list[str],
    value: Column,
    n: int,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``recent``: ``value`` of the last ``n`` rows of the key before this one, oldest first.

    ``value`` must not be null, ``order`` must be unique within a key, and
    ``ts_col`` must not decrease along it.  Every chunk on record has a row, so
    the last ``n`` chunks hold all that is carried into the next.
    """
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    staged = df.withColumn("_chunk", chunk_of(F.col(ts_col), chunk_seconds)).withColumn("_value", value)
    staged = staged.withColumn("_near", F.collect_list("_value").over(local.rowsBetween(-n, -1)))
    ends = staged.groupBy(key, "_chunk").agg(
        F.max_by(F.concat("_near", F.array("_value")), F.struct(*order)).alias("_end")
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(-n, -1)
    carry = ends.select(key, "_chunk", _last(F.flatten(F.collect_list("_end").over(before)), n).alias("_carried"))
    joined = staged.join(carry, [key, "_chunk"])
    return joined.withColumn("recent", _last(F.concat("_carried", "_near"), n)).drop("_chunk", "_value", "_near", "_carried")


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n, F.lit(0)) + 1, n)
