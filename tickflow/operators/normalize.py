"""Typing of raw ticks: measures and time parsed, bad ticks rejected with a reason.

A raw tick is accepted when it decodes and its size, ask, bid, volume, time
and price all parse.  Otherwise its reason is the first failure in that
order, after ``decode`` for records that are tombstones or not a tick
object.  ``rfq_volume`` never rejects a tick: when it is missing or does not
parse the tick is *partial* and carries a null ``rfq_volume``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import parse_measure
from tickflow.functions.times import parse_instant
from tickflow.operators.split import keep_where

MEASURE_TEXT = ["price", "size", "bid", "ask", "volume", "rfq_volume"]
REJECT_ORDER = ["size", "ask", "bid", "volume", "time", "price"]

TYPED_COLUMNS = ["id", "pair", "ask", "bid", "volume", "trade_id", "price", "size", "time", "rfq_volume"]


def with_parsed_measures(raw: DataFrame) -> DataFrame:
    """Add ``<measure>_value`` doubles and ``time_value`` for every raw text field."""
    cols = {f"{m}_value": parse_measure(F.col(m)) for m in MEASURE_TEXT}
    cols["time_value"] = parse_instant(F.col("time"))
    return raw.withColumns(cols)


def with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: null for an accepted tick, else the first failing field."""
    reason = F.when(~F.col("decoded"), F.lit("decode"))
    for field in REJECT_ORDER:
        value = "time_value" if field == "time" else f"{field}_value"
        reason = reason.when(F.col(value).isNull(), F.lit(field))
    return parsed.withColumn("reason", reason)


def typed_ticks(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted ticks in the typed shape; ``id`` is always null, the incoming one dropped."""
    return keep_where(checked, F.col("reason").isNull()).select(
        *keep,
        F.lit(None).cast("bigint").alias("id"),
        "pair",
        F.col("ask_value").alias("ask"),
        F.col("bid_value").alias("bid"),
        F.col("volume_value").alias("volume"),
        "trade_id",
        F.col("price_value").alias("price"),
        F.col("size_value").alias("size"),
        F.col("time_value").alias("time"),
        F.col("rfq_volume_value").alias("rfq_volume"),
    )


def rejected_ticks(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected ticks with their reason."""
    return keep_where(checked, F.col("reason").isNotNull()).select(*keep, "pair", "reason")


def check_raw(raw: DataFrame) -> DataFrame:
    """Parse and check decoded raw ticks (text fields) in one projection."""
    return with_reason(with_parsed_measures(raw))


def check_values(values: DataFrame) -> DataFrame:
    """Give a reason to raw records already parsed by ``raw_record_values``."""
    return with_reason(values)
