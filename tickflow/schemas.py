"""Explicit schemas of every table, record and result.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


WATCH_SETTINGS = _struct(
    ("setting_id", LongType()),
    ("profile", StringType()),
    ("pairs_csv", StringType()),
    ("updated_at", TimestampType()),
)

TICKER_RESPONSES = _struct(
    ("seq", LongType()),
    ("arrived_at", TimestampType()),
    ("requested_pair", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

TOPIC_RECORDS = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

MEASURES = ["price", "size", "bid", "ask", "volume"]
"""The five measures every typed tick must carry."""

TICK_FIELDS = [
    ("pair", StringType()),
    ("trade_id", LongType()),
    ("price", DoubleType()),
    ("size", DoubleType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("volume", DoubleType()),
    ("rfq_volume", DoubleType()),
    ("time", TimestampType()),
]

TICK_STORE = _struct(("id", LongType()), ("seq", LongType()), ("arrived_at", TimestampType()), *TICK_FIELDS)

TICK_SAVES = _struct(("save_id", LongType()), ("saved_at", TimestampType()), ("id", LongType()), *TICK_FIELDS)

TICK_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("action", StringType()),
    ("tick_id", LongType()),
)

TABLES: dict[str, StructType] = {
    "watch_settings": WATCH_SETTINGS,
    "ticker_responses": TICKER_RESPONSES,
    "raw_tick_records": TOPIC_RECORDS,
    "typed_tick_records": TOPIC_RECORDS,
    "tick_store": TICK_STORE,
    "tick_saves": TICK_SAVES,
    "tick_requests": TICK_REQUESTS,
}

RAW_TICK_TEXT = ["price", "size", "bid", "ask", "rfq_volume", "volume", "time"]
"""Text fields of a raw tick, in the order the poller's record declares them."""

PAIR_STATE = _struct(
    ("pair", StringType()),
    ("price", DoubleType()),
    ("ask", DoubleType()),
    ("bid", DoubleType()),
    ("volume", DoubleType()),
    ("size", DoubleType()),
    ("rfq_volume", DoubleType()),
    ("spread", DoubleType()),
)

GAUGE = _struct(
    ("metric", StringType()),
    ("pair", StringType()),
    ("application", StringType()),
    ("description", StringType()),
    ("value", DoubleType()),
)

GAUGE_SAMPLE = _struct(
    ("sample_time", TimestampType()),
    ("metric", StringType()),
    ("pair", StringType()),
    ("application", StringType()),
    ("value", DoubleType()),
)

__all__ = [
    "GAUGE",
    "GAUGE_SAMPLE",
    "MEASURES",
    "PAIR_STATE",
    "RAW_TICK_TEXT",
    "TABLES",
    "TICKER_RESPONSES",
    "TICK_FIELDS",
    "TICK_REQUESTS",
    "TICK_SAVES",
    "TICK_STORE",
    "TOPIC_RECORDS",
    "WATCH_SETTINGS",
]
