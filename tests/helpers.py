"""Builders of small topic-record frames for tests."""

import datetime as dt
import json

from tickflow.schemas import TOPIC_RECORDS

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def record(value, key=None, partition=0, offset=0, ts=None, topic="ticks.raw"):
    """One topic record; ``value`` is a dict (written as JSON), text, or None."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return (
        key.encode() if isinstance(key, str) else key,
        value.encode() if isinstance(value, str) else value,
        topic,
        partition,
        offset,
        ts,
    )


def records_frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORDS)
