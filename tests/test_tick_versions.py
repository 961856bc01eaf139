"""Loads by ledger and compaction of the tick table, on captures that overlap and on copies."""

import datetime as dt
import os

import pytest

from tests.helpers import at, record, records_frame
from tickflow.plans import table as plans

NAN = float("nan")
TICK = {"pair": "A-EUR", "price": "1", "size": "1", "bid": "1", "ask": "1", "volume": "1", "time": "2024-01-01T00:00:00Z"}


def _records(spark, offsets, partition=0):
    # Made-up raw records; those with an odd hundredth offset are no ticks.
    rows = [record(TICK if k % 200 != 100 else "broken", "A-EUR", partition, k, at(k)) for k in offsets]
    return records_frame(spark, rows)


def _appended(spark, path):
    return sorted((r.partition, r.seq) for r in plans._loaded(spark, path).collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill_appends_the_accepted_ticks(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = plans.backfill_tick_archive(spark, folder).collect()
    cut = dt.datetime(2024, 6, 14, tzinfo=dt.timezone.utc)
    records = {(r.topic, r.partition, r.offset): r.timestamp for r in plans.raw_records(spark, folder).collect()}
    accepted = plans.archive_typed_ticks(spark, folder).count()
    assert len(rows) == accepted == len({(r.topic, r.partition, r.offset) for r in rows}) > 0
    for r in rows:
        assert r.load == (1 if records[r.topic, r.partition, r.offset].astimezone(dt.timezone.utc) >= cut else 2)
    last = max((r.id for r in rows if r.load == 1), default=0)
    assert all(r.id > last for r in rows if r.load == 2)


def _rows():
    # Made-up stored ticks: ids 4, 5 and 8 repeat earlier rows, 6 differs in its time, 7 is a snapshot of its own.
    tick = ("A-EUR", 5, 1.0, -0.0, 0.9, 1.1, 10.0, None, at(1))
    empty = (None, None, NAN, 2.0, 1.0, 2.0, 20.0, NAN, None)
    return [(3, 10, at(1), *tick), (2, 11, at(2), *empty), (4, 10, at(1), *tick[:3], 0.0, *tick[4:]), (5, 11, at(2), *empty),
            (6, 10, at(1), *tick[:-1], at(86_400)), (7, 12, at(1), *tick), (8, 10, at(1), *tick)]
