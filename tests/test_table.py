"""Tick table operations on small made-up stores."""

import json
import math
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import at
from tickflow.operators import table as TB
from tickflow.plans import table as plans
from tickflow.schemas import TICK_REQUESTS, TICK_SAVES, TICK_STORE

NAN, INF = float("nan"), float("inf")


def _store_rows():
    # Made-up stored ticks with NaN, infinities, null pairs and a replayed seq.
    return [
        (1, 10, at(1), "A-EUR", 5, 1.0, 1.0, 0.9, 1.1, 10.0, None, at(1)),
        (2, 11, at(2), None, None, NAN, 2.0, 1.0, 2.0, 20.0, 1.0, at(2)),
        (3, 12, at(3), "B-EUR", 6, INF, 3.0, -1.0, 3.0, 30.0, 2.0, None),
        (4, 10, at(4), "A-EUR", 5, 1.0, 1.0, 0.9, 1.1, 10.0, None, at(1)),
        (5, 13, at(5), "A-EUR", 7, -INF, 0.0, 0.0, 0.0, 0.0, 3.0, at(0.5)),
        (6, 11, at(6), None, None, NAN, 2.0, 1.0, 2.0, 20.0, 1.0, at(2)),
    ]


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame(_store_rows(), TICK_STORE)


def test_sorted_page_orders_nan_last_and_nulls(spark, store):
    asc = [r.id for r in TB.sorted_page(store, "price", True, 0, 10).collect()]
    assert asc == [5, 1, 4, 3, 2, 6]
    desc = [r.id for r in TB.sorted_page(store, "time", False, 0, 10).collect()]
    assert desc[0] == 3 and desc[1:] == [2, 6, 1, 4, 5]
    page = TB.sorted_page(store, "price", True, 1, 4).collect()
    assert [(r.position, r.id) for r in page] == [(5, 2), (6, 6)]


def test_replayed_batches(store):
    got = {r.seq: (r.copies, r.first_id, r.last_id, r.identical) for r in TB.replayed_batches(store).collect()}
    assert got == {10: (2, 1, 4, True), 11: (2, 2, 6, True)}


def test_by_example_needs_measures_unless_ignored(store):
    only_pair = TB.ticks_by_example(store, {"pair": "A-EUR"}, []).collect()
    assert only_pair == []
    ignored = {r.id for r in TB.ticks_by_example(store, {"pair": "A-EUR"}, ["price", "size", "bid", "ask", "volume"]).collect()}
    assert ignored == {1, 4, 5}
    nan_never = TB.ticks_by_example(store, {"price": NAN}, ["size", "bid", "ask", "volume"]).collect()
    assert nan_never == []


def test_upsert_rules(spark, store):
    saves = spark.createDataFrame([
        (100, at(10), 1, "A-EUR", 9, 2.0, 2.0, 2.0, 2.0, 2.0, None, at(9)),
        (101, at(11), None, "C-EUR", 1, 3.0, 3.0, 3.0, 3.0, 3.0, 1.0, at(10)),
        (102, at(12), 99, "Z-EUR", 1, 1.0, 1.0, 1.0, 1.0, 1.0, None, at(10)),
        (103, at(13), 1, "A-EUR", 10, 4.0, 4.0, 4.0, 4.0, 4.0, None, at(12)),
        (104, at(14), None, "D-EUR", 1, 5.0, 5.0, 5.0, 5.0, 5.0, None, at(13)),
    ], TICK_SAVES)
    table, refused = TB.upsert(store, saves, F.lit(7))
    rows = {r.id: r for r in table.collect()}
    assert [(r.save_id, r.id) for r in refused.collect()] == [(102, 99)]
    assert rows[1].origin == "replaced" and rows[1].save_id == 103 and rows[1].price == 4.0 and rows[1].seq == 10
    inserted = sorted((r for r in rows.values() if r.origin == "inserted"), key=lambda r: r.save_id)
    assert [r.pair for r in inserted] == ["C-EUR", "D-EUR"]
    assert inserted[0].id >= 7 and inserted[0].id < inserted[1].id and inserted[0].seq is None
    assert sum(1 for r in rows.values() if r.origin == "kept") == 5


def test_requests(spark, store):
    requests = spark.createDataFrame([
        (1, at(1), " Find ", 1), (2, at(2), "find", 99), (3, at(3), "FIND", None), (4, at(4), "delete", 2),
        (5, at(5), "delete ", 2), (6, at(6), "find", 1), (7, at(7), "other", 3),
    ], TICK_REQUESTS)
    assert sorted(r.id for r in TB.ticks_by_id(store, requests).collect()) == [1]
    found = {r.request_id: r.found for r in TB.ticks_exist_by_id(store, requests).collect()}
    assert found == {1: True, 2: False, 3: None, 6: True}
    assert sorted(r.id for r in TB.delete_requested(store, requests).collect()) == [1, 3, 4, 5, 6]


def test_json_lines_round_trip(store):
    for row in TB.json_lines(store).collect():
        obj = json.loads(row.line)
        assert set(obj) == set(TB.EXPORT_KEYS)
        source = next(r for r in _store_rows() if r[0] == row.id)
        price = obj["price"]
        want = source[5]
        if isinstance(price, str):
            assert price in ("NaN", "Infinity", "-Infinity")
            assert (math.isnan(want) and price == "NaN") or float(price) == want
        else:
            assert price == want
        if source[11] is not None:
            assert obj["time"].endswith("+00:00") and len(obj["time"].split(".")[1]) == 9


def test_jdbc_round_trip_keeps_nan_and_nulls(spark, tiny_dir):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    back = plans.tick_table_jdbc_roundtrip(spark, tiny_dir, url, "TICKS", props, partitions=3)
    original = plans.store(spark, tiny_dir)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_deep_pages_equal_shallow_ones(store, monkeypatch):
    want = {(by, page): TB.sorted_page(store, by, False, page, 2).collect() for by in ("price", "time") for page in range(4)}
    monkeypatch.setattr(TB, "DEEP_ROWS", 1)
    for (by, page), rows in want.items():
        got = TB.sorted_page(store, by, False, page, 2).orderBy("position").collect()
        assert str(got) == str(sorted(rows, key=lambda r: r.position))


def test_change_feed_brings_a_copy_up_to_date(spark, store):
    # Made-up saves: equal values, a change, a saved and deleted row, an unknown id and two new rows.
    same = _store_rows()[1]
    tick = lambda save, tick_id, pair: (save, at(9), tick_id, pair, 8, 1.0, 1.0, 1.0, 1.0, 1.0, None, at(9))
    named = [
        dict(zip(["id", "seq", "arrived_at", *TB.ENTITY_FIELDS], same)) | {"save_id": 1, "saved_at": at(9)},
        *[dict(zip(["save_id", "saved_at", "id", *TB.ENTITY_FIELDS], row)) for row in
          [tick(2, 3, "old"), tick(3, 3, "new"), tick(4, 5, "X"), tick(5, 99, "X"), tick(6, None, "N"), tick(7, None, None)]],
    ]
    saves = spark.createDataFrame([tuple(row.get(c) for c in TICK_SAVES.names) for row in named], TICK_SAVES)
    wanted = [{"request_id": k, "requested_at": at(10), "action": "delete", "tick_id": i} for k, i in enumerate([5, 1, 98, 7, None])]
    requests = spark.createDataFrame([tuple(row.get(c) for c in TICK_REQUESTS.names) for row in wanted], TICK_REQUESTS)
    feed = TB.change_feed(store, saves, requests, F.lit(7))
    rows = feed.collect()
    assert sorted((r.change, r.save_id or 0, r.pair or "") for r in rows) == [
        ("delete", 0, "A-EUR"), ("delete", 0, "A-EUR"), ("insert", 6, "N"), ("insert", 7, ""), ("update", 3, "new"),
    ]
    after = TB.apply_changes(store, feed).drop("id")
    table, _ = TB.upsert(store, saves, F.lit(7))
    kept = table.filter("origin = 'inserted' or id not in (1, 5)").select(*after.columns)
    assert after.count() == kept.count() == 6 and after.exceptAll(kept).count() == 0
