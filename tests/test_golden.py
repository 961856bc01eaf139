"""The ten-tick golden sequence: typing, pair state, history and samples.

The ticks are made up for the test; each exercises one rule: time floored
to milliseconds, a partial tick before registration, a partial tick that
leaves the spread stale, a rejected price, a late and crossed tick that
still wins, a rejected time, a null pair and a repeated snapshot.
"""

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, record, records_frame
from tickflow.functions.times import instant
from tickflow.operators import gauges as G
from tickflow.operators import normalize as N
from tickflow.operators import records as R
from tickflow.operators import state as S
from tickflow.operators.ordering import RECORD_ORDER
from tickflow.plans.state import typed_updates
from tickflow.plans.topics import RECORD_COLUMNS, typed_values

# seq, arrived second, pair, price, bid, ask, size, volume, rfq_volume, time
GOLDEN = [
    (1, 5, "BTC-EUR", "100.5", "100", "101", "0.5", "10", "1", "2024-01-01T00:00:01.123456Z"),
    (2, 5, "ETH-EUR", "20", "19.5", "20.25", "1", "50", None, "2024-01-01T00:00:02Z"),
    (3, 40, "ETH-EUR", "21", "20.5", "21.25", "2", "52", "3", "2024-01-01T00:00:35Z"),
    (4, 60, "BTC-EUR", "103", "102", "106", "0.25", "11", "n/a", "2024-01-01T00:00:36Z"),
    (5, 61, "ETH-EUR", "oops", "20", "21", "1", "53", "3", "2024-01-01T00:00:41Z"),
    (6, 62, "SOL-EUR", "5", "4.5", "5.5", "1", "7", None, "2024-01-01T00:00:42Z"),
    (7, 65, "ETH-EUR", "19", "19.5", "19", "4", "49", "2", "2024-01-01T00:00:10Z"),
    (8, 70, "BTC-EUR", "999", "998", "1000", "1", "12", "1", "2024-01-01 00:01:06"),
    (9, 75, None, "1", "1", "1", "1", "1", "1", "2024-01-01T00:01:11Z"),
    (10, 80, "ETH-EUR", "19", "19.5", "19", "4", "49", "2", "2024-01-01T00:00:10Z"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for seq, sec, pair, price, bid, ask, size, volume, rfq, time in GOLDEN:
        value = {"pair": pair, "trade_id": None, "price": price, "size": size, "bid": bid, "ask": ask,
                 "rfq_volume": rfq, "volume": volume, "time": time}
        rows.append(record(value, key=pair, offset=seq, ts=at(sec)))
    return records_frame(spark, rows)


@pytest.fixture(scope="module")
def typed_records(spark, raw):
    checked = N.check_values(R.raw_record_values(raw))
    typed = typed_values(N.typed_ticks(checked, RECORD_COLUMNS))
    return typed.select(
        F.col("pair").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("ticks.typed").alias("topic"),
        "partition",
        "offset",
        "timestamp",
    )


def test_typing_keeps_eight_and_rejects_two(spark, raw):
    checked = N.check_values(R.raw_record_values(raw))
    typed = N.typed_ticks(checked, RECORD_COLUMNS).collect()
    rejects = {r.offset: r.reason for r in N.rejected_ticks(checked, RECORD_COLUMNS).collect()}
    assert len(typed) == 8
    assert rejects == {5: "price", 8: "time"}
    first = next(r for r in typed if r.offset == 1)
    assert first.time == at(1.123).replace(tzinfo=None)
    partial = next(r for r in typed if r.offset == 4)
    assert partial.rfq_volume is None


def test_pair_state(typed_records):
    state = {r.pair: r for r in S.fold_state(typed_updates(typed_records)).collect()}
    assert set(state) == {"BTC-EUR", "ETH-EUR"}
    btc, eth = state["BTC-EUR"], state["ETH-EUR"]
    assert (btc.price, btc.bid, btc.ask, btc.size, btc.volume, btc.rfq_volume, btc.spread) == (
        103.0, 102.0, 106.0, 0.25, 11.0, 1.0, 1.0)
    assert (eth.price, eth.bid, eth.ask, eth.size, eth.volume, eth.rfq_volume, eth.spread) == (
        19.0, 19.5, 19.0, 4.0, 49.0, 2.0, -0.5)


def test_gauges_never_invent_zeros(typed_records):
    gauges = G.pair_gauges(S.fold_state(typed_updates(typed_records))).collect()
    assert len(gauges) == 14
    assert {g.application for g in gauges} == {"visualization-service"}
    spread = {g.pair: g.value for g in gauges if g.metric == "crypto_spread"}
    assert spread == {"BTC-EUR": 1.0, "ETH-EUR": -0.5}


@pytest.mark.parametrize("chunk_seconds", [3600, 1, 20])
def test_history_rows(typed_records, chunk_seconds):
    updates = typed_updates(R.distinct_records(typed_records))
    history = S.state_history(updates, RECORD_ORDER, "timestamp", ["offset"], chunk_seconds).collect()
    assert sorted(r.offset for r in history) == [1, 3, 4, 7, 10]
    by = {r.offset: r for r in history}
    assert (by[4].price, by[4].spread) == (103.0, 1.0)
    assert (by[3].price, by[3].spread) == (21.0, 0.75)


def test_samples_on_the_grid(typed_records):
    marks = S.state_marks(typed_updates(typed_records), "timestamp", instant("2024-01-01T00:00:00Z"),
                          instant("2024-01-01T00:01:30Z"), 30)
    got = {(int((r.sample_time.replace(tzinfo=None) - at(0).replace(tzinfo=None)).total_seconds()), r.pair):
           (r.price, r.spread) for r in marks.collect()}
    assert got == {
        (30, "BTC-EUR"): (100.5, 1.0),
        (60, "BTC-EUR"): (103.0, 1.0),
        (60, "ETH-EUR"): (21.0, 0.75),
        (90, "BTC-EUR"): (103.0, 1.0),
        (90, "ETH-EUR"): (19.0, -0.5),
    }
