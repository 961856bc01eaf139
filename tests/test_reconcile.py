"""Reconciling the raw with the typed topic on made-up records."""

from tests.helpers import at, record, records_frame
from tickflow.plans import topics


def _tick(pair, trade, price="1.50", **more):
    texts = {"price": price, "size": "1", "bid": "1", "ask": "2", "volume": "3", "rfq_volume": None}
    return {"pair": pair, "trade_id": trade, **texts, "time": "2024-01-01T00:00:01.5Z", **more}


def test_missing_and_repeated_ticks_are_found(spark):
    # Made-up ticks: a repeated snapshot, a record captured twice, NaN, a missing pair and a rejected one.
    ticks = [_tick("A", 1), _tick("A", 1), _tick("B", 2), _tick("C", 3, "NaN"), _tick(None, None), _tick("D", 4, "x"), _tick("E", 5)]
    rows = [record(tick, tick["pair"], 0, k, at(k)) for k, tick in enumerate(ticks)]
    raw = records_frame(spark, [*rows, rows[2]])
    sent = topics.typed_values(topics.accepted_ticks_of(raw)).select("offset", "value").collect()
    value = {r.offset: r.value for r in sent}
    assert set(value) == {0, 1, 2, 3, 4, 6}

    def found(offsets, *more):
        typed = [record(value[k], "any", 0, n, at(n), "ticks.typed") for n, k in enumerate(offsets)]
        rows = topics.reconcile(raw, records_frame(spark, typed + list(more))).collect()
        return sorted((r.pair or "", r.trade_id, r.accepted, r.published) for r in rows)

    assert found([6, 4, 3, 2, 1, 0]) == []
    assert found([0, 2, 2, 3, 3, 6]) == [("", None, 1, 0), ("A", 1, 2, 1), ("B", 2, 1, 2), ("C", 3, 1, 2)]
    # A typed tick that no raw record explains, captured twice, and a tombstone.
    strange = record(value[2].replace("1.5", "1.6"), "B", 1, 0, at(0), "ticks.typed")
    assert found([0, 1, 2, 3, 4, 6], strange, strange, record(None, "B", 1, 1, at(0), "ticks.typed")) == [("B", 2, 0, 1)]
