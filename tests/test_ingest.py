"""Poll outcomes, watchlist matching and raw tick publishing on made-up responses."""

import json

import pytest

from tests.helpers import at
from tickflow.operators import ingest as I
from tickflow.operators import state as S
from tickflow.plans import ingest
from tickflow.schemas import TICKER_RESPONSES, WATCH_SETTINGS

TICK = {"price": "1.0", "size": "2", "bid": "0.9", "ask": "1.1", "volume": "5", "rfq_volume": "3",
        "time": "2024-01-01T00:00:01Z", "trade_id": 7}


@pytest.fixture(scope="module")
def responses(spark):
    # Made-up landed responses; seq 3 is landed twice.
    rows = [
        (1, at(1), "A-EUR", 200, json.dumps({**TICK, "pair": "Z-EUR", "extra": {"x": 1}})),
        (2, at(2), "A-EUR", 200, "{}"),
        (3, at(3), "A-EUR", 200, None),
        (3, at(3), "A-EUR", 200, None),
        (4, at(4), "A-EUR", 200, "   "),
        (5, at(5), "A-EUR", 200, "null"),
        (6, at(6), "A-EUR", 200, "{bad"),
        (7, at(7), "A-EUR", 200, "[]"),
        (8, at(8), "A-EUR", 200, "{'price': '1'}"),
        (9, at(9), "A-EUR", 404, json.dumps(TICK)),
        (10, at(10), "A-EUR", None, None),
        (11, at(11), "A-EUR", 200, json.dumps({**TICK, "price": {"v": 1}})),
        (12, at(12), "A-EUR", 200, json.dumps({**TICK, "trade_id": "42", "price": 1.25})),
        (13, at(13), "a-eur", 200, json.dumps(TICK)),
        (14, at(14), " A-EUR", 200, json.dumps(TICK)),
        (15, at(15), None, 200, json.dumps(TICK)),
        (16, at(16), "B-EUR", 500, "oops"),
        (17, at(17), "A-EUR", 200, "\tnull\n"),
    ]
    return spark.createDataFrame(rows, TICKER_RESPONSES)


@pytest.fixture(scope="module")
def settings(spark):
    rows = [(1, "default", " A-EUR,\tB-EUR,,A-EUR,,", at(0)), (2, "empty", "", at(0)), (3, "none", None, at(0))]
    return spark.createDataFrame(rows, WATCH_SETTINGS)


def test_expand_watchlist(settings):
    items = [(r.setting_id, r.pos, r.pair) for r in I.expand_watchlist(settings).orderBy("setting_id", "pos").collect()]
    assert items == [(1, 0, "A-EUR"), (1, 1, "B-EUR"), (1, 2, ""), (1, 3, "A-EUR"), (2, 0, "")]


def test_outcomes(responses, settings):
    watched = I.watched_responses(responses, I.chosen_watchlist(settings, 1))
    got = {r.seq: r.outcome for r in I.audit(I.with_outcome(watched)).collect()}
    assert got == {
        1: "sent", 2: "sent", 3: "empty", 4: "empty", 5: "empty", 6: "failed", 7: "failed", 8: "failed",
        9: "failed", 10: "failed", 11: "failed", 12: "sent", 16: "failed", 17: "empty",
    }


def test_published_ticks_and_causes(responses, settings):
    classified = I.with_outcome(I.watched_responses(responses, I.chosen_watchlist(settings, 1)))
    ticks = {r.seq: r for r in I.published_ticks(classified).collect()}
    assert ticks[1].pair == "A-EUR" and ticks[1].trade_id == 7 and ticks[1].price == "1.0"
    assert ticks[2].price is None and ticks[2].trade_id is None
    assert ticks[12].trade_id == 42 and ticks[12].price == "1.25"
    causes = {r.seq: r.cause for r in I.quarantine(classified).collect()}
    assert causes[9] == causes[10] == causes[16] == "status" and causes[6] == "body"
    mismatches = [(r.seq, r.body_pair) for r in I.body_pair_mismatches(classified).collect()]
    assert mismatches == [(1, "Z-EUR")]


def test_unwatched_and_duplicates(responses, settings):
    unwatched = {r.requested_pair: r.responses for r in
                 I.unwatched_summary(responses, I.chosen_watchlist(settings, 1)).collect()}
    assert unwatched == {"a-eur": 1, " A-EUR": 1, None: 1}
    dups = [(r.seq, r.copies) for r in I.duplicate_landings(responses).collect()]
    assert dups == [(3, 2)]


def test_decode_ignores_watchlist(responses):
    decoded = {r.seq for r in I.decode_responses(responses).collect()}
    assert decoded == {1, 2, 12, 13, 14, 15}


def test_broadcast_only_under_the_row_limit(spark, responses):
    from tickflow.operators.joins import broadcast_if_small

    small = spark.createDataFrame([("A-EUR",)], "pair string")
    joined = responses.join(broadcast_if_small(small, max_rows=10), responses["requested_pair"] == small["pair"], "left_semi")
    assert "broadcast" in joined._jdf.queryExecution().optimizedPlan().toString().lower()
    big = spark.createDataFrame([(f"P{i}",) for i in range(20)], "pair string")
    hinted = broadcast_if_small(big, max_rows=10)
    plan = responses.join(hinted, responses["requested_pair"] == hinted["pair"], "left_semi")
    assert "broadcast" not in plan._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count() == 0


def test_fields_that_do_not_count_and_numbers_as_written(spark):
    # Made-up bodies: a pair of another kind, keys inside other values, repeated keys, integers beyond 64 bits.
    bodies = {
        1: '{"pair":true,"price":"1"}',
        2: '{"x":{"price":1.50},"price":1.5}',
        3: '{"price":1.5,"x":[{"price":1.50,"s":"}\\\\"]"}]}',
        4: '{"price":1.50,"note":"\\\\"price\\\\": 1.500","price":15e-1}',
        5: '{"trade_id":12345678901234567890}',
        6: '{"trade_id":"12345678901234567890"}',
        7: '{"a":{"b":{"c":{"d":{"e":{"price":2.0}}}}},"price":2.00}',
    }
    frame = spark.createDataFrame([(k, at(k), "A-EUR", 200, v.replace("\\\\", "\\")) for k, v in bodies.items()], TICKER_RESPONSES)
    got = {r.seq: (r.outcome, r.price) for r in I.with_outcome(frame).collect()}
    assert got == {
        1: ("sent", "1"), 2: ("sent", "1.5"), 3: ("sent", "1.5"), 4: ("sent", "15e-1"),
        5: ("failed", None), 6: ("failed", None), 7: ("sent", "2.00"),
    }


def test_pair_state_types_each_tick_once(spark, tiny_dir, monkeypatch):
    plans, fold = [], S.fold_state

    def folded(updates):
        plans.append(updates._jdf.queryExecution().optimizedPlan().toString())
        return fold(updates)

    monkeypatch.setattr(S, "fold_state", folded)
    ingest.responses_to_pair_state(spark, tiny_dir)
    above_cache = plans[0].split("InMemoryRelation")
    assert len(above_cache) > 1 and "RLIKE" not in above_cache[0]


def test_pair_state_of_odd_responses(spark, tmp_path):
    # Made up for the test.
    rows = [
        (1, at(1), "A-EUR", 200, json.dumps(TICK)),
        (1, at(1), "A-EUR", 200, json.dumps(TICK)),
        (2, at(2), "A-EUR", 200, json.dumps(TICK | {"price": "7", "rfq_volume": None})),
        (3, at(3), "A-EUR", 200, json.dumps(TICK | {"ask": "x"})),
        (4, at(4), "A-EUR", 200, None),
        (5, at(5), "A-EUR", None, json.dumps(TICK)),
        (6, None, "C-EUR", 200, json.dumps(TICK | {"time": None})),
        (7, at(7), None, 200, json.dumps(TICK)),
        (None, None, "C-EUR", 200, "[1]"),
    ]
    spark.createDataFrame(rows, TICKER_RESPONSES).write.parquet(f"{tmp_path}/ticker_responses.parquet")
    settings = [(1, "all", "A-EUR, C-EUR", at(0))]
    spark.createDataFrame(settings, WATCH_SETTINGS).write.parquet(f"{tmp_path}/watch_settings.parquet")
    state = ingest.responses_to_pair_state(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert [tuple(r) for r in state.collect()] == [("A-EUR", 7.0, 1.1, 0.9, 5.0, 2.0, 3.0, 1.1 - 0.9)]
    audit = spark.read.parquet(f"{tmp_path}/out/audit").select("seq", "outcome").collect()
    assert sorted(map(tuple, audit), key=str) == [
        (1, "sent"), (2, "sent"), (3, "sent"), (4, "empty"), (5, "failed"), (6, "sent"), (None, "failed")
    ]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").select("seq", "pair", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(3, "A-EUR", "ask"), (6, "C-EUR", "time")]
