"""Candles, forecasts, doubtful prices, correlations and daily gauges against plain Python on small inputs."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from pathlib import Path
from statistics import mean

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, record, records_frame
from tickflow import plans
from tickflow.operators import gauges as G
from tickflow.operators import prices as P
from tickflow.operators import state as S
from tickflow.operators.segments import with_recent
from tickflow.plans import prices, state
from tickflow.schemas import TICK_STORE

NAN, INF = float("nan"), float("inf")


def test_a_trade_counts_once(spark):
    # Made-up ticks: trade 1 is shown three times, and trade 3 comes with the time of trade 2.
    rows = [(1, 1, at(9), "A", 1, 5.0, 2.0, at(7)), (2, 2, at(9), "A", 1, 4.0, 1.0, at(5)), (3, 2, at(9), "A", 1, 9.0, 9.0, at(5)),
            (4, 3, at(9), "A", 2, -7.0, 1.0, at(30)), (5, 4, at(9), "A", 3, 6.0, 1.0, at(30)), (6, 5, at(9), "A", 4, 1.0, 0.5, at(60)),
            (7, 6, at(9), "A", 5, NAN, 1.0, at(1)), (8, 7, at(9), "A", 6, 1.0, INF, at(1)), (9, 8, at(9), None, 7, 1.0, 1.0, at(1))]
    full = [(i, seq, arrived, pair, trade, price, size, 0.0, 0.0, 0.0, None, time) for i, seq, arrived, pair, trade, price, size, time in rows]
    store = spark.createDataFrame(full, TICK_STORE)
    got = P.candles(P.distinct_trades(store.unionByName(store)), "1 minute").orderBy("start").collect()
    assert [tuple(r)[2:] for r in got] == [(3, 4.0, 6.0, -7.0, 6.0, 3.0), (1, 1.0, 1.0, 1.0, 1.0, 0.5)]


def _walk(rng, steps):
    """Made-up prices whose moves continue by half, with a wrong price now and then."""
    price, move, rows = 100.0, 0.0, []
    for k in range(steps):
        move = 0.5 * move + rng.gauss(0, 0.01)
        price *= math.exp(move)
        shown = price * (50 if rng.random() < 0.002 else 1)
        rows.append((k, k, at(60 * k), "A", k, shown, 1.0, price, price, 1.0, None, at(60 * k)))
    return rows


def test_forecasts_learn_the_pattern_and_never_look_ahead(spark):
    rows = _walk(random.Random(1), 4000)
    store = spark.createDataFrame(rows, TICK_STORE)
    moves = P.price_moves(store)
    model = P.learn_moves(moves.filter(F.col("id") < 3000))
    assert 0.3 < model["last_move"] < 0.6
    predictions = P.predict_prices(moves.filter(F.col("id") >= 3000), model)
    errors = P.median_errors(predictions).first()
    assert errors.predictions == 1000 and errors.predicted_error < 0.95 * errors.last_price_error
    changed = spark.createDataFrame([(*r[:5], 1.0, *r[6:]) if r[0] >= 3500 else r for r in rows], TICK_STORE)
    again = P.predict_prices(P.price_moves(changed).filter(F.col("id").between(3000, 3500)), model)
    want = {r.id: r.predicted for r in predictions.collect()}
    assert all(math.isclose(r.predicted, want[r.id]) for r in again.collect()) and again.count() == 501


def test_forecasts_without_earlier_ticks(spark):
    store = spark.createDataFrame([r for r in _walk(random.Random(2), 3)], TICK_STORE)
    moves = P.price_moves(store)
    model = P.learn_moves(moves.limit(0))
    assert all(r.predicted == r.last_price for r in P.predict_prices(moves, model).collect())


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_forecast_errors_stay_near_those_of_the_last_price(spark, data_root, tmp_path, tables):
    rows = prices.forecast_next_price(spark, os.path.join(data_root, tables), out_dir=f"{tmp_path}/out").collect()
    assert rows and all(0 < r.predicted < INF for r in rows)
    assert any(r.predicted != r.last_price for r in rows)
    errors = spark.read.parquet(f"{tmp_path}/out/errors").first()
    assert errors.predictions == len(rows)
    assert len(rows) < 1000 or errors.predicted_error <= 1.1 * errors.last_price_error
    assert spark.read.parquet(f"{tmp_path}/out/model").count() == 4


def test_daily_rollup_equals_that_of_all_samples(spark):
    rng = random.Random(3)
    # Made-up typed ticks of a few days with silent stretches, NaN and infinities.
    measures = ["price", "ask", "bid", "volume", "size", "rfq_volume"]
    rows = []
    for k in range(120):
        value = {m: rng.choice([1.5, -2.0, 1e308, "NaN", "Infinity", 7]) for m in measures}
        value |= {"pair": rng.choice("AB")} | ({"rfq_volume": None} if k % 3 == 0 else {})
        rows.append(record(value, value["pair"], 0, k, at(rng.choice([40, 3000, 40_000]) * k + rng.randrange(60)), "ticks.typed"))
    updates = state.typed_updates(records_frame(spark, rows))
    bounds = [F.lit(t).cast("timestamp") for t in (min(r[5] for r in rows), max(r[5] for r in rows))]
    samples = defaultdict(list)
    for r in G.gauge_samples(S.state_marks(updates, "timestamp", *bounds, 1800)).collect():
        samples[r.metric, r.pair, r.sample_time.astimezone(dt.timezone.utc).date()].append((r.sample_time, r.value))
    got = {(r.metric, r.pair, r.day): r for r in G.daily_rollup(S.state_spans(updates, "timestamp", *bounds, 1800), 1800).collect()}
    assert got.keys() == samples.keys() and len({day for _, _, day in got}) > 20
    for key, series in samples.items():
        values = [v for _, v in series if v == v]
        row = got[key]
        assert row.samples == len(series)
        assert (row.low, row.high) == ((min(values), max(values)) if values else (None, None))
        infinite = {v for v in values if abs(v) == INF}
        average = sum(infinite) if infinite else mean(values) if values else None
        for have, expected in ((row.mean, average), (row.last, max(series, key=lambda x: x[0])[1])):
            assert have == expected or str(have) == str(expected) or math.isclose(have, expected, rel_tol=1e-9)


def test_wide_spread_alerts_equal_those_read_off_all_samples(spark):
    rng = random.Random(8)
    # Made-up typed ticks: quotes that widen and narrow, with NaN, infinities and prices of zero.
    rows = []
    for k in range(400):
        bid = rng.choice([100.0, 100.0, 99.0, 0.0, "NaN", "-Infinity"] if k % 9 == 0 else [100.0, 99.9, 99.0])
        value = {"pair": rng.choice("ABC"), "price": rng.choice([100.0] * 30 + [0.0, "NaN", -1.0]), "ask": 100.05, "bid": bid}
        value |= {"volume": 1, "size": 1, "rfq_volume": 1}
        rows.append(record(value, value["pair"], 0, k, at(17 * k + rng.randrange(17)), "ticks.typed"))
    updates = state.typed_updates(records_frame(spark, rows))
    bounds = [F.lit(t).cast("timestamp") for t in (min(r[5] for r in rows), max(r[5] for r in rows))]
    samples = defaultdict(dict)
    for r in S.state_marks(updates, "timestamp", *bounds, 30).collect():
        samples[r.pair][r.sample_time] = r
    expected = set()
    for pair, series in samples.items():
        run = []
        for time in [*sorted(series), None]:
            r = series.get(time)
            if r and r.price > 0 and r.spread > 0.002 * r.price:
                run.append(r)
                continue
            held = [s.sample_time for s in run if (s.sample_time - run[0].sample_time).total_seconds() >= 100]
            if held:
                expected.add((pair, run[0].sample_time, held[0], time, max(s.spread / s.price for s in run)))
            run = []
    got = G.wide_spread_runs(S.state_spans(updates, "timestamp", *bounds, 30), 30, 0.002, 100).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 5


def test_exposition_of_an_instant(spark, tiny_dir, tmp_path):
    rows = state.exposition_at(spark, tiny_dir, target=f"{tmp_path}/text").collect()
    rows.sort(key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    pairs = state.pair_state_as_of(spark, tiny_dir).count()
    assert [r.kind for r in rows] == 7 * (["help", "type"] + pairs * ["sample"])
    assert len({r.metric for r in rows}) == 7 and all(r.metric == rows[i - i % (pairs + 2)].metric for i, r in enumerate(rows))
    assert [r.value for r in spark.read.text(f"{tmp_path}/text").collect()] == [r.line for r in rows]
    assert state.exposition_at(spark, tiny_dir, "2020-01-01T00:00:00Z").count() == 0


def _judged(spark, rows):
    return {r.id: r for r in P.judge_prices(spark.createDataFrame(rows, TICK_STORE)).collect()}


def test_wrong_prices_are_suspect_by_earlier_ticks_alone(spark):
    rng = random.Random(5)
    # Made-up ticks of two pairs over many hours; every 40th price is wrong, and one wrong tick is stored twice.
    rows = []
    for k in range(600):
        price = (100.0, 0.003)[k % 2] * (1 + 0.004 * rng.random()) * (1.15 if k % 40 == 39 else 1.0)
        rows.append((k, k, at(400 * k), "AB"[k % 2], k, price, 1.0, price, price, 1.0, None, at(400 * k)))
    copy = next(r for r in rows if r[0] == 399)
    rows += [(1000, *copy[1:]), (1001, 1, at(1), None, 1, 5.0, 1.0, 1.0, 1.0, 1.0, None, None),
             (1002, 2, at(2), "A", 1, NAN, 1.0, 1.0, 1.0, 1.0, None, None), (1003, 3, at(3), "A", 1, 0.0, 1.0, 1.0, 1.0, 1.0, None, None)]
    got = _judged(spark, rows)
    assert got.keys() == {*range(600), 1000}
    assert all(not r.suspect and r.tolerance is None for k, r in got.items() if k < 40)
    assert {k for k, r in got.items() if r.suspect} == {*range(79, 600, 40), 1000}
    assert {k: r.suspect for k, r in _judged(spark, [r for r in rows if r[1] < 300]).items()} == {
        k: r.suspect for k, r in got.items() if k < 300
    }
    doubled = _judged(spark, [(*r[:5], 2 * r[5], *r[6:]) for r in rows])
    assert {k: r.suspect for k, r in doubled.items()} == {k: r.suspect for k, r in got.items()}


def test_recent_rows_cross_chunks(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice("AAB"), at(k * rng.choice([1, 1, 1, 50]))) for k in range(200)]
    frame = spark.createDataFrame(rows, "n long, key string, time timestamp")
    got = with_recent(frame, "key", "time", ["time", "n"], F.col("n"), 5, 10).collect()
    for key in "AB":
        series = [n for n, k, time in sorted(rows, key=lambda r: (r[2], r[0])) if k == key]
        assert {r.n: r.recent for r in got if r.key == key} == {n: series[max(0, i - 5) : i] for i, n in enumerate(series)}


def test_wrong_prices_are_reported(spark, tmp_path):
    rows = [(k, k, at(60 * k), "A", k, 9.0 if k == 50 else 7.0, 1.0, 7.0, 7.0, 1.0, None, at(60 * k)) for k in range(60)]
    ticks = spark.createDataFrame(rows, TICK_STORE)
    prices.flag_bad_prices(ticks.withColumn("faulty", F.col("id").isin(50, 55)), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/shares").first() == (40, 0.5, 0.0)
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/out/suspects").collect()] == [50]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/model").collect()] == [("A", 60, 0.07, 7.0)]


def test_correlations_of_small_pairs(spark):
    # Made-up prices: B mirrors A, C never changes, D begins one mark before the end.
    series = {"A": [1, 2, 2, 8], "B": [8, 4, 4, 1], "C": [5, 5, 5, 5], "D": [None, None, 3, 4]}
    rows = [(i, k, at(60 * k - 30), pair, None, float(p), 1.0, 1.0, 1.0, 1.0, None, None)
            for i, (pair, k, p) in enumerate((pair, k, p) for pair, ps in series.items() for k, p in enumerate(ps) if p)]
    rows.append((99, 9, at(180), "E", None, 1.0, 1.0, 1.0, 1.0, 1.0, None, None))
    store = spark.createDataFrame(rows, TICK_STORE)
    got = {(r.pair_a, r.pair_b): r for r in P.correlations(P.moves_by_mark(store.unionByName(store), 60)).collect()}
    assert {k: r.moves for k, r in got.items()} == {("A", "B"): 3, ("A", "C"): 3, ("B", "C"): 3}
    assert math.isclose(got["A", "B"].correlation, -1.0)
    assert got["A", "C"].correlation is None and got["B", "C"].correlation is None
    assert P.correlations(P.moves_by_mark(store.limit(0), 60)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_correlations_match_reference_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tick_store AS SELECT * FROM read_parquet('{folder}/tick_store.parquet')")
    sql = (Path(plans.__file__).parent / "correlated_pairs.sql").read_text()
    want = {row[:2]: row[2:] for row in con.execute(sql).fetchall()}
    got = {(r.pair_a, r.pair_b): (r.moves, r.correlation) for r in prices.correlated_pairs(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, (moves, value) in want.items():
        assert got[key][0] == moves and (got[key][1] == value or math.isclose(got[key][1], value, abs_tol=1e-9))
