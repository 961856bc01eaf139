"""Random typed-topic records against a plain sequential model of the rules.

The records are made up: one hot pair and a few others, equal timestamps
across partitions, copies of records, partial and broken measures, NaN,
late exchange times and null pairs.  The distributed operators must agree
with a loop that applies the records one by one in arrival order, for any
chunking of time.
"""

import json
import math
import random

import pytest

from tests.helpers import at, record, records_frame
from tickflow.functions.times import instant
from tickflow.operators import records as R
from tickflow.operators import state as S
from tickflow.operators.ordering import RECORD_ORDER
from tickflow.plans.state import typed_updates
from tickflow.plans.topics import strict_values

ORDER = ["price", "ask", "bid", "volume", "size", "rfq_volume"]


def _measure(rng):
    roll = rng.random()
    if roll < 0.08:
        return None
    if roll < 0.12:
        return "bad"
    if roll < 0.14:
        return "NaN"
    return round(rng.uniform(-5, 100), 3)


def make_records(seed=7, n=400):
    rng = random.Random(seed)
    rows, model_rows = [], []
    pairs = ["HOT-EUR"] * 6 + ["A-EUR", "B-USD", "C-GBP", None]
    for i in range(n):
        sec = rng.randint(0, 600)
        part = rng.randint(0, 3)
        offset = 1000 + i
        pair = rng.choice(pairs)
        values = {m: _measure(rng) for m in ORDER}
        t = at(sec - rng.randint(0, 120)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        value = {"id": None, "pair": pair, **values, "trade_id": rng.randint(1, 50), "time": t}
        rows.append(record(json.dumps(value), key=pair, partition=part, offset=offset, ts=at(sec), topic="ticks.typed"))
        model_rows.append((sec, part, offset, pair, values))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows, model_rows


def _parse(v):
    if v is None or v == "bad":
        return None
    if v == "NaN":
        return float("nan")
    return float(v)


def sequential(model_rows, upto=None):
    """Apply records in arrival order; return {pair: state} and per-record history."""
    state, history = {}, {}
    for sec, part, offset, pair, values in sorted(model_rows, key=lambda r: (r[0], r[1], r[2])):
        if upto is not None and sec > upto:
            continue
        if pair is None:
            continue
        parsed = []
        for m in ORDER:
            x = _parse(values[m])
            if x is None:
                break
            parsed.append(x)
        complete = len(parsed) == len(ORDER)
        current = state.get(pair)
        if current is None and not complete:
            continue
        current = dict(current or {})
        for m, x in zip(ORDER[:5], parsed[:5]):
            current[m] = x
        if complete:
            current["rfq_volume"] = parsed[5]
            current["spread"] = parsed[1] - parsed[2]
        state[pair] = current
        history[(part, offset)] = dict(current)
    return state, history


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def assert_states_equal(got, want):
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert same(got[key][col], value), (key, col, got[key][col], value)


@pytest.fixture(scope="module")
def generated(spark):
    rows, model_rows = make_records()
    return records_frame(spark, rows), model_rows


def test_fold_matches_sequential(generated):
    records, model_rows = generated
    want, _ = sequential(model_rows)
    got = {r.pair: r.asDict() for r in S.fold_state(typed_updates(records)).collect()}
    assert_states_equal(got, want)


@pytest.mark.parametrize("chunk_seconds", [1, 37, 3600])
def test_history_matches_sequential(generated, chunk_seconds):
    records, model_rows = generated
    _, want = sequential(model_rows)
    updates = typed_updates(R.distinct_records(records))
    rows = S.state_history(updates, RECORD_ORDER, "timestamp", ["partition", "offset"], chunk_seconds).collect()
    got = {(r.partition, r.offset): r.asDict() for r in rows}
    assert set(got) == set(want)
    for key, expected in want.items():
        for col, value in expected.items():
            assert same(got[key][col], value), (key, col)


def test_marks_match_state_as_of_each_mark(generated):
    records, model_rows = generated
    marks = S.state_marks(typed_updates(records), "timestamp", instant("2024-01-01T00:00:10Z"),
                          instant("2024-01-01T00:09:59Z"), 30).collect()
    by_mark = {}
    for r in marks:
        second = int((r.sample_time.replace(tzinfo=None) - at(0).replace(tzinfo=None)).total_seconds())
        by_mark.setdefault(second, {})[r.pair] = r.asDict()
    assert sorted(by_mark) == list(range(30, 600, 30))
    for second, got in by_mark.items():
        want, _ = sequential(model_rows, upto=second)
        assert_states_equal(got, want)


def test_registered_pairs_are_first_complete_record(spark, generated):
    records, model_rows = generated
    strict = strict_values(records)
    first = {}
    for sec, part, offset, pair, values in sorted(model_rows, key=lambda r: (r[0], r[1], r[2])):
        if pair is not None and pair not in first and all(_parse(values[m]) is not None for m in ORDER):
            first[pair] = (part, offset)
    from pyspark.sql import functions as F
    from tickflow.operators.ordering import record_key

    got = strict.filter(F.col("pair").isNotNull() & F.col("failed_at").isNull()).groupBy("pair").agg(
        F.min_by("partition", record_key()).alias("p"), F.min_by("offset", record_key()).alias("o")
    ).collect()
    assert {r.pair: (r.p, r.o) for r in got} == first


@pytest.mark.parametrize("chunk_seconds", [1, 45, 3600])
def test_previous_row_matches_brute_force(spark, generated, chunk_seconds):
    from tickflow.operators.ordering import record_key
    from tickflow.operators.segments import with_previous

    records, _ = generated
    decoded = R.typed_record_values(R.distinct_records(records)).filter("pair is not null")
    got = {
        (r.partition, r.offset): (r.prev_partition, r.prev_offset) if r.has_prev else None
        for r in with_previous(decoded, "pair", "timestamp", RECORD_ORDER, record_key(),
                               ["partition", "offset"], chunk_seconds).collect()
    }
    rows = sorted(decoded.collect(), key=lambda x: (x.timestamp, x.partition, x.offset))
    want, last = {}, {}
    for r in rows:
        prev = last.get(r.pair)
        want[(r.partition, r.offset)] = (prev.partition, prev.offset) if prev else None
        last[r.pair] = r
    assert got == want


def test_chunk_length_shrinks_for_a_burst(spark):
    from tickflow.operators.segments import fit_chunk_seconds

    # Made-up burst: one pair sends 5000 rows within one hour.
    rows = [("HOT", at(i % 3600)) for i in range(5000)] + [("COLD", at(i * 60)) for i in range(100)]
    df = spark.createDataFrame(rows, "pair string, timestamp timestamp")
    assert fit_chunk_seconds(df, "pair", "timestamp", target_rows=10_000) == 3600
    assert fit_chunk_seconds(df, "pair", "timestamp", target_rows=500) == 360
    assert fit_chunk_seconds(df, "pair", "timestamp", target_rows=1) == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("partitions", ["1", "7"])
def test_fold_independent_of_partitioning(spark, seed, partitions):
    rows, model_rows = make_records(seed=seed, n=300)
    want, _ = sequential(model_rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        records = records_frame(spark, rows).repartition(int(partitions) * 3)
        got = {r.pair: r.asDict() for r in S.fold_state(typed_updates(records)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_states_equal(got, want)
