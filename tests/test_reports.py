"""Jobs without reference SQL, checked against brute-force computations over whole tables."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from tickflow.plans import ingest, state, table, topics


@pytest.fixture(scope="module")
def accepted(spark, small_dir):
    return topics.accepted_ticks(spark, small_dir).collect()


def test_typed_topic_read_texts(spark, small_dir):
    got = {(r.partition, r.offset): r for r in topics.typed_topic_read(spark, small_dir).collect()}
    raw = pq.read_table(f"{small_dir}/typed_tick_records.parquet").to_pylist()
    seen = set()
    for rec in raw:
        key = (rec["partition"], rec["offset"])
        if key in seen:
            continue
        seen.add(key)
        text = rec["value"].decode() if rec["value"] is not None else None
        try:
            obj = json.loads(text, parse_float=str, parse_int=str) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert key not in got
            continue
        row = got[key]
        for name in ["price", "ask", "bid", "volume", "size", "rfq_volume"]:
            want = obj.get(name)
            if isinstance(want, (dict, list, bool)):
                want = None
            assert getattr(row, name) == want, (key, name)
    everything = sorted({(r["timestamp"], r["partition"], r["offset"]) for r in raw})
    rank = {(partition, offset): k for k, (_, partition, offset) in enumerate(everything, 1)}
    assert all(row.arrival == rank[key] for key, row in got.items())


def test_exposition_lines(spark, small_dir):
    rows = state.export_gauges(spark, small_dir).collect()
    values = {(r.metric, r.pair): r.value for r in state.pair_gauges(spark, small_dir).collect()}
    sample = re.compile(r'^(\w+)\{application="visualization-service",pair="((?:[^"\\]|\\.)*)"\} (\S+)$')
    for r in rows:
        if r.kind == "help":
            assert r.line.startswith(f"# HELP {r.metric} ") and r.pair is None
        elif r.kind == "type":
            assert r.line == f"# TYPE {r.metric} gauge"
        else:
            m = sample.match(r.line)
            assert m and m.group(1) == r.metric
            text = m.group(3)
            parsed = {"NaN": math.nan, "+Inf": math.inf, "-Inf": -math.inf}.get(text)
            parsed = float(text) if parsed is None else parsed
            want = values[(r.metric, r.pair)]
            assert (math.isnan(parsed) and math.isnan(want)) or parsed == want
    assert sum(1 for r in rows if r.kind == "sample") == len(values)


def test_raw_topic_records_parse_back(spark, small_dir):
    published = {r.seq: r for r in ingest.publish_raw_ticks(spark, small_dir).collect()}
    records = ingest.raw_topic_encode(spark, small_dir).collect()
    assert len(records) == len(published)
    for rec in records:
        obj = json.loads(rec.value)
        tick = published[rec.seq]
        assert set(obj) == {"pair", "trade_id", "price", "size", "bid", "ask", "rfq_volume", "volume", "time"}
        assert rec.key.decode() == tick.pair == obj["pair"] and obj["trade_id"] == tick.trade_id
        assert all(obj[k] == getattr(tick, k) for k in ["price", "size", "bid", "ask", "rfq_volume", "volume", "time"])


def test_typed_topic_records_parse_back(spark, small_dir):
    typed = {(r.partition, r.offset): r for r in topics.normalize_raw_ticks(spark, small_dir).collect()}
    for rec in topics.typed_topic_encode(spark, small_dir).collect():
        obj = json.loads(rec.value)
        tick = typed[(rec.partition, rec.offset)]
        assert obj["id"] is None and obj["pair"] == tick.pair
        for name in ["ask", "bid", "volume", "price", "size", "rfq_volume"]:
            want, value = getattr(tick, name), obj[name]
            if want is None:
                assert value is None
            elif math.isnan(want):
                assert value == "NaN"
            elif math.isinf(want):
                assert value == ("Infinity" if want > 0 else "-Infinity")
            else:
                assert value == want
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$", obj["time"])


def test_archive_ids_follow_arrival(spark, small_dir):
    rows = table.archive_typed_ticks(spark, small_dir).collect()
    typed = {(r.offset, r.timestamp): r for r in topics.normalize_raw_ticks(spark, small_dir).collect()}
    assert len(rows) == len(typed)
    ordered = sorted(rows, key=lambda r: r.id)
    keys = [(r.arrived_at, typed[(r.seq, r.arrived_at)].partition, r.seq) for r in ordered]
    assert keys == sorted(keys)
