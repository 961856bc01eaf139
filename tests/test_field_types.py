"""Fields of responses and their types against a plain walk through the parsed bodies."""

import json
from collections import defaultdict

from tests.helpers import at
from tickflow.operators import ingest
from tickflow.schemas import TICKER_RESPONSES

# Made-up bodies: nested and empty objects, names with slashes and escapes, repeated keys, and texts that are no single object.
BODIES = [
    '{"price": "1.5", "size": 2, "time": null, "extra": {"a/b": {"~": true, "deep": {"price": [1, {"x": 1}]}}, "c": 1E400}}',
    ' {"price": 1.50, "size": -3e2, "extra": {}, "": {"": 1}}\n',
    '{"price": {"amount": 1}, "price": "2"}',
    '{"pr\\u0069ce": false, "Price": 1, "extra": [], "big": 123456789012345678901234567890}',
    '{}', '[{"price": 1}]', '{"price": 1} {"price": 2}', '{"price": ', "null", "", None,
]


def _walk(value, path=None):
    for name, inner in value.items():
        own = name.replace("~", "~0").replace("/", "~1")
        own = own if path is None else f"{path}/{own}"
        kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
        yield own, kinds[type(inner)]
        if isinstance(inner, dict):
            yield from _walk(inner, own)


def test_field_types_equal_a_plain_walk(spark):
    rows = [(k, at(k), "A", 200 + k % 2 * 99, body) for k, body in enumerate(BODIES)]
    rows += [(k + 20, at(k + 20), None, 200, body) for k, body in enumerate(BODIES)]
    rows += [(50, at(50), "A", 500, BODIES[0]), (51, at(51), "A", None, BODIES[0]), rows[0]]
    columns = ["seq", "arrived_at", "requested_pair", "status", "body"]
    assert TICKER_RESPONSES.names == columns
    seen = defaultdict(set)
    for seq, time, _, status, body in rows:
        try:
            parsed = json.loads(body) if status and status < 300 and body else None
        except json.JSONDecodeError:
            parsed = None
        if isinstance(parsed, dict):
            for field in _walk(parsed):
                seen[field].add((seq, time))
    used = {"pair", "trade_id", "price", "size", "bid", "ask", "rfq_volume", "volume", "time"}
    want = {(f, t, f in used, len(s), min(s)[1], max(s)[1]) for (f, t), s in seen.items()}
    got = ingest.field_types(spark.createDataFrame(rows, TICKER_RESPONSES)).collect()
    assert {(r.field, r.type, r.used, r.responses, r.first_at.astimezone(rows[0][1].tzinfo), r.last_at.astimezone(rows[0][1].tzinfo)) for r in got} == want
    assert len(got) == len(want)
