"""Column expressions against the edge cases of Java's number and instant parsing."""

import math

from pyspark.sql import functions as F

from tickflow.functions import jsonfields as J
from tickflow.functions.numbers import parse_measure
from tickflow.functions.times import iso_millis_text, parse_instant
from tickflow.functions.watchlist import watchlist_items


def _one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_measure_accepts_java_literals(spark):
    cases = {
        "1.5": 1.5, " 1.5 ": 1.5, "\t1.5\n": 1.5, "1e3": 1000.0, "+.5": 0.5, "5.": 5.0,
        "1.5d": 1.5, "1.5f": 1.5, "0x1p3": 8.0, "0x.8p1": 1.0, "-Infinity": -math.inf,
        "Infinity": math.inf, "1e999": math.inf, "-5": -5.0,
    }
    df = _one_col(spark, list(cases)).select("t", parse_measure(F.col("t")).alias("v"))
    got = {r.t: r.v for r in df.collect()}
    assert got == cases
    nan = _one_col(spark, ["NaN", "+NaN"]).select(parse_measure(F.col("t")).alias("v")).collect()
    assert all(math.isnan(r.v) for r in nan)


def test_parse_measure_rejects_other_spellings(spark):
    bad = ["nan", "inf", "-inf", "infinity", "1_000", "1,5", "abc", "", None, "N/A", "--1", "1e", ".e5"]
    rows = _one_col(spark, bad).select(parse_measure(F.col("t")).alias("v")).collect()
    assert [r.v for r in rows] == [None] * len(bad)


def test_parse_instant_strict_iso(spark):
    good = {
        "2024-01-01T00:00:01.123999999Z": 1704067201123,
        "2024-01-01T00:00:01Z": 1704067201000,
        "2024-01-01T02:00:01+02:00": 1704067201000,
        "1969-12-31T23:59:59.9995Z": -1,
    }
    bad = [
        "2024-01-01T00:00:01", "2024-01-01 00:00:01Z", "2024-01-01", "2024-01-01T00:00Z",
        "2024-02-30T00:00:00Z", "1704067201123", "2024-01-01t00:00:01z", "2016-12-31T23:59:60Z",
        "2024-01-01T24:00:00Z", " 2024-01-01T00:00:01Z",
    ]
    df = _one_col(spark, list(good) + bad).select("t", F.unix_millis(parse_instant(F.col("t"))).alias("ms"))
    got = {r.t: r.ms for r in df.collect()}
    assert {k: got[k] for k in good} == good
    assert all(got[k] is None for k in bad)


def test_iso_millis_text_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(iso_millis_text(F.timestamp_millis(F.lit(1718868967585)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == "2024-06-20T07:36:07.585Z"


def test_watchlist_items_follow_java_split(spark):
    cases = [
        (" A,\tB,,A,,", ["A", "B", "", "A"]),
        ("", [""]),
        (",,,", []),
        (None, []),
        ("A, ", ["A", ""]),
        (",A", ["", "A"]),
        ("a ,b", ["a ", "b"]),
    ]
    df = _one_col(spark, [c for c, _ in cases]).select("t", watchlist_items(F.col("t")).alias("items"))
    got = [r.items for r in df.collect()]
    assert got == [want for _, want in cases]


def _decode(spark, bodies, names):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    staged = J.with_fields(df, F.col("body"), names)
    return staged


def test_json_object_detection(spark):
    # Made-up response bodies covering valid, broken and non-object texts.
    bodies = [
        '{"price": "1"}', "  {}  ", '{"price": "1"} trailing', '{"price": "1"}]', '{"a":1},{"b":2}',
        "{'price': '1'}", '{"price":"1"', "[]", "null", "", None, "<html></html>",
    ]
    staged = _decode(spark, bodies, ["price"])
    got = [r.ok for r in staged.select(F.col(J.OBJ).isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 10


def test_json_field_types_and_texts(spark):
    # Made-up tick bodies with numbers, quoted integers and nested values.
    body = '{"price": 0.0007, "size": 1e3, "bid": 12345678.9, "ask": "x", "volume": 1.50, "trade_id": "123", "time": {"a": 1}}'
    staged = _decode(spark, [body], ["price", "size", "bid", "ask", "volume", "trade_id", "time"])
    staged = J.with_number_literals(staged, F.col("body"), ["price", "size", "bid", "ask", "volume"])
    row = staged.select(
        *[J.text_of(n).alias(n) for n in ["price", "size", "bid", "ask", "volume"]],
        J.bigint_of("trade_id").alias("trade_id"),
        J.is_scalar("time").alias("time_ok"),
        J.is_integer("trade_id").alias("trade_ok"),
    ).first()
    assert (row.price, row.size, row.bid, row.ask, row.volume) == ("0.0007", "1e3", "12345678.9", "x", "1.50")
    assert row.trade_id == 123 and row.trade_ok and not row.time_ok


def test_encode_object_writes_nulls_and_specials(spark):
    import json

    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,), (1e-5,)], "x double")
    texts = [r[0] for r in df.select(J.encode_object({"x": F.col("x")})).collect()]
    parsed = [json.loads(t)["x"] for t in texts]
    assert parsed[0] == 1.0 and parsed[1] == "NaN" and parsed[2] == "Infinity" and parsed[3] == "-Infinity"
    assert parsed[4] is None and parsed[5] == 1e-5
