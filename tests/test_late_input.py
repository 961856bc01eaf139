"""Streams whose input does not arrive in time order, and texts at the edges of the parsers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.functions.jsonfields import parse_object, with_fields
from tickflow.functions.times import iso_millis_text, parse_instant
from tickflow.functions.watchlist import watchlist_items
from tickflow.operators.gauges import gauge_samples
from tickflow.operators.state import state_marks
from tickflow.operators.table import requested_ids
from tickflow.plans.state import pair_gauges, refresh_pair_state, typed_updates
from tickflow.session import new_output_path, write_once
from tickflow.sources.tables import read_table


def partition_by_partition(spark, records):
    """A source that gives one topic partition a batch, the last partition first."""
    inbox = new_output_path(spark, "inbox")
    for (partition,) in sorted(records.select("partition").distinct().collect(), reverse=True):
        records.filter(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(inbox)
    return {"path": inbox, "max_files_per_trigger": 1}


def test_a_stopped_write_is_replaced_on_replay(spark):
    path = new_output_path(spark, "stopped") + "/batch=0"
    broken = spark.range(10, numPartitions=2).withColumn("x", F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        write_once(broken, path)
    assert write_once(spark.range(10), path) and not write_once(spark.range(99), path)
    assert spark.read.parquet(path).count() == 10


def values(spark, texts, make):
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    return [r[0] for r in frame.orderBy("k").select(make(F.col("t"))).collect()]


def test_text_after_an_object_is_refused(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}]}', '{"a":1}] junk {}', '{"a":1},{"b":2}', "[1]", "null"]
    assert values(spark, texts, lambda t: parse_object(t).isNotNull()) == [True, True, *[False] * 5]


def test_the_last_of_repeated_keys_counts(spark):
    rows = spark.createDataFrame([('{"a":1,"b":"x","a":"2"}',)], "t string")
    assert with_fields(rows, F.col("t"), ["a"]).select(F.col("_v_a").cast("string"), "_t_a").first() == ("2", "STRING")


def test_refreshed_state_comes_with_its_gauges(spark, tiny_dir):
    out = new_output_path(spark, "state")
    state = refresh_pair_state(spark, tiny_dir, out)
    gauges = spark.read.parquet(f"{out}/gauges")
    assert gauges.count() == 7 * state.count() > 0
    assert gauges.exceptAll(pair_gauges(spark, tiny_dir)).isEmpty()


def test_newlines_are_not_ignored(spark):
    assert values(spark, ["2024-01-01T00:00:00Z\n"], parse_instant) == [None]
    assert values(spark, ["A,B,,\n", "A,B,,"], lambda t: F.size(watchlist_items(t))) == [4, 2]
    requests = spark.createDataFrame([("\tFIND\n", 5)], "action string, tick_id bigint")
    assert [r.id for r in requested_ids(requests, "find").collect()] == [5]


def test_iso_text_in_a_skipped_local_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 7000, dt.timezone.utc),)], "t timestamp")
        assert instants.select(iso_millis_text(F.col("t"))).first()[0] == "2024-03-10T02:30:05.007Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
