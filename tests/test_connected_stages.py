"""Each stage reads the topic that the one before it wrote."""
from tickflow.plans import ingest, state, topics
from tickflow.sources.tables import read_table
from tickflow.sources.topics import broker_records, keyed_records, topic_source


def test_responses_to_pair_state_through_written_topics(spark, tiny_dir, tmp_path):
    ingest.publish(spark, tiny_dir, topic_target={"path": f"{tmp_path}/raw_tick_records.parquet"})
    topics.normalize(spark, str(tmp_path), topic_target={"path": f"{tmp_path}/typed_tick_records.parquet"})
    got = state.refresh_pair_state(spark, str(tmp_path))
    want = ingest.responses_to_pair_state(spark, tiny_dir).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    offsets = spark.read.parquet(f"{tmp_path}/raw_tick_records.parquet").select("partition", "offset")
    assert offsets.distinct().count() == offsets.count()


def test_encoded_records_name_their_source(spark, tiny_dir):
    raw = ingest.raw_topic_encode(spark, tiny_dir)
    ticks = ingest.publish_raw_ticks(spark, tiny_dir)
    assert sorted(r.seq for r in raw.collect()) == sorted(r.seq for r in ticks.collect())
    typed = topics.typed_topic_encode(spark, tiny_dir).select("partition", "offset")
    assert sorted(typed.collect()) == sorted(topics.normalize_raw_ticks(spark, tiny_dir).select("partition", "offset").collect())


def _gauges(rows):
    return sorted(map(str, rows.select("metric", "pair", "application", "description", "value").collect()))


def test_a_broker_gets_each_partition_in_order_with_the_same_headers_again(spark):
    rows = spark.createDataFrame([("A", "v", k) for k in (3, 1, 2)] + [("B", "v", 4)], "pair string, value string, seq bigint")
    records = keyed_records(rows, "pair", "value", ["seq"], "ticks.raw", 12)
    first, again = (broker_records(records, ["seq"], 7).collect() for _ in range(2))
    sent = [bytes(r.headers[0].value).decode() for r in first if bytes(r.key) == b"A"]
    assert sent == ["7/1", "7/2", "7/3"] and sorted(map(str, first)) == sorted(map(str, again))
    assert topic_source({"kafka": {"kafka.bootstrap.servers": "x"}, "topic": "t"})["kafka"]["subscribe"] == "t"
