"""Jobs from landed poll responses to raw tick records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.jsonfields import encode_object
from tickflow.functions.numbers import parse_measure
from tickflow.functions.times import instant, parse_instant, utc_date
from tickflow.operators import gauges as G
from tickflow.operators import ingest as I
from tickflow.operators import quality as Q
from tickflow.operators import state as S
from tickflow.operators.segments import fit_chunk_seconds
from tickflow.operators.split import keep_where, settle
from tickflow.schemas import RAW_TICK_TEXT
from tickflow.session import materialize, new_output_path
from tickflow.sources.tables import read_table
from tickflow.sources.topics import keyed_records, write_records

RAW_TOPIC = "ticks.raw"
RAW_TOPIC_PARTITIONS = 12
#: What the audit and the ticks need of a classified response; the body is not among it.
AUDIT_AND_TICK_SOURCE = ["seq", "arrived_at", "requested_pair", "outcome", "trade_id", *RAW_TICK_TEXT]


def _inputs(spark: SparkSession, tables_dir: str, setting_id: int) -> tuple[DataFrame, DataFrame]:
    responses = read_table(spark, tables_dir, "ticker_responses")
    watchlist = I.chosen_watchlist(read_table(spark, tables_dir, "watch_settings"), setting_id)
    return responses, watchlist


def _classified(spark: SparkSession, tables_dir: str, setting_id: int) -> DataFrame:
    responses, watchlist = _inputs(spark, tables_dir, setting_id)
    return I.with_outcome(I.watched_responses(responses, watchlist))


def expand_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured watchlist split into its ordered items."""
    return I.expand_watchlist(read_table(spark, tables_dir, "watch_settings"))


def watchlist_filter(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Landed responses whose requested pair is on the chosen watchlist, each once."""
    responses, watchlist = _inputs(spark, tables_dir, setting_id)
    return I.watched_responses(responses, watchlist)


def ingest_audit(spark: SparkSession, tables_dir: str, setting_id: int = 1, target: str | None = None) -> DataFrame:
    """The outcome of every watched poll, written as an audit table and read back."""
    path = target or new_output_path(spark, "ingest_audit")
    I.audit(_classified(spark, tables_dir, setting_id)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def failed_responses(spark: SparkSession, tables_dir: str, setting_id: int = 1, target: str | None = None) -> DataFrame:
    """Watched responses that failed, with their cause, written as a quarantine table."""
    path = target or new_output_path(spark, "failed_responses")
    I.quarantine(_classified(spark, tables_dir, setting_id)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def decode_ticker_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful decodable response, watched or not, as raw tick fields."""
    return I.decode_responses(read_table(spark, tables_dir, "ticker_responses"))


def raw_tick_values(published: DataFrame) -> DataFrame:
    """seq, pair and the JSON text a raw tick record carries, nulls written."""
    fields = {c: F.col(c) for c in ["pair", "trade_id", "price", "size", "bid", "ask", "rfq_volume", "volume", "time"]}
    return published.select("seq", "pair", encode_object(fields).alias("value"))


def publish(
    spark: SparkSession,
    tables_dir: str,
    setting_id: int = 1,
    out_dir: str | None = None,
    topic_target: dict | None = None,
) -> dict[str, str]:
    """The ingest job: audit every watched poll, quarantine failures, publish raw ticks.

    Classifies the watched responses once (persisted for the three outputs),
    writes the audit and quarantine tables and the published raw ticks, and
    sends the ticks as topic records keyed by pair in seq order.  Returns
    the locations written.
    """
    base = out_dir or new_output_path(spark, "publish_raw_ticks")
    classified = _classified(spark, tables_dir, setting_id).persist()
    try:
        paths = {
            "audit": f"{base}/audit",
            "quarantine": f"{base}/quarantine",
            "ticks": f"{base}/ticks",
            "topic": f"{base}/topic",
        }
        I.audit(classified).write.mode("errorifexists").parquet(paths["audit"])
        I.quarantine(classified).write.mode("errorifexists").parquet(paths["quarantine"])
        I.published_ticks(classified).write.mode("errorifexists").parquet(paths["ticks"])
    finally:
        classified.unpersist()
    ticks = spark.read.parquet(paths["ticks"])
    records = keyed_records(raw_tick_values(ticks), "pair", "value", ["seq"], RAW_TOPIC, RAW_TOPIC_PARTITIONS)
    write_records(records, ["seq"], topic_target or {"path": paths["topic"]})
    return paths


def publish_raw_ticks(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Run the ingest job and return the published raw ticks."""
    paths = publish(spark, tables_dir, setting_id)
    return spark.read.parquet(paths["ticks"])


def raw_topic_encode(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Published raw ticks as topic records: seq, key (pair bytes) and JSON value.

    Runs the ingest job, which writes these records to the raw topic in seq order within each pair.
    """
    ticks = spark.read.parquet(publish(spark, tables_dir, setting_id)["ticks"])
    return raw_tick_values(ticks).select("seq", F.col("pair").cast("binary").alias("key"), "value")


def response_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of all successful responses with their JSON types, to notice new or changed ones."""
    return I.field_types(read_table(spark, tables_dir, "ticker_responses"))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed more than once, with their number of copies."""
    return I.duplicate_landings(read_table(spark, tables_dir, "ticker_responses"))


def unwatched_responses(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Per requested pair that the watchlist does not admit: responses and arrival range."""
    responses, watchlist = _inputs(spark, tables_dir, setting_id)
    return I.unwatched_summary(responses, watchlist)


def body_pair_mismatches(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Published ticks whose body named a different pair than the polled one."""
    return I.body_pair_mismatches(_classified(spark, tables_dir, setting_id))


def ingest_outcome_summary(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Sent, empty and failed polls per watched pair and UTC day."""
    audit = I.audit(_classified(spark, tables_dir, setting_id))
    outcome = F.col("outcome")
    return audit.groupBy("pair", utc_date(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(outcome == "sent", 1)).alias("sent"),
        F.count(F.when(outcome == "empty", 1)).alias("empty"),
        F.count(F.when(outcome == "failed", 1)).alias("failed"),
    )


def poll_gaps(spark: SparkSession, tables_dir: str, setting_id: int = 1, max_gap_seconds: float = 15.0) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` between consecutive sent polls of a pair."""
    audit = I.audit(_classified(spark, tables_dir, setting_id))
    sent = materialize(audit.filter(F.col("outcome") == "sent").select("seq", "arrived_at", "pair"))
    return Q.poll_gaps(sent, max_gap_seconds, fit_chunk_seconds(sent, "pair", "arrived_at"))


def accepted_response_ticks(classified: DataFrame) -> DataFrame:
    """Published ticks typed for the state: required fields parse, rfq_volume may be null.

    Returns the accepted ticks and keeps ``reason`` on rejected ones.
    """
    ticks = I.published_ticks(classified, keep=("arrived_at",))
    parsed = ticks.withColumns(
        {
            "price": parse_measure(F.col("price")),
            "size": parse_measure(F.col("size")),
            "bid": parse_measure(F.col("bid")),
            "ask": parse_measure(F.col("ask")),
            "volume": parse_measure(F.col("volume")),
            "rfq_volume": parse_measure(F.col("rfq_volume")),
            "time": parse_instant(F.col("time")),
        }
    )
    reason = None
    for field in ["size", "ask", "bid", "volume", "time", "price"]:
        test = F.col(field).isNull()
        reason = F.when(test, F.lit(field)) if reason is None else reason.when(test, F.lit(field))
    return settle(parsed.withColumn("reason", reason))


def _response_updates(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = keep_where(checked, F.col("reason").isNull())
    rejected = keep_where(checked, F.col("reason").isNotNull()).select("seq", "arrived_at", "pair", "reason")
    return S.updates_from_accepted(accepted, F.col("seq")), rejected


def responses_to_pair_state(
    spark: SparkSession, tables_dir: str, setting_id: int = 1, out_dir: str | None = None
) -> DataFrame:
    """The current state of every watched pair straight from the landed responses.

    Writes the audit, the rejected ticks and the pair state table, and
    returns the state read back.
    """
    base = out_dir or new_output_path(spark, "responses_to_pair_state")
    classified = _classified(spark, tables_dir, setting_id).select(*AUDIT_AND_TICK_SOURCE).persist()
    checked = accepted_response_ticks(classified).persist()
    try:
        I.audit(classified).write.mode("errorifexists").parquet(f"{base}/audit")
        updates, rejected = _response_updates(checked)
        rejected.write.mode("errorifexists").parquet(f"{base}/rejects")
        S.fold_state(updates).write.mode("errorifexists").parquet(f"{base}/pair_state")
    finally:
        checked.unpersist()
        classified.unpersist()
    return spark.read.parquet(f"{base}/pair_state")


def responses_to_gauge_samples(
    spark: SparkSession,
    tables_dir: str,
    setting_id: int = 1,
    start: str = "2024-06-10T00:00:00Z",
    end: str = "2024-06-11T00:00:00Z",
    period_seconds: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """The 30-second gauge series of every watched pair straight from the landed responses."""
    base = out_dir or new_output_path(spark, "responses_to_gauge_samples")
    classified = _classified(spark, tables_dir, setting_id).select(*AUDIT_AND_TICK_SOURCE).persist()
    checked = accepted_response_ticks(classified).persist()
    try:
        I.audit(classified).write.mode("errorifexists").parquet(f"{base}/audit")
        updates, rejected = _response_updates(checked)
        rejected.write.mode("errorifexists").parquet(f"{base}/rejects")
        marks = S.state_marks(updates, "arrived_at", instant(start), instant(end), period_seconds)
        G.gauge_samples(marks).write.mode("errorifexists").parquet(f"{base}/samples")
    finally:
        checked.unpersist()
        classified.unpersist()
    return spark.read.parquet(f"{base}/samples")


def drop_empty_responses(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> DataFrame:
    """Watched responses left after skipping polls that returned nothing.

    A poll with a successful status and a null, blank or ``null`` body is
    skipped; every other watched response, failed ones included, stays.
    """
    classified = _classified(spark, tables_dir, setting_id)
    return keep_where(classified, F.col("outcome") != "empty").select(
        "seq", "arrived_at", "requested_pair", "status", "body"
    )
