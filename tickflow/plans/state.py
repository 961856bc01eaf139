"""Pair state, gauges and their history from the typed tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import instant
from tickflow.operators import gauges as G
from tickflow.operators import quality as Q
from tickflow.operators import records as R
from tickflow.operators import state as S
from tickflow.operators.ordering import RECORD_ORDER, record_key, with_global_rank
from tickflow.operators.segments import fit_chunk_seconds
from tickflow.plans.topics import accepted_ticks, strict_values, typed_records
from tickflow.session import materialize, new_output_path

KEY_TYPE = "decimal(38,0)"


def typed_updates(records: DataFrame) -> DataFrame:
    """State updates from typed topic records.

    Copies of a record need no removal here: applying the same update twice
    leaves the "latest writer" fold unchanged.
    """
    return S.updates_from_strict(strict_values(records), record_key())


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every pair after all typed records."""
    return S.fold_state(typed_updates(typed_records(spark, tables_dir)))


def refresh_pair_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current price, quote, volume, size, RFQ volume and spread of every pair.

    The state is written to ``state`` and its seven gauges to ``gauges``
    under ``out_dir``; returns the state as written.
    """
    base = out_dir or new_output_path(spark, "refresh_pair_state")
    current_state(spark, tables_dir).write.mode("errorifexists").parquet(f"{base}/state")
    state = spark.read.parquet(f"{base}/state")
    G.pair_gauges(state).write.mode("errorifexists").parquet(f"{base}/gauges")
    return state


def pair_state_as_of(spark: SparkSession, tables_dir: str, at: str = "2024-06-10T00:00:00Z") -> DataFrame:
    """The pair state the gauges showed at instant ``at`` (records at ``at`` count)."""
    records = typed_records(spark, tables_dir).filter(F.col("timestamp") <= instant(at))
    return S.fold_state(typed_updates(records))


def stale_spread_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose reported spread differs from their current ask minus bid."""
    return S.stale_spreads(current_state(spark, tables_dir))


def registered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair with gauges and the first record whose six measures all parse."""
    strict = strict_values(typed_records(spark, tables_dir)).filter(
        F.col("pair").isNotNull() & F.col("failed_at").isNull()
    )
    key = record_key()
    return strict.groupBy("pair").agg(
        F.min_by("partition", key).alias("partition"),
        F.min_by("offset", key).alias("offset"),
        F.min_by("timestamp", key).alias("registered_at"),
    )


def latest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last price, ask, bid, volume and size of each pair by arrival, accepted ticks only."""
    ticks = accepted_ticks(spark, tables_dir).filter(F.col("pair").isNotNull())
    key = record_key()
    return ticks.groupBy("pair").agg(
        *[F.max_by(m, key).alias(m) for m in ["price", "ask", "bid", "volume", "size"]],
        F.max_by("timestamp", key).alias("last_arrival"),
    )


def merge_state(stored: DataFrame, later_records: DataFrame) -> DataFrame:
    """Bring a stored pair-state table up to date with later typed records.

    The stored rows act as complete updates that precede every later
    record, so one fold gives the state a full recomputation would.
    """
    previous = S.stored_state_as_updates(stored, KEY_TYPE)
    updates = typed_updates(later_records).select(*previous.columns)
    return S.fold_state(previous.unionByName(updates))


def merge_pair_state(
    spark: SparkSession, tables_dir: str, cut: str = "2024-06-14T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Store the state as of ``cut``, then merge in only the records after it.

    The stored table is rewritten by pair: pairs with state are updated,
    new pairs are added.  Returns the merged table read back.
    """
    base = out_dir or new_output_path(spark, "merge_pair_state")
    records = typed_records(spark, tables_dir)
    boundary = instant(cut)
    S.fold_state(typed_updates(records.filter(F.col("timestamp") <= boundary))).write.mode("errorifexists").parquet(
        f"{base}/v0"
    )
    stored = spark.read.parquet(f"{base}/v0")
    merged = merge_state(stored, records.filter(F.col("timestamp") > boundary))
    merged.write.mode("errorifexists").parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


def pair_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven labelled gauges of every pair with state."""
    return G.pair_gauges(current_state(spark, tables_dir))


def export_gauges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Exposition text of the current gauges, written as one ordered text output."""
    path = target or new_output_path(spark, "export_gauges")
    lines = G.exposition_lines(materialize(pair_gauges(spark, tables_dir)))
    lines.orderBy("metric", "line_order", "pair").select("line").write.mode("errorifexists").text(path)
    return lines.drop("line_order")


def pair_state_history(spark: SparkSession, tables_dir: str, chunk_seconds: int | None = None) -> DataFrame:
    """What each pair's gauges read right after every typed record, from registration on.

    ``chunk_seconds`` defaults to a length fitted to the busiest pair and hour.
    """
    records = R.distinct_records(typed_records(spark, tables_dir))
    updates = materialize(typed_updates(records))
    if chunk_seconds is None:
        chunk_seconds = fit_chunk_seconds(updates.filter(F.col("pair").isNotNull()), "pair", "timestamp")
    return S.state_history(updates, RECORD_ORDER, "timestamp", ["partition", "offset", "timestamp"], chunk_seconds)


def gauge_samples(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-06-10T00:00:00Z",
    end: str = "2024-06-11T00:00:00Z",
    period_seconds: int = 30,
) -> DataFrame:
    """Every gauge of every registered pair on a fixed grid, carried across silence."""
    updates = typed_updates(typed_records(spark, tables_dir))
    marks = S.state_marks(updates, "timestamp", instant(start), instant(end), period_seconds)
    return G.gauge_samples(marks)


def gauge_daily_rollup(spark: SparkSession, tables_dir: str, period_seconds: int = 30) -> DataFrame:
    """Low, high, mean and last value of every gauge per UTC day, over the whole history of samples.

    The samples are those of ``gauge_samples`` from the first record to the last.
    """
    return G.daily_rollup(_all_spans(spark, tables_dir, period_seconds), period_seconds)


def wide_spread_alerts(
    spark: SparkSession, tables_dir: str, limit: float = 0.002, hold_seconds: int = 300, period_seconds: int = 30
) -> DataFrame:
    """When an alert on spreads wider than ``limit`` times the price would have fired and cleared, per pair.

    It watches the samples of ``gauge_samples`` from the first record to the last.
    """
    return G.wide_spread_runs(_all_spans(spark, tables_dir, period_seconds), period_seconds, limit, hold_seconds)


def _all_spans(spark: SparkSession, tables_dir: str, period_seconds: int) -> DataFrame:
    """Stretches of samples with one state, from the first record to the last."""
    records = typed_records(spark, tables_dir)
    bounds = [F.lit(t).cast("timestamp") for t in records.agg(F.min("timestamp"), F.max("timestamp")).first()]
    return S.state_spans(typed_updates(records), "timestamp", *bounds, period_seconds)


def exposition_at(
    spark: SparkSession, tables_dir: str, at: str = "2024-06-10T00:00:00Z", target: str | None = None
) -> DataFrame:
    """The exposition text of all gauges as a scrape at instant ``at`` would have read it, line by line."""
    gauges = materialize(G.pair_gauges(pair_state_as_of(spark, tables_dir, at)))
    order = ["metric", "line_order", "pair"]
    lines = materialize(with_global_rank(G.exposition_lines(gauges), order, "line_no"))
    lines.orderBy("line_no").select("line").write.text(target or new_output_path(spark, "exposition_at"))
    return lines.select("line_no", "metric", "kind", "pair", "value", "line")


def stale_pairs(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, silence_seconds: float = 300.0
) -> DataFrame:
    """Pairs with state whose last record is older than ``as_of`` minus the silence.

    ``as_of`` defaults to the greatest record timestamp, fetched first as a
    single value (a metadata-sized aggregate).
    """
    records = typed_records(spark, tables_dir)
    if as_of is None:
        latest = records.agg(F.max("timestamp")).first()[0]
        moment = F.lit(latest).cast("timestamp")
    else:
        moment = instant(as_of)
    upto = records.filter(F.col("timestamp") <= moment)
    state = S.fold_state(typed_updates(upto))
    seen = Q.last_seen(R.typed_record_values(upto), moment)
    return Q.stale_pairs(state, seen, moment, silence_seconds)


def strict_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and measure, the typed records on which the metrics stage stops.

    Such a record updates only the measures before the failing one and never
    the RFQ volume or spread, so a pair whose producer keeps sending one bad
    measure shows stale gauges.  Columns: pair, failed_at, records (distinct
    records), first_at and last_at (least and greatest record timestamp).
    """
    strict = strict_values(R.distinct_records(typed_records(spark, tables_dir)))
    failing = strict.filter(F.col("pair").isNotNull() & F.col("failed_at").isNotNull())
    return failing.groupBy("pair", "failed_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
