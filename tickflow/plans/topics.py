"""Jobs over the raw and typed tick topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.jsonfields import encode_object
from tickflow.functions.times import iso_millis_text
from tickflow.operators import normalize as N
from tickflow.operators import quality as Q
from tickflow.operators import records as R
from tickflow.operators import typed as T
from tickflow.operators.ordering import RECORD_ORDER, with_global_rank
from tickflow.session import new_output_path
from tickflow.sources.tables import read_table
from tickflow.sources.topics import keyed_records, write_records

TYPED_TOPIC = "ticks.typed"
TYPED_TOPIC_PARTITIONS = 6
RECORD_COLUMNS = ["partition", "offset", "timestamp"]


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tick_records")


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "typed_tick_records")


def checked_raw(records: DataFrame) -> DataFrame:
    """Distinct raw records, decoded, parsed and given a reject reason."""
    return N.check_values(R.raw_record_values(R.distinct_records(records)))


def raw_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw record as raw tick fields with its global arrival rank."""
    ranked = with_global_rank(R.distinct_records(raw_records(spark, tables_dir)), RECORD_ORDER, "arrival")
    return R.decode_raw_records(ranked).select(
        "partition", "offset", "timestamp", "key", "arrival", "decoded", "pair", "trade_id",
        "price", "size", "bid", "ask", "rfq_volume", "volume", "time",
    )


def cast_measures_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures of every decoded raw tick as doubles."""
    parsed = R.raw_record_values(R.distinct_records(raw_records(spark, tables_dir))).filter("decoded")
    return parsed.select(
        "partition", "offset",
        *[F.col(f"{m}_value").alias(m) for m in ["price", "size", "bid", "ask", "volume", "rfq_volume"]],
    )


def parse_tick_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time text of every decoded raw tick and its millisecond instant."""
    decoded = R.decode_raw_records(R.distinct_records(raw_records(spark, tables_dir)))
    parsed = N.with_parsed_measures(decoded.filter("decoded"))
    return parsed.select("partition", "offset", F.col("time").alias("time_text"), F.col("time_value").alias("time"))


def accepted_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed ticks of the raw topic."""
    return accepted_ticks_of(raw_records(spark, tables_dir))


def accepted_ticks_of(records: DataFrame) -> DataFrame:
    """Accepted typed ticks with their record partition, offset and timestamp."""
    return N.typed_ticks(checked_raw(records), RECORD_COLUMNS)


def typed_values(ticks: DataFrame) -> DataFrame:
    """JSON text of typed ticks: id null, nulls written, non-finite measures as strings."""
    fields = {c: F.col(c) for c in N.TYPED_COLUMNS}
    fields["time"] = iso_millis_text(F.col("time"))
    return ticks.withColumn("value", encode_object(fields))


def normalize(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic_target: dict | None = None
) -> dict[str, str]:
    """The typing job: typed ticks and rejects tables, typed topic in arrival order."""
    base = out_dir or new_output_path(spark, "normalize_raw_ticks")
    paths = {"typed": f"{base}/typed", "rejects": f"{base}/rejects", "topic": f"{base}/topic"}
    checked = checked_raw(raw_records(spark, tables_dir)).persist()
    try:
        N.typed_ticks(checked, RECORD_COLUMNS).write.mode("errorifexists").parquet(paths["typed"])
        N.rejected_ticks(checked, RECORD_COLUMNS).write.mode("errorifexists").parquet(paths["rejects"])
    finally:
        checked.unpersist()
    typed = with_source_order(spark.read.parquet(paths["typed"]))
    records = keyed_records(
        typed_values(typed), "pair", "value", RECORD_ORDER_SOURCE, TYPED_TOPIC, TYPED_TOPIC_PARTITIONS
    )
    write_records(records, RECORD_ORDER_SOURCE, topic_target or {"path": paths["topic"]})
    return paths


# Source record order columns, renamed so they do not clash with the new record's partition.
RECORD_ORDER_SOURCE = ["source_timestamp", "source_partition", "source_offset"]


def with_source_order(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "source_timestamp": F.col("timestamp"),
            "source_partition": F.col("partition"),
            "source_offset": F.col("offset"),
        }
    )


def normalize_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the typing job and return the accepted typed ticks."""
    paths = normalize(spark, tables_dir)
    return spark.read.parquet(paths["typed"])


def reject_invalid_ticks(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw records that typing rejects, with the first reason, written as a table."""
    path = target or new_output_path(spark, "reject_invalid_ticks")
    N.rejected_ticks(checked_raw(raw_records(spark, tables_dir)), RECORD_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw ticks per pair and reason with first and last record time."""
    rejects = N.rejected_ticks(checked_raw(raw_records(spark, tables_dir)), RECORD_COLUMNS)
    return rejects.groupBy("pair", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def typed_topic_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks as topic records: source partition and offset, key and JSON value.

    Runs the typing job, which writes these records to the typed topic under offsets of its own.
    """
    ticks = spark.read.parquet(normalize(spark, tables_dir)["typed"])
    return typed_values(ticks).select("partition", "offset", F.col("pair").cast("binary").alias("key"), "value")


def typed_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed records as the metrics stage reads them.

    ``arrival`` ranks all distinct records of the topic, so the dropped ones leave gaps.
    """
    ranked = with_global_rank(R.distinct_records(typed_records(spark, tables_dir)), RECORD_ORDER, "arrival")
    return R.decode_typed_records(ranked).select(
        "partition", "offset", "timestamp", "arrival", "pair", "trade_id",
        "price", "ask", "bid", "volume", "size", "rfq_volume", "time",
    )


def strict_typed(records: DataFrame) -> DataFrame:
    """Decoded typed records with measures parsed in the metrics stage's order."""
    return T.with_strict_measures(R.decode_typed_records(records))


def strict_values(records: DataFrame) -> DataFrame:
    """Like ``strict_typed`` but without the measure texts, for state folding."""
    return T.with_strict_measures(R.typed_record_values(records), parsed=True)


def cast_measures_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed measures parsed in order, stopping at the first failure."""
    strict = strict_typed(R.distinct_records(typed_records(spark, tables_dir)))
    return strict.select("partition", "offset", "price", "ask", "bid", "volume", "size", "rfq_volume", "failed_at")


def reconcile(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Accepted ticks of the raw topic that the typed topic lacks or holds too often, and those it should not hold.

    ``raw`` and ``typed`` are topic records; a record captured twice counts once.
    """
    return Q.unequal_counts(accepted_ticks_of(raw), R.typed_record_values(R.distinct_records(typed)))


def drop_null_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed ticks that carry a pair, the only ones that reach the pair state."""
    return accepted_ticks(spark, tables_dir).filter(F.col("pair").isNotNull())
