"""Topic records: Kafka when a broker is configured, Parquet files otherwise.

A topic record has the columns key, value, topic, partition, offset and
timestamp.  The file stand-in keeps that shape so that the same readers
serve captured records and live topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.ordering import with_global_rank
from tickflow.schemas import TOPIC_RECORDS
from tickflow.session import path_exists, write_once

#: Topic offsets set aside for each batch of a stream, so that later batches have greater ones.
BATCH_OFFSETS = 1 << 36


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic records from Parquet files."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path)


def stream_records(spark: SparkSession, source: dict) -> DataFrame:
    """A stream of topic records.

    ``source`` is either ``{"kafka": {...options...}}`` (read from the
    earliest offset, so a new consumer sees the whole topic) or
    ``{"path": folder}`` for Parquet files of records.
    """
    if "kafka" in source:
        options = {"startingOffsets": "earliest", **source["kafka"]}
        return spark.readStream.format("kafka").options(**options).load().select(
            *[f.name for f in TOPIC_RECORDS.fields]
        )
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if source.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", source["max_files_per_trigger"])
    return reader.parquet(source["path"])


def keyed_records(rows: DataFrame, key: str, value: str, order: list[str], topic: str, partitions: int) -> DataFrame:
    """Records with key and value bytes, a partition chosen by key and the order columns.

    Rows of one key land in one topic partition; ``order`` is kept so that
    writers can emit them in sequence.
    """
    key_bytes = F.col(key).cast("binary")
    partition = F.when(F.col(key).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(key)), F.lit(partitions))
    ).cast("int")
    return rows.select(
        key_bytes.alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        *order,
    )


def numbered_records(records: DataFrame, order: list[str], first_offset: int = 0) -> DataFrame:
    """Records in the shape that a topic returns them in, with the time of writing as their timestamp.

    Offsets start after ``first_offset`` and increase within a partition in
    ``order``; as in a compacted topic, they may have gaps.
    """
    ranked = with_global_rank(records, ["partition", *order], "offset")
    offset = F.col("offset") + F.lit(first_offset).cast("bigint")
    return ranked.withColumns({"offset": offset, "timestamp": F.current_timestamp()}).select(
        *[f.name for f in TOPIC_RECORDS.fields]
    )


def append_batch(records: DataFrame, order: list[str], target: dict, batch_id: int) -> None:
    """Add the records of one micro-batch of a stream to a topic, in ``order`` within each topic partition.

    In files, the batch appears when it is complete and is never written twice, so a
    replayed batch changes nothing for readers.  A broker may receive a
    replayed batch again; each record then carries the same header ``origin``,
    its batch and the values of ``order``, by which readers can tell.
    """
    if "kafka" in target:
        broker_records(records, order, batch_id).write.format("kafka").options(**target["kafka"]).save()
        return
    path = f"{target['path']}/batch={batch_id}"
    if not path_exists(records.sparkSession, path):
        write_once(numbered_records(records, order, batch_id * BATCH_OFFSETS), path)


def broker_records(records: DataFrame, order: list[str], batch_id: int) -> DataFrame:
    """Records as a broker takes them: one task sends each topic partition, in ``order``."""
    origin = F.concat_ws("/", F.lit(batch_id), *[F.col(c).cast("string") for c in order])
    header = F.struct(F.lit("origin").alias("key"), origin.cast("binary").alias("value"))
    routed = records.repartition("partition").sortWithinPartitions("partition", *order)
    return routed.select("key", "value", "topic", "partition", F.array(header).alias("headers"))


def topic_source(target: dict) -> dict:
    """The source for ``stream_records`` that reads what ``append_batch`` writes to ``target``.

    A broker's source options are the target's, with the topic to subscribe to as ``topic``.
    """
    if "kafka" in target:
        return {"kafka": {"subscribe": target["topic"], **target["kafka"]}}
    return {**target, "path": f"{target['path']}/batch=*"}


def write_records(records: DataFrame, order: list[str], target: dict) -> None:
    """Write records so that each topic partition receives its rows in order.

    For Kafka, rows are routed to one task per topic partition and sorted
    there, because a topic only keeps the order of one producer.  For files
    the records are sorted globally by (partition, order) and written by
    range, so the files of a partition read back in order and no task needs
    to hold a whole partition.
    """
    if "kafka" in target:
        routed = records.repartition("partition").sortWithinPartitions("partition", *order)
        routed.select("key", "value", "topic", "partition").write.format("kafka").options(
            **target["kafka"]
        ).save()
        return
    numbered_records(records, order).write.mode(target.get("mode", "errorifexists")).parquet(target["path"])
