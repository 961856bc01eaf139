"""Jobs on the stored tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.times import instant
from tickflow.operators import normalize as N
from tickflow.operators import records as R
from tickflow.operators import table as TB
from tickflow.operators.ordering import RECORD_ORDER
from tickflow.plans.topics import RECORD_COLUMNS, raw_records
from tickflow.schemas import TICK_STORE
from tickflow.session import batch_names, materialize, new_output_path, path_exists
from tickflow.sources import ticktable as TT
from tickflow.sources.tables import read_table


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_store")


def copy_store(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Write the landed tick table into a day-partitioned table at ``table_path``."""
    TT.write_batch(store(spark, tables_dir), table_path, "initial")


def _numbered(ticks: DataFrame, table_path: str, batch_id: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ticks as store rows with new ids that increase with arrival."""
    floor = TT.max_id_outside(ticks.sparkSession, table_path, batch_id)
    return ticks.orderBy(*RECORD_ORDER).select(
        (F.lit(floor + 1) + F.monotonically_increasing_id()).alias("id"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        *TB.ENTITY_FIELDS,
        *keep,
    )


def archive(ticks: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Append accepted typed ticks to the tick table as one idempotent batch.

    New ids start above the greatest id of every other batch and increase
    with arrival order: after a global sort by (timestamp, partition,
    offset), ``monotonically_increasing_id`` grows along the order across
    partitions.  A batch already stored is not written again.  Returns the
    rows of this batch as stored.
    """
    spark = ticks.sparkSession
    if not TT.batch_written(spark, table_path, batch_id):
        TT.write_batch(_numbered(ticks, table_path, batch_id), table_path, batch_id)
    return TT.select_store(TT.read_batch(spark, table_path, batch_id))


def load_records(records: DataFrame, table_path: str) -> str | None:
    """Append the accepted ticks of those raw topic records that no earlier load took in.

    Records may come in any order, repeatedly and from captures that overlap.
    Rejected records count as taken in and are kept beside the batch with their reason.
    Rows carry the ``topic`` and ``partition`` of their record, whose offset is ``seq``.  A load
    that stopped midway left nothing behind and can run again.  Returns the name of the
    new batch, or None when there was nothing new.
    """
    spark = records.sparkSession
    fresh = materialize(TT.unseen_records(R.distinct_records(records), table_path))
    if fresh.isEmpty():
        return None
    loads = [name for name in batch_names(spark, table_path) if name.startswith("load-")]
    name = f"load-{len(loads) + 1:09d}"
    columns = ("topic", *RECORD_COLUMNS)
    checked = materialize(N.check_values(R.raw_record_values(fresh, columns)))
    beside = {"ledger": TT.ledger_of(fresh), "rejects": N.rejected_ticks(checked, columns)}
    rows = _numbered(N.typed_ticks(checked, columns), table_path, name, ("topic", "partition"))
    TT.write_batch(rows, table_path, name, beside)
    return name


def _loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """Every row that loads have appended."""
    schema = StructType([*TICK_STORE.fields]).add("topic", "string").add("partition", "integer").add("batch", "string")
    loads = f"{table_path}/batch=load-*"
    if not path_exists(spark, loads):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(loads)


def archive_typed_ticks(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store every accepted typed tick of the raw topic in a copy of the tick table.

    Returns all rows appended so far.  Running the job again appends only what
    records the table has not taken in yet.
    """
    path = table_path or new_output_path(spark, "tick_table")
    if not TT.exists(spark, path):
        copy_store(spark, tables_dir, path)
    load_records(raw_records(spark, tables_dir), path)
    return TT.select_store(_loaded(spark, path))


def backfill_tick_archive(
    spark: SparkSession, tables_dir: str, cut: str = "2024-06-14T00:00:00Z", table_path: str | None = None
) -> DataFrame:
    """Fill the tick table from the raw records since ``cut``, then from a capture of the whole topic.

    The second capture repeats the first and adds older records.  Returns the
    appended rows with their record and the load that took it in, 1 or 2.
    """
    path = table_path or new_output_path(spark, "tick_table")
    if not TT.exists(spark, path):
        copy_store(spark, tables_dir, path)
    records = raw_records(spark, tables_dir)
    first = load_records(records.filter(F.col("timestamp") >= instant(cut)), path)
    load_records(records, path)
    load = F.when(F.col("batch") == F.lit(first), 1).otherwise(2).alias("load")
    measures = ["price", "size", "bid", "ask", "volume", "rfq_volume"]
    return _loaded(spark, path).select(
        "topic", "partition", F.col("seq").alias("offset"), load, "id", "pair", "trade_id", *measures, "time"
    )


def compact_tick_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Rewrite the tick table with few files per day and without the copies of replayed batches.

    Works on the table at ``table_path``, by default a new copy of the landed one.
    """
    path = table_path or new_output_path(spark, "tick_table")
    if not TT.exists(spark, path):
        copy_store(spark, tables_dir, path)
    TT.compact(spark, path)
    return TT.select_store(TT.read_store(spark, path))


def evolve(batch: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Append rows that may add columns; old rows read new columns as null.

    Returns every row of the table after the append, columns merged: the
    existing columns keep their names and types and new ones come last.
    """
    spark = batch.sparkSession
    TT.write_batch(batch, table_path, batch_id)
    merged = TT.read_store(spark, table_path, merge_schema=True).drop("batch")
    known = TB.STORE_COLUMNS
    extra = [c for c in merged.columns if c not in known]
    return merged.select(*known, *extra)


def tick_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tick with all its columns."""
    return store(spark, tables_dir)


def tick_json_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The whole tick table as JSON lines with nulls written; returns id and line."""
    path = target or new_output_path(spark, "tick_json_export")
    lines = TB.json_lines(store(spark, tables_dir))
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


MEASURE_COLUMNS = ["price", "size", "bid", "ask", "volume", "rfq_volume"]

# JDBC URL prefixes of databases whose DOUBLE cannot hold NaN or infinities.
NO_IEEE_SPECIALS = ("jdbc:derby:", "jdbc:db2:")


def _split_specials(rows: DataFrame) -> DataFrame:
    """Non-finite measures moved into ``<measure>_special`` text columns."""
    cols = {}
    for m in MEASURE_COLUMNS:
        c = F.col(m)
        special = F.when(F.isnan(c), "NaN").when(c == float("inf"), "Infinity").when(c == float("-inf"), "-Infinity")
        cols[f"{m}_special"] = special
        cols[m] = F.when(special.isNull(), c)
    return rows.withColumns(cols)


def _join_specials(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {m: F.coalesce(F.col(m), F.col(f"{m}_special").cast("double")) for m in MEASURE_COLUMNS}
    )


def tick_table_jdbc_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str,
    properties: dict | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Write the tick table over JDBC and read it back split into ranges of id.

    Credentials travel in ``properties`` only.  Writing replaces the target's
    rows.  ``pair`` is created as VARCHAR(255) and the measures as double
    precision.  For databases whose doubles cannot hold NaN or infinities
    (Derby, DB2) such values travel in ``<measure>_special`` text columns
    and are restored on reading; there ``pair`` keeps the driver's default
    text type, since Spark binds null strings with that type.
    """
    props = dict(properties or {})
    rows = store(spark, tables_dir)
    specials = url.startswith(NO_IEEE_SPECIALS)
    writer = (_split_specials(rows) if specials else rows).write.mode("overwrite")
    if not specials:
        writer = writer.option("createTableColumnTypes", "pair VARCHAR(255)")
    writer.jdbc(url, table, properties=props)
    bounds = rows.agg(F.min("id"), F.max("id")).first()
    low, high = int(bounds[0] or 0), int(bounds[1] or 0)
    back = spark.read.jdbc(
        url, table, column="id", lowerBound=low, upperBound=high + 1, numPartitions=partitions, properties=props
    )
    back = back.toDF(*[c.lower() for c in back.columns])
    if specials:
        back = _join_specials(back)
    return back.select(*[F.col(c).cast(rows.schema[c].dataType) for c in TB.STORE_COLUMNS])


def ticks_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks whose ids find requests ask for."""
    return TB.ticks_by_id(store(spark, tables_dir), read_table(spark, tables_dir, "tick_requests"))


def ticks_exist_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per find request, whether the asked tick id is stored."""
    return TB.ticks_exist_by_id(store(spark, tables_dir), read_table(spark, tables_dir, "tick_requests"))


def ticks_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored ticks."""
    return TB.ticks_count(store(spark, tables_dir))


def ticks_sorted_page(
    spark: SparkSession,
    tables_dir: str,
    sort_by: str = "time",
    ascending: bool = True,
    page: int = 0,
    size: int = 50,
) -> DataFrame:
    """One page of stored ticks sorted by ``sort_by`` then id."""
    return TB.sorted_page(store(spark, tables_dir), sort_by, ascending, page, size)


def ticks_by_example(
    spark: SparkSession, tables_dir: str, example: dict | None = None, ignored: list[str] | None = None
) -> DataFrame:
    """Stored ticks matching an example tick.

    By default the example sets only ``pair``, to the most frequent stored
    pair, and ignores the five measures.
    """
    rows = store(spark, tables_dir)
    if example is None:
        top = TB.most_frequent_pair(rows).first()
        example = {"pair": top["pair"] if top else None}
        ignored = ["price", "size", "bid", "ask", "volume"] if ignored is None else ignored
    return TB.ticks_by_example(rows, example, ignored or [])


def ticks_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the entity saves; write the new table and the refused saves; return the table."""
    base = out_dir or new_output_path(spark, "ticks_upsert")
    rows = store(spark, tables_dir)
    next_id = int(rows.agg(F.max("id")).first()[0] or 0) + 1
    table, refused = TB.upsert(rows, read_table(spark, tables_dir, "tick_saves"), F.lit(next_id))
    table.write.mode("errorifexists").parquet(f"{base}/table")
    refused.write.mode("errorifexists").parquet(f"{base}/refused")
    return spark.read.parquet(f"{base}/table")


def ticks_delete(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Remove the ticks delete requests name; write the remaining rows to a new location."""
    path = target or new_output_path(spark, "ticks_delete")
    TB.delete_requested(store(spark, tables_dir), read_table(spark, tables_dir, "tick_requests")).write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def tick_change_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The changes that the entity saves and delete requests make to the tick table, written as a table."""
    path = target or new_output_path(spark, "tick_change_feed")
    rows = store(spark, tables_dir)
    next_id = int(rows.agg(F.max("id")).first()[0] or 0) + 1
    saves, requests = (read_table(spark, tables_dir, name) for name in ("tick_saves", "tick_requests"))
    TB.change_feed(rows, saves, requests, F.lit(next_id)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def store_replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seqs the tick table holds more than once, and whether the copies agree."""
    return TB.replayed_batches(store(spark, tables_dir))
