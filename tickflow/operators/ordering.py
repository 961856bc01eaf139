"""Arrival order of topic records, as a scalar key and as a global rank.

Records arrive in (timestamp, partition, offset) order.  Aggregations that
need "the last record" use one DECIMAL(38,0) key that sorts like that
triple, so that ``max_by`` stays a hash aggregate with map-side partial
aggregation (a struct key would force a sort aggregate).  The key packs
epoch milliseconds (13 digits, valid until the year 2286), the partition
(6 digits, fewer than a million partitions) and the offset (19 digits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import ensure_checkpoint_dir

_KEY = "decimal(38,0)"
RECORD_ORDER = ["timestamp", "partition", "offset"]


def arrival_key(ts: Column, partition: Column, offset: Column) -> Column:
    """DECIMAL(38,0) that orders records by (timestamp, partition, offset)."""
    millis = F.unix_millis(ts).cast(_KEY)
    return (
        millis * F.lit(str(10**25)).cast(_KEY)
        + partition.cast(_KEY) * F.lit(str(10**19)).cast(_KEY)
        + offset.cast(_KEY)
    ).cast(_KEY)


def record_key() -> Column:
    return arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset"))


def with_global_rank(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the 1-based rank of each row in ``order`` over the whole frame.

    The frame is range-partitioned and sorted once, checkpointed to the shared
    folder so that both passes see the same partitions, and each row's rank is
    its partition's starting offset plus its place inside the partition.  No
    single task ever holds all rows; only one count per partition is combined.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_rank_id"), 33)
    inner = F.col("_rank_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    # One row per partition of the sorted frame: its size is the partition
    # count of the sort, known before the join and small at any scale.
    ranked = sorted_rows.join(F.broadcast(starts), part == F.col("_part"))
    return ranked.withColumn(name, (F.col("_start") + inner + 1).cast("bigint")).drop(
        "_rank_id", "_part", "_start"
    )
