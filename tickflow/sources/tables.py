"""Landed tables, read as Parquet with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import TABLES

# Tables whose rows are few and never parsed; they are read as they are.
UNSPREAD = {"watch_settings", "tick_requests", "tick_saves"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A landed file with one row group is read by one task, which leaves the
    cluster idle during JSON decoding.  When the scan has fewer partitions
    than the default parallelism, rows are dealt round-robin to that many
    partitions.  Large inputs are split by the file source already and are
    returned unchanged.  Filters and column pruning still reach the scan.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    return df if name in UNSPREAD else spread_small_input(df)
