"""Session settings and the shared work folder for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

_WORK_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tickflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write tables, topics and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder, which is then recorded in
    the session so that every later job of the session shares it.
    """
    configured = spark.conf.get(_WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tickflow-")
    spark.conf.set(_WORK_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark) + "/rdd-checkpoints")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage, for operators that read it twice.

    The rows are written to the shared checkpoint folder, so a lost executor
    does not force the earlier parsing to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(
    df: DataFrame, path: str, partition_by: list[str] | None = None, beside: dict[str, DataFrame] | None = None
) -> bool:
    """Write ``df`` as the folder ``path`` unless it is there; return whether it was written.

    The rows are written aside, in a new hidden folder, and renamed when they
    are complete, so ``path`` exists exactly when all of it does.  What a
    stopped job leaves behind is never read.  The file system must rename a
    folder in one step, as HDFS and local disks do.  The frames ``beside`` go to
    folders inside it named ``_<name>``, which readers of ``path`` skip, and so
    appear in the same step.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent, _, _ = path.rpartition("/")
    aside = f"{parent}/_unfinished/{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(aside)
    for name, rows in (beside or {}).items():
        rows.write.parquet(f"{aside}/_{name}")
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(aside), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {aside} to {path}")
    return True


def batch_names(spark: SparkSession, path: str) -> list[str]:
    """What follows ``batch=`` in the names of the folders under ``path``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f.getPath().getName().partition("=")[2] for f in found]


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The greatest N of the folders ``batch=N`` under ``path``, below ``before`` if given."""
    numbers = map(int, batch_names(spark, path))
    return max((n for n in numbers if before is None or n < before), default=None)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder matches ``pattern`` (a Hadoop glob) on its file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0
