"""Session helpers shared by all jobs: UTC time, table loading and job folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Folder names, hours and dates derived from instants are defined in UTC, so
    every job sets the zone before it builds expressions that format time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The columns of ``schema`` of a Parquet folder that a job has written, also when it has written no rows.

    Folder levels that ``schema`` doesn't name are left out.
    """
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*(StructType.fromDDL(schema) if isinstance(schema, str) else schema).names)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over the cluster's cores when it has too few splits.

    Parquet splits by row group, so a table stored as one large row group is
    read by a single task. Jobs whose per-row work (JSON decoding) dominates
    call this right after the scan: when the scan has fewer partitions than the
    default parallelism, rows are dealt round-robin to that many partitions;
    otherwise (the normal case for a large table of many files) the plan is
    left unchanged and no shuffle is added.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A local session without one gets a fresh temporary folder; a
    cluster session without one is refused, because a machine-local folder is
    not visible to other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidepool-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder before running tidepool jobs"
    )


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tidepool/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its ``FileSystem`` for driver-side metadata calls."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that the calling job created in the same run."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.delete(p, True))
