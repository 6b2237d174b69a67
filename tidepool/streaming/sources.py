"""Record-stream sources and start positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.times import parse_start_position, utc_literal
from tidepool.runtime import path_exists
from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS


def stream_path(data_dir: str, table: str) -> str:
    """A streaming source path for one table stored as ``<table>.parquet``, a file or a folder.

    A file stream takes a single file only by a pattern; this one matches
    nothing but its name.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every shard of a file-backed record stream as envelopes.

    The schema is declared, never inferred; payloads stay bytes and nothing is
    interpreted or de-duplicated.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def replay_from(df: DataFrame, at: str) -> DataFrame:
    """Records that arrived at or after ``at`` (``yyyy-MM-dd'T'HH:mm:ss.SSSXXX``).

    The text is checked before anything is read; a malformed value raises
    ValueError naming the parameter.
    """
    instant = parse_start_position(at, "at")
    return df.where(F.col("arrival_ts") >= utc_literal(instant))


_MARKS = T.StructType([T.StructField("shard_id", T.IntegerType()), T.StructField("start_seq", T.LongType())])


def latest_marks(spark: SparkSession, present: DataFrame, marks_path: str) -> DataFrame:
    """Per-shard start marks of a ``LATEST`` read, saved at first start and reused after.

    At first start the highest ``seq`` of each shard present is written to
    ``marks_path``; later starts read the saved marks, so a restart neither
    skips nor repeats records. The marks hold one row per shard.
    """
    if not path_exists(spark, f"{marks_path}/_SUCCESS"):
        present.groupBy("shard_id").agg(F.max("seq").alias("start_seq")).write.mode("overwrite").parquet(marks_path)
    return spark.read.schema(_MARKS).parquet(marks_path)


def after_marks(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Records whose ``seq`` is above their shard's start mark (all records of unmarked shards).

    The marks table has one row per shard.
    """
    joined = df.join(marks, "shard_id", "left")
    return joined.where(F.col("start_seq").isNull() | (F.col("seq") > F.col("start_seq"))).select(*ENVELOPE_COLUMNS)


def assign_event_time(df: DataFrame, mode: str = "arrival", column: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Add ``ts``, the time windows use: ``arrival_ts`` (default), a named column,
    or ``processing`` (the time the micro-batch or query runs).

    ``delay`` is the lateness allowance: downstream, a window closes once its
    end is at or before the largest ``ts`` seen minus ``delay``. Parameters are
    checked before any row is read; on a stream, the watermark is set here.
    """
    from tidepool.operators.windows import interval_micros

    if interval_micros(delay) < 0:
        raise ValueError("delay must not be negative")
    if mode == "processing":
        out = df.withColumn("ts", F.current_timestamp())
        return out.withWatermark("ts", delay) if out.isStreaming else out
    if mode == "arrival":
        source = "arrival_ts"
    elif mode == "column":
        if not column or column not in df.columns:
            raise ValueError(f"unknown event-time column {column!r}")
        source = column
    else:
        raise ValueError(f"unknown event-time mode {mode!r}; use 'arrival', 'column' or 'processing'")
    out = df.withColumn("ts", F.col(source).cast("timestamp"))
    if out.isStreaming:
        out = out.withWatermark("ts", delay)
    return out


def start_at(df: DataFrame, position: str = "TRIM_HORIZON", at: str | None = None,
             marks: DataFrame | None = None) -> DataFrame:
    """Apply a start position to an envelope stream or table.

    ``TRIM_HORIZON`` reads everything; ``AT_TIMESTAMP`` needs ``at``
    (``yyyy-MM-dd'T'HH:mm:ss.SSSXXX``); ``LATEST`` needs the saved start
    ``marks`` of :func:`latest_marks`.
    """
    if position == "TRIM_HORIZON":
        return df
    if position == "AT_TIMESTAMP":
        if at is None:
            raise ValueError("parameter 'at' is required for AT_TIMESTAMP")
        return replay_from(df, at)
    if position == "LATEST":
        if marks is None:
            raise ValueError("LATEST needs the start marks saved at first start")
        return after_marks(df, marks)
    raise ValueError(f"unknown start position {position!r}")
