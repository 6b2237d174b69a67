"""Delivery buffers that stay open between micro-batches.

A buffer holds a minute of arrivals. Records wait in a table until the stream
has passed their minute; then the whole minute lands, so its objects are the
same however the input was split into micro-batches. What arrives for a minute
that has landed already lands at once, in objects of its own. Closing all
buffers, at the end of a run, does the work of a delivery stream's timer.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS
from tidepool.streaming.progress import keep_state, state_before
from tidepool.streaming.shard_clock import follow_shards, slowest

MINUTE = 60_000_000
_LEFT_OFF = "last bigint, first_open bigint, passed bigint"  # micro-batches, and the instant in microseconds


class OpenBuffers:
    """Envelope records that wait under ``path`` for ``land(records, batch_id)``.

    ``land`` must replace what an earlier call with the same ``batch_id`` has
    landed of the same minutes. ``shards`` names all shards of the stream;
    without it, only those that have delivered something are waited for.
    """

    def __init__(self, path: str, land: Callable[[DataFrame, int], None], shards: Collection[int] | None = None):
        self.path, self.land, self.shards = path, land, shards

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Let a micro-batch's new ``records`` wait, and land the minutes that the stream has passed."""
        spark = records.sparkSession
        records.write.mode("overwrite").parquet(f"{self.path}/waiting/batch={int(batch_id)}")
        newest = follow_shards(records, batch_id, f"{self.path}/shards")
        at = slowest(newest, newest if self.shards is None else self.shards)
        before = next(iter(state_before(spark, f"{self.path}/left-off", _LEFT_OFF, batch_id)), None)
        first, since = (before.first_open, before.passed) if before else (batch_id, 0)
        passed = since if at is None else max(since, round(at.timestamp() * 1_000_000))
        waiting = _with_ends(records.select(*ENVELOPE_COLUMNS, F.lit(int(batch_id)).cast("bigint").alias("batch")))
        if first < batch_id:
            waiting = self._waiting(spark, first, batch_id - 1).unionByName(waiting)
        due = (F.col("ends") <= passed) & ((F.col("ends") > since) | (F.col("batch") == batch_id))
        self.land(waiting.where(F.coalesce(due, F.col("batch") == batch_id)).drop("ends", "batch"), batch_id)
        open_ = waiting.where(F.col("ends") > passed).agg(F.min("batch")).first()[0]
        keep_state(spark, f"{self.path}/left-off", _LEFT_OFF, [(batch_id, batch_id + 1 if open_ is None else open_, passed)], batch_id)

    def close_all(self, spark: SparkSession) -> None:
        """Land everything that waits. After a failure, the next call lands the same again."""
        for last, first, passed in state_before(spark, f"{self.path}/left-off", _LEFT_OFF):
            if first <= last:
                self.land(self._waiting(spark, first, last).where(F.col("ends") > passed).drop("ends", "batch"), last)
                keep_state(spark, f"{self.path}/left-off", _LEFT_OFF, [(last, last + 1, passed)], last)

    def _waiting(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """The records of some micro-batches, with their ``batch`` and the end of their minute."""
        files = [f"{self.path}/waiting/batch={k}" for k in range(first, last + 1)]
        return _with_ends(spark.read.schema(StructType([*ENVELOPE, StructField("batch", LongType())])).option("basePath", f"{self.path}/waiting").parquet(*files))


def _with_ends(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ends", (F.floor(F.unix_micros("arrival_ts") / MINUTE) + 1) * MINUTE)
