"""Streaming jobs run over a table read as a stream, returning what their sinks hold.

Each job reads ``<table>.parquet`` of the input folder as a file stream,
runs to the end of the available input on a fresh checkpoint, and reads its
sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import utf8_repaired
from tidepool.operators import delivery, trips
from tidepool.plans import quotes as quote_plans
from tidepool.plans import trades as trade_plans
from tidepool.runtime import job_dir, read_table, read_written, use_utc
from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS
from tidepool.sources.store import FolderStore, Store, write_to_store
from tidepool.streaming import jobs, rescue, wallclock
from tidepool.streaming.sources import assign_event_time as _assign_event_time
from tidepool.streaming.sources import stream_path


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    use_utc(spark)
    root = job_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard of the trade stream read from the start, envelopes unchanged, copies included."""
    out, ck = _dirs(spark, "record-stream")
    jobs.copy_stream(spark, stream_path(data_dir, "trade_records"), out, ck)
    return read_written(spark, out, ENVELOPE)


def replay_at_timestamp(spark: SparkSession, data_dir: str, at: str = "2024-03-06T15:00:00.000-05:00") -> DataFrame:
    """The trade stream read from instant ``at`` (``yyyy-MM-dd'T'HH:mm:ss.SSSXXX``) onward."""
    out, ck = _dirs(spark, "replay-at")
    jobs.copy_stream(spark, stream_path(data_dir, "trade_records"), out, ck, at=at)
    return read_written(spark, out, ENVELOPE)


def assign_event_time(
    spark: SparkSession, data_dir: str, mode: str = "arrival", column: str | None = None, delay: str = "0 seconds"
) -> DataFrame:
    """Each trade record with ``ts``, the time its windows use (arrival time by default)."""
    use_utc(spark)
    env = read_table(spark, data_dir, "trade_records").select(*ENVELOPE_COLUMNS)
    return _assign_event_time(env, mode, column, delay)


def sliding_min_trades_to_stream(spark: SparkSession, data_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Raw trade records and closed 10-second minimum lines, as forwarded to one output stream."""
    out, ck = _dirs(spark, "sliding-min-stream")
    src = stream_path(data_dir, "trade_records")
    jobs.sliding_min_to_stream(spark, src, out, ck, delay=delay)
    written = read_written(spark, out, "kind string, ticker string, window_start timestamp, data binary")
    return written.select("kind", "ticker", "window_start", utf8_repaired(F.col("data")).alias("value"))


def shard_popularity_reports(spark: SparkSession, data_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Per shard and closed minute, the most bought and most sold ticker and a two-sentence report."""
    out, ck = _dirs(spark, "popularity")
    src = stream_path(data_dir, "trade_records")
    jobs.popularity_reports(spark, src, out, ck, delay=delay)
    return read_reports(spark, out)


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    return read_written(spark, out, "shard_id int, window_start timestamp, window_end timestamp, buy_ticker string, "
                                    "buy_count bigint, sell_ticker string, sell_count bigint, report string")


def trade_sessions_to_text(
    spark: SparkSession, data_dir: str, gap: str = "10 minutes", delay: str = "0 seconds"
) -> DataFrame:
    """Closed 10-minute trade sessions written as text lines, read back with their session."""
    out, ck = _dirs(spark, "sessions-text")
    src = stream_path(data_dir, "trade_records")
    jobs.sessions_to_text(spark, src, out, ck, gap=gap, delay=delay)
    return read_sessions(spark, out)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    return read_written(spark, f"{out}/sessions", "ticker string, session_start timestamp, session_end timestamp, trade_count bigint, line string")


def stream_sliding_min_quotes(spark: SparkSession, data_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Closed 10-second sliding minimum quote prices per symbol, each emitted once."""
    out, ck = _dirs(spark, "quote-min-stream")
    src = stream_path(data_dir, "quote_records")
    jobs.sliding_min_quotes(spark, src, out, ck, delay=delay)
    return read_quote_windows(spark, out)


def read_quote_windows(spark: SparkSession, out: str) -> DataFrame:
    return read_written(spark, out, "symbol string, window_start timestamp, window_end timestamp, min_price double, price_text string")


def incremental_trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades table after a restartable ingest run over the trade stream."""
    out, ck = _dirs(spark, "trade-ingest")
    src = stream_path(data_dir, "trade_records")
    jobs.trade_ingest(spark, src, out, ck)
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_written(spark, f"{out}/trades", rescue.TRADES)


def replay_quarantined_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades table after an ingest run and the rescue of quarantined trades that lost only their ticker."""
    out, ck = _dirs(spark, "trade-rescue")
    jobs.trade_ingest(spark, stream_path(data_dir, "trade_records"), out, ck)
    rescue.rescue_trades(spark, out)
    return rescue.all_trades(spark, out)


def stream_deliver_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote records landed by date, minute and symbol from a stream, read back."""
    out, ck = _dirs(spark, "stream-by-symbol")
    src = stream_path(data_dir, "quote_records")
    jobs.deliver_by_symbol(spark, src, out, ck)
    return delivery.read_symbol_delivery(spark, out)


def stream_trip_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip buckets after a restartable streaming ETL run, read back."""
    out, ck = _dirs(spark, "stream-trips")
    src = stream_path(data_dir, "trip_records")
    jobs.trip_etl(spark, src, out, ck)
    return trips.read_buckets(spark, f"{out}/buckets")


def bulk_index_sink(store: Store, index: str = "trips", doc_type: str = "trip"):
    """A sink that hands each batch's trips to ``store`` as bulk-index lines, from the tasks that made them."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_to_store(trips.search_documents(batch, index, doc_type), store, batch_id)
    return sink


def index_with_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips handed per micro-batch to a store outside Spark; returns what the store holds."""
    out, ck = _dirs(spark, "custom-sink")
    store = FolderStore(out)
    jobs.to_custom_sink(spark, stream_path(data_dir, "trip_records"), ck, bulk_index_sink(store))
    return store.read(spark, "seq bigint, action string, body string")


def document_store(path: str):
    """A sink that keeps every batch's documents under ``path``, replacing the batch's folder on replay."""
    def sink(documents: DataFrame, batch_id: int) -> None:
        documents.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")
    return sink


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """The highest version of each document in a :func:`document_store`."""
    return trips.newest_documents(read_written(spark, path, "doc_id string, arrival_ts timestamp, seq bigint, body string"))


def sync_trip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after a run over the trip stream: one document per trip, its latest record."""
    out, ck = _dirs(spark, "trip-index")
    jobs.sync_index(spark, stream_path(data_dir, "trip_records"), ck, document_store(out))
    body = F.from_json("body", "pickup_datetime bigint, pickup_location_id int, total_amount double")
    return stored_documents(spark, out).select("doc_id", "seq", body.alias("body")).select("doc_id", "seq", "body.*")


def write_rolling_text(spark: SparkSession, data_dir: str, max_records: int | None = None) -> DataFrame:
    """Session payload lines written under hourly folders (at most ``max_records`` per file if set), read back."""
    out, _ = _dirs(spark, "rolling-text")
    sessions = trade_plans.session_concat(spark, data_dir)
    jobs.write_rolling_text(sessions, out, F.col("session_start"), max_records, line="payload")
    return spark.read.text(out).select(F.col("value").alias("line"))


def processing_time_sliding_min(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                                slide: str = "5 seconds") -> DataFrame:
    """Sliding minimum trade price per ticker, windowed by the time the records are processed."""
    out, ck = _dirs(spark, "clock-sliding-min")
    wallclock.sliding_min_job(spark, stream_path(data_dir, "trade_records"), out, ck, size, slide)
    return read_written(spark, out, "ticker string, window_start timestamp, window_end timestamp, min_price double, line string")


def processing_time_sessions(spark: SparkSession, data_dir: str, gap: str = "10 minutes") -> DataFrame:
    """Trade sessions by the time the records are processed; the end of the input closes the open ones.

    Long sessions have several lines, numbered by ``fragment``.
    """
    out, ck = _dirs(spark, "clock-sessions")
    wallclock.sessions_job(spark, stream_path(data_dir, "trade_records"), out, ck, gap)
    return wallclock.read_sessions(spark, out)


# Expected-result SQL (DuckDB, tables as views) for the default parameters.
RECORD_STREAM_SQL = """
SELECT partition_key, shard_id, seq, arrival_ts, data FROM trade_records
"""

REPLAY_AT_SQL = """
SELECT partition_key, shard_id, seq, arrival_ts, data FROM trade_records
WHERE arrival_ts >= TIMESTAMPTZ '2024-03-06 20:00:00+00'
"""

CLOSED_QUOTE_WINDOWS_SQL = f"""
SELECT * FROM ({quote_plans.QUOTE_SLIDING_MIN_SQL}) AS windows
WHERE window_end <= (SELECT max(arrival_ts) FROM quote_records)
"""
