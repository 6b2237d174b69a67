"""Streaming jobs. Each builds a query over an envelope stream, runs it on a
checkpoint and returns the finished ``StreamingQuery`` (or queries).

``delay`` is the watermark's lateness allowance on ``arrival_ts``: windows,
sessions and de-duplication state close once the largest arrival seen minus
``delay`` passes them; records that come later are counted in a warning. With
``shards``, the ids of all shards of the stream, they close once every shard
has passed them, so that a shard may deliver long after the others; ``ended``
says that the stream is complete, and closes what only waits for its slower
shards. Jobs without windows have no watermark: they take each record once by
a ledger, however late it comes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool.operators import delivery, popularity, quotes, trades, windows
from tidepool.operators.records import keep_valid
from tidepool.functions.text import two_decimals
from tidepool.operators.trips import BUCKET_COLUMNS, BUCKET_FOLDERS, bucket_folders, decode_trips, latest_documents, quarantine_of
from tidepool.schemas import ENVELOPE, TRADE_FIELDS, TRIP_FIELDS
from tidepool.streaming.buffers import OpenBuffers
from tidepool.streaming.ledger import each_record_once
from tidepool.streaming.shard_clock import advance_clock, with_watermark
from tidepool.streaming.sources import after_marks, latest_marks, read_record_stream, replay_from

LOG = logging.getLogger(__name__)
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store.

    De-duplication and session state grow with the number of open keys; RocksDB
    keeps them on local disk with incremental (changelog) checkpoints instead of
    on the executor heap. The provider is recorded in each checkpoint, so a
    restarted query keeps the one it started with.
    """
    if spark.conf.get(_PROVIDER, None) is None:
        spark.conf.set(_PROVIDER, _ROCKSDB)
        if spark.conf.get(_CHANGELOG, None) is None:
            spark.conf.set(_CHANGELOG, "true")


def rows_dropped_late(query: StreamingQuery) -> int:
    """Rows that a query's windows left out because the watermark had passed them."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in (p.get("stateOperators") or []))


def _write_batch(df: DataFrame, path: str, batch_id: int, folders: list[str] | None = None) -> None:
    """Write a micro-batch's rows, replacing those of an earlier attempt at it."""
    (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(folders or []), "batch").parquet(path))


def _write_counts(decoded: DataFrame, out: str, batch_id: int) -> None:
    """Account for a micro-batch under ``out/counts``: records ``kept`` and ``rejected``."""
    counts = decoded.agg(F.count_if("valid").alias("kept"), F.count_if(~F.col("valid")).alias("rejected"))
    _write_batch(counts, f"{out}/counts", batch_id)


def run(writer: DataStreamWriter, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query; with ``available_now`` (default) process all arrived input and wait for it to stop."""
    prefer_rocksdb_state(SparkSession.active())
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if late := rows_dropped_late(q):
            LOG.warning("%d rows came later than the lateness allowance and were left out; allow a longer delay", late)
        return q
    return writer.trigger(processingTime=processing_time or "5 seconds").start()


def timed_records(
    spark: SparkSession, source: str, checkpoint: str, delay: str, shards: Collection[int] | None, ended: bool,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An envelope stream with its watermark; see the module's notes on ``delay``, ``shards`` and ``ended``."""
    clock = None if shards is None else advance_clock(spark, source, f"{checkpoint}/shards", shards, ended)
    return with_watermark(read_record_stream(spark, source, max_files_per_trigger), delay, clock)


def distinct_records(timed: DataFrame) -> DataFrame:
    """One row per ``seq``: copies share ``seq`` and ``arrival_ts``, so state expires with the watermark."""
    return timed.dropDuplicates(["seq", "arrival_ts"])


def _file_sink(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataStreamWriter:
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_record_stream(df: DataFrame, target: str, checkpoint: str | None = None,
                        partition_by: list[str] | None = None):
    """Write envelopes to a file-backed record stream (a folder other jobs read as a stream).

    A batch DataFrame is appended; a streaming one runs to the end of its
    input on ``checkpoint``. Any failure fails the job.
    """
    if not df.isStreaming:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return None
    if checkpoint is None:
        raise ValueError("a streaming write needs a checkpoint folder")
    return run(_file_sink(df, target, checkpoint, partition_by=partition_by))


def copy_stream(spark: SparkSession, source: str, out: str, checkpoint: str, at: str | None = None) -> StreamingQuery:
    """Read every shard from the start (or from instant ``at``) and append the envelopes to ``out``."""
    stream = read_record_stream(spark, source)
    if at is not None:
        stream = replay_from(stream, at)
    return write_record_stream(stream, out, checkpoint)


def sliding_min_to_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    size: str = "10 seconds", slide: str = "5 seconds", delay: str = "0 seconds",
    shards: Collection[int] | None = None, ended: bool = False,
) -> list[StreamingQuery]:
    """Forward each raw trade record and each closed window's minimum-price line to one output stream.

    Output rows are envelopes under partition key ``0`` with ``kind`` (raw or
    result), ``ticker`` and ``window_start``; results carry ``TICKER,12.34``
    plus a newline. Undecodable records are forwarded raw and counted. The two
    kinds have a query and a folder each, so that raw records are forwarded
    however late they come.
    """
    def envelopes(rows: DataFrame) -> DataFrame:
        return rows.select(F.lit("0").alias("partition_key"), F.lit(0).alias("shard_id"), "seq",
                           F.current_timestamp().alias("arrival_ts"), "data", "ticker", "window_start")

    def forward(records: DataFrame, batch_id: int) -> None:
        raw = records.select("seq", "data", F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("timestamp").alias("window_start"))
        _write_batch(envelopes(raw), f"{out}/kind=raw", batch_id)

    def write_results(results: DataFrame, batch_id: int) -> None:
        _write_batch(envelopes(results), f"{out}/kind=result", batch_id)

    stream = read_record_stream(spark, source)
    prices = keep_valid(trades.extract_prices(timed_records(spark, source, checkpoint, delay, shards, ended)), "price-extraction")
    mins = windows.sliding_min(prices, "ticker", "price", "arrival_ts", size, slide)
    results = mins.select(
        "ticker", "window_start", F.lit(None).cast("bigint").alias("seq"),
        F.encode(F.concat(windows.price_line(F.col("ticker"), F.col("min_price")), F.lit("\n")), "UTF-8").alias("data"))
    return [run(each_record_once(stream, f"{checkpoint}/raw", forward)),
            run(results.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/results").foreachBatch(write_results))]


def popularity_reports(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "0 seconds", interval: str = "1 minute",
    max_files_per_trigger: int | None = None, shards: Collection[int] | None = None, ended: bool = False,
) -> StreamingQuery:
    """Per shard and closed interval of arrival, the most bought and most sold ticker as a report.

    Counts are kept in the state store with the stream position, so a restart
    continues them; each shard-interval report is appended once, when the
    watermark closes its interval.
    """
    stream = distinct_records(timed_records(spark, source, checkpoint, delay, shards, ended, max_files_per_trigger))
    valid = keep_valid(trades.decode_trades(stream), "trade-decoding")
    counts = popularity.trade_counts(valid.withColumn("window", F.window("arrival_ts", interval)), ["shard_id", "window"])
    leaders = popularity.leaders_by_side(counts, ["shard_id", "window"])
    reports = popularity.popularity_report(leaders).select(
        "shard_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "buy_ticker", "buy_count", "sell_ticker", "sell_count", "report")
    return run(_file_sink(reports, out, checkpoint))


TRADE_PIECES = "ticker string, arrival_ts timestamp, seq bigint, piece string, date string, batch bigint"
SESSION_LINES = "ticker string, session_start timestamp, session_end timestamp, trade_count bigint, line string, batch bigint"
LONG_LINE = 16 * 1024 * 1024  # bytes; such a line may fill a file alone


def session_bounds(timed: DataFrame, gap: str, span: Column) -> DataFrame:
    """Per ticker, the first and last instant of closed inactivity sessions; the state holds nothing else.

    ``timed`` has a watermark and a row per record. Those without a ticker only move the watermark.
    """
    sessions = timed.groupBy("ticker", span.alias("span"), F.session_window("arrival_ts", gap).alias("s")).agg(F.count("ticker").alias("n"))
    return sessions.where("n > 0").select("ticker", "span", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"))


def session_lines(bounds: DataFrame, pieces: DataFrame, span: Column) -> DataFrame:
    """The closed sessions with their number of trades and their text, the trades' pieces in arrival order.

    Only the dates of the sessions are read. Sessions meet their trades by
    ticker and hour, and a minute's text is put together before the session's,
    so that no task orders all trades of a busy ticker.
    """
    session = ["ticker", "session_start", "session_end"]
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    first, last = bounds.agg(F.min("session_start"), F.max("session_end")).select(
        *[F.date_format(c, "yyyy-MM-dd") for c in ("min(session_start)", "max(session_end)")]).first()
    hours = bounds.withColumn("hour", F.explode(F.sequence(hour("session_start"), hour("session_end"))))
    within = (F.col("arrival_ts") >= F.col("session_start")) & (F.col("arrival_ts") < F.col("session_end"))
    placed = (pieces.where(F.col("date").between(first or "", last or "") & F.col("ticker").isNotNull())
              .withColumns({"hour": hour("arrival_ts"), "span": span}).join(hours, ["ticker", "hour", "span"]).where(within))
    minutes = placed.groupBy(*session, F.floor(F.unix_seconds("arrival_ts") / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), windows.ordered_join(["arrival_ts", "seq"], "piece").alias("text"))
    return minutes.groupBy(*session).agg(F.sum("n").alias("trade_count"), windows.ordered_join(["minute"], "text").alias("line"))


def write_rolling_text(lines: DataFrame, path: str, hour: Column, max_records: int | None = None,
                       batch_id: int | None = None, line: str = "line") -> None:
    """Write ``line`` values as UTF-8 text under hourly ``hour=yyyy-MM-dd--HH`` folders.

    No file holds more than ``max_records`` lines. With ``batch_id`` the files
    go under a ``batch=`` level that a re-executed micro-batch replaces. An
    hour's lines are gathered into few files, except long ones: the tasks that
    hold them write them, since an hour may start the longest sessions of all tickers.
    """
    cols = [F.col(line).alias("value"), F.date_format(hour, "yyyy-MM-dd--HH").alias("hour")]
    parts = ["hour"]
    if batch_id is not None:
        cols.append(F.lit(int(batch_id)).alias("batch"))
        parts.append("batch")
    rows = lines.select(*cols)
    long = F.coalesce(F.octet_length("value"), F.lit(0)) >= LONG_LINE
    placed = rows.where(~long).hint("rebalance", *parts).union(rows.where(long))
    w = placed.write.mode("overwrite" if batch_id is not None else "errorifexists")
    w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    w.text(path)


def sessions_to_text(
    spark: SparkSession, source: str, out: str, checkpoint: str, gap: str = "10 minutes",
    delay: str = "0 seconds", max_records: int | None = None, max_files_per_trigger: int | None = None,
    max_duration: str | None = None, shards: Collection[int] | None = None, ended: bool = False,
) -> StreamingQuery:
    """Write each closed session of strictly decoded trades as one UTF-8 line under hourly folders of ``out/lines``.

    The sessions themselves (ticker, bounds, count, line) go to ``out/sessions``;
    both are replaced per micro-batch id, so a replayed batch writes nothing twice.
    Trades wait in a table until their session closes. A session's text may be
    long, so the lines come from the written sessions, not from a cache. With
    ``max_duration`` sessions are also cut at epoch-aligned boundaries of that length.
    """
    if windows.interval_micros(gap) <= 0:
        raise ValueError("session gap must be positive")
    length = windows.interval_micros(max_duration) if max_duration is not None else 0
    if length <= 0 and max_duration is not None:
        raise ValueError("max_duration must be positive")
    span = F.floor(F.unix_micros("arrival_ts") / length) if length else F.lit(0).cast("bigint")
    waiting = f"{checkpoint}/trades"

    def keep_pieces(records: DataFrame, batch_id: int) -> None:
        decoded = trades.decode_trades(records, strict=True).observe("strict-trade-decoding", F.count_if("valid").alias("kept"), F.count_if(~F.col("valid")).alias("rejected"))
        piece = F.when(F.col("valid"), F.concat(F.lit("$"), trades.trade_json(*map(F.col, TRADE_FIELDS))))
        _write_batch(decoded.select(F.col("tickerSymbol").alias("ticker"), "arrival_ts", "seq", piece.alias("piece"),
                                    F.date_format("arrival_ts", "yyyy-MM-dd").alias("date")), waiting, batch_id, ["date"])

    def write_batch(bounds: DataFrame, batch_id: int) -> None:
        bounds = bounds.persist()
        try:
            lines = session_lines(bounds, spark.read.schema(TRADE_PIECES).parquet(waiting), span)
            _write_batch(lines, f"{out}/sessions", batch_id)
            written = spark.read.schema(SESSION_LINES).parquet(f"{out}/sessions").where(F.col("batch") == batch_id)
            write_rolling_text(written, f"{out}/lines", F.col("session_start"), max_records, batch_id)
        finally:
            bounds.unpersist()

    clock = None if shards is None else advance_clock(spark, source, f"{checkpoint}/shards", shards, ended)
    run(each_record_once(read_record_stream(spark, source, max_files_per_trigger), f"{checkpoint}/records", keep_pieces))
    records = spark.readStream.schema(TRADE_PIECES).parquet(waiting).select("ticker", "arrival_ts")
    sessions = session_bounds(with_watermark(records, delay, clock), gap, span)
    return run(sessions.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/sessions").foreachBatch(write_batch))


def sliding_min_quotes(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    size: str = "10 seconds", slide: str = "5 seconds", delay: str = "0 seconds",
    shards: Collection[int] | None = None, ended: bool = False,
) -> StreamingQuery:
    """Sliding minimum of quote prices per symbol, appending each window once when it closes."""
    stream = timed_records(spark, source, checkpoint, delay, shards, ended)
    mins = windows.sliding_min(quotes.quote_prices(stream), "symbol", "price", "arrival_ts", size, slide)
    return run(_file_sink(mins.withColumn("price_text", two_decimals(F.col("min_price"))), out, checkpoint))


def trade_ingest(spark: SparkSession, source: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append newly arrived trades, decoded leniently, to ``out/trades``; rejects to ``out/quarantine``.

    ``out/counts`` holds the number of both for each micro-batch.
    """
    def write_batch(records: DataFrame, batch_id: int) -> None:
        decoded = trades.decode_trades(records).persist()
        try:
            _write_batch(decoded.where("valid").select("seq", "shard_id", "arrival_ts", "tickerSymbol", "tradeType", "price", "quantity", "id"),
                         f"{out}/trades", batch_id)
            _write_batch(decoded.where("not valid").select("seq", "shard_id", "partition_key", "arrival_ts", "data", F.col("error").alias("reason")),
                         f"{out}/quarantine", batch_id)
            _write_counts(decoded, out, batch_id)
        finally:
            decoded.unpersist()

    return run(each_record_once(read_record_stream(spark, source), checkpoint, write_batch))


def deliver_by_symbol(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    shards: Collection[int] | None = None, max_bytes: int = 64 * 1024 * 1024,
) -> StreamingQuery:
    """Land quote records by date, minute and symbol; keyless records under errors/.

    A minute's buffers stay open until the stream (every one of ``shards``,
    where given) has passed it, or the run ends. Every landed folder ends in a
    ``batch=`` level that a re-executed batch replaces, so records land once
    however often a batch runs.
    """
    def land(records: DataFrame, batch_id: int) -> None:
        keyed = quotes.extract_partition_keys(records).select(
            "seq", "arrival_ts", "symbol", "error", "data", F.lit(int(batch_id)).alias("batch")).persist()
        try:
            delivery.land_by_symbol(keyed, out, max_bytes, mode="overwrite", extra_folders=["batch"])
        finally:
            keyed.unpersist()

    buffers = OpenBuffers(f"{checkpoint}/buffers", land, shards)
    buffers.close_all(spark)  # what a run that failed has left open
    query = run(each_record_once(read_record_stream(spark, source, max_files_per_trigger), checkpoint, buffers.add))
    buffers.close_all(spark)
    return query


def trip_etl(spark: SparkSession, source: str, out: str, checkpoint: str) -> StreamingQuery:
    """Decode arriving trips once and append them to location/year/month buckets; rejects to a quarantine.

    ``out/counts`` holds the number of both for each micro-batch.
    """
    def write_batch(records: DataFrame, batch_id: int) -> None:
        decoded = decode_trips(records).persist()
        try:
            good = bucket_folders(decoded.where("valid").select("seq", "arrival_ts", *TRIP_FIELDS)).hint("rebalance", *BUCKET_FOLDERS).select(*BUCKET_COLUMNS)
            _write_batch(good, f"{out}/buckets", batch_id, BUCKET_FOLDERS)
            _write_batch(quarantine_of(decoded), f"{out}/quarantine", batch_id)
            _write_counts(decoded, out, batch_id)
        finally:
            decoded.unpersist()

    return run(each_record_once(read_record_stream(spark, source), checkpoint, write_batch))


def to_custom_sink(spark: SparkSession, source: str, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand each micro-batch of valid trips to ``sink(batch_df, batch_id)``.

    The sink writes to an outside system; it should be idempotent per batch id,
    since a batch may run again after a failure.
    """
    def write_batch(records: DataFrame, batch_id: int) -> None:
        sink(keep_valid(decode_trips(records), "trip-decoding").select("seq", "arrival_ts", *TRIP_FIELDS), batch_id)

    return run(each_record_once(read_record_stream(spark, source), checkpoint, write_batch))


def sync_index(spark: SparkSession, source: str, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand each micro-batch's search documents, one per trip, to ``sink(documents, batch_id)``.

    Documents carry ``doc_id``, their version (``arrival_ts``, ``seq``) and
    ``body``. Trips may be sent again late, so the store behind the sink must
    keep a document's highest version, whichever comes last.
    """
    return to_custom_sink(spark, source, checkpoint, lambda trips, batch_id: sink(latest_documents(trips), batch_id))


def replay_latest(spark: SparkSession, source: str, out: str, checkpoint: str, marks: str) -> StreamingQuery:
    """Read only records added to each shard after the job first started.

    At first start the highest ``seq`` present per shard is saved at ``marks``;
    every run streams the records above their shard's mark, so a stop and
    restart neither loses nor repeats records.
    """
    present = spark.read.schema(ENVELOPE).parquet(source)
    start = latest_marks(spark, present, marks)
    stream = after_marks(read_record_stream(spark, source), start)
    return write_record_stream(stream, out, checkpoint)
