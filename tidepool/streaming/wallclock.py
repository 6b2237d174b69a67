"""Windows and sessions on the wall clock.

Records are placed by the time their micro-batch runs, with Spark's own windows
and sessions. These close when the watermark passes their end, which only data
can move; rows of a second stream, the clock, move it while no records arrive.
A bounded run ends with a clock row far enough ahead to close everything.

Sessions keep only their bounds in the streaming state. The trades themselves
wait in a table and join their session once it is closed, in ordered fragments
of bounded size, so that a busy ticker's session can be of any length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import trades, windows
from tidepool.operators.records import keep_valid
from tidepool.runtime import hadoop_path, read_written
from tidepool.streaming.jobs import _write_batch, run
from tidepool.streaming.sources import read_record_stream

PIECES = 10_000  # trades in one line of a session at most
PIECE_FIELDS = "ticker string, ts timestamp, arrival_ts timestamp, seq long, piece string"


def on_the_clock(rows: DataFrame, clock: DataFrame) -> DataFrame:
    """``rows`` with ``ts``, the time they are processed, together with the rows of ``clock (ts)``.

    Clock rows are NULL in all other columns. A live job passes Spark's ``rate``
    source as the clock.
    """
    return with_clock(rows.withColumn("ts", F.current_timestamp()), clock)


def with_clock(timed: DataFrame, clock: DataFrame) -> DataFrame:
    """Rows that have their ``ts`` together with the rows of ``clock``."""
    return timed.unionByName(clock.select("ts"), allowMissingColumns=True).withWatermark("ts", "0 seconds")


def sliding_min_by_clock(prices: DataFrame, clock: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per ticker, the lowest price of each wall-clock sliding window, emitted when the clock passes its end."""
    timed = on_the_clock(prices.select("ticker", "price"), clock)
    mins = timed.groupBy("ticker", F.window("ts", size, slide).alias("w")).agg(F.min("price").alias("min_price")).where("min_price is not null")
    return mins.select("ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "min_price",
                       windows.price_line(F.col("ticker"), F.col("min_price")).alias("line"))


def sessions_by_clock(instants: DataFrame, clock: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Per ticker, the bounds of sessions that close after ``gap`` of wall-clock time without trades.

    ``instants`` holds each ``ticker`` and the times ``ts`` at which trades of it were processed.
    """
    sessions = with_clock(instants.select("ticker", "ts"), clock).groupBy("ticker", F.session_window("ts", gap).alias("s"))
    return sessions.agg(F.count("ticker").alias("n")).where("n > 0").select("ticker", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"))


def session_lines(pieces: DataFrame, sessions: DataFrame) -> DataFrame:
    """The trades of each session in (arrival_ts, seq) order, each record once, in lines of at most ``PIECES`` trades.

    ``fragment`` numbers a session's lines from 0; ``trade_count`` counts the
    whole session. Trades are numbered within each minute of arrival, and
    minutes by their counts, so no task orders all trades of a ticker.
    """
    session = ["ticker", "session_start", "session_end"]
    bounds = sessions.select(F.col("ticker").alias("of"), "session_start", "session_end")
    placed = (pieces.join(bounds, (F.col("ticker") == F.col("of")) & (F.col("ts") >= F.col("session_start")) & (F.col("ts") < F.col("session_end")))
              .select(*session, "arrival_ts", "seq", "piece").distinct()
              .withColumn("minute", F.coalesce(F.floor(F.unix_seconds("arrival_ts") / 60), F.lit(-2**62))))
    whole = Window.partitionBy(*session)
    minutes = placed.groupBy(*session, "minute").agg(F.count("*").alias("n")).select(
        *session, "minute", F.sum("n").over(whole).alias("trade_count"), (F.sum("n").over(whole.orderBy("minute")) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy(*session, "minute").orderBy("arrival_ts", "seq", "piece"))
    numbered = placed.withColumn("nth", nth).join(minutes, [*session, "minute"]).withColumn("at", F.col("before") + F.col("nth") - 1)
    lines = numbered.groupBy(*session, "trade_count", F.floor(F.col("at") / PIECES).alias("fragment")).agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts"))
    return lines.select(*session, "trade_count", "fragment", F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("line"))


def run_and_close(spark: SparkSession, build, out: str, checkpoint: str, ahead: str) -> StreamingQuery:
    """Run ``build(clock)`` over all input there is, then move the clock ``ahead`` so that what is open closes."""
    def move_clock(micros: int) -> None:
        at = dt.datetime.now(dt.timezone.utc) + dt.timedelta(microseconds=micros)
        spark.createDataFrame([(at,)], "ts timestamp").coalesce(1).write.mode("append").parquet(f"{checkpoint}/clock")

    def finish() -> StreamingQuery:
        clock = spark.readStream.schema("ts timestamp").parquet(f"{checkpoint}/clock")
        return run(build(clock).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/query").option("path", out))

    move_clock(0)
    finish()
    move_clock(2 * windows.interval_micros(ahead))
    return finish()


def sliding_min_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                    size: str = "10 seconds", slide: str = "5 seconds") -> StreamingQuery:
    """Wall-clock sliding minimum of trade prices over all input there is."""
    def build(clock: DataFrame) -> DataFrame:
        prices = keep_valid(trades.extract_prices(read_record_stream(spark, source)), "price-extraction")
        return sliding_min_by_clock(prices, clock, size, slide)

    return run_and_close(spark, build, out, checkpoint, size)


def sessions_job(spark: SparkSession, source: str, out: str, checkpoint: str, gap: str = "10 minutes") -> StreamingQuery:
    """Wall-clock trade sessions over all input there is; the end of the input closes the open ones.

    Writes the trades to ``out/pieces`` and the sessions' bounds to
    ``out/sessions``; :func:`read_sessions` joins them.
    """
    if windows.interval_micros(gap) <= 0:
        raise ValueError("session gap must be positive")

    def write(pieces: DataFrame, batch_id: int) -> None:
        _write_batch(pieces, f"{out}/pieces", batch_id)
        written = pieces.sparkSession.read.schema(f"{PIECE_FIELDS}, batch int").parquet(f"{out}/pieces")
        _write_batch(written.where(F.col("batch") == batch_id).select("ticker", "ts").distinct(), f"{out}/instants", batch_id)

    def build(clock: DataFrame) -> DataFrame:
        return sessions_by_clock(spark.readStream.schema("ticker string, ts timestamp").parquet(f"{out}/instants"), clock, gap)

    for name in ("pieces", "instants"):  # read also when no trade arrives
        path, files = hadoop_path(spark, f"{out}/{name}")
        files.mkdirs(path)
    valid = keep_valid(trades.decode_trades(read_record_stream(spark, source), strict=True), "strict-trade-decoding")
    piece = F.concat(F.lit("$"), trades.trade_json(
        F.col("tickerSymbol"), F.col("tradeType"), F.col("price"), F.col("quantity"), F.col("id")))
    timed = valid.select(F.col("tickerSymbol").alias("ticker"), F.current_timestamp().alias("ts"), "arrival_ts", "seq", piece.alias("piece"))
    run(timed.writeStream.option("checkpointLocation", f"{checkpoint}/pieces").foreachBatch(write))
    return run_and_close(spark, build, f"{out}/sessions", checkpoint, gap)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The closed sessions that :func:`sessions_job` has written, with their trades."""
    sessions = read_written(spark, f"{out}/sessions", "ticker string, session_start timestamp, session_end timestamp")
    return session_lines(read_written(spark, f"{out}/pieces", PIECE_FIELDS), sessions)
