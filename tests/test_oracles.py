"""Each job with expected-result SQL returns the same rows as that SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tidepool.plans import avro, batches, quotes, streams, trades

CASES = [
    ("shard_load_check", trades.shard_load_check, trades.SHARD_LOAD_SQL),
    ("hot_partition_keys", trades.hot_partition_keys, trades.HOT_PARTITION_KEYS_SQL),
    ("describe_trades", trades.describe_trades, trades.TRADE_DESCRIPTIONS_SQL),
    ("assign_shards", trades.assign_shards, trades.SHARD_ASSIGNMENT_SQL),
    ("transform_audit", batches.transform_audit, batches.BATCH_AUDIT_SQL),
    ("unpack_delivery_batches", batches.unpack_delivery_batches, batches.UNPACKED_RECORDS_SQL),
    ("sliding_min_quotes", quotes.sliding_min_quotes, quotes.QUOTE_SLIDING_MIN_SQL),
    ("read_record_stream", streams.read_record_stream, streams.RECORD_STREAM_SQL),
    ("replay_at_timestamp", streams.replay_at_timestamp, streams.REPLAY_AT_SQL),
    ("stream_sliding_min_quotes", streams.stream_sliding_min_quotes, streams.CLOSED_QUOTE_WINDOWS_SQL),
    ("read_avro_quotes", avro.read_avro_quotes, avro.AVRO_QUOTES_SQL),
    ("sliding_min_quotes_avro", avro.sliding_min_quotes_avro, avro.AVRO_PRICE_RECORDS_SQL),
]
TABLES = ["trade_records", "trade_log", "quote_records", "quote_batches"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_expected_sql(spark, small, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    df = job(spark, small)
    want = con.execute(f"SELECT * FROM ({sql})").fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns
    assert _rows(df.collect()) == _rows(want)
