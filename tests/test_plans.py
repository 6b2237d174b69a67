"""Physical-plan properties that matter at scale."""

import re

import pytest

from tidepool.plans import api, quotes, trades, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trades.sliding_min_trades, trades.trade_counts, trades.ingest_trades_lenient,
                                 trips.quarantine_bad_trips, quotes.sliding_min_quotes])
def test_decoder_runs_once_per_row(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert plan.count("from_json(") == 1, plan


@pytest.mark.parametrize("job", [trades.sliding_min_trades, trades.session_concat, trades.most_popular_ticker,
                                 quotes.extract_partition_keys, api.validate_api_requests, trips.ingest_trips])
def test_no_python_evaluation(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(trades.sliding_min_trades(spark, tiny))
    assert re.search(r"ReadSchema: struct<arrival_ts:timestamp,data:binary>", plan)
    plan = _plan(trades.assign_shards(spark, tiny))
    assert re.search(r"ReadSchema: struct<id:bigint,tickerSymbol:string>", plan)


@pytest.mark.parametrize("job", [trades.trade_counts, trades.trade_ingest_report, trades.shard_load_check,
                                 quotes.buffer_delivery_objects])
def test_aggregates_stay_hash_based(spark, tiny, job):
    assert "SortAggregate" not in _plan(job(spark, tiny))


def test_sliding_minimum_shuffles_once_after_decoding(spark, tiny):
    plan = _plan(trades.sliding_min_trades(spark, tiny))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
