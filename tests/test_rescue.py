"""Rescue of quarantined trades. All payloads are made up."""

from tests.helpers import envelopes, trade
from tidepool.plans import streams
from tidepool.plans import trades as trade_plans
from tidepool.runtime import read_table
from tidepool.streaming import jobs, rescue

LOST = '{"tradeType":"BUY","price":"2.5","id":7}'


def ingest(spark, folder, *records):
    envelopes(spark, [(seq, 0, seq, data, key) for seq, data, key in records]).write.mode("append").parquet(f"{folder}/in")
    jobs.trade_ingest(spark, f"{folder}/in", f"{folder}/out", f"{folder}/ck")


def state(spark, folder):
    trades = {r.seq: (r.tickerSymbol, r.price, r.quantity, r.rescued) for r in rescue.all_trades(spark, folder).collect()}
    return trades, {r.seq: bytes(r.data).decode() for r in rescue.still_quarantined(spark, folder).collect()}


def test_only_trades_that_lost_nothing_but_their_ticker_move(spark, scratch):
    bad = {4: LOST.replace("BUY", "HOLD"), 5: LOST, 6: trade().replace('"A"', "5"), 7: '{"tradeType":', 8: LOST}
    ingest(spark, scratch, (1, trade("A"), "A"), (2, LOST, " b "), (3, trade().replace('"A"', "null"), "C"),
           *[(seq, text, {5: "", 8: None}.get(seq, "K")) for seq, text in bad.items()])
    out = f"{scratch}/out"
    assert set(state(spark, out)[1]) == {2, 3, *bad}
    rescue.rescue_trades(spark, out)
    want = ({1: ("A", 1.0, 1, False), 2: (" b ", 2.5, 0, True), 3: ("C", 1.0, 1, True)}, bad)
    assert state(spark, out) == want
    rescue.rescue_trades(spark, out)
    assert rescue.all_trades(spark, out).count() == 3 and state(spark, out) == want
    ingest(spark, scratch, (9, LOST, "D"))
    rescue.rescue_trades(spark, out)
    assert state(spark, out)[0][9] == ("D", 2.5, 0, True) and state(spark, out)[1] == bad


def test_rescued_trades_come_beside_the_ingested_ones(spark, tiny):
    got = streams.replay_quarantined_trades(spark, tiny)
    taken = trade_plans.valid_trades(spark, tiny)
    own = got.where("not rescued").drop("rescued").select(*taken.columns)
    assert own.exceptAll(taken).isEmpty() and taken.exceptAll(own).isEmpty()
    keys = read_table(spark, tiny, "trade_records").selectExpr("seq", "partition_key").distinct()
    saved = got.where("rescued").join(keys, "seq")
    assert saved.count() > 0 and saved.where("tickerSymbol != partition_key").isEmpty()
    assert got.count() == got.select("seq").distinct().count()
