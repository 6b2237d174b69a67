"""Properties: results do not depend on how hot keys are split, and column
expressions agree with plain-Python models on generated inputs."""

import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as ref
from tests.helpers import envelopes
from tidepool.functions.hashing import md5_shard
from tidepool.operators import trades
from tidepool.plans import trades as plans


def _pieces(spark, data_dir):
    valid = plans.valid_trades(spark, data_dir, strict=True)
    piece = F.concat(F.lit("$"), trades.trade_json(F.col("tickerSymbol"), F.col("tradeType"), F.col("price"),
                                                   F.col("quantity"), F.col("id")))
    return valid.select(F.col("tickerSymbol").alias("ticker"), "arrival_ts", "seq", piece.alias("piece")).cache()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(min_size=0, max_size=300), min_size=1, max_size=30), st.integers(min_value=1, max_value=64))
def test_md5_shard_matches_big_integers(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.s for r in df.select(md5_shard(F.col("k"), n).alias("s")).collect()]
    want = [None if (k == "" or len(k) > 256) else
            int.from_bytes(hashlib.md5(k.encode("utf-8")).digest(), "big") * n // 2**128 for k in keys]
    assert got == want


_values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["BUY", "SELL", "HOLD", "buy", "", "1.5", "x", "7857.1", " 3 ", "VRKQ", "Σ"]),
)
_keys = st.sampled_from(["tickerSymbol", "tradeType", "price", "quantity", "id", "venue", "TickerSymbol"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(_keys, _values), max_size=7), min_size=1, max_size=20))
def test_trade_decoding_matches_model(spark, objects):
    # Made-up trade payloads for the test, including repeated keys.
    payloads = ["{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in obj) + "}" for obj in objects]
    env = envelopes(spark, [(i, 0, i, p) for i, p in enumerate(payloads)])
    for strict in (False, True):
        got = {r.seq: r for r in trades.decode_trades(env, strict=strict).collect()}
        for i, p in enumerate(payloads):
            want = ref.decode_trade(p.encode(), strict=strict)
            r = got[i]
            assert r.valid == (want is not None), (p, r)
            if want is not None:
                assert (r.tickerSymbol, r.tradeType, r.price, r.quantity, r.id) == want, p
