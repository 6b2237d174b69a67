"""Delivery buffers stay open between micro-batches, so objects don't depend on how the input was split."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes
from tidepool.operators import delivery
from tidepool.streaming import jobs
from tidepool.streaming.buffers import OpenBuffers

QUOTES = [(i, i % 2, 7 * i, '{"TICKER_SYMBOL":"%s"}' % "AB"[i // 5 % 2]) for i in range(40)] + [(90, 0, 100, "no quote"), (91, 1, 200, "")]


def landed(spark, out):
    files = delivery.read_landed_text(spark, f"{out}/data", [*delivery.SYMBOL_FOLDERS, "batch"])
    objects = files.groupBy(*delivery.SYMBOL_FOLDERS, "batch").agg(F.sort_array(F.collect_list("value")).alias("lines"))
    return sorted((r.date, r.time, r.symbol, r.object, tuple(r.lines)) for r in objects.collect())


@pytest.mark.parametrize("pieces", [2, 7])
def test_objects_do_not_depend_on_the_split(spark, scratch, pieces):
    rows = envelopes(spark, QUOTES).orderBy("arrival_ts").collect()
    for name, n in (("whole", 1), ("split", pieces)):
        size = -(-len(rows) // n)
        for at in range(0, len(rows), size):
            spark.createDataFrame(rows[at:at + size]).withColumn("shard_id", F.col("shard_id").cast("int")).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/in")
        jobs.deliver_by_symbol(spark, f"{scratch}/{name}/in", f"{scratch}/{name}/out", f"{scratch}/{name}/ck",
                               max_files_per_trigger=1, shards=[0, 1], max_bytes=60)
    whole = landed(spark, f"{scratch}/whole/out")
    assert whole == landed(spark, f"{scratch}/split/out") and sum(len(lines) for *_, lines in whole) == 40
    errors = delivery.read_symbol_delivery(spark, f"{scratch}/split/out").where("kind = 'error'")
    assert sorted(r.payload for r in errors.collect()) == ["", "no quote"]


def test_repeated_and_late_micro_batches(spark, scratch):
    calls = {}

    def land(records, batch_id):
        calls.setdefault(batch_id, []).append(sorted(r.seq for r in records.collect()))

    buffers = OpenBuffers(scratch, land)
    rows = lambda *at: envelopes(spark, [(s, 0, s, b"x") for s in at])
    buffers.add(rows(1, 61), 0)
    for _ in range(2):
        buffers.add(rows(62, 130), 1)
    buffers.add(rows(2, 131), 2)  # a late record of a landed minute
    buffers.close_all(spark)
    buffers.close_all(spark)
    buffers.add(rows(132, 190), 3)
    assert calls == {0: [[1]], 1: [[61, 62], [61, 62]], 2: [[2], [130, 131]], 3: [[132]]}


def test_new_records_are_not_read_back(spark, scratch):
    read = []
    buffers = OpenBuffers(scratch, lambda records, batch_id: read.append([f.split("/")[-2] for f in records.inputFiles()]))
    for batch_id, seq in enumerate((1, 2, 200)):
        buffers.add(envelopes(spark, [(seq, 0, seq, b"x")]).coalesce(1), batch_id)
    assert read == [[], ["batch=0"], ["batch=0", "batch=1"]]
