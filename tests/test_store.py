"""Rows reach an outside store once, whatever happens to the tasks that write them."""

import os

import pytest

from tidepool.plans import streams, trips
from tidepool.sources.store import FolderStore, write_to_store


class FailsHalfway(FolderStore):
    """Stages some of a task's rows and then fails, as often as told."""

    def __init__(self, root, times):
        super().__init__(root)
        self.times = times

    def stage(self, rows):
        rows = list(rows)
        os.makedirs(f"{self.root}/attempts", exist_ok=True)
        attempt = len(os.listdir(f"{self.root}/attempts"))
        if rows and attempt < self.times:
            open(f"{self.root}/attempts/{attempt}", "w").close()
            super().stage(iter(rows[:1]))
            raise ConnectionError("made up for the test")
        return super().stage(iter(rows))


def stored(spark, store):
    return sorted(r.id for r in store.read(spark, "id bigint").collect())


def test_a_failed_batch_publishes_nothing_and_may_be_repeated(spark, scratch):
    rows, store = spark.range(20).repartition(3), FailsHalfway(scratch, 1)
    with pytest.raises(Exception, match="made up"):
        write_to_store(rows, store, 4)
    assert stored(spark, store) == []
    for _ in range(2):
        write_to_store(rows, store, 4)
    write_to_store(spark.range(20, 25), store, 5)
    assert stored(spark, store) == list(range(25))
    assert len(os.listdir(f"{scratch}/rows")) > 8  # what failed and what was replaced is still there, unseen


def test_trips_reach_the_store_from_the_stream(spark, tiny):
    got, want = streams.index_with_custom_sink(spark, tiny), trips.trip_search_export(spark, tiny)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()
