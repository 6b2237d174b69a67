"""Tables whose hours are rewritten: compacted quotes and merged text lines. All rows are made up."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from tidepool.functions.json import objects_in_line
from tidepool.plans import landed as plans
from tidepool.sources import landed
from tidepool.sources.rewrites import RewritableTable
from tidepool.sources.rolling_text import merge_finished_hours, read_rolling_text
from tidepool.streaming.jobs import write_rolling_text

LINE = "object_key string, line_no int, line string, year string, month string, day string, hour string"


def lines(spark, *rows):
    return spark.createDataFrame([(f"o{hour}", n, text, "2024", "03", "04", hour) for hour, n, text in rows], LINE)


@pytest.mark.parametrize("line, objects, rest", [
    (None, [], None), ("", [], None), (" \t ", [], None), ("{}", ["{}"], None),
    ('{"a":1}{"b":"}{"} {}', ['{"a":1}', '{"b":"}{"}', "{}"], None),
    ('{"a":1} , {"b":2}', ['{"a":1}'], ' , {"b":2}'), ('{"a":1}{"b":', ['{"a":1}'], '{"b":'),
    ("[1]", [], "[1]"), ('{"a":NaN}', [], '{"a":NaN}'), ('{"a":01}', [], '{"a":01}'), ("  x ", [], "  x "),
    ('{"a":' + "9" * 5000 + "}", ['{"a":' + "9" * 5000 + "}"], None), ("{\"a\":" * 200000, [], "{\"a\":" * 200000),
])
def test_objects_in_line(line, objects, rest):
    assert objects_in_line(line) == [(o, True) for o in objects] + ([(rest, False)] if rest is not None else [])


def test_compaction_types_quotes_and_keeps_unreadable_text(spark, scratch):
    landed.compact_quotes(lines(
        spark, ("05", 1, '{"PRICE":1.5,"TICKER_SYMBOL":"A"}{"PRICE":"2","SECTOR":"x","PRICE":3} tail'),
        ("05", 1, '{"PRICE":1.5,"TICKER_SYMBOL":"A"}{"PRICE":"2","SECTOR":"x","PRICE":3} tail'),
        ("05", 2, None), ("06", 1, "{}"), ("07", 1, "lost")), scratch)
    got = landed.read_compacted(spark, scratch).orderBy("object_key", "line_no", "position").collect()
    assert [tuple(r) for r in got] == [
        ("o05", 1, 0, None, 1.5, "A", None, "2024", "03", "04", "05"), ("o05", 1, 1, None, 3.0, None, "x", "2024", "03", "04", "05"),
        ("o06", 1, 0, None, None, None, None, "2024", "03", "04", "06")]
    unreadable = landed.read_unreadable(spark, scratch).orderBy("object_key").select("object_key", "line_no", "text").collect()
    assert [tuple(r) for r in unreadable] == [("o05", 1, " tail"), ("o07", 1, "lost")]


def test_rewriting_replaces_only_the_given_hours(spark, scratch):
    landed.compact_quotes(lines(spark, ("05", 1, '{"PRICE":1} bad'), ("06", 1, '{"PRICE":2}')), scratch)
    before = landed.read_compacted(spark, scratch)
    landed.compact_quotes(lines(spark, ("05", 1, '{"PRICE":7}')), scratch)
    assert sorted(r.price for r in before.collect()) == [1, 2]  # a reader that had begun
    assert sorted(r.price for r in landed.read_compacted(spark, scratch).collect()) == [2, 7]
    assert landed.read_unreadable(spark, scratch).isEmpty()


def test_compacted_table_holds_every_object_in_one_file_per_hour(spark, tiny):
    table = plans.compact_landed_quotes(spark, tiny)
    source = spark.read.parquet(f"{tiny}/landed_quotes.parquet").dropDuplicates(["object_key", "line_no"]).collect()
    expected = {}
    for r in source:
        for n, (text, whole) in enumerate(objects_in_line(r.line)):
            if whole:
                value = json.loads(text).get("PRICE")
                expected[r.object_key, r.line_no, n] = float(value) if type(value) in (int, float) else None
    assert {(r.object_key, r.line_no, r.position): r.price for r in table.collect()} == expected
    files = table.select(F.input_file_name().alias("file"), "year", "month", "day", "hour").distinct()
    assert files.count() == files.select("year", "month", "day", "hour").distinct().count()


def test_a_rewrite_fails_if_another_came_first(spark, scratch):
    table = RewritableTable(spark, scratch, ["hour"])
    table.rewrite(spark.createDataFrame([(1, "05")], "n int, hour string"), [])
    seen = table.in_force()
    table.rewrite(spark.createDataFrame([(2, "05")], "n int, hour string"), seen)
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(spark.createDataFrame([(3, "05")], "n int, hour string"), seen)
    assert [tuple(r) for r in table.read("n int").collect()] == [(2, "05")]


def test_finished_hours_are_merged_and_each_line_is_read_once(spark, scratch):
    def add(batch, *texts):
        rows = spark.createDataFrame([(t, f"2024-03-04 {h}:10:00") for h, t in texts], "line string, at string")
        write_rolling_text(rows, scratch, F.col("at").cast("timestamp"), batch_id=batch)

    def read():
        return sorted(tuple(r) for r in read_rolling_text(spark, scratch).select("hour", "value").collect())

    for batch in range(6):
        add(batch, ("05", f"a{batch}"), ("05", "same"), ("06", f"b{batch}"))
    before = read()
    assert merge_finished_hours(spark, scratch, "2024-03-04--06") == 1
    assert read() == before and len(before) == 18
    table = read_rolling_text(spark, scratch)
    assert len([f for f in table.inputFiles() if "hour=2024-03-04--05" in f]) == 1
    assert merge_finished_hours(spark, scratch, "2024-03-04--06") == 0
    add(6, ("05", "late"))
    merge_finished_hours(spark, scratch, "2024-03-04--07", max_records=4)
    assert read() == sorted([*before, ("2024-03-04--05", "late")])
    for f in read_rolling_text(spark, scratch).inputFiles():
        assert len(open(f.replace("file://", "").replace("file:", "")).readlines()) <= 4
    assert len(glob.glob(f"{scratch}/hour=2024-03-04--05/batch=*")) == 7  # left for readers that had begun
