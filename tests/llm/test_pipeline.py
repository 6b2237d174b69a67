"""The corpus pipeline on small tables: each stage does its part and leaves other documents as they are."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm.contamination import find_contained
from tidepool.llm.rows import stored
from tidepool.runtime import read_table


def test_stages(spark, small):
    docs = read_table(spark, small, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, small), "stage")
        left[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
            assert 0.8 * before.count() < docs.count() < before.count()
        if name not in ("packing", "repeated passages"):
            assert docs.exceptAll(before).count() == 0
    toxic = read_table(spark, small, "labels").where("toxic = 1")
    # A few dozen toxic documents teach the words of only some languages.
    assert left["toxicity"].join(toxic, "doc_id").count() < 0.4 * toxic.count()
    assert left["near duplicates"].count() == left["near duplicates"].select("text").distinct().count()
    assert find_contained(left["contamination"], read_table(spark, small, "benchmark")).isEmpty()
    assert docs.where("piece = 0").count() == left["contamination"].count()
    changed = left["repeated passages"].join(left["near duplicates"].select("doc_id", F.col("text").alias("old")), "doc_id").where("text <> old")
    assert changed.where("length(text) >= length(old)").isEmpty() and not changed.isEmpty()
