"""Clean a corpus of documents and pack it for training.

``STAGES`` names the stages in their order. Each takes the session, the
documents left by the stage before, and the folder of input tables, and
returns the documents it keeps; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.contamination import without_contaminated
from tidepool.llm.packing import pack_documents
from tidepool.llm.repeats import without_repeats
from tidepool.llm.rows import stored, unpack_rows
from tidepool.llm.simhash import keep_one_of_each
from tidepool.llm.toxicity import fit_toxicity, score_toxicity
from tidepool.runtime import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return unpack_rows(score_toxicity(docs, model).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by steps of 2 bits."""
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 250 bytes, about 45 words, that occur more than once."""
    return without_repeats(docs, length=250)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeats),
          ("contamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
