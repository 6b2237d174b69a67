"""Avro datasets: write under a declared schema, read under a reader schema.

Spark's Avro file format resolves a reader schema against each file's writer
schema by field name (case-sensitive), filling reader fields missing from
the writer with their defaults and promoting numeric types. A reader schema
that cannot be resolved would only fail inside tasks, so it is checked
against the dataset's schema on the driver first.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro primitive -> Spark type it reads as, and the writer types each reader type accepts.
_SPARK_OF_AVRO = {
    "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(), "string": T.StringType(),
}
_PROMOTED_FROM = {
    "long": {"int", "long"}, "float": {"int", "long", "float"}, "double": {"int", "long", "float", "double"},
    "string": {"string", "bytes"}, "bytes": {"bytes", "string"},
}


def _avro_type_of_spark(t: T.DataType) -> str | None:
    for name, spark_type in _SPARK_OF_AVRO.items():
        if t == spark_type:
            return name
    if isinstance(t, T.TimestampType):
        return "long"
    return None


def _branches(avro_type) -> list:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def check_reader_schema(reader: dict, writer: T.StructType) -> None:
    """Raise ValueError when ``reader`` cannot be resolved against the dataset schema ``writer``."""
    if reader.get("type") != "record":
        raise ValueError("reader schema must be an Avro record")
    written = {f.name: f.dataType for f in writer.fields}
    for field in reader.get("fields", []):
        name = field["name"]
        if name not in written:
            if "default" not in field:
                raise ValueError(f"reader field {name!r} is not written and has no default")
            continue
        have = _avro_type_of_spark(written[name])
        if have is None:
            continue
        wanted = {b if isinstance(b, str) else b.get("type") for b in _branches(field["type"])}
        accepted = set()
        for w in wanted:
            accepted |= _PROMOTED_FROM.get(w, {w})
        if have not in accepted:
            raise ValueError(f"reader field {name!r} of type {sorted(wanted)} cannot read written type {have!r}")


def write_avro(df: DataFrame, path: str, schema: dict, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro records under ``schema`` (an Avro record schema as a dict)."""
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", json.dumps(schema)).save(path)


def read_avro(spark: SparkSession, path: str, reader: dict | None = None) -> DataFrame:
    """Read an Avro dataset, optionally under a reader schema checked before any row is read."""
    if reader is None:
        return spark.read.format(AVRO_FORMAT).load(path)
    writer = spark.read.format(AVRO_FORMAT).load(path).schema
    check_reader_schema(reader, writer)
    return spark.read.format(AVRO_FORMAT).option("avroSchema", json.dumps(reader)).load(path)
