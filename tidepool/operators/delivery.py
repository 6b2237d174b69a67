"""Delivery: unpack transform batches, transform records, buffer and land them.

A delivery stream hands records to a transform in batches, buffers the
results for 60 seconds (or up to a size cap) and lands each buffer as one
text object under time-derived folders; records the transform cannot process
land under an error prefix. Here batches are rows with an array of records,
buffers are epoch-aligned time buckets, and landing is a partitioned write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import single_line_payload, utf8_repaired
from tidepool.operators.records import split_valid
from tidepool.runtime import hadoop_path
from tidepool.sources.objects import LineFile, ParquetFile, read_folders, write_folders

OK = "Ok"
PROCESSING_FAILED = "ProcessingFailed"


def _b64(text: Column) -> Column:
    return F.try_to_binary(text, F.lit("base64"))


def unpack_batches(batches: DataFrame) -> DataFrame:
    """One row per delivered record: id, position, arrival time, stream metadata and payload bytes.

    ``data`` is the decoded base64 text (empty text gives empty bytes);
    ``decoded`` is false, with NULL data, when the text is not base64.
    """
    rec = batches.select(F.col("invocationId").alias("invocation_id"), F.posexplode("records").alias("position", "r"))
    meta = F.col("r.kinesisRecordMetadata")
    data = _b64(F.col("r.data"))
    return rec.select(
        "invocation_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.recordId").alias("record_id"),
        F.timestamp_millis(F.col("r.approximateArrivalTimestamp")).alias("arrival_ts"),
        meta["partitionKey"].alias("partition_key"),
        meta["shardId"].alias("shard_name"),
        meta["sequenceNumber"].alias("sequence_number"),
        data.alias("data"),
        data.isNotNull().alias("decoded"),
        F.col("r.data").alias("data_base64"),
    )


def identity_transform(payload: Column) -> Column:
    """The shipped record transform: the payload bytes, read and written back as UTF-8."""
    return F.encode(utf8_repaired(payload), "UTF-8")


def transform_records(records: DataFrame, fn: Callable[[Column], Column] = identity_transform) -> DataFrame:
    """Apply a per-record transform to unpacked records (see :func:`unpack_batches`).

    A record id delivered in several batches (a retried call) is one record:
    copies are merged on (record id, payload) by a hash aggregate.
    Records with an empty payload produce nothing; records whose data was not
    base64 give ``ProcessingFailed`` with NULL data; all others give ``Ok`` and
    ``fn(data)``. Keeps record_id, result, data, arrival_ts and data_base64.
    """
    one = records.groupBy("record_id", "data_base64").agg(F.min("arrival_ts").alias("arrival_ts"))
    decoded = one.withColumn("data", _b64(F.col("data_base64"))).withColumn("decoded", F.col("data").isNotNull())
    live = decoded.where(~(F.col("decoded") & (F.octet_length("data") == 0)))
    return live.select(
        "record_id",
        F.when(F.col("decoded"), F.lit(OK)).otherwise(F.lit(PROCESSING_FAILED)).alias("result"),
        F.when(F.col("decoded"), fn(F.col("data"))).alias("data"),
        "arrival_ts",
        "data_base64",
    )


def transform_audit(batches: DataFrame) -> DataFrame:
    """Per batch: records received, records returned by the identity transform, and failures.

    Computed per row with array functions, so it needs no shuffle.
    """
    decoded = F.transform("records", lambda r: _b64(r["data"]))
    return batches.select(
        F.col("invocationId").alias("invocation_id"),
        F.size("records").cast("bigint").alias("records_in"),
        F.size(F.filter(decoded, lambda b: b.isNotNull() & (F.octet_length(b) > 0))).cast("bigint").alias("records_out"),
        F.size(F.filter(decoded, lambda b: b.isNull())).cast("bigint").alias("failed"),
    )


def payload_line(data: Column) -> Column:
    """The landed line of a payload: UTF-8 (invalid bytes as U+FFFD), one line, no trailing break."""
    return single_line_payload(utf8_repaired(data))


def minute_folders(ts: Column) -> list[Column]:
    """``date`` (yyyy-MM-dd) and ``time`` (HHmm) folder values of an instant, in UTC."""
    return [F.date_format(ts, "yyyy-MM-dd").alias("date"), F.date_format(ts, "HHmm").alias("time")]


def hour_folders(ts: Column) -> list[Column]:
    """``year``, ``month``, ``day`` and ``hour`` folder values of an instant, zero-padded, in UTC."""
    return [
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"),
    ]


def buffer_objects(
    records: DataFrame, keys: list[str], seconds: int = 60, max_bytes: int = 64 * 1024 * 1024,
    size: str = "size",
) -> DataFrame:
    """Cut records into delivery objects: per ``keys`` and epoch-aligned bucket of
    ``seconds``, records in (arrival_ts, seq) order go to object
    ``floor(bytes before the record / max_bytes)``.

    ``size`` holds each record's byte size (payload plus delimiter). A bucket is
    the delivery buffer itself (one key for at most ``seconds``), so one task
    per bucket computes the running byte count; the object's earliest arrival
    comes from a second window on the same partitioning, so the input is read
    and shuffled once. Adds bucket_start, object_no and object_ts.
    """
    bucket_us = seconds * 1_000_000
    staged = records.withColumn("_bucket", F.floor(F.unix_micros("arrival_ts") / F.lit(bucket_us)))
    part = keys + ["_bucket"]
    before = Window.partitionBy(*part).orderBy("arrival_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = staged.withColumn(
        "object_no", F.floor(F.coalesce(F.sum(size).over(before), F.lit(0)) / F.lit(max_bytes)).cast("int"))
    per_object = Window.partitionBy(*part, "object_no")
    return (
        placed.withColumn("object_ts", F.min("arrival_ts").over(per_object))
        .withColumn("bucket_start", F.timestamp_micros(F.col("_bucket") * F.lit(bucket_us)))
        .drop("_bucket")
    )


def land_text(df: DataFrame, path: str, folders: list[str], line: str = "line", mode: str = "errorifexists",
              spread_by: list[str] | None = None) -> None:
    """Write ``line`` as UTF-8 text objects under ``folders`` (``name=value`` levels).

    Rows are rebalanced on ``spread_by`` (default: the folders): adaptive
    execution gathers each folder's rows into few tasks, so a buffer lands as
    one object, while a folder larger than the advisory partition size (64 MB
    by default, the delivery object cap) is split over several tasks and objects.
    """
    keys = spread_by or folders
    (df.hint("rebalance", *keys).select(line, *folders)
     .write.mode(mode).partitionBy(*folders).text(path))


def read_landed_text(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """Read landed text back with folder values as strings (no type inference) and ``file_size``."""
    ddl = "value string, " + ", ".join(f"{f} string" for f in folders)
    top, files = hadoop_path(spark, path)
    if not any(f.getPath().getName().startswith(f"{folders[0]}=") for f in files.listStatus(top)):  # nothing has landed
        return spark.createDataFrame([], ddl + ", file_size bigint")
    return spark.read.schema(ddl).option("lineSep", "\n").text(path).select("value", *folders, "_metadata.file_size")


SYMBOL_FOLDERS = ["date", "time", "symbol", "object"]


def cut_by_symbol(with_key: DataFrame, max_bytes: int, extra: list[str]) -> DataFrame:
    """The ``seq`` of every record with a symbol, with the folders of its delivery object and ``object_ts``.

    The cut orders a symbol's minute in one task, so it handles sizes only, never payloads.
    """
    sizes = with_key.select("seq", "arrival_ts", "symbol", *extra, (F.octet_length("data") + 1).alias("size"))
    placed = buffer_objects(sizes, ["symbol"] + extra, 60, max_bytes)
    return placed.select("seq", *minute_folders(F.col("object_ts")), "symbol", F.col("object_no").alias("object"), *extra, "object_ts")


def land_by_symbol(keyed: DataFrame, target: str, max_bytes: int = 64 * 1024 * 1024, mode: str = "errorifexists",
                   extra_folders: list[str] | None = None) -> None:
    """Land keyed quote records (``extract_partition_keys`` output, one row per record).

    Records with a non-empty symbol land as lines under
    ``data/date=…/time=…/symbol=…/object=…/``, one file per object; the others land
    intact (envelope fields and raw bytes) under ``errors/date=…/time=…/``. The
    files of both are listed under ``landed/``.
    """
    extra = extra_folders or []
    with_key, without_key = split_keyed(keyed)
    folders = SYMBOL_FOLDERS + extra
    lines = (with_key.select("seq", "data").join(cut_by_symbol(with_key, max_bytes, extra), "seq")
             .select("seq", payload_line(F.col("data")).alias("line"), *folders, "object_ts"))
    _land_files(lines, target, "data", folders, LineFile, ["line"], mode, ["object_ts"])
    errors = without_key.select("seq", "arrival_ts", "data", "error", *extra, *minute_folders(F.col("arrival_ts")))
    _land_files(errors, target, "errors", ["date", "time", *extra], ParquetFile, ["seq", "arrival_ts", "data", "error"], mode)


def _land_files(rows: DataFrame, target: str, name: str, folders: list[str], kind: type, columns: list[str], mode: str,
                noted: list[str] | None = None) -> None:
    # Writing no rows makes the top folder, or refuses one that exists.
    none = rows.sparkSession.createDataFrame([], rows.select(*columns, *folders).schema)
    none.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(f"{target}/{name}")
    write_folders(rows, f"{target}/{name}", folders, "seq", kind, columns, noted).write.mode("append").parquet(f"{target}/landed/{name}")


def _landed_files(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The list of files that :func:`land_by_symbol` keeps, with their folders, lines and bytes."""
    return spark.read.parquet(f"{target}/landed/{name}")


def split_keyed(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with a non-empty symbol, the others)."""
    has_key = F.coalesce(F.length("symbol") > 0, F.lit(False))
    return split_valid(keyed.withColumn("_has_key", has_key), "partition-keys", "_has_key")


def symbol_manifest(spark: SparkSession, target: str) -> DataFrame:
    """One row per object that :func:`land_by_symbol` landed, with its oldest arrival, lines and file size."""
    return _landed_files(spark, target, "data").select(
        "date", "time", "symbol", F.col("object").alias("object_no"), "object_ts", "lines", "bytes")


def read_symbol_delivery(spark: SparkSession, target: str) -> DataFrame:
    """Landed symbol delivery read back: kind, date, time, symbol and payload text."""
    def rows(name: str, kind: type, columns: str, keep: list[str]) -> DataFrame:
        listed = _landed_files(spark, target, name).drop("object_ts", "lines")
        return read_folders(listed, f"{target}/{name}", [c for c in listed.columns if c != "bytes"], kind, columns, keep)

    data = rows("data", LineFile, "payload string", ["date", "time", "symbol"]).select(
        F.lit("data").alias("kind"), "date", "time", "symbol", "payload")
    errors = rows("errors", ParquetFile, "data binary", ["date", "time"]).select(
        F.lit("error").alias("kind"), "date", "time",
        F.lit(None).cast("string").alias("symbol"), utf8_repaired(F.col("data")).alias("payload"))
    return data.unionByName(errors)


def transform_records_with_python(records: DataFrame, fn) -> DataFrame:
    """Apply a Python callable ``fn(bytes) -> bytes`` to each delivered record, in Arrow batches.

    For transforms that built-in expressions cannot state. A record whose
    call raises becomes ``ProcessingFailed`` (its original base64 text is kept
    for the error prefix); an empty result emits nothing, like an empty payload.
    """
    one = records.groupBy("record_id", "data_base64").agg(F.min("arrival_ts").alias("arrival_ts"))
    decoded = one.withColumn("data", _b64(F.col("data_base64")))
    live = decoded.where(F.col("data").isNull() | (F.octet_length("data") > 0))

    def run_batches(batches):
        import pandas as pd

        for pdf in batches:
            results, payloads = [], []
            for raw in pdf["data"]:
                if raw is None:
                    results.append(PROCESSING_FAILED)
                    payloads.append(None)
                    continue
                try:
                    out = fn(bytes(raw))
                    results.append(OK if out else "Dropped")
                    payloads.append(out if out else None)
                except Exception:
                    results.append(PROCESSING_FAILED)
                    payloads.append(None)
            yield pd.DataFrame({"record_id": pdf["record_id"], "result": results, "data": payloads,
                                "arrival_ts": pdf["arrival_ts"], "data_base64": pdf["data_base64"]})

    out = live.select("record_id", "data", "arrival_ts", "data_base64").mapInPandas(
        run_batches, "record_id string, result string, data binary, arrival_ts timestamp, data_base64 string")
    return out.where(F.col("result") != "Dropped")
