"""Taxi-trip records: decoding into the 20-field trip type, exports and buckets.

A trip payload is a JSON object holding 19 required keys and an optional
``padding``. Numbers are read leniently (JSON null or non-numeric text gives 0,
numeric text is parsed, integers drop fractions toward zero), text fields turn
JSON null into the text ``null``, and the two times must be ISO-8601 instants
with a zone. A missing required key or an unreadable time rejects the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import is_json_object, json_document, number_from_text, variant_text, with_kinds
from tidepool.functions.text import compact_json_text, utf8_or_null
from tidepool.functions.times import iso_instant
from tidepool.operators.records import split_valid
from tidepool.runtime import spread
from tidepool.schemas import TRIP_EXPORT_FIELDS, TRIP_FIELD_TYPES, TRIP_FIELDS, TRIP_REQUIRED

_P = "_trip"


def _field(name: str, kind: str) -> Column:
    v = F.col(_P)[name]
    k = F.col(f"_kind_{name}")
    if kind in ("int", "bigint", "double"):
        parsed = (
            F.when(k == "number", F.try_variant_get(v, "$", kind))
            .when(k == "string", number_from_text(variant_text(v), kind))
            .when(k == "boolean", F.when(variant_text(v) == "true", F.lit(1)).otherwise(F.lit(0)).cast(kind))
        )
        return F.coalesce(parsed, F.lit(0).cast(kind))
    if kind == "timestamp":
        return F.when(k == "string", iso_instant(variant_text(v)))
    text = (
        F.when(k == "null", F.lit("null"))
        .when(k.isin("object", "array"), F.lit(""))
        .otherwise(variant_text(v))
    )
    if name == "padding":
        return F.when(k == "missing", F.lit("")).otherwise(text)
    return text


def decode_trips(df: DataFrame, data: str = "data", blame: bool = False) -> DataFrame:
    """Decode trip payloads; adds the 20 trip fields (NULL when rejected), ``valid`` and ``error``.

    With ``blame``, ``at_fault`` names the first field, in the record's order,
    that rejects it, or ``payload``.
    """
    out = spread(df).select(F.col("*"), utf8_or_null(F.col(data)).alias("_text"))
    out = out.select(F.col("*"), json_document(F.col("_text"), TRIP_FIELDS).alias(_P))
    out = with_kinds(out, _P, TRIP_FIELDS)
    values = out.select(*df.columns, "_text", is_json_object(F.col(_P)).alias("_obj"),
                        *[F.col(f"_kind_{n}") for n in TRIP_REQUIRED],
                        *[_field(n, t).alias(f"_v_{n}") for n, t in TRIP_FIELD_TYPES])
    missing = F.array_compact(F.array(*[F.when(F.col(f"_kind_{n}") == "missing", F.lit(n)) for n in TRIP_REQUIRED]))
    error = (
        F.when(F.col("_text").isNull(), F.lit("payload is not valid UTF-8"))
        .when(~F.col("_obj"), F.lit("payload is not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing, ",")))
        .when(F.col("_v_pickup_datetime").isNull(), F.lit("pickup_datetime is not an ISO-8601 instant"))
        .when(F.col("_v_dropoff_datetime").isNull(), F.lit("dropoff_datetime is not an ISO-8601 instant"))
    )
    bad = {n: F.col(f"_kind_{n}") == "missing" for n in TRIP_REQUIRED}
    for n in ("pickup_datetime", "dropoff_datetime"):
        bad[n] = F.col(f"_v_{n}").isNull()
    at_fault = F.when(F.col("_text").isNull() | ~F.col("_obj"), F.lit("payload")).otherwise(
        F.coalesce(*[F.when(is_bad, F.lit(n)) for n, is_bad in bad.items()]))
    extra = [at_fault.alias("at_fault")] if blame else []
    staged = values.select(*df.columns, *[F.col(f"_v_{n}") for n in TRIP_FIELDS], error.alias("error"), *extra)
    ok = F.col("error").isNull()
    return staged.select(
        *df.columns,
        *[F.when(ok, F.col(f"_v_{n}")).alias(n) for n in TRIP_FIELDS],
        ok.alias("valid"), "error", *(["at_fault"] if blame else []),
    )


def trip_json_line(prefix: str = "") -> Column:
    """Compact JSON of a trip as its serializer writes it: 18 fields, epoch-millisecond
    times, ``trip_id`` as a string; ``payment_type`` and ``padding`` are left out."""
    types = dict(TRIP_FIELD_TYPES)
    fields = []
    for name in TRIP_EXPORT_FIELDS:
        c = F.col(prefix + name)
        kind = types[name]
        if kind == "timestamp":
            fields.append((name, F.unix_millis(c), "integer"))
        elif name == "trip_id":
            fields.append((name, c.cast("string"), "string"))
        elif kind in ("int", "bigint"):
            fields.append((name, c, "integer"))
        elif kind == "double":
            fields.append((name, c, "double"))
        else:
            fields.append((name, c, "string"))
    return compact_json_text(fields)


def document_body() -> Column:
    """A trip as a search document: JSON of all 20 fields, times as epoch milliseconds."""
    fields = [(F.unix_millis(F.col(n)) if t == "timestamp" else F.col(n)).alias(n) for n, t in TRIP_FIELD_TYPES]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def latest_documents(trips: DataFrame) -> DataFrame:
    """One search document per trip: ``doc_id``, ``arrival_ts``, ``seq`` and ``body`` of its latest record.

    A trip id of 0 is an unreadable one, so each of its records is a document of its own.
    """
    doc_id = F.when(F.col("trip_id") == 0, F.concat(F.lit("0-"), F.col("seq"))).otherwise(F.col("trip_id").cast("string"))
    return newest_documents(trips.select(doc_id.alias("doc_id"), "arrival_ts", "seq", document_body().alias("body")))


def newest_documents(documents: DataFrame) -> DataFrame:
    """The version of each document that is latest in (arrival_ts, seq) order."""
    return (documents.groupBy("doc_id").agg(F.max(F.struct("arrival_ts", "seq", "body")).alias("d"))
            .select("doc_id", "d.*"))


def search_documents(trips: DataFrame, index: str, doc_type: str) -> DataFrame:
    """Bulk-index lines per trip: an index action with no document id, then the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type")).alias("index")))
    return trips.select("seq", action.alias("action"), document_body().alias("body"))


def bucket_folders(trips: DataFrame) -> DataFrame:
    """Add the bucket folders of a trip: pickup_location (3 digits), year and month of pickup, in UTC."""
    pickup = F.col("pickup_datetime")
    return trips.withColumns({
        "pickup_location": F.format_string("%03d", F.col("pickup_location_id")),
        "year": F.format_string("%04d", F.year(pickup)),
        "month": F.format_string("%02d", F.month(pickup)),
    })


BUCKET_FOLDERS = ["pickup_location", "year", "month"]
BUCKET_COLUMNS = ["seq", "arrival_ts", *TRIP_FIELDS, *BUCKET_FOLDERS]
QUARANTINE_COLUMNS = ["seq", "shard_id", "partition_key", "arrival_ts", "data", "reason"]


def bucket_schema() -> str:
    """DDL of the landed trip buckets, folder values as strings."""
    cols = ["seq bigint", "arrival_ts timestamp"] + [f"{n} {t}" for n, t in TRIP_FIELD_TYPES]
    return ", ".join(cols + [f"{f} string" for f in BUCKET_FOLDERS])


def quarantine_of(decoded: DataFrame) -> DataFrame:
    """Rejected rows of :func:`trips.decode_trips` in quarantine form."""
    return split_valid(decoded, "trip-decoding")[1].select(
        "seq", "shard_id", "partition_key", "arrival_ts", "data", F.col("error").alias("reason"))


def write_buckets(valid: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write valid trips as Parquet under pickup_location=LLL/year=YYYY/month=MM/.

    Rows are rebalanced on the folders first, so each bucket gets few files and
    a hot bucket (one location may hold a large share of pickups) is split.
    """
    (bucket_folders(valid).hint("rebalance", *BUCKET_FOLDERS).select(*BUCKET_COLUMNS)
     .write.mode(mode).partitionBy(*BUCKET_FOLDERS).parquet(path))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip buckets, folder values read as zero-padded strings."""
    return spark.read.schema(bucket_schema()).parquet(path).select(*BUCKET_COLUMNS)
