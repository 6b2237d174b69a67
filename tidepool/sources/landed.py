"""Landed quote objects as an external partitioned table, read with schema on read.

Objects live under ``data/year=YYYY/month=MM/day=DD/hour=HH/``. The table is a
text table over those folders, partitioned by the four folder values as
strings (so ``05`` stays ``05``); JSON is applied when reading: each non-empty
line is one quote, with upper-case keys matched case-sensitively and values
of another JSON type read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import json_fields, objects_in_line
from tidepool.schemas import QUOTE_FIELDS
from tidepool.sources.catalog import drop_own_registration, identifier
from tidepool.sources.rewrites import MAX_FILE_BYTES, RewritableTable, in_few_files

HOUR_FOLDERS = ["year", "month", "day", "hour"]
_NUMBER = "^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"
#: Quote columns as SQL over the parsed line ``_q``; a value of another JSON type is NULL.
QUOTE_COLUMNS = [
    f"CASE WHEN schema_of_variant(_q.{key}) RLIKE '{kind}' THEN try_variant_get(_q.{key}, '$', '{to}') END AS {name}"
    for name, key, kind, to in [("change", "CHANGE", _NUMBER, "double"), ("price", "PRICE", _NUMBER, "double"),
                                ("ticker_symbol", "TICKER_SYMBOL", "^STRING$", "string"), ("sector", "SECTOR", "^STRING$", "string")]]
_VIEW_MARK = "tidepool.landed_quotes"


def register_landed_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the database if missing and an external table over ``location``; discover partitions.

    Returns the qualified table name.
    """
    qualified = f"{identifier(database)}.{identifier(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        drop_own_registration(spark, qualified)
    spark.sql(
        f"CREATE TABLE {qualified} (value STRING, year STRING, month STRING, day STRING, hour STRING) "
        f"USING text PARTITIONED BY (year, month, day, hour) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def quote_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Quote fields of landed lines: change, price, ticker_symbol, sector.

    Empty lines give no row; a line that is not a JSON object gives four NULLs;
    of two concatenated objects only the first is read.
    """
    keep = [c for c in lines.columns if c != text]
    parsed = lines.where(F.length(text) > 0).selectExpr(*keep, f"{json_fields(text, QUOTE_FIELDS)} AS _q")
    return parsed.selectExpr(*QUOTE_COLUMNS, *keep)


def register_quote_view(spark: SparkSession, database: str, view: str, table: str) -> str:
    """Register typed quote columns over a landed text table, for SQL users to query by name.

    ``table`` is a name that :func:`register_landed_table` returned. Only a view
    that this function made is replaced. Returns the qualified view name.
    """
    qualified = f"{identifier(database)}.{identifier(view)}"
    if spark.catalog.tableExists(f"{database}.{view}"):
        if spark.sql(f"SHOW TBLPROPERTIES {qualified}").where(F.col("key") == _VIEW_MARK).isEmpty():
            raise ValueError(f"{qualified} exists and is not a view of landed quotes; choose another name")
        spark.sql(f"DROP VIEW {qualified}")
    folders = ", ".join(HOUR_FOLDERS)
    spark.sql(f"CREATE VIEW {qualified} TBLPROPERTIES ('{_VIEW_MARK}' = 'typed') AS SELECT {', '.join(QUOTE_COLUMNS)}, {folders} "
              f"FROM (SELECT {json_fields('value', QUOTE_FIELDS)} AS _q, {folders} FROM {table} WHERE length(value) > 0)")
    return qualified


def read_landed_quotes(spark: SparkSession, table: str) -> DataFrame:
    """The whole landed quote table: change, price, ticker_symbol, sector and the hour folders."""
    return quote_lines(spark.table(table)).select("change", "price", "ticker_symbol", "sector", *HOUR_FOLDERS)


def hour_key():
    """``yyyy-MM-dd HH`` of a partition, comparable as text."""
    return F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"), F.lit(" "), F.col("hour"))


def scan_hours(spark: SparkSession, table: str, from_hour: str, to_hour: str) -> DataFrame:
    """Landed quotes of the partitions whose hour lies in [from_hour, to_hour] (``yyyy-MM-dd HH``).

    The condition uses only folder columns, so Spark prunes the partitions
    before listing any file.
    """
    lines = spark.table(table).where((hour_key() >= F.lit(from_hour)) & (hour_key() <= F.lit(to_hour)))
    return quote_lines(lines).select("change", "price", "ticker_symbol", "sector", *HOUR_FOLDERS)


def scan_landed_folder(spark: SparkSession, path: str, from_hour: str | None = None,
                       to_hour: str | None = None) -> DataFrame:
    """Landed quotes read straight from ``year=/month=/day=/hour=`` folders, without a catalog table.

    Folder values are read as strings (no type inference); an hour range
    (``yyyy-MM-dd HH``, inclusive) prunes the folders before any file is listed.
    """
    lines = spark.read.schema("value string, year string, month string, day string, hour string").text(path)
    if from_hour is not None:
        lines = lines.where(hour_key() >= F.lit(from_hour))
    if to_hour is not None:
        lines = lines.where(hour_key() <= F.lit(to_hour))
    return quote_lines(lines).select("change", "price", "ticker_symbol", "sector", *HOUR_FOLDERS)


COMPACTED = "object_key string, line_no int, position int, change double, price double, ticker_symbol string, sector string, text string"
#: Landed text takes over four times the room of its typed columns, so a file's share of text may be this large.
_TEXT_PER_FILE = 4 * MAX_FILE_BYTES


def compacted_table(spark: SparkSession, path: str) -> RewritableTable:
    """The typed table that :func:`compact_quotes` keeps under ``path``, with quotes and unreadable text in folders of their own."""
    return RewritableTable(spark, path, ["kind", *HOUR_FOLDERS])


def compact_quotes(lines: DataFrame, path: str) -> None:
    """Write landed ``lines`` as typed columns under ``path``, one file per hour, in place of what it holds of their hours.

    ``lines`` has ``object_key``, ``line_no``, ``line`` and the hour folders, and
    holds each of its hours whole. Every JSON object of a line is a row,
    numbered by ``position``. Text after the last complete object isn't lost: it goes
    to the table's unreadable part, with its object and line.
    """
    table = compacted_table(lines.sparkSession, path)
    lines = lines.dropDuplicates(["object_key", "line_no"])
    hours = {_hour_path(r) for r in lines.select(*HOUR_FOLDERS).distinct().collect()}
    split = F.udf(objects_in_line, "array<struct<text: string, whole: boolean>>", useArrow=True)
    gathered = in_few_files(lines, HOUR_FOLDERS, F.octet_length("line"), ["object_key", "line_no"], _TEXT_PER_FILE)
    parts = (gathered.select("object_key", "line_no", split("line").alias("parts"), *HOUR_FOLDERS)
             .select("object_key", "line_no", F.posexplode("parts").alias("position", "part"), *HOUR_FOLDERS))
    parsed = parts.selectExpr("*", f"CASE WHEN part.whole THEN {json_fields('part.text', QUOTE_FIELDS)} END AS _q")
    rows = parsed.selectExpr("object_key", "CAST(line_no AS int) AS line_no", "position", *QUOTE_COLUMNS, "IF(part.whole, NULL, part.text) AS text",
                             "IF(part.whole, 'quotes', 'unreadable') AS kind", *HOUR_FOLDERS)
    table.rewrite(rows, [f for f in table.in_force() if f[f.index("/year="):] in hours])


def _hour_path(row: Row) -> str:
    return "".join(f"/{level}={row[level] or '__HIVE_DEFAULT_PARTITION__'}" for level in HOUR_FOLDERS)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The quotes of a compacted table."""
    return compacted_table(spark, path).read(COMPACTED).where("kind = 'quotes'").drop("text", "kind")


def read_unreadable(spark: SparkSession, path: str) -> DataFrame:
    """The text of a compacted table that is no complete JSON object, with its object and line."""
    return compacted_table(spark, path).read(COMPACTED).where("kind = 'unreadable'").select("object_key", "line_no", "text", *HOUR_FOLDERS)
