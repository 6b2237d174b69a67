"""Register files that jobs wrote as catalog tables, never touching tables of others."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidepool.runtime import job_dir, shared_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def identifier(name: str) -> str:
    """A quoted database or table name."""
    if not _NAME.match(name):
        raise ValueError(f"not a valid database or table name: {name!r}")
    return f"`{name}`"


def drop_own_registration(spark: SparkSession, qualified: str) -> None:
    """Unregister an earlier table of this library; refuse any other table of that name.

    Only an external table located under this library's folder in the shared
    checkpoint folder is dropped; dropping an external table keeps its files.
    """
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    own_root = f"{shared_dir(spark)}/tidepool/"
    location = (details.get("Location") or "").replace("file://", "").replace("file:", "")
    if details.get("Type") != "EXTERNAL" or own_root.replace("file://", "").replace("file:", "") not in location:
        raise ValueError(f"table {qualified} exists and was not registered by this library; choose another name")
    spark.sql(f"DROP TABLE {qualified}")


def save_report(report: DataFrame, database: str, table: str) -> DataFrame:
    """Save ``report`` as the table ``database.table`` in place of its last run, and read it back."""
    spark = report.sparkSession
    qualified = f"{identifier(database)}.{identifier(table)}"
    path = job_dir(spark, table)
    report.write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        drop_own_registration(spark, qualified)
    spark.catalog.createTable(f"{database}.{table}", path, "parquet", report.schema)
    return spark.table(qualified)
