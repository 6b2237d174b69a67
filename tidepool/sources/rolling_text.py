"""Text lines in hourly folders, as streaming jobs leave them, kept in few files.

Every micro-batch adds files of its own to an hour. Once an hour is finished
its files can be merged, also again when late lines have come, while readers
see each line once throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.rewrites import MAX_FILE_BYTES, RewritableTable, in_few_files


def _table(spark: SparkSession, path: str) -> RewritableTable:
    return RewritableTable(spark, path, ["hour"], "text", attempt="batch")


def read_rolling_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` once, merged or not: ``value`` and its ``hour``."""
    return _table(spark, path).read("value string")


def merge_finished_hours(spark: SparkSession, path: str, before: str, max_records: int | None = None,
                         max_bytes: int = MAX_FILE_BYTES) -> int:
    """Merge the files of each hour before ``before`` (``yyyy-MM-dd--HH``); returns the number of hours merged.

    An hour becomes one file, or several of about ``max_bytes`` and at most
    ``max_records`` lines. Hours that lie in one folder already are left alone.
    """
    table = _table(spark, path)
    hours: dict[str, list[str]] = {}
    for folder in table.in_force():
        hour = folder.split("/hour=")[1].split("/")[0]
        if hour < before:
            hours.setdefault(hour, []).append(folder)
    scattered = {hour: folders for hour, folders in hours.items() if len(folders) > 1}
    if scattered:
        replaced = [f for folders in scattered.values() for f in folders]
        lines = table.read("value string", replaced)
        table.rewrite(in_few_files(lines, ["hour"], F.octet_length("value") + 1, ["value"], max_bytes), replaced, max_records)
    return len(scattered)
