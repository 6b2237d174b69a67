"""Partitioned tables whose folders can be rewritten while others read them.

A rewrite puts its files under ``_rewritten``, where a plain read of the table
doesn't look, and then publishes a new list of the folders in force. Readers
take the newest complete list, so they see a folder's old rows or its new ones,
never both or neither. Replaced files stay for readers that have begun; the
store's own expiry rules may remove them later.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.runtime import hadoop_path

MAX_FILE_BYTES = 64 * 1024 * 1024
_LIST = "folder string, replaced boolean"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that fit ``pattern``; none where nothing lies there."""
    p, fs = hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


class RewritableTable:
    """A table under ``path`` in nested folders named ``level=value``.

    ``attempt`` names one more level below these, if a streaming job adds a
    folder for each micro-batch. It is no column of the table.
    """

    def __init__(self, spark: SparkSession, path: str, levels: list[str], fmt: str = "parquet", attempt: str | None = None):
        self.spark, self.path, self.levels, self.fmt = spark, path.rstrip("/"), levels, fmt
        self.written_levels = [*levels, attempt] if attempt else levels
        self.own = f"{self.path}/_rewritten"

    def in_force(self) -> list[str]:
        """The folders that make up the table now."""
        rewritten, replaced = self._newest_list()
        return [f for f in self._folders(self.path, self.written_levels) if f not in replaced] + rewritten

    def read(self, schema: str, folders: Collection[str] | None = None) -> DataFrame:
        """The rows in force, or those of some ``folders``: the columns of ``schema``, then the folder levels as text."""
        full = ", ".join([schema, *(f"{level} string" for level in self.levels)])
        rows = self.spark.createDataFrame([], full)
        folders = self.in_force() if folders is None else folders
        for base, rewritten in ((self.path, False), (self.own, True)):
            if part := [f for f in folders if ("/_rewritten/" in f) == rewritten]:
                found = self.spark.read.schema(full).format(self.fmt).option("basePath", base).load(part)
                rows = rows.union(found.select(rows.columns))
        return rows

    def rewrite(self, rows: DataFrame, replaced: Collection[str], max_records: int | None = None) -> None:
        """Put ``rows`` in place of the ``replaced`` folders, which must be in force.

        If another rewrite has replaced one of them meanwhile, this one fails
        and changes nothing.
        """
        target = f"{self.own}/version={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*self.levels).format(self.fmt)
        if max_records:
            writer = writer.option("maxRecordsPerFile", int(max_records))
        writer.save(target)
        before, gone = self._newest_list()
        if lost := [f for f in replaced if f in gone or ("/_rewritten/" in f and f not in before)]:
            raise RuntimeError(f"{len(lost)} folders were rewritten by another job meanwhile, such as {lost[0]}")
        now = [f for f in before if f not in replaced] + self._folders(target, self.levels)
        gone = gone | {f for f in replaced if "/_rewritten/" not in f}
        listed = self.spark.createDataFrame([(f, False) for f in now] + [(f, True) for f in sorted(gone)], _LIST)
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.own}/_lists/list={self._last('') + 1}")

    def _folders(self, base: str, levels: list[str]) -> list[str]:
        return _matching(self.spark, "/".join([base, *(f"{level}=*" for level in levels)]))

    def _last(self, complete: str) -> int:
        found = _matching(self.spark, f"{self.own}/_lists/list=*{complete}")
        return max((int(f.split("/list=")[1].split("/")[0]) for f in found), default=0)

    def _newest_list(self) -> tuple[list[str], set[str]]:
        """Rewritten folders in force, and folders of the table itself that they replace."""
        number = self._last("/_SUCCESS")
        if not number:
            return [], set()
        listed = self.spark.read.schema(_LIST).parquet(f"{self.own}/_lists/list={number}").collect()
        return [r.folder for r in listed if not r.replaced], {r.folder for r in listed if r.replaced}


def in_few_files(rows: DataFrame, levels: list[str], size: Column, spread_by: list[str], max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """``rows`` arranged so that a write makes one file per folder, or several where a folder's ``size`` adds up to over ``max_bytes``.

    The rows of a large folder are spread by the values of ``spread_by``. Large
    folders are broadcast: there are at most as many as the table has folders.
    """
    files = F.ceil(F.sum(size) / F.lit(max_bytes)).cast("int")
    large = rows.groupBy(*levels).agg(files.alias("_files")).where("_files > 1")
    share = F.pmod(F.xxhash64(*spread_by), F.coalesce("_files", F.lit(1)))
    return rows.join(F.broadcast(large), levels, "left").repartition(*levels, share).drop("_files")
