"""Write text objects at given keys, one file per object, from Spark tasks.

Spark's file writers choose their own file names, but a delivery stream lands
each buffer as one object at a key of its own. Objects are grouped by key
(each object is one bounded buffer) and every task writes its objects through
``pyarrow.fs`` to the same root that Spark reads, so landing scales with the
number of tasks and nothing passes through the driver.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.runtime import hadoop_path
from tidepool.sources.store import file_system

OBJECT_STATS = "object_key string, lines long, bytes long"


def write_objects(df: DataFrame, root: str, key: str = "object_key", line: str = "line", order: str = "line_no") -> DataFrame:
    """Write each object's lines (in ``order``) as ``<root>/<key>``, newline after each line.

    Returns one row per object with its key, line count and byte size. The
    result is lazy: the files are written when it is evaluated.
    """
    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        filesystem, base = file_system(root)
        pdf = pdf.sort_values(order)
        object_key = pdf[key].iloc[0]
        body = "".join(f"{x}\n" for x in pdf[line].fillna("")).encode("utf-8")
        target = f"{base.rstrip('/')}/{object_key}"
        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(target) as out:
            out.write(body)
        return pd.DataFrame({"object_key": [object_key], "lines": [len(pdf)], "bytes": [len(body)]})

    return (df.select(F.col(key), F.col(line), F.col(order))
            .groupBy(key).applyInPandas(write_group, OBJECT_STATS))


_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def folder_level(name: str, value: object) -> str:
    """``name=value`` as Spark's partitioned tables spell it, so that the value is read back exactly."""
    text = "" if value is None else str(value)
    return f"{name}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', text) or '__HIVE_DEFAULT_PARTITION__'}"


class LineFile:
    """Rows of one text column as lines of a file."""
    suffix = "txt"

    def __init__(self, out: pa.NativeFile, schema: pa.Schema):
        self.out = out

    def write(self, rows: pa.RecordBatch) -> None:
        self.out.write("".join(f"{x or ''}\n" for x in rows.column(0).to_pylist()).encode())

    def close(self) -> None:
        pass

    @staticmethod
    def read(file: pa.NativeFile, columns: list[str]) -> Iterator[pa.RecordBatch]:
        whole = io.BufferedReader(file, 1 << 16)
        while lines := whole.readlines(8 << 20):
            yield pa.RecordBatch.from_arrays([pa.array([x.removesuffix(b"\n") for x in lines], pa.binary()).cast(pa.string())], columns)


class ParquetFile:
    """Rows as a Parquet file."""
    suffix = "parquet"

    def __init__(self, out: pa.NativeFile, schema: pa.Schema):
        from pyarrow import parquet

        self.writer = parquet.ParquetWriter(out, schema)

    def write(self, rows: pa.RecordBatch) -> None:
        self.writer.write_batch(rows)

    def close(self) -> None:
        self.writer.close()

    @staticmethod
    def read(file: pa.NativeFile, columns: list[str]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        yield from parquet.ParquetFile(file).iter_batches(columns=columns)


_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "timestamp": pa.timestamp("us", "UTC")}


def _folder(base: str, names: list[str], values: Iterable) -> str:
    return "/".join([base.rstrip("/"), *map(folder_level, names, values)])


def _qualified(df: DataFrame, root: str) -> str:
    top, there = hadoop_path(df.sparkSession, root)
    return there.makeQualified(top).toString()


def write_folders(df: DataFrame, root: str, folders: list[str], order: str, kind: type[LineFile] | type[ParquetFile],
                  columns: list[str], noted: list[str] | None = None) -> DataFrame:
    """Write ``columns`` of each folder's rows, in ``order``, as one file under ``name=value`` levels of ``root``.

    For tables with about as many folders as rows. Spark's own writer moves
    every file into place from the driver, one after the other; here each task
    does so with its own. A file appears whole, in place of the one that an
    earlier attempt left. Returns ``folders``, and the ``noted`` columns that
    are the same for all rows of a folder, with the ``lines`` and ``bytes`` of
    their files; the files are written when it is evaluated.
    """
    keys = [*folders, *(noted or [])]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            at, rows = 0, batch.select(columns)
            for values, same in groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
                n = sum(1 for _ in same)
                yield values, rows.slice(at, n)
                at += n

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        files, base = file_system(root)
        for values, parts in groupby(split(batches), lambda part: part[0]):
            folder = _folder(base, folders, values)
            files.create_dir(folder, recursive=True)
            unfinished, file, lines = f"{folder}/.{uuid.uuid4().hex}", None, 0
            with files.open_output_stream(unfinished) as out:
                for _, rows in parts:
                    file = file or kind(out, rows.schema)
                    file.write(rows)
                    lines += len(rows)
                file.close()
            size = files.get_file_info(unfinished).size
            files.move(unfinished, f"{folder}/rows.{kind.suffix}")
            yield *values, lines, size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for written in batched(write(batches), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*written), schema.types)], schema=schema)

    root = _qualified(df, root)
    names = [*keys, "lines", "bytes"]
    types = {**dict(df.dtypes), "lines": "bigint", "bytes": "bigint"}
    schema = pa.schema([(n, _ARROW[types[n]]) for n in names])
    placed = df.select(*keys, order, *[c for c in columns if c != order])
    # Files take the time here, not bytes, by which adaptive execution would gather the rows into few tasks.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartition(tasks, *folders).sortWithinPartitions(*folders, order)
            .mapInArrow(run, ", ".join(f"{n} {types[n]}" for n in names)))


def read_folders(listed: DataFrame, root: str, folders: list[str], kind: type[LineFile] | type[ParquetFile], columns: str,
                 keep: list[str]) -> DataFrame:
    """The rows of the files that :func:`write_folders` put under ``root``, with the ``keep`` levels of their folders.

    ``listed`` is what it returned. Tasks open the files named there, so nobody
    has to look through all folders first. ``columns`` gives the rows' types.
    """
    fields = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(root)
        gathered, size = [], 0
        for place in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{_folder(base, folders, map(place.get, folders))}/rows.{kind.suffix}") as file:
                for rows in kind.read(file, fields.names):
                    levels = [pa.repeat(pa.scalar(place[k], _ARROW[types[k]]), len(rows)) for k in keep]
                    gathered.append(pa.RecordBatch.from_arrays([*levels, *rows.columns], schema=schema))
                    size += rows.nbytes
                    if size > 8 << 20 or len(gathered) == 1000:
                        yield from pa.Table.from_batches(gathered).combine_chunks().to_batches()
                        gathered, size = [], 0
        if gathered:
            yield from pa.Table.from_batches(gathered).combine_chunks().to_batches()

    root = _qualified(listed, root)
    types = {**dict(listed.dtypes), **{f.name: f.dataType.simpleString() for f in fields}}
    names = [*keep, *fields.names]
    schema = pa.schema([(n, _ARROW[types[n]]) for n in names])
    # A file that was written again is listed again.
    once = listed.groupBy(*folders).agg(F.max("bytes").alias("bytes"))
    files, size = once.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(1, files // 2000, size // (64 << 20), min(files // 50, listed.sparkSession.sparkContext.defaultParallelism))
    return once.select(*folders).repartition(tasks, *folders).mapInArrow(run, ", ".join(f"{n} {types[n]}" for n in names))
