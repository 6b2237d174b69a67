"""Write rows to an outside store from Spark tasks, each row once.

Tasks may fail and run again, and slow ones may run twice. A store therefore
takes rows in two steps: tasks ``stage`` theirs and return a receipt, and once
all tasks are done, the receipts of the attempts that count are published
together. What other attempts have staged is never seen.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class Store(Protocol):
    """What a caller supplies; it is sent to every task, which opens its own connection."""

    def stage(self, rows: Iterator[Row]) -> Any:
        """Hand over a task's rows, unseen by readers, and return a small receipt for them."""

    def publish(self, receipts: list, batch_id: int) -> None:
        """Let readers see what the receipts stand for, in place of an earlier publication of ``batch_id``."""


@dataclass
class Staged(WriterCommitMessage):
    receipt: Any


class StoreWriter(DataSourceWriter):
    def __init__(self, store: Store, batch_id: int):
        self.store, self.batch_id = store, batch_id

    def write(self, iterator: Iterator[Row]) -> Staged:
        return Staged(self.store.stage(iterator))

    def commit(self, messages: list[Staged]) -> None:
        self.store.publish([m.receipt for m in messages if m is not None], self.batch_id)


class StoreFormat(DataSource):
    """The format ``outside_store``, whose options carry the store itself."""

    @classmethod
    def name(cls) -> str:
        return "outside_store"

    def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
        return StoreWriter(cloudpickle.loads(base64.b64decode(self.options["store"])), int(self.options["batch"]))


def write_to_store(df: DataFrame, store: Store, batch_id: int = 0) -> None:
    """Write ``df`` to ``store``; nothing is published if a task fails for good."""
    df.sparkSession.dataSource.register(StoreFormat)
    options = {"store": base64.b64encode(cloudpickle.dumps(store)).decode(), "batch": str(int(batch_id))}
    df.write.format(StoreFormat.name()).options(**options).mode("append").save()


def file_system(root: str):
    """The ``pyarrow`` file system of a folder, and its path there."""
    from pyarrow import fs

    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")


class FolderStore:
    """A store of JSON lines in a folder: a file per task, and a list per batch of the files that count."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def stage(self, rows: Iterator[Row]) -> str:
        files, root = file_system(self.root)
        files.create_dir(f"{root}/rows", recursive=True)
        name = f"{uuid.uuid4().hex}.json"
        with files.open_output_stream(f"{root}/rows/{name}") as out:
            for row in rows:
                out.write(json.dumps(row.asDict(), default=str).encode() + b"\n")
        return name

    def publish(self, receipts: list[str], batch_id: int) -> None:
        files, root = file_system(self.root)
        files.create_dir(f"{root}/batches", recursive=True)
        part = f"{root}/batches/{batch_id}.{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write("".join(f"{r}\n" for r in receipts).encode())
        files.move(part, f"{root}/batches/{batch_id}.txt")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The published rows."""
        from pyarrow import fs

        files, root = file_system(self.root)
        lists = files.get_file_info(fs.FileSelector(f"{root}/batches", allow_not_found=True))
        names = [n for f in lists if f.path.endswith(".txt") for n in files.open_input_stream(f.path).read().decode().split()]
        if not names:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json([f"{self.root}/rows/{n}" for n in names])
