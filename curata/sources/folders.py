"""Real landing folders: every file below them, and the text of chosen files.

Folders are listed and files are opened by tasks, through pyarrow's file systems (local and mounted
folders, S3, Google Cloud Storage, Azure and HDFS), as Spark's own readers pass over empty files and
over names that start with '_' or '.'.  Names are taken as they are: a space, '%20', '#' or a bracket
in them has no special meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import quoted
from curata.schema import SOURCE_COLUMN
from curata.session import fresh_dir

_FOUND = pa.schema([("object_key", pa.string()), ("is_folder", pa.bool_()), ("size_bytes", pa.int64()), ("last_modified", pa.timestamp("us"))])
_FOUND_DDL = "object_key string, is_folder boolean, size_bytes long, last_modified timestamp_ntz"


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or an address, and the folder's path in it."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root.rstrip("/") or "/"
    system, base = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return system, base.rstrip("/")


def walk(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: object_key (its path from there), size_bytes and last_modified in
    UTC, as it was when this was called.

    All folders of one depth are listed at the same time, each by the task that it is dealt to.  A
    folder that is missing or can't be listed raises an error.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for folder in batch.column("object_key").to_pylist():
                for first in _chunks(system.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([f"{folder}/{x.base_name}" if folder else x.base_name for x in first], pa.string()),
                        pa.array([x.type == fs.FileType.Directory for x in first], pa.bool_()),
                        pa.array([x.size for x in first], pa.int64()),
                        pa.array([None if x.mtime_ns is None else x.mtime_ns // 1000 for x in first], pa.int64()).cast(pa.timestamp("us")),
                    ], schema=_FOUND)

    store, depth = fresh_dir(spark, "listing"), 0
    folders = spark.range(1).select(F.lit("").alias("object_key"))
    while not folders.isEmpty():
        folders.repartition("object_key").mapInArrow(list_folders, _FOUND_DDL).write.parquet(f"{store}/depth={depth}")
        folders = spark.read.schema(_FOUND_DDL).parquet(f"{store}/depth={depth}").where("is_folder").select("object_key")
        depth += 1
    return spark.read.schema(_FOUND_DDL).parquet(store).where("not is_folder").select("object_key", "size_bytes", "last_modified")


def _chunks(items: list, size: int = 10_000) -> Iterator[list]:
    return (items[i : i + size] for i in range(0, len(items), size))


def read_texts(files: DataFrame, root: str) -> DataFrame:
    """The rows of ``files`` (with object_key, below ``root``) with the text of each file in content.

    A file that can't be opened or read has null there, and so has one that isn't UTF-8; the others
    are read all the same.  A file is held whole by its task: for one of many gigabytes there is
    ``curata.sources.bulk``.
    """
    return _with_text(files, root, "content", lambda file: file.read().decode())


def read_first_lines(files: DataFrame, root: str) -> DataFrame:
    """The rows of ``files`` with the first line of each file in first_line; null if the file is
    empty or can't be opened."""

    def first_line(file: pa.NativeFile) -> str | None:
        data = b""
        while b"\n" not in data and (more := file.read(1 << 16)):
            data += more
        return data.split(b"\n", 1)[0].removesuffix(b"\r").decode(errors="replace") if data else None

    return _with_text(files, root, "first_line", first_line)


def _with_text(files: DataFrame, root: str, name: str, take: Callable[[pa.NativeFile], str | None]) -> DataFrame:
    """The rows of ``files`` and what ``take`` gets from each file; null where that fails."""
    columns = [c for c in files.columns if c != name]
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in files.select(*columns).schema) + f", {name} string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for i, key in enumerate(batch.column(SOURCE_COLUMN).to_pylist()):
                try:
                    with system.open_input_stream(f"{base}/{key}", compression=None) as file:
                        text = take(file)
                except (OSError, UnicodeDecodeError):
                    text = None
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([text], pa.string())], [*columns, name])

    return files.select(*columns).repartition(SOURCE_COLUMN).mapInArrow(read, schema)
