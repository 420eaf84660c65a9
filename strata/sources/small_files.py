"""Tables stored as very many small Parquet files, written and read by tasks that each handle thousands of them.

Spark's own writer and reader take several milliseconds for every file they open, and the driver lists them all.
Here tasks open the files through Arrow, and the driver lists only the folders that they are dealt over. The path must
be on storage that Arrow opens by itself, from every executor: a shared folder, HDFS, S3 (``s3://``) or GCS.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 10_000

# Dictionaries, statistics and a second copy of the schema take time and save nothing on few rows.
_PLAIN = {"use_dictionary": False, "write_statistics": False, "store_schema": False}


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):  # Hadoop writes file:/folder, which is no URI to Arrow
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _write(path: str, column: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(path)
        # A file gets its name when it is complete, so a task that is run again replaces whole files only.
        hidden, folders, count = f".{uuid.uuid4().hex}", set(), 0
        writer = folder = name = current = None

        def finish() -> None:
            if writer is not None:
                writer.close()
                storage.move(f"{folder}/{hidden}", f"{folder}/{name}.parquet")

        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(column)), 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if writer is None or value != current:
                    finish()
                    name, current, count = hashlib.sha1(repr(value).encode()).hexdigest(), value, count + 1
                    folder = f"{root}/{name[:2]}"
                    if folder not in folders:
                        storage.create_dir(folder)
                        folders.add(folder)
                    writer = pq.ParquetWriter(f"{folder}/{hidden}", batch.schema, filesystem=storage, **_PLAIN)
                writer.write_batch(batch.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([count], pa.int64())})

    return write


def write_file_per_value(df: DataFrame, path: str, column: str) -> int:
    """Write a table to a new path with exactly one file for each value of a text column, null included; returns their number.

    Columns may have any type that Parquet itself knows, so no intervals. The first two digits of a value's digest name the folder.
    """
    storage, root = _storage(path)
    if storage.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    storage.create_dir(root)
    value = F.col(column).cast("binary")  # texts that only a collation holds for equal stay apart
    written = df.repartition(value).sortWithinPartitions(value).mapInArrow(_write(path, column), "files long")
    return written.agg(F.sum("files")).first()[0] or 0


def _per_folder(spark: SparkSession, path: str, read: Callable[[Iterator[pq.ParquetFile]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """What ``read`` makes of the files of each folder under ``path``, one task a folder."""
    storage, root = _storage(path)
    folders = [found.path for found in storage.get_file_info(fs.FileSelector(root)) if found.type == fs.FileType.Directory]

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pq.ParquetFile]:
        storage, _ = _storage(path)
        for batch in batches:
            for folder in batch.column("id").to_pylist():
                for found in storage.get_file_info(fs.FileSelector(folders[folder])):
                    if not found.base_name.startswith("."):
                        with storage.open_input_file(found.path) as file:
                            yield pq.ParquetFile(file)

    return spark.range(0, len(folders), 1, max(1, len(folders))).mapInArrow(lambda batches: read(opened(batches)), schema)


def _rows(files: Iterator[pq.ParquetFile]) -> Iterator[pa.RecordBatch]:
    """Rows of all files, in batches that hold those of many."""
    held, count = [], 0
    for file in files:
        for batch in file.iter_batches(BATCH_ROWS, use_threads=False):
            held.append(batch)
            count += batch.num_rows
            if count >= BATCH_ROWS:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, count = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _counts(files: Iterator[pq.ParquetFile]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({"rows": pa.array([sum(file.metadata.num_rows for file in files)], pa.int64())})


def read_small_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table that ``write_file_per_value`` wrote."""
    return _per_folder(spark, path, _rows, schema)


def count_small_files(spark: SparkSession, path: str) -> int:
    """Number of rows of such a table, from the files' footers."""
    return _per_folder(spark, path, _counts, "rows long").agg(F.sum("rows")).first()[0] or 0
