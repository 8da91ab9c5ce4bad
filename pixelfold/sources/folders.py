"""List and read a folder's files on the executors, regardless of file name.

Spark's file sources keep the listing on the driver, and skip empty files and names that start with ``_`` or
``.``, which cameras produce. Here reads are planned from a materialised listing table, so no single process
holds the full listing. Tasks use Arrow's file systems: local or mounted, HDFS, S3, GCS and Azure.
"""

import os
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.headers import MAX_ROW_BYTES
from pixelfold.runtime import get_parallelism, create_local_frame, materialise
from pixelfold.sources.files import resolve_arrow_filesystem

ENTRY = "name STRING, size BIGINT, modified_ns BIGINT, is_folder BOOLEAN"
BATCH_ENTRIES = 10_000

# Target bytes per task, target bytes per output batch, and the estimated cost in bytes of opening a file.
TASK_BYTES = 2**27
BATCH_BYTES = 2**23
OPEN_BYTES = 2**14


def _list_entries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield the ``ENTRY`` fields for each direct child of a folder. Broken symlinks are treated as files."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(fs.FileSelector(path.rstrip("/"))):
            yield entry.base_name, entry.size or 0, entry.mtime_ns or 0, entry.type == fs.FileType.Directory
        return
    with os.scandir(path) as entries:
        for entry in entries:
            name = os.fsencode(entry.name).decode(errors="backslashreplace")
            stat_result = entry.stat(follow_symlinks=entry.is_file())
            yield name, stat_result.st_size, stat_result.st_mtime_ns, entry.is_dir() and name == entry.name


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List file ``name``, ``size`` and ``modified_at`` breadth-first under a path from ``normalise_folder_path``."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(folder)
        prefixes = (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        )
        entries = (
            (prefix + name, *metadata)
            for prefix in prefixes
            for name, *metadata in _list_entries(filesystem, f"{root}/{prefix}")
        )
        for chunk in batched(entries, BATCH_ENTRIES):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))),
                ["name", "size", "modified_ns", "is_folder"],
            )

    levels = []
    parents = create_local_frame(spark, [("",)], "prefix STRING")
    while not parents.isEmpty():
        levels.append(materialise(parents.mapInArrow(list_children, ENTRY)))
        parents = (
            levels[-1]
            .filter("is_folder")
            .selectExpr("name || '/' AS prefix")
            .repartition(get_parallelism(spark), "prefix")
        )
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.selectExpr(
        "name", "size", "timestamp_micros(modified_ns div 1000) AS modified_at"
    )


def estimate_read_tasks(listing: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the task count needed to use every core and bound the bytes and files read per task."""
    cost_bytes = listing.agg(F.sum(F.col("size") + OPEN_BYTES)).first()[0] or 0
    return max(get_parallelism(listing.sparkSession), cost_bytes // task_bytes)


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's ``content`` without a shuffle; null if it is missing, inaccessible or too large."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(folder)

        def read_content(name, size):
            if not 0 < size <= MAX_ROW_BYTES:
                return None if size else b""
            try:
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    return file.read()
            except (FileNotFoundError, PermissionError):
                return None

        for batch in batches:
            contents, buffered_bytes = [], 0
            for stop, row in enumerate(
                batch.select(["name", "size"]).to_pylist(), start=1
            ):
                contents.append(read_content(**row))
                if (
                    buffered_bytes := buffered_bytes + row["size"]
                ) >= BATCH_BYTES or stop == len(batch):
                    yield batch[stop - len(contents) : stop].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return listing.mapInArrow(
        read_partition, listing.withColumn("content", F.lit(None).cast("binary")).schema
    )
