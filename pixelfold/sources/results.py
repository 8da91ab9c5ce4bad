"""Storage for job results.

A stored table is a folder of numbered Spark writes, such as ``000001-full`` and ``000002-added``. A write is committed
once it has a ``_SUCCESS`` marker, and the table consists of the latest full write plus subsequent appends. A compacted
write such as ``000020-since17`` supersedes the appends from that number on. As a result, overwrites are atomic, an
interrupted job leaves the previous state readable, and no data is deleted. Concurrent writers are not supported.
"""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from pixelfold.operators.rows import get_latest_records
from pixelfold.runtime import get_parallelism, new_scratch_path
from pixelfold.sources.files import HadoopFolder

WRITE_NAME_PATTERN = re.compile(r"(\d+)-(?:full|added|since(\d+))")
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# The metadata file with a keyed table's key and precedence columns, and the metadata log of Spark's file sink.
KEY_FILE = "key.json"
SINK_METADATA_DIR = "_spark_metadata"

# A keyed table's latest writes are compacted once a read would have to scan more than this many.
MAX_UNMERGED_WRITES = 16

# File pruning matches each file's clustering key range against the incoming keys, using at most 2**20 buckets.
RANGES_FILE = "_places.json"
CELL_BITS = 20


def parse_write_number(path: str) -> int:
    return int(WRITE_NAME_PATTERN.fullmatch(path.rpartition("/")[2])[1])


def _oldest_covered_write(name: str) -> int:
    """Return the number of the oldest write covered by the named write."""
    write_number, since = WRITE_NAME_PATTERN.fullmatch(name).groups()
    return 0 if name.endswith("full") else int(since or write_number)


class StoredTable:
    """A versioned result table. Caches the schema of its last write to skip schema inference on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema: StructType | None = None

    def _writes(self) -> dict[int, re.Match]:
        return {
            int(match[1]): match
            for match in filter(
                None, map(WRITE_NAME_PATTERN.fullmatch, self.folder.names())
            )
        }

    def paths(self) -> list[str]:
        """Return the paths of the committed writes in the current snapshot, oldest first."""
        active_paths, covered_from = [], math.inf
        for write_number, match in sorted(self._writes().items(), reverse=True):
            if write_number < covered_from and self.folder.exists(
                f"{match[0]}/_SUCCESS"
            ):
                active_paths.insert(0, f"{self.folder.path}/{match[0]}")
                covered_from = _oldest_covered_write(match[0])
        return active_paths

    def exists(self) -> bool:
        return bool(self.paths())

    def read(self) -> DataFrame:
        return self.load(self.paths())

    def load(self, paths: Sequence[str]) -> DataFrame:
        """Read the given write folders or data files."""
        if not paths:
            raise FileNotFoundError(f"nothing complete is stored in {self.folder.path}")
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(*paths)

    def next_write(self, write_type: str = "full") -> str:
        """Return the folder name for the next write."""
        return f"{max(self._writes(), default=0) + 1:06d}-{write_type}"

    def save(self, writer: DataFrameWriter, write_type: str = "full") -> str:
        """Run a configured writer of any format as the table's next write and return the output path."""
        path = f"{self.folder.path}/{self.next_write(write_type)}"
        writer.options(**SUCCESS_MARKER_OPTIONS).save(path)
        return path

    def save_with(self, write_fn: Callable[[str], object]) -> str:
        """Like ``save``, but with a callback that writes to a new folder, e.g. to save a Spark ML model."""
        name = self.next_write()
        write_fn(f"{self.folder.path}/{name}")
        self.folder.write_text(f"{name}/_SUCCESS", "")
        return f"{self.folder.path}/{name}"

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        self.schema = rows.schema
        stored_df = self.load(
            [self.save(rows.write.format("parquet").partitionBy(*partition_by))]
        )
        return stored_df.select(rows.columns) if partition_by else stored_df

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them, read back from storage."""
        self.schema = rows.schema
        return self.load([self.save(rows.write.format("parquet"), "added")])

    def replace_from(self, path: str, rows: DataFrame) -> None:
        """Supersede the write at ``path`` and all later writes with ``rows``."""
        first_write = _oldest_covered_write(path.rpartition("/")[2])
        self.save(
            rows.write.format("parquet"),
            f"since{first_write}" if first_write else "full",
        )


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``precedence`` values for each key.

    An upsert writes only the incoming rows and readers deduplicate, so its cost does not grow with the table.
    Upserts are idempotent and order-independent. Compaction is size-tiered: a write is merged only with newer ones
    that match it in size, so a row is rewritten about once each time the table doubles.

    If ``group`` (a subset of the key columns) is set, each write is sorted by a clustering key, so reading specific
    groups can skip unrelated files. A single integer column is used as the clustering key directly, so new, higher
    values match no existing file. Any other group is clustered by its hash.
    """

    def __init__(
        self,
        stored: StoredTable,
        key: Sequence[str],
        precedence: Sequence[str],
        group: Sequence[str] = (),
    ):
        self.stored = stored
        self.key = key
        self.precedence = precedence
        self.group = list(group)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.key, self.precedence)

    def _place(self, rows: DataFrame) -> Column:
        is_int_key = len(self.group) == 1 and isinstance(
            rows.schema[self.group[0]].dataType, IntegralType
        )
        return (
            F.coalesce(F.col(self.group[0]).cast("bigint"), F.lit(0))
            if is_int_key
            else F.xxhash64(*self.group)
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(self._place(rows), *self.key)
            if self.group
            else rows.sortWithinPartitions(*self.key)
        )

    def _place_ranges(self, path: str) -> list[tuple[str, int, int]]:
        """Return each file of a write with its min and max clustering key, cached in a sidecar file."""
        folder = self.stored.folder
        write_name = path.rpartition("/")[2]
        if (ranges := folder.read_json(f"{write_name}/{RANGES_FILE}")) is None:
            df = self.stored.load([path])
            by_file = df.groupBy("_metadata.file_name")
            ranges = by_file.agg(
                F.min(self._place(df)), F.max(self._place(df))
            ).collect()
            folder.write_text(f"{write_name}/{RANGES_FILE}", json.dumps(ranges))
        return [(f"{path}/{name}", low, high) for name, low, high in ranges]

    def _files_near(self, changes_df: DataFrame, paths: Sequence[str]) -> list[str]:
        """Return the files whose clustering key range may contain a key from ``changes_df``."""
        if not (
            ranges := [entry for path in paths for entry in self._place_ranges(path)]
        ):
            return []
        min_key = min(low for _, low, _ in ranges)
        max_key = max(high for *_, high in ranges)
        key_col = self._place(changes_df)
        shift = max(0, (max_key - min_key).bit_length() - CELL_BITS)
        buckets_df = (
            changes_df.filter(key_col.between(min_key, max_key))
            .select(F.shiftright(key_col, shift))
            .distinct()
        )
        buckets = sorted(buckets_df.toArrow().column(0).to_pylist())
        bucket_ranges = (
            (file, low >> shift, high >> shift) for file, low, high in ranges
        )
        return [
            file
            for file, low, high in bucket_ranges
            if bisect_left(buckets, low) < bisect_right(buckets, high)
        ]

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        paths = self.stored.paths()
        df = self.stored.load(paths)
        return self._winners(df) if len(paths) > 1 else df

    def read_groups(self, changes_df: DataFrame) -> DataFrame:
        """Read the current rows of the groups in ``changes_df``, pruning files by clustering key range."""
        groups_df = changes_df.select(self.group).distinct()
        paths = self.stored.paths()
        files = self._files_near(changes_df, paths)
        candidates_df = (
            self.stored.load(files) if files else self.stored.load(paths).limit(0)
        )
        return self._winners(candidates_df.join(groups_df, self.group, "left_semi"))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert new keys and supersede outdated rows. Return the deduplicated input, read back from storage."""
        paths = self.stored.paths()
        if not paths:
            self.stored.folder.write_text(
                KEY_FILE, json.dumps({"key": self.key, "precedence": self.precedence})
            )
        elif len(paths) >= MAX_UNMERGED_WRITES:
            sizes = [
                self.stored.folder.total_size(path.rpartition("/")[2]) for path in paths
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(paths) - 2,
            )
            self.stored.replace_from(
                paths[start],
                self._arranged(self._winners(self.stored.load(paths[start:]))),
            )
        return self.stored.append(self._arranged(self._winners(rows)))

    def compact(self) -> DataFrame:
        """Rewrite the table without its superseded rows."""
        return self.stored.replace(self._arranged(self.read()))


class ResultStore:
    """A job's output folder. Defaults to a new folder in the session's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        precedence: Sequence[str],
        group: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(self.table(name), key, precedence, group)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a Parquet table written by a batch or streaming job."""
        table = self.table(name)
        if table.folder.exists(SINK_METADATA_DIR):
            return self.spark.read.parquet(table.folder.path)
        if table.exists() and table.folder.exists(KEY_FILE):
            return KeyedTable(
                table, **json.loads(table.folder.read_bytes(KEY_FILE))
            ).read()
        return table.read()

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self.table(name).replace(rows, partition_by)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``replace``, but rebalance first so that a few rows in many partitions do not produce tiny files."""
        return self.replace(name, rows.hint("rebalance"))


def class_name_csv_writer(
    predictions: DataFrame, order: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a headerless CSV writer for class names. Part files read in name order are sorted by ``order``.

    A null class name is written as an empty quoted field to keep the lines aligned with the input list.
    """
    sort_cols = [*partition_by, *order]
    if partition_by:
        # Opening many small files takes longer than writing them, so use every core even for a few rows.
        sorted_df = predictions.repartitionByRange(
            get_parallelism(predictions.sparkSession), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = predictions.orderBy(*sort_cols)
    output_df = sorted_df.selectExpr(
        *partition_by, "ifnull(class_name, '') AS class_name"
    )
    writer = output_df.write.format("csv").partitionBy(*partition_by)
    return writer.options(
        escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
