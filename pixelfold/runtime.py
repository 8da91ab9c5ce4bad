"""Session helpers shared by all jobs: scratch space, lineage, parallelism and bounded collects."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelfold.sources.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum serialised size accepted by ``broadcast``. Every Python worker holds a copy.
MAX_BROADCAST_BYTES = 2**29

# Metadata key that stores the bucket count on a table's bucketing column.
BUCKETS = "buckets"

# Parquet options for rows of up to several megabytes. Row groups stay small because a reader buffers one at a time.
LARGE_ROWS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pixelfold-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/pixelfold-{uuid.uuid4().hex}"


def materialise(
    frame: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Materialise a DataFrame in the shared folder. It survives executor loss and is deleted on application exit.

    Unlike a checkpoint, Parquet supports column pruning and predicate pushdown on later reads. ``options`` are
    passed to the Parquet writer.
    """
    folder = HadoopFolder(frame.sparkSession, new_scratch_path(frame.sparkSession))
    materialised = _stored(frame, folder, options)
    folder.remove_at_exit()
    return materialised


def _stored(
    frame: DataFrame, folder: HadoopFolder, options: Mapping[str, object] | None
) -> DataFrame:
    frame.write.options(**options or {}).parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


@contextmanager
def temporary(
    frame: DataFrame, options: Mapping[str, object] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialise``, but clean up on context exit so that loops and streams do not fill the shared folder."""
    folder = HadoopFolder(frame.sparkSession, new_scratch_path(frame.sparkSession))
    try:
        yield _stored(frame, folder, options)
    finally:
        folder.remove()


class IterativeMaterialiser:
    """Materialises DataFrames in a loop where each derives from the previous one, retaining only the latest."""

    def __init__(self):
        self._newest: HadoopFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialise a DataFrame, then delete the previous result, which can no longer be read."""
        folder = HadoopFolder(frame.sparkSession, new_scratch_path(frame.sparkSession))
        materialised = _stored(frame, folder, None)
        folder.remove_at_exit()
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return materialised


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame in the shared folder. Unlike ``materialise``, this preserves partitions and row order."""
    shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    HadoopFolder(
        frame.sparkSession,
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    ).remove_at_exit()
    return checkpointed


@contextmanager
def broadcast[Value](
    spark: SparkSession, value: Value
) -> Iterator[Callable[[], Value]]:
    """Broadcast a size-checked value, yield a getter for tasks to call, and destroy the broadcast on context exit."""
    payload = cloudpickle.dumps(value)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(payload)} bytes are more than the {MAX_BROADCAST_BYTES} that every task can be sent"
        )
    broadcast_var = spark.sparkContext.broadcast(payload)
    try:
        yield lambda: pickle.loads(broadcast_var.value)
    finally:
        broadcast_var.destroy()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on context exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until context exit. Lost blocks are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Estimate the number of concurrent tasks. With dynamic allocation, use at least the shuffle partition count."""
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    min_parallelism = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) if dynamic_allocation else 0
    )
    return max(spark.sparkContext.defaultParallelism, min_parallelism)


def get_bucket_count(frame: DataFrame, key: str) -> int:
    """Return the bucket count from the ``key`` column's metadata, or 0 if none is recorded."""
    return next(
        (field.metadata.get(BUCKETS, 0) for field in frame.schema if field.name == key),
        0,
    )


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before heavy per-row work, unless already bucketed or sufficiently partitioned."""
    num_tasks = get_parallelism(frame.sparkSession)
    return (
        frame
        if get_bucket_count(frame, key) or frame.rdd.getNumPartitions() >= num_tasks
        else frame.repartition(num_tasks, key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_if_small(frame: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of a DataFrame, or return None if there are more than ``max_rows``."""
    rows = frame.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow so that Spark can read it without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sql_string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
