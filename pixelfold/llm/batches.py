"""Run vectorised Python kernels on a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelfold.llm.lists import sizes_to_offsets, run_offsets
from pixelfold.runtime import materialise, session_setting

# Target slice size. A kernel's temporary arrays take tens of times the size of its input.
# A slice only significantly exceeds this size when it contains a single oversized row.
SLICE_BYTES = 2**21

# The JVM and the Python worker each hold several off-heap copies of a batch, and Spark's default limit is 64 MB.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(name: str = "text") -> Column:
    """Return a text column in the form the kernels expect: valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        "text"
    )


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of their first column (string, binary or array of ids)."""
    for batch in batches:
        column = batch.column(0)
        sizes = (
            pc.multiply(pc.list_value_length(column), 4)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
        for start, end in pairwise(run_offsets(offsets[:-1] // max_bytes)):
            yield batch.slice(start, end - start)


class OutputSchema:
    """A kernel's output schema, in both its Spark and Arrow representations."""

    def __init__(self, ddl: str):
        self.schema = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, columns: Sequence) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(columns), schema=self._arrow)

    def table(self, columns: Sequence) -> pa.Table:
        return pa.Table.from_arrays(list(columns), schema=self._arrow)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets it. Evaluation is lazy, so it is never restored."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def map_partitions(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterable], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields plain sequences of columns."""
    _configure_arrow_batch_size(df.sparkSession)
    output_schema = OutputSchema(ddl)
    return df.mapInArrow(
        lambda batches: map(output_schema.batch, kernel(batches)), output_schema.schema
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to the columns of each slice of rows. The kernel may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: (
            kernel(*part.columns) for part in split_batches(batches, max_bytes)
        ),
        ddl,
    )


def make_struct_udf(
    kernel: Callable[..., Sequence], ddl: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a kernel in an Arrow UDF that returns one struct per row. Columns not passed to it stay in the JVM."""
    _configure_arrow_batch_size(SparkSession.active())
    output_schema = OutputSchema(ddl)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            output_schema.batch(kernel(*part.columns))
            for part in split_batches([batch], max_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would inline it into each filter on its result and evaluate it twice.
    return F.arrow_udf(evaluate, output_schema.schema).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


class WorkerCache:
    """An object that each Python worker builds once from broadcast data of bounded size and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def settle(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialise a DataFrame to the shared directory and immediately clean up its shuffle files."""
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        return materialise(df, options)
