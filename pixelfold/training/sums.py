"""Sum NumPy arrays by key across a DataFrame using tree aggregation."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from pixelfold.runtime import LARGE_ROWS, temporary, run_concurrently

# Maximum number of partial sums per key that any task, or the driver, receives.
FAN_IN = 32

# Maximum total bytes of partial sums to merge on the driver. Above this, the driver collects only the totals.
COLLECTED_BYTES = 2**23

# Target input size, in bytes, of a task that merges partial sums.
ADDED_BYTES = 2**24

# Arrays with more elements than this are serialized in their own Arrow batch.
OWN_BATCH_NUMBERS = 2**13

# One row per key and source partition, holding the pickled key and value.
PARTIAL_SCHEMA = pa.schema(
    [("_source", pa.int32()), ("_name", pa.string()), ("sums", pa.binary())]
)

Sums = dict[Hashable, np.ndarray]

# Called with the Arrow batches of one partition, in order.
Summariser = Callable[[Iterator[pa.RecordBatch]], Iterable[Sums | pa.RecordBatch]]


def add(parts: Iterable[Sums], sums: Sums | None = None) -> Sums:
    """Sum ``parts`` by key, accumulating into ``sums`` in place if it is provided."""
    sums = {} if sums is None else sums
    for part in parts:
        for key, value in part.items():
            sums[key] = sums.get(key, 0) + value
    return sums


def _serialize_sums(
    sums: Sums, source_id: int, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    small_keys = [
        key for key, value in sums.items() if np.size(value) <= OWN_BATCH_NUMBERS
    ]
    large_key_groups = (
        [key] for key, value in sums.items() if np.size(value) > OWN_BATCH_NUMBERS
    )
    for keys in filter(None, (small_keys, *large_key_groups)):
        rows = [
            {
                "_source": source_id,
                "_name": repr(key),
                "sums": pickle.dumps({key: sums[key]}),
            }
            for key in keys
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)


def _deserialize_sums(payloads: Iterable[pa.BinaryScalar]) -> Iterator[Sums]:
    return (pickle.loads(payload.as_buffer()) for payload in payloads)


def _compute_partial_sums(
    rows: DataFrame, summarise: Summariser, output_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Return per-partition sums as ``PARTIAL_SCHEMA`` rows, plus any ``output_fields`` rows from ``summarise``."""
    schema = StructType([*output_fields, *from_arrow_schema(PARTIAL_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for part in summarise(batches):
            if isinstance(part, dict):
                add([part], sums)
            else:
                null_columns = (
                    pa.nulls(len(part), data_type) for data_type in PARTIAL_SCHEMA.types
                )
                yield pa.record_batch(
                    [*part.columns, *null_columns], schema=arrow_schema
                )
        yield from _serialize_sums(sums, TaskContext.get().partitionId(), arrow_schema)

    return rows.mapInArrow(aggregate_partition, schema)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive partial sums with the same ``_group``, which becomes the ``_source`` of the result."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["_group"].to_pylist(), batch["sums"])
    )
    for group_id, group_rows in groupby(rows, lambda row: row[0]):
        yield from _serialize_sums(
            add(_deserialize_sums(payload for _, payload in group_rows)),
            group_id,
            PARTIAL_SCHEMA,
        )


def _reduce_partial_sums(partials_df: DataFrame, partitions: int, size: int) -> Sums:
    while partitions > FAN_IN or (
        partitions > 1 and partitions * size > COLLECTED_BYTES
    ):
        num_groups = -(-partitions // FAN_IN)
        num_tasks = min(
            max(num_groups, -(-partitions * size // ADDED_BYTES)), partitions
        )
        grouped_df = partials_df.selectExpr(
            "*", f"int(_source div {FAN_IN}) AS _group"
        ).repartition(num_tasks, "_group", "_name")
        # Sort so that floating-point rounding does not depend on the order in which shuffle blocks arrive.
        sorted_df = grouped_df.sortWithinPartitions("_group", "_source")
        partials_df = sorted_df.mapInArrow(
            _merge_partial_sums, from_arrow_schema(PARTIAL_SCHEMA)
        )
        partitions = num_groups
    return add(_deserialize_sums(partials_df.select("sums").toArrow()["sums"]))


def sum_partitions(
    rows: DataFrame, partitions: int, summarise: Summariser, size: int = 0
) -> Sums:
    """Sum the output of ``summarise`` within each partition, then tree-reduce the partial sums by key.

    ``size`` is the approximate size of one set of sums, in bytes. Unless the sets are small, the driver collects only
    the totals.
    """
    return _reduce_partial_sums(
        _compute_partial_sums(rows, summarise), partitions, size
    )


def sum_batches(
    rows: DataFrame,
    partitions: int,
    summarise: Callable[[pa.RecordBatch], Iterable[Sums]],
    size: int = 0,
) -> Sums:
    """Like ``sum_partitions``, but call ``summarise`` on one Arrow batch at a time."""
    return sum_partitions(
        rows,
        partitions,
        lambda batches: (part for batch in batches for part in summarise(batch)),
        size,
    )


def sum_and_write_rows(
    rows: DataFrame,
    partitions: int,
    summarise: Summariser,
    size: int,
    schema: str,
    keep: Callable[[DataFrame], object],
) -> Sums:
    """Like ``sum_partitions``, but the same scan also yields rows of ``schema`` for the ``keep`` callback to write."""
    with temporary(
        _compute_partial_sums(rows, summarise, StructType.fromDDL(schema).fields),
        LARGE_ROWS,
    ) as combined_df:
        partials_df = combined_df.where("sums IS NOT NULL").select(PARTIAL_SCHEMA.names)
        output_df = combined_df.where("sums IS NULL").drop(*PARTIAL_SCHEMA.names)
        return run_concurrently(
            rows.sparkSession,
            lambda: _reduce_partial_sums(partials_df, partitions, size),
            lambda: keep(output_df),
        )[0]
