"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson 2001).

Each task streams its documents through a fixed number of open sequences, so memory usage is independent of partition
size. Only tokens in sequences that are still open at the end of a partition are shuffled.
"""

from bisect import bisect_left, insort
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    OutputSchema,
    WorkerCache,
    document_id,
    map_partitions,
    split_batches,
    sanitized_text,
)
from pixelfold.llm.tokens import ID_TYPE
from pixelfold.runtime import LARGE_ROWS, materialise

PIECES = "sequence_id BIGINT, offset BIGINT, doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"

# A sequence id consists of the partition id, a flag bit for merged leftovers, and a serial number of this many bits.
SERIAL_BITS = 32

# Number of partitions whose leftovers are merged by a single task.
MERGE_FAN_IN = 4


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenSequences:
    """Up to ``limit`` open sequences, stored as (free space, sequence id, chunks) and sorted fullest first."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self._capacity = capacity
        self._limit = limit
        self._ids = count(first_id)
        self._open: list[tuple[int, int, list[DocumentChunk]]] = []
        self._emitted: list[tuple] = []

    def place(self, chunk: DocumentChunk) -> None:
        """Add a chunk to the best-fit sequence. If none fits, open a new one, evicting the fullest if at the limit."""
        best_index = bisect_left(self._open, (chunk.length,))
        fits = best_index < len(self._open)
        free_space, sequence_id, pieces = (
            self._open.pop(best_index)
            if fits
            else (self._capacity, next(self._ids), [])
        )
        pieces.append(chunk)
        if free_space == chunk.length:
            self._emit(sequence_id, pieces)
            return
        if len(self._open) == self._limit:
            self._emit(*self._open.pop(0)[1:])
        insort(self._open, (free_space - chunk.length, sequence_id, pieces))

    def _emit(self, sequence_id: int, pieces: list[DocumentChunk]) -> None:
        offset = 0
        for chunk in pieces:
            self._emitted.append((sequence_id, offset, *chunk))
            offset += chunk.length

    def close(self) -> None:
        while self._open:
            self._emit(*self._open.pop()[1:])

    def drain(self) -> list:
        """Return the chunks emitted since the last call, in columnar form."""
        rows, self._emitted = self._emitted, []
        return [[row[i] for row in rows] for i in range(2 + len(DocumentChunk._fields))]


def pack_documents(
    docs: DataFrame,
    tokenizer: WorkerCache,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack the tokens into sequences of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are split, into full sequences plus one remainder. Returns one row per
    chunk, with its ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, ``doc_id``, ``start`` in the
    document, ``length``, the document's ``doc_tokens`` and the packed ``ids``. A sequence's chunks are adjacent rows.

    A null or empty text produces only the end id. Each row is a separate document, even if its id is null or
    duplicated. Best-fit ties go to the oldest open sequence. Which documents share a sequence depends on the
    partitioning. Empty input produces empty output.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    output_schema = OutputSchema(PIECES)
    bytes_per_id = ID_TYPE.itemsize

    def with_leftover_flag(columns, is_leftover):
        return *columns, [is_leftover] * len(columns[0])

    def pack_partition(batches):
        sequences = OpenSequences(
            capacity, open_windows, TaskContext.get().partitionId() << (SERIAL_BITS + 1)
        )
        for batch in split_batches(batches):
            encoded = tokenizer.get().ids(batch["text"], end_id).to_binary()
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded.to_pylist(), strict=True
            ):
                n_tokens = len(ids) // bytes_per_id
                for start in range(0, n_tokens, capacity):
                    chunk_ids = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    sequences.place(
                        DocumentChunk(
                            doc_id,
                            start,
                            len(chunk_ids) // bytes_per_id,
                            n_tokens,
                            chunk_ids,
                        )
                    )
            yield with_leftover_flag(sequences.drain(), False)
        sequences.close()
        yield with_leftover_flag(sequences.drain(), True)

    def merge_leftovers(key: tuple, rows: pa.Table) -> pa.Table:
        sequences = OpenSequences(
            capacity, len(rows), (2 * key[0].as_py() + 1) << SERIAL_BITS
        )
        rows = rows.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        for fields in rows.select(DocumentChunk._fields).to_pylist():
            sequences.place(DocumentChunk(**fields))
        sequences.close()
        return output_schema.table(sequences.drain())

    packed_df = map_partitions(
        docs.select(sanitized_text(), document_id()),
        pack_partition,
        f"{PIECES}, leftover BOOLEAN",
    )
    # Materialise the chunks so that their sequence assignments stay stable if tasks are retried later.
    chunks_df = materialise(packed_df, LARGE_ROWS)
    merge_key = F.expr(f"shiftright(sequence_id, {SERIAL_BITS + 1}) div {MERGE_FAN_IN}")
    grouped_leftovers = (
        chunks_df.filter("leftover").withColumn("merger", merge_key).groupBy("merger")
    )
    merged_df = grouped_leftovers.applyInArrow(merge_leftovers, output_schema.schema)
    return chunks_df.filter("NOT leftover").drop("leftover").unionByName(merged_df)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    metadata_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.length"
    ).alias("lengths")
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), *metadata_cols)
