"""Store token ids compressed with a single Huffman code fitted to the whole corpus.

A token folder contains three Parquet tables:

- ``code``: each distinct ``id``, its ``count`` and its canonical code length in ``bits``.
- ``blocks``: one file per ``shard``, sorted by ``doc_id``. A block holds about a megabyte of whole documents and is
  decoded independently. ``checkpoints`` are bit offsets into its ``payload``; ``start`` is relative to its shard.
- ``shards``: the number of ids preceding each shard. It is written last, so a folder without it is incomplete.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    WorkerCache,
    document_id,
    map_partitions,
    map_slices,
    split_batches,
)
from pixelfold.llm.huffman import Code, code_lengths
from pixelfold.llm.lists import RaggedArray, sizes_to_offsets
from pixelfold.llm.tokens import ID_TYPE
from pixelfold.operators.joins import join_small_table
from pixelfold.runtime import (
    LARGE_ROWS,
    get_parallelism,
    create_local_frame,
    materialise,
)

# Exclusive upper bound on token ids, which limits the size of the frequency table and the Huffman code.
TOKEN_ID_LIMIT = 2**22

CODE_SCHEMA = "id INT, count BIGINT, bits INT"
SHARDS_SCHEMA = "shard INT, ids_before BIGINT"
BLOCKS_SCHEMA = (
    "shard INT, start BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT, doc_ids ARRAY<BIGINT>,"
    " doc_tokens ARRAY<BIGINT>, checkpoints ARRAY<BIGINT>, payload_crc32 BIGINT, payload BINARY"
)
ENCODED_SCHEMA = "payload BINARY, checkpoints ARRAY<BIGINT>, doc_id BIGINT, n_tokens BIGINT, shard INT"

MIN_DOC_ID = np.iinfo(np.int64).min


def _count_ids(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ascending order, and their counts."""

    def count_partition(batches):
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches):
            ids = RaggedArray.from_arrow(batch["ids"], ID_TYPE).values
            if ids.max(initial=0) >= TOKEN_ID_LIMIT:
                raise ValueError(f"token ids must lie below {TOKEN_ID_LIMIT}")
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "id INT, count BIGINT"
    )
    ids, counts = (
        partial_counts.groupBy("id").agg(F.sum("count")).toArrow().sort_by("id").columns
    )
    return ids.to_numpy(), counts.to_numpy()


def _build_blocks(batches, block_bytes: int):
    """Concatenate one shard's encoded documents into blocks."""
    start = 0
    for batch in split_batches(batches, block_bytes):
        payloads = RaggedArray.from_arrow(batch["payload"])
        doc_checkpoints = RaggedArray.from_arrow(batch["checkpoints"], np.int64)
        checkpoints = doc_checkpoints.values + np.repeat(
            8 * payloads.bounds[:-1], doc_checkpoints.sizes
        )
        payload = payloads.values.tobytes()
        token_counts = batch["n_tokens"].to_numpy()
        sorted_doc_ids = batch["doc_id"].fill_null(MIN_DOC_ID).to_numpy()
        header = (
            batch["shard"][0].as_py(),
            start,
            token_counts.sum(),
            sorted_doc_ids[0],
            sorted_doc_ids[-1],
        )
        body = (
            batch["doc_id"].to_pylist(),
            token_counts,
            checkpoints,
            zlib.crc32(payload),
            payload,
        )
        yield [[value] for value in (*header, *body)]
        start += token_counts.sum()


def write_token_files(
    tokens: DataFrame,
    folder: str,
    max_bits: int = 18,
    block_bytes: int = 2**20,
    shard_ids: int = 2**24,
) -> None:
    """Write rows of ``doc_id`` and packed ``ids`` to a new folder, in ascending order of ``doc_id``.

    Code lengths are capped at ``max_bits``, and each file holds about ``shard_ids`` ids. Documents are encoded before
    sorting, so only compressed bytes are shuffled. Null ``ids`` are stored as an empty document. Null doc_ids sort
    first, and rows with duplicate doc_ids are all kept, ordered by content. Empty input writes a folder that reads
    back empty.
    """
    spark = tokens.sparkSession
    write_options = LARGE_ROWS | {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
    }
    tokens = materialise(tokens.select("ids", document_id()), write_options)
    ids, counts = _count_ids(tokens)
    bit_lengths = code_lengths(counts, max_bits)
    code_table = pa.table(
        {"id": ids, "count": counts, "bits": bit_lengths.astype(np.int32)}
    )
    spark.createDataFrame(code_table, CODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    n_shards = max(get_parallelism(spark), -(-int(counts.sum()) // shard_ids))
    quantiles = (np.arange(1, n_shards) / n_shards).tolist()
    shard_bounds = np.sort(
        tokens.approxQuantile("doc_id", quantiles, max(0.1 / n_shards, 1e-6))
    )
    huffman_code = WorkerCache(spark, Code, ids, bit_lengths)

    def encode(packed_ids, doc_ids):
        docs = RaggedArray.from_arrow(packed_ids, ID_TYPE)
        payloads, checkpoints = huffman_code.get().encode(docs)
        shard = np.searchsorted(
            shard_bounds, doc_ids.fill_null(MIN_DOC_ID).to_numpy().astype(float)
        )
        return payloads.to_binary(), checkpoints.to_array(), doc_ids, docs.sizes, shard

    encoded_docs = map_slices(tokens, encode, ENCODED_SCHEMA, block_bytes)
    sorted_docs = encoded_docs.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc_id", "payload", "n_tokens"
    )
    blocks = map_partitions(
        sorted_docs, lambda batches: _build_blocks(batches, block_bytes), BLOCKS_SCHEMA
    )
    blocks.write.options(**LARGE_ROWS).parquet(f"{folder}/blocks", compression="none")

    shard_sizes = sorted(
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_offsets = sizes_to_offsets([size for _, size in shard_sizes])[:-1].tolist()
    shard_index = create_local_frame(
        spark,
        zip([shard for shard, _ in shard_sizes], shard_offsets, strict=True),
        SHARDS_SCHEMA,
    )
    shard_index.coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``doc_id_range`` is inclusive; only the blocks that overlap it are decoded. A corrupt block raises an error.
    """
    code_table = spark.read.schema(CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
    huffman_code = WorkerCache(
        spark, Code, code_table["id"].to_numpy(), code_table["bits"].to_numpy()
    )
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    if doc_id_range:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )
    blocks_with_offsets = join_small_table(
        blocks, spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards"), ["shard"]
    )

    def decode(batches):
        for batch in batches:
            for block in batch.to_struct_array():
                payload = np.frombuffer(block["payload"].as_buffer(), np.uint8)
                if zlib.crc32(payload) != block["payload_crc32"].as_py():
                    raise ValueError(
                        f"the block that begins with document {block['first_doc_id']} is damaged"
                    )
                checkpoints, token_counts = (
                    block[name].values.to_numpy()
                    for name in ("checkpoints", "doc_tokens")
                )
                docs = huffman_code.get().decode(payload, checkpoints, token_counts)
                start = block["ids_before"].as_py() + block["start"].as_py()
                yield block["doc_ids"].values, start + docs.bounds[
                    :-1
                ], token_counts, docs.to_binary()

    docs = map_partitions(
        blocks_with_offsets,
        decode,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )
    return docs.filter(F.col("doc_id").between(*doc_id_range)) if doc_id_range else docs
