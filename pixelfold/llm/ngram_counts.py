"""Compute, for every token in a corpus, the corpus-wide counts of the n-grams ending at that token.

A corpus has about as many distinct trigrams as words, so the counts are too large to broadcast and too expensive to
join at one row per token. Instead, documents are grouped into blocks. Each block sends its distinct n-grams and their
local counts to hash-partitioned shards; each shard sums the counts and responds to every requesting block. A message is
a single row of packed integers. Even the most frequent word contributes only one entry per block, so there are no hot
keys.

The numbers of blocks and shards both grow with the corpus, so all-to-all messaging would grow quadratically. When the
shard count exceeds the maximum fan-out, requests are routed through relays. A relay merges the requests from a group of
senders (a ``team``) for one hash range and forwards them to narrower ranges. Responses return along the same path.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    OutputSchema,
    document_id,
    map_partitions,
    settle,
    split_batches,
    sanitized_text,
)
from pixelfold.llm.lists import RaggedArray, sizes_to_offsets, run_offsets
from pixelfold.llm.words import GOLDEN_RATIO_64, mix64, factorise_hashes, split_words
from pixelfold.runtime import LARGE_ROWS

# Document roles: counted and retained, counted but held out for tuning, or not counted.
RETAINED, DELETED, UNSEEN = range(3)

# Sentinel hashes for the start-of-text padding and the end-of-text token. No word hashes to these values.
BEGIN, END = np.uint64(1), np.uint64(2)

# Tokens per block, and corpus tokens per shard for each n-gram order. These determine task memory usage.
BLOCK_TOKENS = 1_200_000
SHARD_TOKENS = 2_000_000

# Maximum requests a block or relay sends per n-gram order. Above this, request overhead costs more than an extra hop.
MAX_FAN_OUT = 4096

BLOCKS = "role INT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, sizes BINARY, words BINARY, tokens BINARY"
REQUESTS = "n INT, shard INT, block BIGINT, role INT, keys BINARY, counts BINARY"
ANSWERS = "n INT, shard INT, block BIGINT, role INT, counts BINARY, retained BINARY, n_types BIGINT"


def compress_integers(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress non-negative integers by byte plane, so that the high bytes of small values take almost no space."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    stream = compressor.compressobj(width * len(values))
    chunks = [bytes([width])]
    for plane in planes[:width]:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join(chunks) + stream.flush()


def decompress_integers(
    compressed: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Group documents by role into blocks with dictionary-encoded tokens."""
    compressor = zstandard.ZstdCompressor(1)
    buffers = {role: [] for role in (RETAINED, DELETED, UNSEEN)}

    def flush_block(role):
        doc_ids, sizes, hashes = zip(*buffers[role], strict=True)
        buffers[role], hashes = [], np.concatenate(hashes)
        codes, unique_indices = factorise_hashes(hashes)
        words = hashes[unique_indices]
        # Assign small codes to frequent words and break ties by ascending hash; both improve compression.
        frequency_order = np.lexsort((words, -np.bincount(codes)))
        arrays = (
            np.concatenate(sizes),
            np.diff(words[frequency_order], prepend=np.uint64(0)),
            np.argsort(frequency_order)[codes],
        )
        compressed = (compress_integers(array, compressor) for array in arrays)
        return [
            [field]
            for field in (
                role,
                len(hashes),
                pa.concat_arrays(doc_ids).to_pylist(),
                *compressed,
            )
        ]

    for batch in split_batches(batches):
        for role in pc.unique(batch["role"]).to_pylist():
            role_batch = batch.filter(pc.equal(batch["role"], role))
            words = split_words(pc.ascii_lower(role_batch["text"])).hashes()
            buffers[role].append(
                (
                    role_batch["doc_id"],
                    words.sizes + 1,
                    np.insert(words.values, words.bounds[1:], END),
                )
            )
            if sum(len(hashes) for *_, hashes in buffers[role]) >= BLOCK_TOKENS:
                yield flush_block(role)
    yield from (flush_block(role) for role in buffers if buffers[role])


def _decode_block_tokens(block: dict) -> RaggedArray:
    decompressor = zstandard.ZstdDecompressor()
    sizes, word_deltas, codes = (
        decompress_integers(block[name], decompressor)
        for name in ("sizes", "words", "tokens")
    )
    return RaggedArray(
        np.cumsum(word_deltas)[codes.view(np.int64)],
        sizes_to_offsets(sizes.view(np.int64)),
    )


def lag_tokens(tokens: RaggedArray, first) -> np.ndarray:
    """Return the previous value for each token, using ``first`` at the start of each text."""
    lagged = np.roll(tokens.values, 1)
    lagged[tokens.bounds[:-1]] = first
    return lagged


def _ngram_keys(tokens: RaggedArray, order: int, key_bits: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hash keys of the n-grams ending at each token."""
    hashes, padding = tokens.values, np.array([BEGIN])
    for n in range(order):
        if n:
            hashes = (
                lag_tokens(RaggedArray(hashes, tokens.bounds), padding)
                * GOLDEN_RATIO_64
                + tokens.values
            )
            padding = padding * GOLDEN_RATIO_64 + BEGIN
        hashes, padding = mix64(hashes), mix64(padding)
        yield hashes >> (64 - key_bits)


class ShardRouting(NamedTuple):
    """A routing tree in which each hop splits a key range into ``fan_out`` partitions. The leaves are the shards."""

    hops: int
    fan_out: int
    key_bits: int

    @classmethod
    def to_reach(cls, min_shards: int, key_bits: int) -> Self:
        """Return the routing with the fewest hops, then the smallest fan-out, that reaches ``min_shards`` shards."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_shards)
        return cls(
            hops,
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_shards),
            key_bits,
        )

    def requests(
        self, hop: int, sender: Sequence[int], keys: np.ndarray, counts: np.ndarray
    ) -> list:
        """Range-partition sorted, distinct keys into ``REQUESTS`` rows of delta-encoded keys and their counts.

        ``sender`` is (n-gram order, partition from the previous hop, block or team id, role).
        """
        (n, parent_shard, sender_id, role), compressor = (
            sender,
            zstandard.ZstdCompressor(1),
        )
        shards = range(parent_shard * self.fan_out, (parent_shard + 1) * self.fan_out)
        lower_bounds = np.array(
            [(shard << self.key_bits) // self.fan_out**hop for shard in shards],
            np.uint64,
        )
        offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
        non_empty_shards = np.flatnonzero(np.diff(offsets))
        slices = [slice(offsets[i], offsets[i + 1]) for i in non_empty_shards]
        return [
            np.full(len(slices), n),
            shards.start + non_empty_shards,
            np.full(len(slices), sender_id),
            np.full(len(slices), role),
            [
                compress_integers(
                    np.diff(keys[shard_slice], prepend=np.uint64(0)), compressor
                )
                for shard_slice in slices
            ],
            [
                compress_integers(counts[shard_slice], compressor)
                for shard_slice in slices
            ],
        ]


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, route: ShardRouting
) -> Iterator[list]:
    """Yield the count requests for each block and n-gram order."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        for n, keys in enumerate(
            _ngram_keys(_decode_block_tokens(block), order, route.key_bits), 1
        ):
            keys.sort()
            offsets = run_offsets(keys)
            counts = np.diff(offsets) * (block["role"] != UNSEEN)
            yield route.requests(
                1, (n, 0, block["block"], block["role"]), keys[offsets[:-1]], counts
            )


def _decompress_column(column: pa.ChunkedArray) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    return np.concatenate(
        [
            decompress_integers(compressed, decompressor)
            for compressed in column.to_pylist()
        ],
        dtype=float,
    )


def _request_keys(requests: pa.Table) -> RaggedArray:
    """Decode the keys of each request."""
    decompressor = zstandard.ZstdDecompressor()
    keys = [
        np.cumsum(decompress_integers(compressed, decompressor))
        for compressed in requests["keys"].to_pylist()
    ]
    return RaggedArray(
        np.concatenate(keys), sizes_to_offsets([len(row_keys) for row_keys in keys])
    )


def _rank_keys(keys: RaggedArray) -> RaggedArray:
    return RaggedArray(dense_ranks(keys.values), keys.bounds)


def _build_responses(
    requests: pa.Table,
    ranks: RaggedArray,
    totals: np.ndarray,
    retained: np.ndarray | None,
    n_types: int,
) -> list:
    """Build ``ANSWERS`` rows from per-key counts. The first row also carries the number of distinct counted n-grams."""
    compressor = zstandard.ZstdCompressor(1)
    roles = requests["role"].to_numpy()
    request_ranks = [ranks.values[start:end] for start, end in pairwise(ranks.bounds)]
    return [
        *requests.select(["n", "shard", "block", "role"]).columns,
        [compress_integers(totals[indices], compressor) for indices in request_ranks],
        [
            (
                compress_integers(retained[indices], compressor)
                if role == DELETED
                else None
            )
            for indices, role in zip(request_ranks, roles, strict=True)
        ],
        np.pad([n_types], (0, len(requests) - 1)),
    ]


def _aggregate_shard_requests(requests: pa.Table) -> list:
    """Sum one shard's counts by key and build a response for each request."""
    ranks = _rank_keys(_request_keys(requests))
    counts = _decompress_column(requests["counts"])
    totals = np.bincount(ranks.values, counts).astype(np.uint64)
    counts[np.repeat(requests["role"].to_numpy() != RETAINED, ranks.sizes)] = 0
    retained = np.bincount(ranks.values, counts).astype(np.uint64)
    return _build_responses(requests, ranks, totals, retained, np.count_nonzero(totals))


def _merge_relay_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a relay's incoming requests into sorted, distinct keys and their summed counts."""
    keys = _request_keys(requests).values
    ranks = dense_ranks(keys)
    counts = np.bincount(ranks, _decompress_column(requests["counts"]))
    distinct_keys = np.empty(len(counts), np.uint64)
    distinct_keys[ranks] = keys
    return distinct_keys, counts


def _build_relay_responses(requests: pa.Table, responses: pa.Table) -> list:
    """Build the responses to a relay's incoming requests from its downstream responses."""
    responses = responses.sort_by("part")
    retained = (
        None
        if responses["retained"].null_count
        else _decompress_column(responses["retained"])
    )
    n_types = pc.sum(responses["n_types"]).as_py()
    return _build_responses(
        requests,
        _rank_keys(_request_keys(requests)),
        _decompress_column(responses["counts"]),
        retained,
        n_types,
    )


def _repartition_and_group(
    rows: DataFrame, n_partitions: int, *key: str
) -> GroupedData:
    """Group by ``key`` with a data-dependent partition count instead of ``spark.sql.shuffle.partitions``."""
    return rows.repartition(max(n_partitions, 1), *key).groupBy(*key)


def _resolve_count_requests(
    requests: DataFrame, route: ShardRouting, hop: int = 1
) -> DataFrame:
    """Compute and materialise the response to each request at ``hop``. Relays receive about as much data as shards."""
    request_schema = OutputSchema(REQUESTS)
    response_schema = OutputSchema(ANSWERS)
    if hop == route.hops:
        shards = _repartition_and_group(
            requests, 2 * route.fan_out**route.hops, "n", "shard"
        )
        return settle(
            shards.applyInArrow(
                lambda shard_requests: response_schema.table(
                    _aggregate_shard_requests(shard_requests)
                ),
                response_schema.schema,
            ),
            LARGE_ROWS,
        )

    def forward_requests(relay_key: tuple, relay_requests: pa.Table) -> pa.Table:
        return request_schema.table(
            route.requests(
                hop + 1,
                [field.as_py() for field in relay_key],
                *_merge_relay_requests(relay_requests),
            )
        )

    def route_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return response_schema.table(_build_relay_responses(relay_requests, responses))

    relay_cols = ("n", "shard", "team", "role")
    sender_group = F.pmod(F.xxhash64("block"), route.fan_out ** (route.hops - hop))
    relays = requests.withColumn("team", sender_group).groupBy(*relay_cols)
    downstream_responses = _resolve_count_requests(
        relays.applyInArrow(forward_requests, request_schema.schema), route, hop + 1
    )
    downstream_responses = downstream_responses.withColumnsRenamed(
        {"shard": "part", "block": "team"}
    )
    grouped_responses = downstream_responses.withColumn(
        "shard", F.expr(f"int(part div {route.fan_out})")
    ).groupBy(*relay_cols)
    return settle(
        relays.cogroup(grouped_responses).applyInArrow(
            route_responses, response_schema.schema
        ),
        LARGE_ROWS,
    )


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key.

    Sorting is much faster than argsort, so each key's high bits are packed with its index and sorted directly. A stable
    argsort then only has to reorder the rare keys that differ solely in the truncated bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys - keys.min()
    packed >>= max(0, int(packed.max()).bit_length() + index_bits - 64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        corrected_order = np.argsort(keys, kind="stable")
        keys = keys[corrected_order]
        order = order[corrected_order]
    run_lengths = np.diff(run_offsets(keys))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return ranks


class CorpusTotals(NamedTuple):
    docs: int
    tokens: int


class CountedBlock(NamedTuple):
    """Documents with the same role. Per token, ``grams[n - 1]`` holds its n-gram id and ``counts[n - 1]`` the count."""

    doc_ids: list[int | None]
    role: int
    bounds: np.ndarray
    grams: list[np.ndarray]
    counts: list[np.ndarray]

    def counts_elsewhere(self) -> list[np.ndarray]:
        """Return leave-one-out counts, which exclude the contribution of each token's own document."""
        if self.role == UNSEEN:
            return self.counts
        doc_prefixes = RaggedArray(self.grams[0], self.bounds).owners << 32
        doc_ngram_ids = (
            dense_ranks((doc_prefixes | ngram_ids).view(np.uint64))
            for ngram_ids in self.grams
        )
        return [
            counts - np.bincount(ids)[ids]
            for counts, ids in zip(self.counts, doc_ngram_ids, strict=True)
        ]


class CountedCorpus:
    """Documents and their n-gram counts up to ``order``, materialised in shared storage.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. N-grams are identified by a
    ``key_bits``-bit hash: among K n-grams, each has a collision probability of K / 2**key_bits.
    """

    def __init__(self, docs: DataFrame, role: Column, order: int, key_bits: int):
        self.order, self.key_bits = order, key_bits
        blocks_df = map_partitions(
            docs.select(sanitized_text(), document_id(), role.alias("role")),
            _make_blocks,
            BLOCKS,
        )
        # Materialise the blocks so that their ids stay stable if tasks are retried later.
        self._blocks = settle(
            blocks_df.withColumn("block", F.monotonically_increasing_id()), LARGE_ROWS
        )
        role_stats = self._blocks.groupBy("role").agg(
            F.count("*"), F.sum(F.size("doc_ids")), F.sum("n_tokens")
        )
        totals = np.zeros((3, 2), np.int64)
        self._block_counts = [0] * 3
        for role_id, n_blocks, *role_totals in role_stats.collect():
            totals[role_id], self._block_counts[role_id] = role_totals, n_blocks
        self.retained = CorpusTotals(*totals[RETAINED].tolist())
        self.counted = CorpusTotals(*(totals[RETAINED] + totals[DELETED]).tolist())

        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        route = ShardRouting.to_reach(
            max(
                -(-shuffle_partitions // order),
                -(-int(totals[:, 1].sum()) // SHARD_TOKENS),
            ),
            key_bits,
        )
        requests = map_partitions(
            self._blocks.drop("doc_ids"),
            partial(_build_count_requests, order=order, route=route),
            REQUESTS,
        )
        self._answers = _resolve_count_requests(requests, route)
        self.vocabulary = (
            self._answers.filter("n = 1").agg(F.sum("n_types")).first()[0] or 0
        )

    def map_blocks(
        self,
        kernel: Callable[[CountedBlock], Sequence],
        ddl: str,
        *,
        tuning: bool = False,
    ) -> DataFrame:
        """Apply ``kernel`` to each ``CountedBlock``.

        With ``tuning``, process only held-out (``DELETED``) documents, using counts from the retained documents.
        """
        output_schema = OutputSchema(ddl)
        order = self.order
        key_bits = self.key_bits

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            (block,), responses = block_table.to_pylist(), responses.sort_by("shard")
            tokens = _decode_block_tokens(block)
            ngram_ids = [
                dense_ranks(keys).astype(np.int32)
                for keys in _ngram_keys(tokens, order, key_bits)
            ]
            counts = [
                _decompress_column(responses.filter(pc.field("n") == n)["counts"])[ids]
                for n, ids in enumerate(ngram_ids, 1)
            ]
            return output_schema.table(
                kernel(
                    CountedBlock(
                        block["doc_ids"],
                        block["role"],
                        tokens.bounds,
                        ngram_ids,
                        counts,
                    )
                )
            )

        role_filter = F.col("role") == DELETED if tuning else F.lit(True)
        counts = F.col("retained" if tuning else "counts").alias("counts")
        responses = self._answers.filter(role_filter).select(
            "block", "n", "shard", counts
        )
        n_blocks = self._block_counts[DELETED] if tuning else sum(self._block_counts)
        grouped_blocks, grouped_responses = (
            _repartition_and_group(df, n_blocks, "block")
            for df in (self._blocks.filter(role_filter), responses)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, output_schema.schema
        )
