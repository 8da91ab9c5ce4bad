"""Canonical length-limited Huffman coding of token ids, vectorised over batches of documents."""

import numpy as np

from pixelfold.llm.lists import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from pixelfold.llm.words import sliding_window_values

# A code plus a bit offset of up to seven must fit in one 32-bit load.
MAX_CODE_BITS = 24

# Checkpoint interval, counted from each document's first id.
IDS_PER_CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg 1990).

    Among symbols with equal counts, an earlier symbol never gets a shorter code. A one-symbol alphabet gets one bit.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot have codes of at most {max_bits} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        merge_order = np.argsort(items, kind="stable")
        items = items[merge_order]
        leaf_masks.append(merge_order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def _checkpoint_positions(bounds: np.ndarray) -> RaggedArray:
    """Return the indices of the checkpointed ids in the flat id array, grouped by document."""
    counts = -(-np.diff(bounds) // IDS_PER_CHECKPOINT)
    steps = concat_ranges(np.zeros_like(counts), counts)
    return RaggedArray(
        np.repeat(bounds[:-1], counts) + steps * IDS_PER_CHECKPOINT,
        sizes_to_offsets(counts),
    )


class Code:
    """A canonical Huffman code built from code lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        n_slots = 1 << (self.width - lengths)

        # Encoding tables, indexed by id: the code length, and the code left-aligned in a 64-bit word.
        self._bits = np.zeros(ids.max(initial=0) + 1, np.int64)
        self._codes = np.zeros(len(self._bits), np.uint64)
        self._bits[ids], self._codes[ids] = lengths, sizes_to_offsets(n_slots)[
            :-1
        ].astype(np.uint64) << (64 - self.width)

        # Decoding table, indexed by the next ``width`` bits: the decoded id, with its code length in the low byte.
        entries = ids.astype(np.uint32) << 8 | lengths.astype(np.uint32)
        self._table = np.resize(np.repeat(entries, n_slots), 2**self.width)

    def encode(self, docs: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each document's encoded bytes (MSB first, last byte zero-padded) and its checkpoint bit offsets."""
        bit_offsets = sizes_to_offsets(self._bits.take(docs.values))
        doc_bits = np.diff(bit_offsets[docs.bounds])
        byte_bounds = sizes_to_offsets((doc_bits + 7) >> 3)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - bit_offsets[docs.bounds[:-1]], docs.sizes
        )

        # A code spans at most two 32-bit words and codes never overlap, so addition is equivalent to bitwise OR.
        word_indices = bit_offsets >> 5
        run_starts = run_offsets(word_indices)[:-1]
        word_pairs = np.add.reduceat(
            self._codes.take(docs.values) >> (bit_offsets & 31).view(np.uint64),
            run_starts,
        )
        stream = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        stream[word_indices[run_starts]] = word_pairs >> 32
        stream[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)

        checkpoint_indices = _checkpoint_positions(docs.bounds)
        checkpoints = bit_offsets[checkpoint_indices.values] - np.repeat(
            8 * byte_bounds[:-1], checkpoint_indices.sizes
        )
        payload = stream.astype(">u4").view(np.uint8)[: byte_bounds[-1]]
        return RaggedArray(payload, byte_bounds), RaggedArray(
            checkpoints, checkpoint_indices.bounds
        )

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """Decode documents of the given sizes, advancing all checkpoints in lockstep with one table lookup per id."""
        bounds = sizes_to_offsets(sizes)
        starts = _checkpoint_positions(bounds).values
        counts = np.diff(starts, append=bounds[-1])
        order = np.argsort(-counts, kind="stable")
        bit_offsets = checkpoints[order]
        starts = starts[order]
        windows = sliding_window_values(payload, ">u4").astype(np.uint32)
        ids = np.empty(bounds[-1], "<u4")
        for step, n_active in enumerate(
            np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
        ):
            cursors = bit_offsets[:n_active]
            entries = self._table.take(
                (windows.take(cursors >> 3) << (cursors & 7).astype(np.uint32))
                >> (32 - self.width)
            )
            ids[starts[:n_active] + step] = entries >> 8
            cursors += entries & 0xFF
        return RaggedArray(ids, bounds)
