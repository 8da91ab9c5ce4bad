"""Find pairs of strings at edit distance one using a bit-sliced positional index.

Bit j of the slice for (position, character) is set if string j has that character at that position. A query scans its
own characters and maintains three bitsets of candidates, packed into 64-bit lanes: exact matches so far, matches with
one substitution, and matches with one insertion, which are then looked up one position further right. A deletion is
found as an insertion when the other string is the query.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from pixelfold.llm.lists import sizes_to_offsets, concat_ranges, run_offsets

# Padding value in the last position of a string that is one character shorter than the index width.
NO_LETTER = -1

# Queries are processed in batches that cover about this many 64-bit lanes.
STEP_LANES = 2**15

ALL = np.uint64(2**64 - 1)


def _build_bit_slices(char_codes: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build ``slices[character, lane]`` for one position from each string's character at that position."""
    row_ids = np.arange(len(char_codes))
    slices = np.zeros((alphabet_size, -(-len(char_codes) // 64)), np.uint64)
    np.add.at(
        slices.ravel(),
        char_codes * slices.shape[1] + (row_ids >> 6),
        np.uint64(1) << (row_ids & 63).view(np.uint64),
    )
    return slices


def _bit_mask_from(first: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with all bits from index ``first`` upwards set. ``first`` may lie outside 0-63."""
    return np.where(first < 64, ALL << first.clip(0, 63).view(np.uint64), np.uint64(0))


def _iter_set_bits(
    query_ids: np.ndarray, lanes: np.ndarray, bitsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and matching row indices for all set bits, starting with the lowest bit of every lane."""
    while len(nonzero := np.flatnonzero(bitsets)):
        query_ids = query_ids[nonzero]
        lanes = lanes[nonzero]
        bitsets = bitsets[nonzero]
        yield query_ids, 64 * lanes + np.bitwise_count(bitsets ^ (bitsets - 1)) - 1
        bitsets = bitsets & (bitsets - 1)


def _search(
    chars: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    allow_append: np.ndarray,
):
    """Index the strings and match each query against the rows in its ``[start, end)`` range."""
    codes, alphabet = pd.factorize(chars.T.ravel())
    codes = codes.reshape(chars.shape[::-1])
    lanes_per_query = ((ends - 1) >> 6) - (starts >> 6) + 1
    lanes = concat_ranges(starts >> 6, lanes_per_query)
    lane_count = -(-len(chars) // 64)

    exact = _bit_mask_from(
        starts.repeat(lanes_per_query) - 64 * lanes
    ) & ~_bit_mask_from(ends.repeat(lanes_per_query) - 64 * lanes)
    substituted = inserted = np.zeros_like(exact)
    for position_codes, (slices, next_slices) in zip(
        codes, pairwise(_build_bit_slices(column, len(alphabet)) for column in codes)
    ):
        flat_indices = (position_codes[queries] * lane_count).repeat(
            lanes_per_query
        ) + lanes
        matches = slices.take(flat_indices)
        first_mismatch = exact & ~matches
        substituted = substituted & matches | first_mismatch
        inserted = (inserted | first_mismatch) & next_slices.take(flat_indices)
        exact = exact & matches

    is_longer = _build_bit_slices(chars[:, -1] != NO_LETTER, 2)[1, lanes]
    appended = exact & is_longer * allow_append.repeat(lanes_per_query)
    # Both strings in a substitution pair are queries, so only the earlier one emits the pair to avoid duplicates.
    is_later = _bit_mask_from(queries.repeat(lanes_per_query) - 64 * lanes)
    return _iter_set_bits(
        queries.repeat(lanes_per_query),
        lanes,
        substituted & ~is_longer & is_later | inserted | appended,
    )


def find_one_edit_pairs(
    chars: np.ndarray, block_offsets: np.ndarray, allow_append: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of strings in the same block at edit distance one exactly once, in bounded arrays of row indices.

    Each row of ``chars`` is a string, optionally padded with one trailing ``NO_LETTER``; two unpadded strings are never
    compared. ``block_offsets`` holds the block boundaries. An insertion at the very end of a string counts only if
    ``allow_append`` is set for its row.
    """
    queries = np.flatnonzero(chars[:, -1] == NO_LETTER)
    block_indices = np.searchsorted(block_offsets, queries, "right")
    starts = block_offsets[block_indices - 1]
    ends = block_offsets[block_indices]
    cumulative_cost = sizes_to_offsets((ends - starts) // 64 + 1)[:-1] + starts
    for batch in (
        slice(*span) for span in pairwise(run_offsets(cumulative_cost // STEP_LANES))
    ):
        low, high = starts[batch][0], ends[batch][-1]
        local_indices = queries[batch] - low, starts[batch] - low, ends[batch] - low
        for query_ids, match_ids in _search(
            chars[low:high], *local_indices, allow_append[queries[batch]]
        ):
            yield query_ids + low, match_ids + low
