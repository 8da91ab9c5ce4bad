"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pixelfold.llm.lists import RaggedArray

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Spans up to this length use a vectorised hash, eight bytes at a time. Longer spans are hashed individually.
SHORT_SPAN_BYTES = 32
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(characters: str, *, beyond_ascii: bool = False) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(
        chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)
    )


NON_SPACE = bytes(1 - flag for flag in build_byte_class_table(string.whitespace))
ALPHANUMERIC = build_byte_class_table(
    string.ascii_letters + string.digits, beyond_ascii=True
)
ALPHABETIC = build_byte_class_table(string.ascii_letters, beyond_ascii=True)


def byte_class_mask(data: np.ndarray, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters, marks and digits with spaces."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def count_code_points(texts: RaggedArray) -> np.ndarray:
    """Count the code points in each row of UTF-8 bytes."""
    return texts.sizes - texts.sums(texts.values & 0xC0 == 0x80)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_window_values(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    blocks = sliding_window_values(data, "<u8")
    lengths = ends - starts
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_RATIO_64
        ^ blocks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ blocks[starts[pending] + offset]
            & LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    view = memoryview(data)
    spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def hash_rows(rows: RaggedArray) -> np.ndarray:
    byte_offsets = rows.bounds * rows.values.itemsize
    return hash_spans(rows.values.view(np.uint8), byte_offsets[:-1], byte_offsets[1:])


def factorise_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as zero-based codes. Return the codes and, for each distinct hash, the index of one occurrence."""
    codes, uniques = pd.factorize(hashes)
    representative_indices = np.empty(len(uniques), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, representative_indices


class WordSpans(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]`` and has a separator on both sides. ``bounds`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.bounds)


def split_words(texts: pa.Array, class_table: bytes = NON_SPACE) -> WordSpans:
    """Split texts into words, defined as maximal runs of bytes in the given class."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = RaggedArray.from_arrow(
        pc.binary_join_element_wise(empty, texts, empty, space)
    )
    boundaries = np.flatnonzero(np.diff(byte_class_mask(data, class_table)))
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(
    word_hashes: RaggedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams that fit within their text."""
    remaining = np.repeat(word_hashes.bounds[1:], word_hashes.sizes) - np.arange(
        len(word_hashes.values)
    )
    hashes = word_hashes.values.copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        np.add(
            hashes[:-offset],
            word_hashes.values[offset:],
            out=hashes[:-offset],
            where=remaining[:-offset] > offset,
        )
    return mix64(hashes), remaining >= ngram_size
