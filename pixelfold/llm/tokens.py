"""Tokenize text with a ``tokenizers`` library file, caching results so each worker encodes a distinct word only once.

Token ids are passed between operators as BINARY columns of little-endian unsigned 32-bit integers.
"""

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixelfold.llm.batches import (
    WorkerCache,
    document_id,
    map_slices,
    make_struct_udf,
    sanitized_text,
)
from pixelfold.llm.lists import RaggedArray, sizes_to_offsets
from pixelfold.llm.words import (
    build_byte_class_table,
    count_code_points,
    hash_rows,
    byte_class_mask,
    factorise_hashes,
)
from pixelfold.sources.files import HadoopFolder

ID_TYPE = np.dtype("<u4")

# Size limits for the vocabulary file, which is broadcast, and for a worker's word cache.
MAX_FILE_BYTES = 2**26
MEMO_BYTES = 72 * 2**20

# Maximum words per tokenizer call, since each word uses about a kilobyte of memory.
CALL_WORDS = 2**13

# UTF-8 encodings of every character a tokenizer may treat as whitespace, including U+180E and the marker U+2581.
SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace() or code_point in (0x180E, 0x2581)
]

ASCII_LETTERS = build_byte_class_table(string.ascii_letters)
CLAUSE_MARKS = build_byte_class_table(".,;:!?")

# A tokenizer that encodes these identically whole and word by word is assumed not to use context across words.
PROBES = (
    "It's one of the  1,234 words\n\nof a line , . é ß 中 文 12 34 !",
    " in the\t end ",
    "Yes, it is.\nThe U.S. said: why? No; see www.example.com, e.g. this!\nand\nso...",
)


def _non_space_byte_pairs(spaces: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table that is True for each byte pair that cannot begin with any of ``spaces``."""
    is_non_space = np.ones((256, 256), bool)
    for space in spaces:
        is_non_space[*space[:2]] = False
    return is_non_space


STARTS_SOLID = _non_space_byte_pairs(SPACES)
ENDS_SOLID = _non_space_byte_pairs(space[::-1] for space in SPACES)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local directory in TOKENIZER_DIR."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file. A path without a scheme is local to the submitting machine; executors need no copy."""
    parent, _, name = (
        path if ":/" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    folder = HadoopFolder(spark, parent)
    if folder.size(name) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return folder.read_bytes(name)


def pretokenize(
    texts: RaggedArray, *, at_punctuation: bool = False
) -> tuple[RaggedArray, np.ndarray]:
    """Split texts before each space known to have no adjacent whitespace. Returns the pieces and per-text offsets.

    ``at_punctuation`` also splits after a similarly isolated line feed, and between an ASCII letter and clause-ending
    punctuation.
    """
    data = texts.values

    def find_isolated(character):
        positions = np.flatnonzero(data[2:-2] == ord(character)) + 2
        return positions[
            ENDS_SOLID[data[positions - 1], data[positions - 2]]
            & STARTS_SOLID[data[positions + 1], data[positions + 2]]
        ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_isolated(" ")] = is_boundary[texts.bounds] = True
    if at_punctuation:
        punctuation = np.flatnonzero(byte_class_mask(data[1:], CLAUSE_MARKS)) + 1
        is_boundary[
            punctuation[byte_class_mask(data[punctuation - 1], ASCII_LETTERS)]
        ] = is_boundary[find_isolated("\n") + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries), np.searchsorted(boundaries, texts.bounds)


def _to_string_list(words: pa.Array) -> list[str]:
    return words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


class _GrowableRowBuffer:
    """A ragged array that is appended to in place. Its buffers use memory only as they fill and release it in full."""

    def __init__(self, template: np.ndarray):
        self._values = np.empty(
            (MEMO_BYTES // template.itemsize, *template.shape[1:]), template.dtype
        )
        self._bounds = np.zeros(MEMO_BYTES // 8, np.int64)
        self.rows = RaggedArray(self._values[:0], self._bounds[:1])

    def add(self, new_rows: RaggedArray) -> None:
        n_values, n_bounds = map(len, self.rows)
        values_end = n_values + len(new_rows.values)
        bounds_end = n_bounds + new_rows.n_rows
        if values_end > len(self._values) or bounds_end > len(self._bounds):
            self.rows = self.rows.extended(new_rows)
        else:
            self._values[n_values:values_end], self._bounds[n_bounds:bounds_end] = (
                new_rows.values,
                new_rows.bounds[1:] + n_values,
            )
            self.rows = RaggedArray(
                self._values[:values_end], self._bounds[:bounds_end]
            )


class WordCache:
    """Memoizes a function per word, resetting once it exceeds ``MEMO_BYTES``. Results never depend on cache state."""

    def __init__(self, function: Callable[[list[str]], RaggedArray]):
        self._function = function
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._slots = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._words, self._results = _GrowableRowBuffer(
            np.empty(0, np.uint8)
        ), _GrowableRowBuffer(self._function([]).values)

    def _find(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return the cache slots of distinct words, which must be sorted by hash. Misses are computed and inserted."""
        positions = np.searchsorted(self._hashes, hashes)
        is_hit = positions < len(self._hashes)
        is_hit[is_hit] = self._hashes[positions[is_hit]] == hashes[is_hit]
        misses = np.flatnonzero(~is_hit)
        slots = np.empty(len(hashes), np.int32)
        slots[is_hit], slots[misses] = self._slots[
            positions[is_hit]
        ], self._words.rows.n_rows + np.arange(len(misses))
        for start in range(0, len(misses), CALL_WORDS):
            new_words = words.take(misses[start : start + CALL_WORDS])
            self._results.add(self._function(_to_string_list(new_words)))
            self._words.add(RaggedArray.from_arrow(new_words))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._slots = np.insert(self._slots, positions[misses], slots[misses])
        return slots

    def __call__(self, words: RaggedArray) -> RaggedArray:
        cached_arrays = (
            self._hashes,
            self._slots,
            *self._words.rows,
            *self._results.rows,
        )
        if sum(array.nbytes for array in cached_arrays) > MEMO_BYTES:
            self._forget()
        hashes = hash_rows(words)
        word_bytes = words.to_binary()
        codes, distinct_indices = factorise_hashes(hashes)
        distinct_words = word_bytes.take(distinct_indices)
        order = np.argsort(hashes[distinct_indices])
        slots = np.empty(len(distinct_indices), np.int64)
        slots[order] = self._find(
            hashes[distinct_indices[order]], distinct_words.take(order)
        )
        if not (
            self._words.rows.to_binary().take(slots).equals(distinct_words)
            and distinct_words.take(codes).equals(word_bytes)
        ):
            return self._function(_to_string_list(word_bytes))
        return self._results.rows.take(slots).take(codes)


class LoadedTokenizer:
    """A worker-side tokenizer. Results match encoding each text whole, without adding special tokens."""

    def __init__(self, definition: bytes, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._word_ids, self._word_spans = WordCache(self._plain_ids), WordCache(
            self._plain_spans
        )
        probes = [
            *PROBES,
            *(
                f"a {added_token} b"
                for added_token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        per_word_results = (
            *self._ids_by_word(pa.array(probes)),
            *self._spans_by_word(pa.array(probes)),
        )
        self.by_word = all(
            map(
                np.array_equal,
                per_word_results,
                (*self._plain_ids(probes), *self._plain_spans(probes)),
            )
        )

    def _plain_ids(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of([encoding.ids for encoding in encodings], ID_TYPE)

    def _plain_spans(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        flat_offsets = RaggedArray.of(
            [
                [offset for span in encoding.offsets for offset in span]
                for encoding in encodings
            ],
            np.int32,
        )
        return RaggedArray(flat_offsets.values.reshape(-1, 2), flat_offsets.bounds // 2)

    def _ids_by_word(self, texts: pa.Array) -> RaggedArray:
        words, text_bounds = pretokenize(
            RaggedArray.from_arrow(texts), at_punctuation=True
        )
        return self._word_ids(words).merged(text_bounds)

    def _spans_by_word(self, texts: pa.Array) -> RaggedArray:
        words, text_bounds = pretokenize(
            RaggedArray.from_arrow(texts), at_punctuation=True
        )
        spans = self._word_spans(words)
        offsets = sizes_to_offsets(count_code_points(words))
        offsets_in_text = (
            offsets[:-1] - np.repeat(offsets[text_bounds[:-1]], np.diff(text_bounds))
        ).astype(np.int32)
        return RaggedArray(
            spans.values + np.repeat(offsets_in_text, 2 * spans.sizes).reshape(-1, 2),
            spans.bounds[text_bounds],
        )

    def ids(self, texts: pa.Array, eos_id: int | None = None) -> RaggedArray:
        ids = (
            self._ids_by_word(texts)
            if self.by_word
            else self._plain_ids(_to_string_list(texts))
        )
        if eos_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], eos_id),
            ids.bounds + np.arange(len(ids.bounds)),
        )

    def spans(self, texts: pa.Array) -> RaggedArray:
        """Return the start and end character offsets of each token within its text."""
        return (
            self._spans_by_word(texts)
            if self.by_word
            else self._plain_spans(_to_string_list(texts))
        )


def load_tokenizer(
    spark: SparkSession, path: str, *, specials_as_text: bool = False
) -> WorkerCache:
    """Broadcast a tokenizer to the executors. ``specials_as_text`` encodes special token strings as ordinary text."""
    return WorkerCache(
        spark, LoadedTokenizer, read_vocabulary(spark, path), specials_as_text
    )


def tokenize(
    docs: DataFrame, tokenizer: WorkerCache, eos_id: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row of ``docs``. ``eos_id`` is appended to every document, even if empty."""

    def encode(texts, doc_ids):
        return doc_ids, tokenizer.get().ids(texts, eos_id).to_binary()

    return map_slices(
        docs.select(sanitized_text(), document_id()),
        encode,
        "doc_id BIGINT, ids BINARY",
    )


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to ARRAY<INT>; null becomes an empty array."""
    unpack_udf = make_struct_udf(
        lambda packed_ids: [RaggedArray.from_arrow(packed_ids, "<i4").to_array()],
        "ids ARRAY<INT>",
    )
    return unpack_udf(F.col(ids) if isinstance(ids, str) else ids)["ids"]
