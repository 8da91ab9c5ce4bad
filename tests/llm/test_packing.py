"""Test that sequence packing preserves every document's tokens exactly."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pixelfold.llm import packing
from pixelfold.llm.packing import (
    DocumentChunk,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from pixelfold.llm.queries import WORD_TOKENIZER, pack_sequences
from pixelfold.llm.tokens import load_tokenizer, get_tokenizer_path
from tests import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))


def expected_pieces(rows, capacity):
    """Yield (doc_id, start, length, doc_tokens, packed token IDs) for each expected document chunk."""
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            chunk_tokens = ids[start : start + capacity]
            yield doc_id, start, len(chunk_tokens), len(ids), chunk_tokens.tobytes()


def sequence_lengths(chunks, capacity):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_fit_with_two_open_sequences():
    sequences = OpenSequences(capacity=10, limit=2, first_id=0)
    for doc_id, length in enumerate([5, 7, 2, 6, 10, 4, 1]):
        sequences.place(DocumentChunk(doc_id, 0, length, length, b""))
    # By chunk length: 2 is packed with 7, 6 evicts that sequence, 10 is emitted directly, and 4 fills the sequence holding 6.
    assert sequences.drain()[:3] == [[1, 1, 3, 2, 2], [0, 7, 0, 0, 6], [1, 2, 4, 3, 5]]
    sequences.close()
    assert sequences.drain()[:3] == [[0, 0], [0, 5], [0, 6]]


def reference_best_fit(chunks, capacity, max_open):
    """Run best-fit bin packing and return the closed and open sequences, the latter in creation order."""
    closed_sequences, open_sequences = [], []

    def count_tokens(sequence):
        return sum(length for *_, length in sequence)

    for chunk in chunks:
        candidates = [
            sequence
            for sequence in open_sequences
            if count_tokens([*sequence, chunk]) <= capacity
        ]
        if not candidates and chunk[2] < capacity and len(open_sequences) == max_open:
            closed_sequences.append(max(open_sequences, key=count_tokens))
        if not candidates:
            open_sequences.append([])
        max(candidates or open_sequences[-1:], key=count_tokens).append(chunk)
        closed_sequences += [
            sequence
            for sequence in open_sequences
            if count_tokens(sequence) == capacity
        ]
        open_sequences = [
            sequence for sequence in open_sequences if sequence not in closed_sequences
        ]
    return closed_sequences, open_sequences


def test_packing_matches_reference_best_fit(spark, tokenizer):
    docs = documents(
        spark, [generate_text(seed, seed * 7 % 23) for seed in range(150)], partitions=1
    ).sort("doc_id")
    chunks = [chunk[:3] for chunk in expected_pieces(docs.collect(), 50)]
    closed_sequences, open_sequences = reference_best_fit(chunks, 50, 4)
    remaining_chunks = sorted(
        (chunk for sequence in open_sequences for chunk in sequence),
        key=lambda chunk: -chunk[2],
    )
    merged = reference_best_fit(remaining_chunks, 50, None)
    actual = defaultdict(list)
    for chunk in sorted(
        pack_documents(docs, tokenizer, 1, capacity=50, open_windows=4).collect()
    ):
        actual[chunk.sequence_id].append(chunk[2:5])
    assert sorted(actual.values()) == sorted(
        [*closed_sequences, *merged[0], *merged[1]]
    )


def test_packs_sample_documents_with_little_padding(spark, small_dir):
    chunks = pack_sequences(spark, small_dir).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in brute_force.table(small_dir, "documents")
    ]
    expected = [
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, doc_tokens, ids in expected_pieces(rows, 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(sequence_lengths(chunks, 2048)) > 0.98 * 2048


@pytest.mark.parametrize("fan_in", [2, 32])
def test_edge_case_rows_round_trip(spark, tokenizer, monkeypatch, fan_in):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", fan_in)
    chunks = pack_documents(
        make_edge_case_documents(spark), tokenizer, 1, capacity=100, open_windows=2
    ).collect()
    assert Counter(chunk[2:] for chunk in chunks) == Counter(
        expected_pieces(make_edge_case_rows(), 100)
    )
    sequence_lengths(chunks, 100)


def test_merges_and_pads_partial_sequences_across_partitions(spark, tokenizer):
    chunks = pack_documents(documents(spark, ["a"] * 3), tokenizer, 1, capacity=8)
    (sequence,) = assemble_sequences(chunks, pad_id=9, capacity=8).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [320, 1] * 3 + [9, 9]
    assert (sorted(sequence.doc_ids), sequence.lengths) == ([0, 1, 2], [2, 2, 2])


def test_handles_empty_input_and_rejects_invalid_options(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 1).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), tokenizer, 1, open_windows=0)
