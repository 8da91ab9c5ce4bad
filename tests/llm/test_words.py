"""Test the vectorised helpers against plain Python reference implementations."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from pixelfold.llm import tokens
from pixelfold.llm.batches import split_batches
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pixelfold.llm.words import hash_rows, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_texts, documents, words_of

nested_int_lists = st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=6)


@given(nested_int_lists)
def test_ragged_array_matches_python_lists(rows):
    ragged = RaggedArray.of(rows, np.int64)
    assert ragged.sums(ragged.values).tolist() == [sum(row) for row in rows]
    assert ragged.sums(ragged.values > 4).tolist() == [
        sum(value > 4 for value in row) for row in rows
    ]
    assert ragged.distinct().to_array().to_pylist() == [
        sorted(set(row)) for row in rows
    ]
    assert ragged.take(np.arange(len(rows))[::-1]).to_array().to_pylist() == rows[::-1]
    assert (
        RaggedArray.from_arrow(ragged.to_binary()[1:], np.int64).to_array().to_pylist()
        == rows[1:]
    )


@given(st.lists(edge_case_texts, max_size=5))
def test_split_words_matches_reference_and_hashes_consistently(texts):
    hashes = split_words(pa.array(texts, pa.string())).hashes()
    words = [word for text in texts for word in words_of(text)]
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values, strict=True)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_span_hash_depends_on_every_byte_and_length():
    spans = {bytes(size) for size in range(70)}
    spans |= {
        bytes(offset) + b"\1" + bytes(padding)
        for offset in range(70)
        for padding in range(70 - offset)
    }
    assert len(set(hash_rows(RaggedArray.of(list(spans), np.uint8)))) == len(spans)


def test_split_batches_preserves_rows_and_stays_near_target_size():
    batch = pa.record_batch(
        {"text": ["abcd", None, "", "e" * 50, "fg", "hijk", "lmno", "p"]}
    )
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch, batch[:0]], 8)
    ]
    assert chunks == [["abcd", None, "", "e" * 50], ["fg"], ["hijk", "lmno"], ["p"]]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both_tokenizers(request):
    definition = Path(tokens.get_tokenizer_path(request.param)).read_bytes()
    return tokens.LoadedTokenizer(definition, False), Tokenizer.from_buffer(definition)


def assert_encoding_matches_library(tokenizer, reference, texts):
    expected = reference.encode_batch(texts, add_special_tokens=False)
    column = pa.array(texts, pa.string())
    assert tokenizer.ids(column).to_array().to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert list(map(tuple, tokenizer.spans(column).values)) == [
        span for encoding in expected for span in encoding.offsets
    ]


@given(texts=st.lists(edge_case_texts, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(both_tokenizers, texts):
    assert both_tokenizers[0].by_word
    assert_encoding_matches_library(*both_tokenizers, texts + EDGE_CASE_TEXTS[1:-2])


def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    both_tokenizers, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 200)
    monkeypatch.setattr(
        tokens, "hash_rows", lambda words: words.sizes.astype(np.uint64)
    )
    for texts in (["one"], ["two"], ["one two six ten"], EDGE_CASE_TEXTS[1:], ["one"]):
        assert_encoding_matches_library(*both_tokenizers, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    reference = Tokenizer.from_file(tokens.get_tokenizer_path(BYTE_TOKENIZER))
    reference.normalizer = normalizers.Prepend(">")
    tokenizer = tokens.LoadedTokenizer(reference.to_str().encode(), False)
    assert not tokenizer.by_word
    assert_encoding_matches_library(tokenizer, reference, EDGE_CASE_TEXTS[1:])


def test_encodes_special_tokens_as_text_and_replaces_invalid_utf8(spark):
    reference = Tokenizer.from_file(tokens.get_tokenizer_path(BYTE_TOKENIZER))
    reference.encode_special_tokens = True
    docs_df = documents(spark, ["<|endoftext|>"]).selectExpr(
        "doc_id", "concat(text, string(X'FF')) AS text"
    )
    tokenizer = tokens.load_tokenizer(
        spark, tokens.get_tokenizer_path(BYTE_TOKENIZER), specials_as_text=True
    )
    (ids,) = (
        tokens.tokenize(docs_df, tokenizer, 7).select(tokens.unpack_ids("ids")).first()
    )
    assert ids == [*reference.encode("<|endoftext|>�").ids, 7] and 50256 not in ids
