"""Test the transducer against the sentencepiece library and with encode/decode round trips."""

import random
import struct
import tracemalloc
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.pieces import decode_pieces, encode_pieces, load_sentencepiece_model
from pixelfold.llm.queries import SENTENCEPIECE_MODEL_FILE, encode_sentence_pieces
from pixelfold.llm.tokens import get_tokenizer_path
from pixelfold.llm.transducer import PieceTransducer, parse_model
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_texts,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

# A synthetic unigram vocabulary and normalisation rules. The longest matching rule must take precedence.
PIECES = [
    "▁",
    "a",
    "b",
    "e",
    "s",
    "t",
    "ab",
    "▁a",
    "▁ab",
    "ba",
    "bab",
    "st",
    "est",
    "▁▁",
    "'s",
    "é",
]
NORMALISATION_RULES = [
    ("A", "a"),
    ("é", "é"),
    ("\t", " "),
    ("1", ""),
    ("1.", "st ab"),
    ("　", " "),
]


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def build_unigram_model(
    fallback=True,
    prefix=True,
    squeeze=True,
    rewrites=(),
    extra=(),
    extra_kind=1,
    tied=False,
):
    entries = [
        ("<unk>", 2),
        ("<s>", 3),
        *((f"<0x{byte:02X}>", 6) for byte in range(256 * fallback)),
    ]
    entries += [(piece, 1) for piece in PIECES] + [
        (piece, extra_kind) for piece in extra
    ]
    scores = (
        -np.random.default_rng(1).integers(512, 513 if tied else 4096, len(entries))
        / 512
    )
    pieces = [
        field(1, p.encode()) + field(2, float(s)) + field(3, kind)
        for (p, kind), s in zip(entries, scores)
    ]
    rules = (
        SentencePieceNormalizer(norm_map=rewrites).serialized_normalizer_spec()
        if rewrites
        else b""
    )
    trainer_spec = field(3, 1) + field(35, fallback)
    normalizer_spec = rules + field(3, prefix) + field(4, squeeze) + field(5, 1)
    return (
        b"".join(field(1, piece) for piece in pieces)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


MODELS = {
    "published merges": lambda: Path(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).read_bytes(),
    "unigram with rewrites": lambda: build_unigram_model(rewrites=NORMALISATION_RULES),
    "unigram without prefix": lambda: build_unigram_model(prefix=False, squeeze=False),
    "unigram without bytes": lambda: build_unigram_model(fallback=False, squeeze=False),
    "tied pieces": lambda: build_unigram_model(tied=True, extra=["aa", "aaa"]),
    "pieces that span words": lambda: build_unigram_model(
        squeeze=False, extra=["a▁b", "b▁"]
    ),
}


@pytest.fixture(scope="module", params=MODELS)
def both(request):
    model_proto = MODELS[request.param]()
    return PieceTransducer(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@given(texts=st.lists(edge_case_texts, max_size=8))
def test_shortest_path_encoding_matches_sentencepiece(both, texts):
    transducer, reference = both
    texts = [*texts, *EDGE_CASE_TEXTS[1:], " " * 37 + "indented", "a b ab ba b"]
    assert transducer.encode(
        pa.array(texts)
    ).to_array().to_pylist() == reference.encode(texts, num_threads=1)


@given(
    rows=st.lists(
        st.lists(st.integers(0, 275) | st.sampled_from([1, 2, 258, 259]), max_size=8),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(both, rows):
    transducer, reference = both
    rows = [[piece_id % len(reference) for piece_id in row] for row in rows]
    assert transducer.decode(RaggedArray.of(rows, np.int32)).to_pylist() == [
        reference.decode(row) or "" for row in rows
    ]


def test_long_texts_without_spaces_match_sentencepiece():
    model_proto = MODELS["published merges"]()
    rng = random.Random(0)
    texts = [
        "a" * 100_000,
        "".join(rng.choices("中文字符。", k=300_000)),
        rng.randbytes(100_000).hex(),
    ]
    actual = PieceTransducer(parse_model(model_proto)).encode(pa.array(texts))
    assert actual.to_array().to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


@given(
    texts=st.lists(edge_case_texts, max_size=3),
    window=st.sampled_from([1, 2, 3, 7, 20]),
)
def test_encoding_and_decoding_are_independent_of_window_size(both, texts, window):
    transducer, reference = both
    texts = [*texts, "", "a" * 41, "ab" * 21 + " 1.A中中中", " " * 19 + "best"]
    with patch("pixelfold.llm.transducer.WINDOW", window):
        ids = transducer.encode(pa.array(texts))
        decoded = transducer.decode(ids).to_pylist()
    expected = reference.encode(texts, num_threads=1)
    assert ids.to_array().to_pylist() == expected and decoded == [
        reference.decode(row) or "" for row in expected
    ]


@pytest.mark.parametrize("separator", [" ", ""])
def test_long_text_uses_bounded_memory_per_input_byte(separator, monkeypatch):
    monkeypatch.setattr("pixelfold.llm.transducer.WINDOW", 2**13)
    transducer = PieceTransducer(parse_model(MODELS["published merges"]()))
    texts = pa.array([generate_text(0, 1000).replace(" ", separator) * 130])
    tracemalloc.start()
    decoded, (_, peak) = (
        transducer.decode(transducer.encode(texts)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert decoded == texts and peak < 12 * texts.nbytes


def test_tie_breaking_matches_sentencepiece():
    model_proto = build_unigram_model(tied=True)
    texts = ["aba", "abab ababa", "best est", "baba abababa"]
    actual = PieceTransducer(parse_model(model_proto)).encode(pa.array(texts))
    assert actual.to_array().to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(build_unigram_model(extra=["<mask>"], extra_kind=4))


def test_sample_documents_match_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    expected = {
        row["doc_id"]: reference.encode(row["text"])
        for row in brute_force.table(small_dir, "documents")
    }
    rows = encode_sentence_pieces(spark, small_dir).collect()
    assert sorted(rows) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]


def test_edge_case_rows_round_trip_except_for_space_marker(spark):
    model = load_sentencepiece_model(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded_df = encode_pieces(
        make_edge_case_documents(spark), model, verify=True
    ).withColumnRenamed("text", "original")
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.text, row.lossless) == (
            (row.original or "").replace("▁", " "),
            "▁" not in (row.original or ""),
        )
    edge_case_ids_df = spark.sql(
        "VALUES (NULL), (array(1, 2)), (array(-5, NULL, 99999)) AS strays(ids)"
    )
    assert [row.text for row in decode_pieces(edge_case_ids_df, model).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]
    assert encode_pieces(documents(spark, []), model).collect() == []
