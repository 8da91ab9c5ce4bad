"""Test I-Match fingerprints against term sets computed in plain Python."""

import math
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelfold.llm.fingerprints import (
    EMPTY_SUBSET_HASH,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.words import hash_rows
from pixelfold.runtime import create_local_frame
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def collect_fingerprints(docs, lexicon):
    return {
        row.text: row.fingerprint for row in with_fingerprints(docs, lexicon).collect()
    }


def hash_bytes(content):
    return int(hash_rows(RaggedArray.of([content], np.uint8))[0])


def test_lexicon_contains_terms_within_idf_range(spark):
    texts = [generate_text(seed, 150) for seed in range(40)]
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text))
    )
    lexicon = build_lexicon(
        documents(spark, texts), min_idf=math.log(40 / 10.5), max_idf=math.log(40 / 2.5)
    )
    assert (
        lexicon.table.count()
        == sum(3 <= count <= 10 for count in doc_freqs.values())
        > 0
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    rare_terms = "alpha beta gamma delta epsilon zeta"
    equivalent_texts = [
        f"the {rare_terms}",
        f"{rare_terms.upper()}, unique!",
        " ".join(rare_terms.split()[::-1] * 2),
    ]
    different_text = "the alpha beta gamma delta epsilon"
    docs = documents(
        spark,
        [*equivalent_texts, different_text, *(f"the filler{i}" for i in range(60))],
    )
    fingerprints = collect_fingerprints(docs, build_lexicon(docs))
    assert len({fingerprints[text] for text in equivalent_texts}) == 1
    assert fingerprints[different_text][:16] != fingerprints[equivalent_texts[0]][:16]
    assert {fingerprints[f"the filler{i}"] for i in range(60)} == {
        "-".join([EMPTY_SUBSET_HASH] * 32)
    }


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        generate_text(seed, seed**2 // 8).replace(" ", "”—\xa0“", seed % 3)
        for seed in range(60)
    ]
    term_sets = [set(re.findall("[a-z]+", text)) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    min_idf = math.log(4.1)
    max_idf = math.log(25)
    docs = documents(spark, texts)
    rows = sorted(
        with_fingerprints(
            docs, build_lexicon(docs, min_idf, max_idf), subsets=3, sparsest=1 / 4
        ).collect()
    )
    subset_params = [
        (int(multiplier) | 1, 2**64 >> i)
        for i, multiplier in enumerate(np.random.PCG64(42).random_raw(3))
    ]
    for row, terms in zip(rows, term_sets, strict=True):
        lexicon_terms = sorted(
            hash_bytes(term.encode())
            for term in terms
            if min_idf <= math.log(60 / doc_freqs[term]) <= max_idf
        )
        subsets = (
            [term for term in lexicon_terms if term * multiplier % 2**64 < threshold]
            for multiplier, threshold in subset_params
        )
        hashes = (
            hash_bytes(np.array(subset, "<u8").tobytes()) if subset else 0
            for subset in subsets
        )
        assert (row.fingerprint, row.fingerprint_terms) == (
            "-".join(f"{subset_hash:016x}" for subset_hash in hashes),
            len(lexicon_terms),
        )
    assert {0, 1, 4} < {row.fingerprint_terms for row in rows}


def test_similarity_decreases_with_edit_size(spark):
    texts = [generate_text(seed, 300) for seed in range(80)]
    rows = [
        (
            fraction,
            text,
            text[: round(len(text) * (1 - fraction))]
            + " "
            + texts[i - 1][: round(len(text) * fraction)],
        )
        for i, text in enumerate(texts)
        for fraction in (0.0, 0.02, 0.25, 1.0)
    ]
    pairs_df = create_local_frame(
        spark, rows, "share DOUBLE, text STRING, edited STRING"
    )
    fingerprints_df = with_fingerprints(
        pairs_df, build_lexicon(documents(spark, texts)), {"text": "a", "edited": "b"}
    )
    scores = dict(
        fingerprints_df.groupBy("share")
        .agg(F.collect_list(fingerprint_similarity("a", "b")))
        .collect()
    )
    assert set(scores[0]) == {1}
    assert fmean(scores[0.02]) > 2 * fmean(scores[0.25]) > 20 * fmean(scores[1])
    assert fmean(score > 0 for score in scores[0.25]) > 0.9


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    a, b = "a" * 16, "b" * 16
    rows = [
        (
            f"{a}-{a}-{EMPTY_SUBSET_HASH}-{EMPTY_SUBSET_HASH}",
            f"{b}-{a}-{b}-{EMPTY_SUBSET_HASH}",
        ),
        (EMPTY_SUBSET_HASH, EMPTY_SUBSET_HASH),
        (None, a),
    ]
    actual = (
        create_local_frame(spark, rows, "a STRING, b STRING")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [1 / 3, 1, None]


def test_edge_case_rows_are_preserved_and_joined_lexicon_matches_broadcast(
    spark, request
):
    docs = make_edge_case_documents(spark)
    rows = with_fingerprints(docs, build_lexicon(docs, min_idf=0)).collect()
    fingerprints = {row.text: row.fingerprint for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.fingerprint == fingerprints[row.text] for row in rows
    )
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "fingerprint"
    )
    assert fingerprints[None] == fingerprints[""] == "-".join([EMPTY_SUBSET_HASH] * 32)
    request.getfixturevalue("nothing_is_small")
    assert collect_fingerprints(docs, build_lexicon(docs, min_idf=0)) == fingerprints


def test_empty_input_and_invalid_idf_range(spark):
    docs = documents(spark, [])
    assert collect_fingerprints(docs, build_lexicon(docs)) == {}
    with pytest.raises(ValueError, match="band"):
        build_lexicon(docs, 3, 2)
