"""Test spelling variant grouping against a brute-force search of all single-character edits."""

import random
import re
import string
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelfold.llm import bit_slices, spelling
from pixelfold.llm.queries import group_spelling_variants
from pixelfold.llm.spelling import count_words, group_variants, extract_words
from pixelfold.runtime import create_local_frame
from tests import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs_of(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWERCASE_TABLE))


def reference_groups(counts, ratio=10):
    """Return sorted (word, form, root, n, n_near, form_n) tuples for a dictionary of word counts."""
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    for word in counts:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        }
        for other in filter(counts.__contains__, edits - {word}):
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbours = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts.get(form, 0) >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in counts
    )


def vocabulary(spark, rows):
    return create_local_frame(spark, rows, "word STRING, n BIGINT").repartition(3)


def test_sample_documents_match_reference(spark, tiny_dir):
    counts = Counter(
        word
        for row in brute_force.table(tiny_dir, "documents")
        for word in runs_of(row["text"])
    )
    expected = reference_groups(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert sorted(group_spelling_variants(spark, tiny_dir).collect()) == expected
    assert any(form for _, form, *_ in expected)


@given(
    st.sets(st.text("abé🙂", min_size=4, max_size=5), min_size=1, max_size=300),
    st.sampled_from([1, 40, 2**15]),
)
def test_block_neighbour_counts_match_reference_for_shorter_words(words, step_lanes):
    block = [
        {"width": 4, "head": "", "tail": "", "word": word, "n": 1, "window": word}
        for word in sorted(words)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bit_slices, "STEP_LANES", step_lanes)
        result = spelling._block_neighbours(pa.RecordBatch.from_pylist(block))
    neighbour_counts = {
        word: count
        for word, count in zip(result[0].to_pylist(), result[1])
        if len(word) == 4
    }
    assert neighbour_counts == {
        row[0]: row[4]
        for row in reference_groups(dict.fromkeys(words, 1))
        if len(row[0]) == 4 and row[4]
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_words", [1, 20, 4096])
def test_counts_each_pair_once_regardless_of_block_size(spark, request, block_words):
    if block_words == 20:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    words = [
        "".join(letters)
        for size in range(7)
        for letters in product("aé🙂", repeat=size)
        if rng.random() < 0.9
    ]
    counts = {
        word: rng.choice([1, 1, 2, 9, 10, 20, 100, 1000, 10**4]) for word in words
    }
    result_df = group_variants(
        vocabulary(spark, counts.items()), block_words=block_words
    )
    assert sorted(result_df.collect()) == reference_groups(counts)


def test_splits_words_with_common_prefix_and_suffix_into_small_blocks(spark):
    words = spark.range(20_000).selectExpr(
        "concat('international', lpad(id, 5, '0'), 'isation') AS word", "2L AS n"
    )
    block_sizes = (
        spelling._with_block_key(spelling._blocks(words, 500))
        .groupBy(spelling.BLOCK_KEY_COLUMNS)
        .count()
    )
    max_block_size, total_entries = block_sizes.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_block_size <= 500 and total_entries <= 10 * 20_000


def test_handles_long_chains_ties_and_ratio_boundary(spark):
    counts = {"x" * (1 + step): 10**step for step in range(19)}
    counts |= {
        "tied": 2,
        "tied￿": 20,
        "tied🙂": 20,
        "just": 3,
        "gust": 30,
        "short": 3,
        "shirt": 29,
    }
    rows = {
        row.word: row
        for row in group_variants(vocabulary(spark, counts.items())).collect()
    }
    assert sorted(rows.values()) == reference_groups(counts)
    assert [rows[word].root for word in ("x", "tied", "just", "short")] == [
        "x" * 19,
        "tied￿",
        "gust",
        "short",
    ]


def test_compares_long_words_without_truncation(spark):
    word = "".join(random.Random(0).choices("abc", k=200_000))
    variants = [word[1:], word + "d", word[:123_456] + "d" + word[123_457:]]
    rows = [
        (word, 50),
        *((variant, 2) for variant in variants),
        ("d" + word[1:-1] + "d", 2),
    ]
    actual = {
        row.word: (row.root, row.n_near)
        for row in group_variants(vocabulary(spark, rows)).collect()
    }
    assert [actual[input_word] for input_word, _ in rows] == [
        (word, 3),
        *[(word, 1)] * 3,
        (rows[-1][0], 0),
    ]


def test_extracts_and_counts_words_in_edge_case_documents(spark):
    expected = Counter(
        word for _, text, *_ in make_edge_case_rows() for word in runs_of(text)
    )
    assert (
        dict(
            count_words(extract_words(make_edge_case_documents(spark)), 1, 1).collect()
        )
        == expected
    )
    rows = extract_words(documents(spark, ["ÉCOLE École×2 İstanbul don't"])).collect()
    assert [row.word for row in rows] == ["École", "École×", "stanbul", "don", "t"]


def test_handles_edge_case_vocabularies_and_rejects_invalid_ratio(spark):
    rows = [
        ("word", 15),
        ("word", 15),
        ("ward", 3),
        (None, 9),
        ("cord", None),
        ("lord", 0),
        ("ford", -1),
    ]
    result_df = group_variants(
        with_conflicting_columns(vocabulary(spark, rows)).selectExpr(
            "*", "1 AS form", "2 AS width"
        )
    )
    assert sorted(result_df.collect()) == [
        ("ward", "word", "word", 3, 1, 30),
        ("word", None, "word", 30, 1, None),
    ]
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )
    with pytest.raises(ValueError, match="circle"):
        group_variants(vocabulary(spark, rows), ratio=1)
