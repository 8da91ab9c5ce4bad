"""Test language mixture estimates against known proportions, a reference implementation and held-out labels."""

import re
import tracemalloc
import zlib
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from pixelfold.llm import languages
from pixelfold.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.queries import predict_languages
from pixelfold.llm.words import GOLDEN_RATIO_64
from tests import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 400, lang), lang) for i in range(5) for lang in SYLLABLES
    ]
    rows += [(90, "unlabelled", None), (91, "123", "digits"), (92, None, "none")]
    return train_language_model(documents(spark, rows))


def test_held_out_documents_are_classified_accurately(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in brute_force.table(small_dir, "documents")
    }
    rows = predict_languages(spark, small_dir).collect()
    assert {row[:2] for row in rows} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    }
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_recovers_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"de": 200},
        {"en": 140, "de": 60},
        {"ru": 100, "de": 60, "en": 40},
        {"en": 199, "ru": 1},
    ]
    texts = [
        " ".join(generate_text("new", size, lang) for lang, size in word_counts.items())
        for word_counts in mixtures
    ]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    for row, word_counts in zip(rows, [*mixtures[:3], {"en": 200}], strict=True):
        assert [component.lang for component in row.mixture] == list(word_counts)
        assert [200 * component.share for component in row.mixture] == pytest.approx(
            list(word_counts.values()), abs=14
        )
        assert (row.lang_pred, row.score) == (
            row.mixture[0].lang,
            pytest.approx(row.mixture[0].share, abs=0.02),
        )


def test_fit_converges_to_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((2, 50), np.float32) ** 4
    proportions, log_likelihoods = languages.fit_mixtures(
        RaggedArray(np.ones(50, np.float32), np.array([0, 20, 50])), likelihoods, 300, 0
    )
    grid = np.linspace(0, 1, 2001)[:, None]
    for i, (first, second) in enumerate(np.split(likelihoods, [20], axis=1)):
        grid_scores = np.log(grid * first + (1 - grid) * second).sum(axis=1)
        assert (proportions[0, i], log_likelihoods[i]) == pytest.approx(
            (grid[grid_scores.argmax(), 0], grid_scores.max()), abs=2e-3
        )


def reference_ngrams(text):
    """Yield the weight and n-gram hash buckets of each word."""
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} ".encode()
        ngrams = (
            padded[i : i + order]
            for order in (2, 3, 4)
            for i in range(len(padded) - order + 1)
        )
        buckets = [
            int.from_bytes(ngram, "little") * int(GOLDEN_RATIO_64) % 2**64 >> 48
            for ngram in ngrams
        ]
        yield -(-len(word.encode()) // 16), buckets


def reference_mixture(text, log_probs):
    """Search all language subsets and return the proportions of the one with the highest penalised likelihood."""
    weights, word_log_probs = map(
        np.array,
        zip(
            *(
                (weight, log_probs[:, buckets].sum(axis=1))
                for weight, buckets in reference_ngrams(text)
            )
        ),
    )
    likelihoods = np.exp(
        np.maximum(
            (word_log_probs - word_log_probs.max(axis=1, keepdims=True))
            / (3 * weights[:, None]),
            -8,
        )
    )
    penalty = 4 + np.log(weights.sum()) / 2 + 0.05 * weights.sum()
    candidates = []
    for subset in (
        list(indices) for size in (1, 2, 3) for indices in combinations(range(3), size)
    ):
        proportions = np.full(len(subset), 1 / len(subset))
        for _ in range(300):
            proportions = (
                proportions
                * (
                    weights
                    / (likelihoods[:, subset] @ proportions)
                    @ likelihoods[:, subset]
                )
                / weights.sum()
            )
        log_likelihood = weights @ np.log(likelihoods[:, subset] @ proportions)
        candidates.append(
            (
                log_likelihood - penalty * len(subset),
                {
                    sorted(SYLLABLES)[i]: proportion
                    for i, proportion in zip(subset, proportions)
                },
            )
        )
    return max(candidates)[1]


def test_model_and_mixtures_match_reference_implementation(spark, model):
    counts = np.zeros((3, 2**16))
    for lang_counts, lang in zip(counts, sorted(SYLLABLES)):
        for _, buckets in reference_ngrams(
            " ".join(generate_text(i, 400, lang) for i in range(5))
        ):
            np.add.at(lang_counts, buckets, 1)
    log_probs = np.log(0.99 * counts / counts.sum(axis=1, keepdims=True) + 0.01 / 2**16)
    assert np.allclose(model.log_probs[:, :-1], log_probs, atol=1e-5)
    size_grid = product((3, 60), (0, 2, 9, 70), (0, 1, 4, 30))
    texts = [
        "” —\xa0“".join(
            generate_text(sizes, size, lang) for size, lang in zip(sizes, SYLLABLES)
        )
        for sizes in size_grid
    ]
    for row in identify_languages(documents(spark, texts), model).collect():
        assert dict(row.mixture) == pytest.approx(
            reference_mixture(row.text, log_probs), abs=2e-3
        )


def test_long_text_memory_is_bounded_by_vocabulary_and_proportions_are_unchanged(
    model, monkeypatch
):
    def fit_proportions(texts):
        return languages.fit_mixtures(
            *languages._word_likelihoods(texts, model.log_probs), 20, 0
        )[0]

    text = (
        f"{generate_text(0, 2000, 'en')} {generate_text(0, 1000, 'ru')} {'sch' * 500} "
    )
    expected = fit_proportions(pa.array([text]))
    long_texts = pa.array([text * 500])
    tracemalloc.start()
    actual, (_, peak) = fit_proportions(long_texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(actual, expected, atol=1e-4) and peak < long_texts.nbytes / 4
    monkeypatch.setattr(languages, "SLICE_BYTES", 101)
    assert np.allclose(fit_proportions(pa.array([text * 3])), expected, atol=1e-4)


def test_chunking_long_texts_preserves_counts_and_proportions(model, monkeypatch):
    def count_and_fit():
        proportions = languages.fit_mixtures(
            *languages._word_likelihoods(texts, model.log_probs), 20, 0
        )[0]
        return languages._count_ngrams(texts), proportions

    mixed_text = f"{generate_text(1, 400, 'de')} {generate_text(2, 300, 'ru')}"
    texts = pa.array(
        [
            mixed_text,
            "short",
            generate_text(3, 5, "ru"),
            f"word{' 1' * 400}",
            generate_text(4, 500),
            "last",
        ]
    )
    counts, proportions = count_and_fit()
    monkeypatch.setattr(languages, "POOLED_BYTES", 200)
    monkeypatch.setattr(languages, "POOL_WORDS", 50)
    assert max(map(len, languages._iter_chunk_word_counts(texts[0]))) < 100
    assert np.array_equal(count_and_fit()[0], counts) and np.allclose(
        count_and_fit()[1], proportions, atol=1e-4
    )


def test_edge_case_rows_get_valid_predictions(spark, model):
    assert model.languages == ["de", "en", "ru"]
    rows = identify_languages(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.mixture) == ("und", 0, [])


def test_ties_are_broken_by_language_name(spark):
    tied_model = train_language_model(
        documents(spark, [(0, "same words", "b"), (1, "same words", "a")])
    )
    row = identify_languages(documents(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score, row.mixture) == ("a", 0.5, [("a", 1)])


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = make_edge_case_documents(spark)
    filtered_docs = filter_by_language(docs, model, wanted=["ru"])
    assert (
        filtered_docs.schema == docs.schema
        and [row.doc_id for row in filtered_docs.collect()] == [102] * 3
    )
    mixed_docs = documents(
        spark,
        [
            " ".join(generate_text(0, 50, lang) for lang in SYLLABLES),
            generate_text(1, 50),
            "123",
        ],
    )
    assert [row.doc_id for row in filter_by_language(mixed_docs, model).collect()] == [
        1
    ]


def test_empty_model_and_empty_input(spark, model):
    docs = documents(spark, ["word", "1"])
    empty_model = train_language_model(documents(spark, []))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.text for row in filter_by_language(docs, empty_model).collect()] == [
        "word"
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            spark.range(300).selectExpr("'word' AS text", "id AS lang")
        )
