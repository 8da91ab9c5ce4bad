"""Test deleted interpolation scoring against a reference n-gram model fitted token by token."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelfold.llm import ngram_counts
from pixelfold.llm.batches import settle
from pixelfold.llm.queries import score_with_language_model
from pixelfold.llm.scoring import score_documents
from tests import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def tokenize_text(text):
    return [
        *words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        None,
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            ngram[offset:]
            for text in texts
            for ngram in self.windows(text)
            for offset in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def windows(self, text):
        padded = [0] * (self.order - 1) + tokenize_text(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def estimates(self, text, vocab_size):
        """Yield each token's weight bucket and probability estimates: uniform, then one per observed context."""
        for ngram in self.windows(text):
            suffixes = [
                ngram[-n:]
                for n in range(1, self.order + 1)
                if self.contexts[ngram[-n:-1]]
            ]
            bucket = len(suffixes), (
                self.contexts[suffixes[-1][:-1]].bit_length()
                if len(suffixes) > 1
                else 0
            )
            yield bucket, [
                1 / (vocab_size + 1),
                *(
                    self.grams[suffix] / self.contexts[suffix[:-1]]
                    for suffix in suffixes
                ),
            ]

    def base_columns(self, text):
        counts = [self.grams[(token,)] for token in tokenize_text(text)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (self.vocabulary + 1)))
            for count in counts
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            total,
            pytest.approx(base_score, rel=1e-9),
        )


def make_reference_scorer(train_texts, tuning_texts, order):
    full_model = ReferenceModel(train_texts + tuning_texts, order)
    partial_model = ReferenceModel(train_texts, order)
    estimates_by_bucket = defaultdict(list)
    for text in tuning_texts:
        for bucket, estimates in partial_model.estimates(text, full_model.vocabulary):
            estimates_by_bucket[bucket].append(estimates)
    weights = {}
    for bucket, rows in estimates_by_bucket.items():
        rows = np.array(rows)
        weights[bucket] = np.ones(rows.shape[1])
        for _ in range(3000):
            posteriors = rows * weights[bucket] / (rows @ weights[bucket])[:, None]
            weights[bucket] = (posteriors.sum(axis=0) + 1 / rows.shape[1]) / (
                len(rows) + 1
            )

    def score(text):
        token_estimates = full_model.estimates(text, full_model.vocabulary)
        return sum(
            math.log10(np.average(estimates, weights=weights.get(bucket)))
            for bucket, estimates in token_estimates
        )

    return full_model, score


def phrases(seed):
    """Generate synthetic text in which each word depends strongly on the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(80):
        words.append(
            (3 * words[-1] + words[-2] + 1) % 12
            if rng.random() < 0.7
            else rng.randrange(14 + seed)
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1))
def test_integer_compression_round_trip(values):
    compressed = ngram_counts.compress_integers(
        np.array(values, np.uint64), zstandard.ZstdCompressor()
    )
    assert (
        ngram_counts.decompress_integers(
            compressed, zstandard.ZstdDecompressor()
        ).tolist()
        == values
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1))
@example([3, 2**64 - 1, 1, 0, 3, 2**64 - 2, 2])
def test_dense_ranks_distinguish_keys_differing_only_in_low_bits(keys):
    distinct = sorted(set(keys))
    assert ngram_counts.dense_ranks(np.array(keys, np.uint64)).tolist() == [
        distinct.index(key) for key in keys
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 700)
    texts = [phrases(seed) for seed in range(60)]
    folds = dict(
        spark.range(50).selectExpr("id", "pmod(xxhash64(42, id), 4)").collect()
    )
    train_texts, tuning_texts = (
        [texts[doc_id] for doc_id in folds if (folds[doc_id] == 0) == is_tuning]
        for is_tuning in (False, True)
    )
    model, score = make_reference_scorer(train_texts, tuning_texts, order)
    rows = sorted(
        score_documents(
            documents(spark, texts), F.col("doc_id") < 50, order, tuning_folds=4
        ).collect()
    )
    assert [row[1:5] for row in rows] == [model.base_columns(text) for text in texts]
    assert [row.score for row in rows] == pytest.approx(
        [score(text) for text in texts], rel=0.01
    )
    assert order == 1 or all(row.score > row.base_score for row in rows[50:])


@given(st.integers(1, 10**9))
def test_routing_reaches_all_shards_with_bounded_fan_out(num_shards):
    hops, fan_out, _ = ngram_counts.ShardRouting.to_reach(num_shards, 56)
    assert (
        (fan_out - 1) ** hops < num_shards <= fan_out**hops
        and fan_out <= ngram_counts.MAX_FAN_OUT
    )
    assert hops == 1 or num_shards > ngram_counts.MAX_FAN_OUT ** (hops - 1)


@pytest.mark.parametrize(("fan_out", "hops"), [(6, 2), (3, 3)])
def test_multi_hop_routing_preserves_counts_and_scores(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(ngram_counts, "BLOCK_TOKENS", 100)
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 400)
    texts = [*(phrases(seed) for seed in range(60)), None, "", "same " * 3000]
    docs = documents(spark, texts).repartition(7, "doc_id")
    is_training = F.col("doc_id") % 6 > 0
    single_hop_rows = sorted(
        score_documents(docs, is_training, tuning_folds=4).collect()
    )

    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", fan_out)
    captured_dfs = []

    def capture_result(*args):
        captured_dfs.append(settle(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(ngram_counts, "settle", capture_result)
    multi_hop_rows = sorted(
        score_documents(docs, is_training, tuning_folds=4).collect()
    )
    assert [tuple(row) for row in multi_hop_rows] == [
        pytest.approx(tuple(row), rel=1e-9) for row in single_hop_rows
    ]
    _, *hop_dfs = captured_dfs
    assert len(hop_dfs) == hops and hop_dfs[-1].agg(F.max("shard")).first()[0] < fan_out


def test_edge_case_rows_use_uniform_weights_without_tuning_documents(spark):
    model, score = make_reference_scorer(
        [text for _, text, lang, _ in make_edge_case_rows() if lang in ("en", "ru")],
        [],
        3,
    )
    rows = score_documents(
        make_edge_case_documents(spark),
        F.col("lang") != "de",
        tuning_folds=10**9,
        key_bits=64,
    ).collect()
    texts = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    for row in rows:
        assert row[1:6] == (
            *model.base_columns(texts[row.doc_id]),
            pytest.approx(score(texts[row.doc_id]), rel=1e-9),
        )


def test_fair_perplexity_matches_leave_one_out_and_reveals_duplicates(spark):
    texts = [
        *(phrases(seed) for seed in range(8)),
        None,
        *[generate_text("twice", 80)] * 2,
        generate_text("once", 80),
        phrases(9),
    ]
    rows = sorted(
        score_documents(
            documents(spark, texts), F.col("doc_id") < 12, tuning_folds=10**9
        ).collect()
    )
    vocab_size = ReferenceModel(texts[:12], 1).vocabulary
    for row, text in zip(rows, texts, strict=True):
        leave_one_out_model = ReferenceModel(
            [other for doc_id, other in enumerate(texts[:12]) if doc_id != row.doc_id],
            3,
        )
        log_probs = [
            math.log10(np.mean(estimates))
            for _, estimates in leave_one_out_model.estimates(text, vocab_size)
        ]
        assert row.fair_perplexity == pytest.approx(10 ** -np.mean(log_probs), rel=1e-9)
    assert (
        rows[11].perplexity < 3
        and 100 * rows[10].fair_perplexity < rows[11].fair_perplexity
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 0, 0, 1, 1, 2])))
        for _ in range(400)
    ]
    possible_texts = [""]
    for text in possible_texts:
        possible_texts += [
            f"{text} {word}"
            for word in ("a", "b", "unknown")
            if len(words_of(text)) < 7
        ]
    scores = score_documents(
        documents(spark, train_texts + possible_texts), F.col("doc_id") < 400
    )
    assert (
        0.999
        < scores.filter("doc_id >= 400").selectExpr("sum(pow(10, score))").first()[0]
        <= 1
    )


def test_model_beats_baseline_on_held_out_sample_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in brute_force.table(small_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 1
    )
    rows = sorted(score_with_language_model(spark, small_dir).collect())
    assert [row[:6] for row in rows] == [
        (doc_id, held_out[doc_id], *model.base_columns(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_training_set_empty_input_and_invalid_order(spark):
    assert score_documents(documents(spark, ["a b"]), F.lit(False)).collect() == [
        (0, 3, 0, 0, 0, 0, 1, 1)
    ]
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    with pytest.raises(ValueError, match="order"):
        score_documents(documents(spark, []), F.lit(True), order=0)
