"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each order. The
weights depend on the token's context bucket, defined by the length and count of the longest observed context. They
are fitted by expectation-maximisation (EM) on a tuning fold of the training documents that is held out of the counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import SEED
from pixelfold.llm.batches import OutputSchema, document_id
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedCorpus,
    CorpusTotals,
    lag_tokens,
)
from pixelfold.llm.words import factorise_hashes

MAX_ORDER = 5

# Contexts of the same length are bucketed by the bit length of their count.
COUNT_BUCKETS = 64

# For fitting, tokens are pooled by quantising their estimates into this many log2 levels.
POOL_LEVELS = 20
LEVEL_BITS = 5

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, score_elsewhere DOUBLE"


def estimates(
    offsets: np.ndarray, counts: list[np.ndarray], totals: CorpusTotals, vocab_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's context bucket and its probability under the uniform distribution and each n-gram order.

    The vocabulary has one extra entry for all unknown words. A context's count equals that of the n-gram ending one
    token earlier, because every occurrence is followed by a token. ``totals.tokens`` may be a per-token array.
    """
    buckets = np.full(offsets[-1], COUNT_BUCKETS * (totals.tokens > 0), np.int32)
    probabilities = [
        np.broadcast_to(1 / (vocab_size + 1), offsets[-1]),
        counts[0] / np.maximum(totals.tokens, 1),
    ]
    for n in range(2, len(counts) + 1):
        context_counts = lag_tokens(RaggedArray(counts[n - 2], offsets), totals.docs)
        buckets = np.where(
            context_counts > 0, n * COUNT_BUCKETS + np.frexp(context_counts)[1], buckets
        )
        probabilities.append(counts[n - 1] / np.maximum(context_counts, 1))
    return buckets, probabilities


def uniform_weights(order: int) -> np.ndarray:
    """Return equal weights per bucket over the estimates whose context was observed.

    The other estimates are not valid distributions, so they get zero weight.
    """
    valid_mask = np.repeat(np.tri(order + 1), COUNT_BUCKETS, axis=0)
    return valid_mask / valid_mask.sum(axis=1, keepdims=True)


def maximise_likelihood(
    probabilities: np.ndarray, token_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit one bucket's weights by EM. The prior counts as one token, which keeps its non-zero weights positive."""
    weights = prior
    for _ in range(10_000):
        expected_counts = (
            weights * ((token_counts / (probabilities @ weights)) @ probabilities)
            + prior
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    return weights


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights of each bucket in parallel, using pooled estimates for all tokens in the tuning fold."""
    totals = corpus.retained
    vocab_size = corpus.vocabulary
    weights = uniform_weights(corpus.order)
    prob_cols = [f"p{n}" for n in range(corpus.order + 1)]

    def pool_estimates(block):
        buckets, probabilities = estimates(
            block.bounds, block.counts, totals, vocab_size
        )
        # The fit depends only on the ratios between a token's estimates.
        ratios = np.stack(probabilities)
        ratios /= ratios.max(axis=0)
        bin_keys = buckets.astype(np.int64)
        for ratio in ratios:
            bin_keys = bin_keys << LEVEL_BITS | np.where(
                ratio > 0, np.minimum(2 - np.frexp(ratio)[1], POOL_LEVELS), 0
            )
        bin_ids, unique_idx = factorise_hashes(bin_keys)
        return (
            buckets[unique_idx],
            bin_keys[unique_idx],
            np.bincount(bin_ids),
            *(np.bincount(bin_ids, row) for row in ratios),
        )

    output_schema = OutputSchema("bucket INT, weights ARRAY<DOUBLE>")

    def fit_bucket(bins: pa.Table) -> pa.Table:
        bucket = bins["bucket"][0].as_py()
        token_counts = bins["tokens"].to_numpy()
        means = np.column_stack(
            [bins[name].to_numpy() / token_counts for name in prob_cols]
        )
        return output_schema.table(
            [[bucket], [maximise_likelihood(means, token_counts, weights[bucket])]]
        )

    ddl = "bucket INT, cell BIGINT, tokens BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in prob_cols
    )
    sums = [F.sum(name).alias(name) for name in ("tokens", *prob_cols)]
    pooled = (
        corpus.map_blocks(pool_estimates, ddl, tuning=True)
        .groupBy("bucket", "cell")
        .agg(*sums)
    )
    for bucket, bucket_weights in (
        pooled.groupBy("bucket")
        .applyInArrow(fit_bucket, output_schema.schema)
        .collect()
    ):
        weights[bucket] = bucket_weights
    return weights


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    tuning_folds: int = 10,
    key_bits: int = 56,
    seed: int = SEED,
) -> DataFrame:
    """Train an n-gram model on the rows where ``is_training`` is true, and score every row.

    One in ``tuning_folds`` training documents, selected by id hash, is held out of the counts to fit the weights;
    scoring then uses the counts of all training documents. Each output row has ``doc_id``, ``n_tokens`` (including
    the end token), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a
    unigram model with add-0.1 smoothing), ``score`` (log10 probability under the n-gram model) and ``perplexity``.

    Training texts get optimistic scores because their own n-grams are in the counts. To rank all texts on one scale,
    use ``fair_perplexity``, the leave-one-out perplexity. It is very low only for texts duplicated in the corpus.

    A null or empty text is a single end token. Rows where ``is_training`` is null are scored but not trained on.
    Duplicate rows are each counted and scored. Buckets with no tuning tokens keep uniform weights. With no training
    rows, every token maps to the unknown word and has probability 1.
    """
    if not 1 <= order <= MAX_ORDER or tuning_folds < 2 or not 32 <= key_bits <= 64:
        raise ValueError(
            f"order must lie in 1..{MAX_ORDER} and key_bits in 32..64, with at least two tuning folds"
        )
    is_tuning = F.pmod(F.xxhash64(F.lit(seed), document_id()), F.lit(tuning_folds)) == 0
    role = F.when(
        is_training, F.when(is_tuning, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    corpus = CountedCorpus(docs, role, order, key_bits)
    totals = corpus.counted
    vocab_size = corpus.vocabulary
    weights = fit_weights(corpus)
    base_total = totals.tokens + BASE_PSEUDO_COUNT * (vocab_size + 1)

    def compute_log_probs(tokens, counts, train_totals):
        buckets, probabilities = estimates(
            tokens.bounds, counts, train_totals, vocab_size
        )
        interpolated = sum(
            weight.take(buckets) * estimate
            for weight, estimate in zip(weights.T, probabilities, strict=True)
        )
        return tokens.sums(np.log10(interpolated))

    def score_block(block):
        tokens = RaggedArray(block.counts[0], block.bounds)
        base_log_probs = np.log10((tokens.values + BASE_PSEUDO_COUNT) / base_total)
        scores = leave_one_out_scores = compute_log_probs(tokens, block.counts, totals)
        if block.role != UNSEEN:
            leave_one_out_totals = CorpusTotals(
                totals.docs - 1, np.repeat(totals.tokens - tokens.sizes, tokens.sizes)
            )
            leave_one_out_scores = compute_log_probs(
                tokens, block.counts_elsewhere(), leave_one_out_totals
            )
        return (
            block.doc_ids,
            tokens.sizes,
            tokens.sums(tokens.values > 0),
            tokens.sums(base_log_probs),
            scores,
            leave_one_out_scores,
        )

    return corpus.map_blocks(score_block, SCORES_SCHEMA).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
        F.expr("pow(10, -score_elsewhere / n_tokens) AS fair_perplexity"),
    )
