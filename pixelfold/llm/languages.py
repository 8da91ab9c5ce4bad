"""Identify the languages of a document with a mixture model (based on Lui, Lau and Baldwin 2014).

Each language is a distribution over hashed byte n-grams of words, and each word is assumed to come from one language.
Expectation-maximisation estimates a document's language proportions. Languages are then selected greedily, in
descending order of proportion, while each one improves the log-likelihood by more than a penalty.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    SLICE_BYTES,
    WorkerCache,
    map_partitions,
    make_struct_udf,
    split_batches,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from pixelfold.llm.lists import RaggedArray, sizes_to_offsets, concat_ranges
from pixelfold.llm.words import (
    ALPHABETIC,
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    normalise_texts,
    factorise_hashes,
    sliding_window_values,
    split_words,
)
from pixelfold.runtime import collect_if_small

UNDETERMINED = "und"

# The model stores one float per bucket and language, which caps its size at 64 MB.
ORDERS = (2, 3, 4)
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256

# Longer runs of letters count as several words, so that scripts without spaces are not underweighted.
WORD_BYTES = 16

# Cap on a word's log-likelihood ratio between languages, so that an outlier such as a name cannot decide the result.
MAX_EVIDENCE = 8.0

# Texts over this size are aggregated into word counts, so that memory scales with vocabulary rather than length.
POOLED_BYTES = 2**16
ONLY_WORDS = bytes(
    byte if is_letter else ord(" ") for byte, is_letter in enumerate(ALPHABETIC)
)
WORD_END = re.compile(rb"[^a-z\x80-\xff]|\Z")

# Each word takes a few hundred bytes until it is scored, so a chunk is flushed at about this many distinct words.
POOL_WORDS = 2**18

# Expectation-maximisation has converged for a text once an iteration improves its log-likelihood by less than this.
TOLERANCE = 0.01

PREDICTION = (
    "lang_pred STRING, score DOUBLE, mixture ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"
)


class LanguageModel(NamedTuple):
    """``log_probs[language, bucket]`` is the log-probability of a bucket's n-grams; the last bucket is zero padding."""

    languages: list[str]
    log_probs: np.ndarray


def _iter_chunk_word_counts(text: pa.Scalar) -> Iterator[Counter]:
    """Yield the word counts for each chunk of a text."""
    content = memoryview(text.as_buffer()).cast("B")
    word_counts = Counter()
    start = 0
    while start < len(content):
        end = WORD_END.search(content, start + POOLED_BYTES).start()
        word_counts.update(bytes(content[start:end]).translate(ONLY_WORDS).split())
        start = end
        if len(word_counts) >= POOL_WORDS or (word_counts and end == len(content)):
            yield word_counts
            word_counts = Counter()


def _iter_vocabularies(
    texts: pa.Array,
) -> Iterator[tuple[slice, RaggedArray, np.ndarray, RaggedArray]]:
    """Yield the row slice and ``_build_vocabulary`` result for each run of short texts or long-text chunk, in order.

    A chunk lists each distinct word once with its count, so sums over its words are unchanged.
    """
    texts, next_row = normalise_texts(texts), 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > POOLED_BYTES
    ).tolist():
        if next_row < row:
            yield slice(next_row, row), *_build_vocabulary(texts[next_row:row])
        next_row = row + 1
        for counts in _iter_chunk_word_counts(texts[row]):
            yield slice(row, next_row), *_build_vocabulary(
                pa.array([b" ".join(counts).decode()]), list(counts.values())
            )
    if next_row < len(texts):
        yield slice(next_row, len(texts)), *_build_vocabulary(texts[next_row:])


def _build_vocabulary(
    texts: pa.Array, counts: Sequence[int] | int = 1
) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
    """Return the word ids of each text, the count for each word, and the space-padded bytes for each word id."""
    words = split_words(texts, ALPHABETIC)
    word_counts = np.full(len(words.starts), counts, np.float32)
    word_ids, unique_indices = factorise_hashes(words.hashes().values)
    starts = words.starts[unique_indices] - 1
    sizes = words.ends[unique_indices] + 1 - starts
    vocab = RaggedArray(
        words.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )
    vocab.values[vocab.bounds[:-1]] = vocab.values[vocab.bounds[1:] - 1] = ord(" ")
    return RaggedArray(word_ids, words.bounds), word_counts, vocab


def _buckets(vocab: RaggedArray) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield the hash bucket of the n-gram at each byte offset, for each n-gram order.

    N-grams that cross a word boundary get the padding bucket. Results come in bounded chunks, with their word slice.
    """
    for start in range(0, len(vocab.values), SLICE_BYTES):
        size = min(SLICE_BYTES, len(vocab.values) - start)
        first, last = (
            np.searchsorted(vocab.bounds, [start, start + size - 1], "right") - 1
        )
        bounds = vocab.bounds[first : last + 2] - start
        ngrams = sliding_window_values(
            vocab.values[start : start + size + max(ORDERS)], "<u8"
        )[:size].copy()
        buckets = (
            (ngrams & LOW_BYTE_MASKS[ORDERS, None]) * GOLDEN_RATIO_64
            >> (64 - BUCKET_BITS)
        ).view(np.int64)
        for order, order_buckets in zip(ORDERS, buckets):
            invalid_starts = bounds[1:, None] - np.arange(1, order)
            order_buckets[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < size)]
            ] = BUCKETS
        yield slice(first, last + 1), RaggedArray(buckets, bounds.clip(0, size))


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(BUCKETS + 1)
    for _, words, word_counts, vocab in _iter_vocabularies(texts):
        occurrences = np.bincount(words.values, word_counts)
        for word_slice, buckets in _buckets(vocab):
            weights = np.repeat(occurrences[word_slice], buckets.sizes)
            counts += sum(
                np.bincount(order_buckets, weights, BUCKETS + 1)
                for order_buckets in buckets.values
            )
    return counts[:BUCKETS]


def train_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train a model on the n-gram counts of rows with a non-null ``lang``. With no such rows, it has no languages.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly, so that an unseen n-gram has the
    same probability regardless of how much training text a language has. Duplicate rows are counted each time.
    """
    labelled = docs.select(sanitized_text(), F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_rows = collect_if_small(labelled.select("lang").distinct(), MAX_LANGUAGES)
    if lang_rows is None:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    names = sorted(row.lang for row in lang_rows)

    def count_partition_ngrams(batches):
        counts = np.zeros((len(names), BUCKETS))
        for batch in split_batches(batches, 2 * SLICE_BYTES):
            for name in pc.unique(batch["lang"]):
                counts[names.index(name.as_py())] += _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], name))
                )
        cells = np.flatnonzero(counts)
        yield cells, counts.ravel()[cells]

    partial_counts = map_partitions(
        labelled, count_partition_ngrams, "cell INT, grams DOUBLE"
    )
    cells, totals = partial_counts.groupBy("cell").agg(F.sum("grams")).toArrow().columns
    counts = np.zeros((len(names), BUCKETS))
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - smoothing) * probs + smoothing / BUCKETS).astype(np.float32)
    return LanguageModel(
        [names[index] for index in observed], np.pad(log_probs, ((0, 0), (0, 1)))
    )


def _spelling_likelihoods(
    vocab: RaggedArray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.zeros((len(log_probs), vocab.n_rows), np.float32)
    for word_slice, buckets in _buckets(vocab):
        for lang_scores, lang_log_probs in zip(scores, log_probs):
            lang_scores[word_slice] += buckets.sums(
                sum(map(lang_log_probs.take, buckets.values))
            )
    weights = np.ceil((vocab.sizes - 2) / WORD_BYTES).astype(np.float32)
    scores -= scores.max(axis=0)
    scores /= len(ORDERS) * weights
    return weights, np.exp(np.maximum(scores, -MAX_EVIDENCE, out=scores), out=scores)


def _word_likelihoods(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word weights, and each word's likelihood per language relative to its most likely one."""
    sizes, chunks = np.zeros(len(texts), np.int64), []
    for rows, words, word_counts, vocab in _iter_vocabularies(texts):
        weights, likelihoods = _spelling_likelihoods(vocab, log_probs)
        chunks.append(
            (
                weights[words.values] * word_counts,
                likelihoods.take(words.values, axis=1),
            )
        )
        sizes[rows] += words.sizes
    weights, likelihoods = (np.concatenate(column, axis=-1) for column in zip(*chunks))
    return RaggedArray(weights, sizes_to_offsets(sizes)), likelihoods


def fit_mixtures(
    words: RaggedArray,
    likelihoods: np.ndarray,
    iterations: int,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a batch of texts. Returns ``shares[language, text]`` and log-likelihoods."""
    shares = np.full((len(likelihoods), words.n_rows), 1 / len(likelihoods), np.float32)
    log_likelihoods = np.full(words.n_rows, -np.inf)
    active = np.arange(words.n_rows)
    for step in range(iterations + 1):
        joint = np.repeat(shares[:, active], words.sizes, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        log_likelihood = words.sums(words.values * np.log(marginal).astype(float))
        improving, log_likelihoods[active] = (
            log_likelihood - log_likelihoods[active] > tolerance,
            log_likelihood,
        )
        if step == iterations or not improving.any():
            break
        joint *= words.values / marginal
        shares[:, active[improving]] = (words.sums(joint) / words.sums(words.values))[
            :, improving
        ]
        if not improving.all():
            likelihoods = likelihoods.compress(
                np.repeat(improving, words.sizes), axis=1
            )
            words = words.take(np.flatnonzero(improving))
            active = active[improving]
    return shares, log_likelihoods


def select_mixtures(
    words: RaggedArray,
    likelihoods: np.ndarray,
    iterations: int,
    penalty: float,
    word_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares over all languages, and over its selected languages only (zero for the rest)."""
    all_shares, _ = fit_mixtures(words, likelihoods, iterations)
    ranking = np.argsort(-all_shares, axis=0, kind="stable")
    lengths = words.sums(words.values)
    min_gain = penalty + np.log(lengths) / 2 + word_penalty * lengths
    selected_shares = np.zeros_like(all_shares)
    best_scores = np.full(words.n_rows, -np.inf)
    active = np.arange(words.n_rows)
    for n_langs in range(1, len(all_shares) + 1):
        active_words, candidates = words.take(active), ranking[:n_langs, active]
        indices = concat_ranges(words.bounds[active], active_words.sizes)
        candidate_likelihoods = np.array(
            [
                likelihoods[np.repeat(lang, active_words.sizes), indices]
                for lang in candidates
            ]
        )
        shares, scores = fit_mixtures(
            active_words, candidate_likelihoods, iterations if n_langs > 1 else 0
        )
        improved = scores - best_scores[active] > min_gain[active]
        active = active[improved]
        if not len(active):
            break
        selected_shares[candidates[:, improved], active], best_scores[active] = (
            shares[:, improved],
            scores[improved],
        )
    return all_shares, selected_shares


def _prediction_columns(
    names: Sequence[str],
    is_scored: np.ndarray,
    all_shares: np.ndarray,
    selected_shares: np.ndarray,
) -> list:
    """Build the ``PREDICTION`` columns for all texts from the shares of the scored ones."""
    labels = pa.array([*names, UNDETERMINED])
    text_indices, lang_indices = np.nonzero(selected_shares.T)
    lang_indices = lang_indices[
        np.lexsort((-selected_shares[lang_indices, text_indices], text_indices))
    ]
    shares = (
        np.minimum(selected_shares[lang_indices, text_indices], 1)
        .astype(float)
        .round(6)
    )
    bounds = sizes_to_offsets(
        np.bincount(np.flatnonzero(is_scored)[text_indices], minlength=len(is_scored))
    )
    top_langs = np.full(len(is_scored), len(names))
    scores = np.zeros(len(is_scored))
    top_langs[is_scored] = lang_indices[bounds[:-1][is_scored]]
    scores[is_scored] = np.minimum(
        all_shares[top_langs[is_scored], np.arange(all_shares.shape[1])], 1
    )
    components = pa.StructArray.from_arrays(
        [labels.take(lang_indices), pa.array(shares)], ["lang", "share"]
    )
    return [
        labels.take(top_langs),
        scores.round(6),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), components),
    ]


def _prediction_struct(
    docs: DataFrame,
    model: LanguageModel,
    iterations: int = 500,
    penalty: float = 4.0,
    word_penalty: float = 0.05,
) -> Column:
    cached_model = WorkerCache(docs.sparkSession, LanguageModel, *model)

    def predict(texts):
        names, log_probs = cached_model.get()
        is_scored = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(names)
        all_shares = selected_shares = np.zeros((len(names), 0))
        if is_scored.any():
            words, likelihoods = _word_likelihoods(texts.filter(is_scored), log_probs)
            all_shares, selected_shares = select_mixtures(
                words, likelihoods, iterations, penalty, word_penalty
            )
        return _prediction_columns(names, is_scored, all_shares, selected_shares)

    # Memory scales with words times languages, so use smaller slices for models with more languages.
    return make_struct_udf(
        predict, PREDICTION, 4 * SLICE_BYTES // max(4, len(model.languages))
    )(sanitized_text())


def identify_languages(docs: DataFrame, model: LanguageModel, **options) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` columns, computed from each row's text only.

    ``mixture`` lists the selected languages by descending share, with ties broken by name, and ``lang_pred`` is the
    first of them. ``score`` is that language's share before any language is pruned. Null texts, texts without letters,
    and all texts if the model has no languages, get ``und``, 0 and an empty mixture.

    ``options`` set the maximum expectation-maximisation ``iterations`` and the log-likelihood gain required to add a
    language, which is ``penalty + ln(n) / 2 + word_penalty * n`` for n words. Duplicate rows get the same result, and
    empty input gives empty output. Long texts are not truncated, and use about 20 bytes per language for each distinct
    word in each chunk.
    """
    return with_struct_fields(docs, _prediction_struct(docs, model, **options))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    **options,
) -> DataFrame:
    """Return the rows, unchanged, whose dominant language is in ``wanted`` (by default, any language in the model).

    Null texts and texts without letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "prediction")
    prediction = F.col(temp_col)
    wanted = list(model.languages if wanted is None else wanted)
    accepted = (
        (F.size(prediction["mixture"]) > 0)
        & prediction["lang_pred"].isin(wanted)
        & (prediction["score"] >= min_score)
    )
    return (
        docs.withColumn(temp_col, _prediction_struct(docs, model, **options))
        .filter(accepted)
        .drop(temp_col)
    )
