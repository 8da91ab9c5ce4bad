"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz et al. 2004).

The lexicon contains the terms with mid-range document frequency. A fingerprint is a hash of a text's sorted distinct
lexicon terms, followed by the same hash for increasingly sparse random subsets of the lexicon. Hashes of dense subsets
match only for near-exact duplicates, while those of sparse subsets are often unchanged even by a large edit.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import SEED
from pixelfold.llm.batches import SLICE_BYTES, map_slices, settle, sanitized_text
from pixelfold.llm.keysets import Contains, KeySet
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.words import ALPHANUMERIC, normalise_texts, hash_rows, split_words

# Sentinel hash for a subset that contains none of the text's terms.
EMPTY_SUBSET_HASH = "0" * 16


def _term_hashes(texts: pa.Array) -> RaggedArray:
    """Return the sorted distinct hashes of each text's lower-cased alphanumeric tokens."""
    return split_words(normalise_texts(texts), ALPHANUMERIC).hashes().distinct()


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_docs: int = 2,
) -> KeySet:
    """Return the terms with ``min_idf <= ln(document count / document frequency) <= max_idf``, computed over all rows.

    Terms that occur in fewer than ``min_docs`` documents are also excluded. Regardless of corpus size, the lexicon has
    at most ``exp(max_idf)`` times as many terms as an average document. Duplicate rows are counted separately, and
    empty input produces an empty lexicon.
    """
    if not 0 <= min_idf <= max_idf:
        raise ValueError("the band must satisfy 0 <= min_idf <= max_idf")

    def count_terms(texts):
        terms, counts = np.unique(_term_hashes(texts).values, return_counts=True)
        return terms.view(np.int64), counts

    partial_counts = map_slices(
        docs.select(sanitized_text()),
        count_terms,
        "key BIGINT, docs BIGINT",
        2 * SLICE_BYTES,
    )
    doc_freqs = (
        partial_counts.groupBy("key")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_docs)
    )
    return KeySet(
        settle(
            doc_freqs.filter(
                F.log(docs.count() / F.col("docs")).between(min_idf, max_idf)
            )
        )
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: KeySet,
    columns: Mapping[str, str] | None = None,
    *,
    subsets: int = 32,
    sparsest: float = 1 / 1024,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one for each text-to-output column mapping in ``columns``.

    A fingerprint consists of ``subsets`` hashes of 16 hex digits, joined by hyphens. The first covers the whole lexicon
    and the last covers the fraction ``sparsest`` of it. Each fingerprint column has a companion column with the suffix
    ``_terms`` that counts the text's lexicon terms. Unrelated texts with few lexicon terms can collide, and all texts
    with none, including null and empty ones, share one fingerprint. All rows are preserved, identical texts have
    identical fingerprints, and empty input produces empty output.
    """
    columns = columns or {"text": "fingerprint"}
    if subsets < 1 or not 0 < sparsest <= 1:
        raise ValueError("there must be a subset, and sparsest must lie in (0, 1]")
    multipliers = np.random.PCG64(seed).random_raw(subsets) | np.uint64(1)
    thresholds = [
        np.uint64(int(fraction * 2**64) - 1)
        for fraction in np.geomspace(1, sparsest, subsets)
    ]

    def compute_fingerprints(in_lexicon: Contains, texts):
        terms = _term_hashes(texts)
        terms = terms.keep(in_lexicon(terms.values))
        hashes = np.zeros((len(texts), subsets), ">u8")
        for i, (multiplier, threshold) in enumerate(
            zip(multipliers, thresholds, strict=True)
        ):
            sampled_terms = terms.keep(terms.values * multiplier <= threshold)
            hashes[:, i] = np.where(
                sampled_terms.sizes > 0, hash_rows(sampled_terms), 0
            )
        return [row.tobytes().hex("-", 8) for row in hashes], terms.sizes

    return lexicon.apply(
        docs,
        [sanitized_text(name).alias(f"text_{i}") for i, name in enumerate(columns)],
        lambda *text_columns: _term_hashes(
            pc.binary_join_element_wise(
                *text_columns, pa.scalar(" ", text_columns[0].type)
            )
        ),
        lambda in_lexicon, *text_columns: [
            column
            for texts in text_columns
            for column in compute_fingerprints(in_lexicon, texts)
        ],
        ", ".join(
            f"`{name}` STRING, `{name}_terms` BIGINT" for name in columns.values()
        ),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes among subsets that are non-empty for either text, or 1 if none are."""
    matches = F.array_compact(
        F.zip_with(
            F.split(first, "-"),
            F.split(second, "-"),
            lambda left, right: F.when(
                (left != EMPTY_SUBSET_HASH) | (right != EMPTY_SUBSET_HASH),
                left == right,
            ),
        )
    )
    match_ratio = F.try_divide(
        F.size(F.filter(matches, lambda is_match: is_match)), F.size(matches)
    )
    return F.when(F.size(matches) == 0, 1.0).otherwise(match_ratio)
