"""Vectorised word shingling, MinHash LSH banding and exact Jaccard similarity for batches of texts."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelfold.llm.lists import RaggedArray, run_offsets
from pixelfold.llm.words import GOLDEN_RATIO_64, mix64, split_words, hash_ngrams

# Shingles in at least 1 / COMMON_ONE_IN of the sets are counted by matrix multiplication, PRODUCT_COLUMNS at a time.
COMMON_ONE_IN = 64
PRODUCT_COLUMNS = 2048


def shingle_sets(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's lower-cased word n-grams.

    A text with fewer than ``ngram_size`` words becomes a single shingle.
    """
    words = split_words(pc.utf8_lower(texts)).hashes()
    hashes, is_shingle = hash_ngrams(words, ngram_size)
    is_shingle[words.bounds[:-1][words.sizes > 0]] = True
    return RaggedArray(hashes, words.bounds).keep(is_shingle).distinct()


def choose_lsh_params(
    threshold: float, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return the (bands, rows) that minimise false positives while reaching ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def band_hashes(sets: RaggedArray, bands: int, rows: int, seed: int) -> RaggedArray:
    """Return one hash per band of ``rows`` MinHash values for each set. Different bands collide only by chance."""
    multipliers = (
        np.random.PCG64(seed).random_raw((bands, rows)) | np.uint64(1)
    ).astype(np.uint32)
    values = sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((bands, rows, sets.n_rows), np.uint64)
    for index, multiplier in np.ndenumerate(multipliers):
        minhashes[index][non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    hashes = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
    for row in range(rows):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + minhashes[:, row])
    return RaggedArray(
        hashes.T.ravel().view(np.int64), np.arange(sets.n_rows + 1) * bands
    )


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Values on the diagonal are undefined."""
    n_sets = sets.n_rows
    order = np.argsort(sets.values)
    postings = RaggedArray(sets.owners[order], run_offsets(sets.values[order]))
    is_shared = postings.sizes > 1
    is_common = is_shared & (postings.sizes * COMMON_ONE_IN >= n_sets)

    result = np.zeros((n_sets, n_sets), np.int32)
    rare = postings.take(np.flatnonzero(is_shared & ~is_common))
    positions = np.arange(len(rare.values))
    ends = np.repeat(rare.bounds[1:], rare.sizes)
    for offset in count(1):
        positions = positions[positions + offset < ends[positions]]
        if not len(positions):
            break
        np.add.at(
            result.ravel(),
            rare.values[positions] * n_sets + rare.values[positions + offset],
            np.int32(1),
        )
    result = result + result.T

    columns = np.flatnonzero(is_common)
    for start in range(0, len(columns), PRODUCT_COLUMNS):
        chunk = postings.take(columns[start : start + PRODUCT_COLUMNS])
        incidence = np.zeros((n_sets, chunk.n_rows), np.float32)
        incidence[chunk.values, chunk.owners] = 1
        result += (incidence @ incidence.T).astype(np.int32)
    return result


def jaccard_adjacency(sets: RaggedArray, threshold: float) -> np.ndarray:
    """Return the adjacency matrix of non-empty sets with Jaccard similarity >= ``threshold``, without self-loops."""
    intersections = pairwise_intersection_sizes(sets)
    sizes = sets.sizes.astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold


def is_near_pivot(
    sets: RaggedArray, pivots: RaggedArray, threshold: float
) -> np.ndarray:
    """Flag the sets close enough to their pivot that any two with the same pivot must meet the Jaccard threshold.

    If two sets lack m and m' of the pivot's p shingles and have e and e' extra ones, their intersection is at least
    p - m - m' and their union is at most p + e + e'. The ratio reaches the threshold t whenever m + t * e and
    m' + t * e' are both below (1 - t) * p / 2.
    """
    combined = sets.extended(pivots)
    interleaved = np.arange(2 * sets.n_rows).reshape(2, -1).T.ravel()
    union_sizes = (
        combined.take(interleaved)
        .merged(np.arange(0, 2 * sets.n_rows + 1, 2))
        .distinct()
        .sizes
    )
    distance = union_sizes - sets.sizes + threshold * (union_sizes - pivots.sizes)
    return 2 * distance + 1e-6 < (1 - threshold) * pivots.sizes


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return np.where(roots < 0, np.arange(len(adjacency)), roots)
