"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

The vocabulary is searched with bit-sliced position indexes (see ``bit_slices``), one per *block* of words. A block
contains words of two consecutive lengths that match outside a *window* of positions, and covers the pairs whose first
difference is inside that window. The window starts as the whole word. An oversized block is split by dividing its
window into parts, each of which adds more letters to the blocking key. Every pair at edit distance 1 is therefore found
in exactly one block, however many words share a prefix or suffix, and the cost is linear in the vocabulary size rather
than quadratic.

Pairs are only materialised within a task, which outputs each word's neighbour count and most frequent neighbour.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import document_id, map_partitions, settle, sanitized_text
from pixelfold.llm.bit_slices import NO_LETTER, find_one_edit_pairs
from pixelfold.llm.lists import run_offsets
from pixelfold.operators.joins import join_small_table
from pixelfold.runtime import get_parallelism

# ASCII letters plus the Latin-1 range that contains the accented letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# A block is split if it exceeds this word count or window width. Single-position blocks are bounded by alphabet size.
BLOCK_WORDS = 4096
WINDOW_LETTERS = 32

# A window is normally split in two; a very wide one is split into at most this many parts.
MAX_PARTS = 16

# A word's window begins at ``start`` and spans ``width + extra`` letters; ``extra`` is 1 for a block's longer words.
ENTRY_COLUMNS = ["word", "n", "start", "width", "extra"]
BLOCK_KEY_COLUMNS = ["width", "head", "tail"]


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of the character class ``letters``, lowercasing A-Z.

    Null and empty texts produce no words. Duplicate rows and rows with a null id are processed like any other.
    """
    matches = F.regexp_extract_all(
        sanitized_text(), F.lit(f"{letters}{{{min_length},}}"), 0
    )
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_expr = (
        f"if(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return docs.select(document_id(), F.explode(matches).alias("run")).selectExpr(
        "doc_id", word_expr
    )


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` and its count ``n``, requiring ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single combined predicate is not pushed below the aggregation, which avoids recomputing the words for a filter.
    return word_counts.filter(
        F.when(F.length("word") >= min_length, F.col("n")) >= min_count
    )


def _with_block_key(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *ENTRY_COLUMNS,
        "left(word, start) AS head",
        "substring(word, start + width + extra + 1) AS tail",
    )


def _split_entries(entries: DataFrame) -> DataFrame:
    n_parts = f"int(least({MAX_PARTS}, greatest(2, ceil(width / {WINDOW_LETTERS}))))"
    part_start, part_end = (
        f"int(bigint(width) * {boundary} div {n_parts})"
        for boundary in ("part", "(part + 1)")
    )
    exploded = entries.selectExpr(
        *ENTRY_COLUMNS, f"explode(sequence(0, {n_parts} - 1)) AS part"
    )
    return exploded.selectExpr(
        "word",
        "n",
        f"start + {part_start} AS start",
        f"{part_end} - {part_start} AS width",
        "extra",
    )


def _blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return one entry per word and block. Each iteration processes only the blocks that are still oversized."""
    exploded = vocabulary.selectExpr(
        "word", "n", "0 AS start", "explode(array(0, 1)) AS extra"
    )
    entries = _with_block_key(
        exploded.selectExpr("*", "length(word) - extra AS width").filter("width >= 0")
    )
    finished = []
    is_oversized = (
        f"width > 1 AND count > if(width > {WINDOW_LETTERS}, 1, {block_words})"
    )
    while not (
        oversized_blocks := settle(
            entries.groupBy(BLOCK_KEY_COLUMNS).count().filter(is_oversized)
        )
    ).isEmpty():
        flagged = join_small_table(entries, oversized_blocks, BLOCK_KEY_COLUMNS, "left")
        finished.append(flagged.filter("count IS NULL").select(ENTRY_COLUMNS))
        entries = _with_block_key(
            settle(_split_entries(flagged.filter("count IS NOT NULL")))
        )
    # An entry whose window is still too wide is the only one in its block, so it can be dropped.
    return reduce(DataFrame.union, finished, entries.select(ENTRY_COLUMNS)).filter(
        f"width <= {WINDOW_LETTERS}"
    )


def _block_bounds(entries: pa.RecordBatch) -> np.ndarray:
    key_changes = (
        pc.not_equal(entries[name][1:], entries[name][:-1]).to_numpy(
            zero_copy_only=False
        )
        for name in BLOCK_KEY_COLUMNS
    )
    return np.flatnonzero(np.r_[True, reduce(np.logical_or, key_changes), True])


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that each batch has a single window width and ends on a block boundary."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        last_block_start = _block_bounds(entries)[-2]
        width_offsets = run_offsets(entries["width"][:last_block_start].to_numpy())
        yield from (
            entries[start:end] for start, end in zip(width_offsets, width_offsets[1:])
        )
        pending = [entries[last_block_start:]]
    yield from pending


def _block_neighbours(entries: pa.RecordBatch) -> list:
    """Return the ``word``, ``n_near``, ``best_n`` and ``best`` columns for entries with neighbours in their block."""
    n_entries = len(entries)
    width = entries["width"][0].as_py()
    windows = entries["window"]
    letters = np.full((n_entries, width + 1), NO_LETTER, np.int32)
    code_points = np.frombuffer(
        "".join(windows.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.int32
    )
    letters[np.arange(width + 1) < pc.utf8_length(windows).to_numpy()[:, None]] = (
        code_points
    )
    at_word_end = pc.binary_length(entries["tail"]).to_numpy() == 0

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    best_ranks = np.full(n_entries, n_entries)
    neighbour_counts = np.zeros(n_entries, np.int64)
    for pair in find_one_edit_pairs(letters, _block_bounds(entries), at_word_end):
        for source, target in pair, pair[::-1]:
            np.add.at(neighbour_counts, source, 1)
            np.minimum.at(best_ranks, source, ranks[target])
    matched = np.flatnonzero(neighbour_counts)
    best_indices = frequency_order[best_ranks[matched]]
    return [
        entries["word"].take(matched),
        neighbour_counts[matched],
        entries["n"].take(best_indices),
        entries["word"].take(best_indices),
    ]


def find_neighbours(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find the neighbours at edit distance 1 of each distinct word.

    Returns ``word``, ``n``, the neighbour count ``n_near``, and the most frequent neighbour ``best`` with its count
    ``best_n``. Ties are broken by code-point order. ``block_words`` affects only the query plan, not the result.
    """
    spark = vocabulary.sparkSession
    entries = _with_block_key(_blocks(vocabulary, block_words))
    # This stage is CPU-heavy per byte, so set the partition count explicitly to stop small partitions being coalesced.
    n_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_entries = entries.repartition(
        n_partitions, *BLOCK_KEY_COLUMNS
    ).sortWithinPartitions(*BLOCK_KEY_COLUMNS)
    block_neighbours = map_partitions(
        sorted_entries.selectExpr(
            *BLOCK_KEY_COLUMNS,
            "word",
            "n",
            "substring(word, start + 1, width + extra) AS window",
        ),
        lambda batches: map(_block_neighbours, _rebatch_by_block(batches)),
        "word STRING, n_near BIGINT, best_n BIGINT, best STRING",
    )
    best_neighbour_expr = (
        "min(struct(-best_n AS rank, best)) FILTER (WHERE n_near > 0) AS winner"
    )
    by_word = (
        vocabulary.select("word", "n")
        .unionByName(block_neighbours, allowMissingColumns=True)
        .groupBy("word")
    )
    aggregated = by_word.agg(
        *map(
            F.expr,
            ("max(n) AS n", "ifnull(sum(n_near), 0) AS n_near", best_neighbour_expr),
        )
    )
    return aggregated.selectExpr(
        "word", "n", "n_near", "winner.best", "-winner.rank AS best_n"
    )


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself has a form, using pointer jumping (path doubling)."""
    variants = words.filter("form IS NOT NULL")
    pointers = variants.selectExpr("word AS form", "form AS root").join(
        variants.select("form").distinct(), "form", "left_semi"
    )
    pointers = settle(pointers.withColumn("moved", F.lit(True)))
    while not pointers.filter("moved").isEmpty():
        next_hops = join_small_table(
            pointers,
            pointers.selectExpr("form AS root", "root AS further"),
            ["root"],
            "left",
        )
        pointers = settle(
            next_hops.selectExpr(
                "form", "ifnull(further, root) AS root", "further IS NOT NULL AS moved"
            )
        )
    return pointers.drop("moved")


def group_variants(
    vocabulary: DataFrame, ratio: float = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Group spelling variants, returning one row per ``word`` with ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Two words are neighbours if they differ by exactly one code point insertion, deletion or substitution. A word's
    form is its most frequent neighbour (ties broken by code-point order) if that neighbour is at least ``ratio`` times
    as frequent, and null otherwise. The root is the end of the chain of forms and identifies the word's group.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped. Words may have
    any length, other columns are ignored, and empty input gives an empty result.
    """
    if not ratio > 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    word_counts = vocabulary.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.sum("n").cast("long").alias("n")
    )
    neighbours = find_neighbours(
        settle(word_counts).filter("word IS NOT NULL AND n > 0"), block_words
    )
    is_variant = F.col("best_n") >= F.try_multiply("n", F.lit(ratio))
    with_forms = neighbours.withColumns(
        {
            "form": F.when(is_variant, F.col("best")),
            "form_n": F.when(is_variant, F.col("best_n")),
        }
    )
    words = settle(with_forms.drop("best", "best_n"))
    with_roots = join_small_table(words, _resolve_root_forms(words), ["form"], "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )
