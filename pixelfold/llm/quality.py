"""Remove per-host boilerplate lines and filter out documents with too little original content."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    map_slices,
    settle,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from pixelfold.llm.keysets import Contains, KeySet
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    NON_SPACE,
    build_byte_class_table,
    count_code_points,
    hash_rows,
    byte_class_mask,
    mix64,
    factorise_hashes,
    split_words,
    hash_ngrams,
)
from pixelfold.operators.joins import join_small_table

SYMBOL_BYTES = build_byte_class_table("#*$%&|<>")
REPEAT_WINDOW = 3
DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)

# Key for lines with no letters or digits. These are never removed, so it doubles as a sentinel for counting documents.
EMPTY_LINE_KEY = 0

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_removed_lines",
    "n_removed_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than ``max_line_docs`` and more than ``max_line_share`` of a host's
    documents. A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_share`` of its words are in repeated trigrams. It is flagged as ``depleted`` if the removed lines
    contain more than ``max_removed_share`` of its words.
    """

    max_line_docs: int = 5
    max_line_share: float = 0.01
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_removed_share: float = 0.5


DEFAULT_RULES = QualityRules()


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.values, lines.offsets.to_numpy().astype(np.int64)


def _line_keys(texts: pa.Array, hosts: pa.Array) -> RaggedArray:
    """Hash each line with its host, ignoring case, digit values, and ASCII whitespace and punctuation."""
    lines, offsets = _split_lines(pc.utf8_lower(texts))
    line_bytes = RaggedArray.from_arrow(lines)
    is_alnum = byte_class_mask(line_bytes.values, ALPHANUMERIC)
    content = np.frombuffer(
        line_bytes.values[is_alnum].tobytes().translate(DIGITS_TO_ZERO), np.uint8
    )
    normalised = RaggedArray(
        content,
        line_bytes.bounds
        - np.searchsorted(np.flatnonzero(~is_alnum), line_bytes.bounds),
    )
    keys = mix64(
        hash_rows(normalised)
        + np.repeat(hosts.to_numpy().view(np.uint64), np.diff(offsets))
    )
    return RaggedArray(np.where(normalised.sizes > 0, keys, EMPTY_LINE_KEY), offsets)


def _inputs(host: str | Column) -> list[Column]:
    return [sanitized_text(), F.xxhash64(host).alias("host")]


def find_frequent_lines(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``key``, ``docs`` and ``host_docs`` of each line that exceeds the frequency thresholds for its host.

    Exact duplicates count as one document, so copying a text does not turn it into boilerplate. Both aggregations
    combine map-side and the first is also keyed by document, so a hot host or line cannot skew a single task.
    """

    def explode_line_keys(texts, hosts):
        keys = _line_keys(texts, hosts)
        with_sentinels = np.insert(keys.values, keys.bounds[1:], EMPTY_LINE_KEY)
        keys = RaggedArray(
            with_sentinels, keys.bounds + np.arange(len(keys.bounds))
        ).distinct()
        doc_idx = keys.owners
        return (
            hosts.take(doc_idx),
            keys.values.view(np.int64),
            hash_rows(RaggedArray.from_arrow(texts)).view(np.int64)[doc_idx],
        )

    occurrences = map_slices(
        docs.select(*_inputs(host)),
        explode_line_keys,
        "host BIGINT, key BIGINT, document BIGINT",
    )
    doc_counts = (
        occurrences.distinct().groupBy("host", "key").agg(F.count("*").alias("docs"))
    )
    frequent = settle(doc_counts.filter(F.col("docs") > rules.max_line_docs))
    host_counts = frequent.filter(F.col("key") == EMPTY_LINE_KEY).select(
        "host", F.col("docs").alias("host_docs")
    )
    line_counts = join_small_table(
        frequent.filter(F.col("key") != EMPTY_LINE_KEY), host_counts, ["host"]
    )
    return line_counts.filter(
        F.col("docs") > rules.max_line_share * F.col("host_docs")
    ).drop("host")


def _dense_ids_per_text(hashes: RaggedArray) -> np.ndarray:
    """Assign a dense id to each distinct (text, hash) pair."""
    return factorise_hashes(
        hashes.values + hashes.owners.view(np.uint64) * GOLDEN_RATIO_64
    )[0]


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """How many words of each text lie in a window that the text has more than once."""
    hashes, is_complete = hash_ngrams(words, REPEAT_WINDOW)
    ngram_ids = _dense_ids_per_text(RaggedArray(hashes, words.bounds))
    starts = np.flatnonzero(is_complete & (np.bincount(ngram_ids)[ngram_ids] > 1))
    covered = np.zeros(len(hashes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.sums(covered)


def _compute_metrics(
    is_frequent: Contains, texts: pa.Array, hosts: pa.Array
) -> list[pa.Array]:
    """Return one struct per text with its ``QUALITY_METRICS`` and cleaned text (null if no line was removed)."""
    keys, (lines, _), text_bytes = (
        _line_keys(texts, hosts),
        _split_lines(texts),
        RaggedArray.from_arrow(texts),
    )
    line_words = split_words(lines).hashes()
    words = line_words.merged(keys.bounds)
    line_ids = _dense_ids_per_text(
        RaggedArray(hash_rows(RaggedArray.from_arrow(lines)), keys.bounds)
    )
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    removed = is_frequent(keys.values)
    metrics = [
        words.sizes,
        count_code_points(text_bytes)
        - text_bytes.sums(~byte_class_mask(text_bytes.values, NON_SPACE)),
        text_bytes.sums(byte_class_mask(text_bytes.values, SYMBOL_BYTES)),
        keys.sums(is_duplicate & (line_words.sizes > 0)),
        _count_repeated_words(words),
        keys.sums(removed),
        keys.sums(line_words.sizes * removed),
    ]
    offsets = pa.array(keys.keep(~removed).bounds, pa.int32())
    unchanged = pa.array(keys.sums(removed) == 0)
    clean_lines = pa.ListArray.from_arrays(
        offsets, lines.filter(~removed).cast(pa.string()), mask=unchanged
    )
    return [
        pa.StructArray.from_arrays(
            [*map(pa.array, metrics), pc.binary_join(clean_lines, "\n")],
            [*QUALITY_METRICS, "rest"],
        )
    ]


def _with_report(
    docs: DataFrame, report_col: str, host: str | Column, rules: QualityRules
) -> DataFrame:
    """Add a struct column with the fields described in ``assess_quality``."""
    fields = ", ".join(f"{metric}: BIGINT" for metric in QUALITY_METRICS)
    boilerplate = KeySet(find_frequent_lines(docs, host, rules))
    metrics_df = boilerplate.apply(
        docs,
        _inputs(host),
        _line_keys,
        _compute_metrics,
        f"{report_col} STRUCT<{fields}, rest: STRING>",
    )
    metrics = F.col(report_col)
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        metrics["n_repeat_words"] > rules.max_repeat_share * n_words
    )
    depleted = metrics["n_removed_words"] > rules.max_removed_share * n_words
    report = F.struct(
        *(metrics[metric].alias(metric) for metric in QUALITY_METRICS),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(metrics["rest"], F.col("text").cast("string")).alias("clean_text"),
    )
    return metrics_df.withColumn(report_col, report)


def assess_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns, the ``base_failed``, ``depleted`` and ``kept`` flags, and ``clean_text``.

    Words are split on ASCII whitespace and measured before boilerplate removal. ``word_chars`` counts their
    characters, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the same text.
    ``clean_text`` is the text without its host's frequent lines.

    A null text has no words and stays null. Null hosts are treated as one host. Duplicate rows get the same result
    and count as one document. Empty input returns an empty DataFrame.
    """
    report_col = unique_column_name(docs, "report")
    return with_struct_fields(
        _with_report(docs, report_col, host, rules), F.col(report_col)
    ).drop(report_col)


def filter_by_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns and boilerplate removed from ``text``."""
    report_col = unique_column_name(docs, "report")
    passed_df = _with_report(docs, report_col, host, rules).filter(
        F.col(report_col)["kept"]
    )
    return passed_df.withColumn("text", F.col(report_col)["clean_text"]).drop(
        report_col
    )
