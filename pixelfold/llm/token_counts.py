"""Count tokens per document field or section, based on the tokenization of the whole document.

Encoding each section separately gives different tokens at its boundaries, and counts that do not sum to the document
total. Instead, each token's character span is joined to the sections it overlaps. Both sides of this interval join come
from the same document, so it runs as a merge within the task and tokens are never shuffled.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import WorkerCache, document_id, map_slices, sanitized_text
from pixelfold.llm.lists import RaggedArray, sizes_to_offsets, concat_ranges

# A token spanning several sections is assigned to the first, the last, or the largest overlap (the first on ties).
ALLOCATION_RULES = ("first", "last", "majority")

COUNTS_SCHEMA = (
    "doc_id BIGINT, section_no INT, section STRING, start BIGINT, end BIGINT, n_tokens BIGINT, n_crossing BIGINT,"
    " doc_tokens BIGINT"
)


def _make_sections_disjoint(sections: Iterable[tuple], length: int) -> list[tuple]:
    """Return (number, name, start, end) tuples in text order, clipped to the text and trimmed to remove overlaps."""
    valid_sections = [
        (start, number, end, name)
        for number, (name, start, end) in enumerate(sections)
        if start is not None
    ]
    result, cursor = [], 0
    for start, number, end, name in sorted(valid_sections):
        start = min(max(start, cursor), length)
        cursor = max(start, length if end is None else min(end, length))
        result.append((number, name, start, cursor))
    return result


def allocate_tokens(
    token_spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to sorted, disjoint, non-empty sections.

    Returns two counts per section: the tokens assigned to it, and the tokens it shares with another section.
    """
    section_indices = np.searchsorted(ends, token_spans[:, 0], side="right")
    n_overlaps = (
        np.searchsorted(starts, np.maximum(token_spans[:, 1], token_spans[:, 0] + 1))
        - section_indices
    )
    crossing = np.flatnonzero(n_overlaps > 1)
    candidates = RaggedArray(
        concat_ranges(section_indices[crossing], n_overlaps[crossing]),
        sizes_to_offsets(n_overlaps[crossing]),
    )
    spans = token_spans[crossing[candidates.owners]]
    overlap_lengths = np.minimum(spans[:, 1], ends[candidates.values]) - np.maximum(
        spans[:, 0], starts[candidates.values]
    )
    priority = {
        "first": -candidates.values,
        "last": candidates.values,
        "majority": overlap_lengths,
    }[rule]
    section_indices[crossing] = candidates.values[
        np.lexsort((-priority, candidates.owners))
    ][candidates.bounds[:-1]]
    return np.bincount(
        section_indices[n_overlaps > 0], minlength=len(starts)
    ), np.bincount(candidates.values, minlength=len(starts))


def count_section_tokens(
    docs: DataFrame,
    tokenizer: WorkerCache,
    sections: str | re.Pattern,
    rule: str = "majority",
) -> DataFrame:
    """Return one ``COUNTS_SCHEMA`` row per document and section. A document's ``n_tokens`` sum to ``doc_tokens``.

    ``sections`` is either the name of an array column of structs with ``name``, ``start`` and ``end`` (character
    offsets), or a regex where each match is a section named after the matching group. ``section_no`` is the index in
    that list. Overlapping characters belong to the section that starts first, with ties broken by list order. A null
    end means the end of the text; null sections and sections with a null start are ignored.

    Tokens outside all sections are counted in an extra row with a null section. A document without sections always has
    this row, with zero tokens if its text is null or empty. Input rows are not deduplicated, and empty input gives an
    empty result.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    input_columns = [sanitized_text(), document_id()]
    if isinstance(sections, str):
        section_structs = F.transform(
            sections,
            lambda section: F.struct(section["name"], section["start"], section["end"]),
        )
        input_columns.append(
            section_structs.cast(
                "ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT>>"
            ).alias("sections")
        )

    def extract_sections(texts, section_columns):
        if section_columns:
            return (
                [tuple(section.values()) for section in row or ()]
                for row in section_columns[0].to_pylist()
            )
        return (
            [(match.lastgroup, *match.span()) for match in sections.finditer(text)]
            for text in texts.to_pylist()
        )

    def count_tokens(texts, doc_ids, *section_columns):
        lengths = pc.utf8_length(texts).to_numpy()
        sections_by_doc = list(
            map(
                _make_sections_disjoint,
                extract_sections(texts, section_columns),
                lengths.tolist(),
            )
        )
        numbers, names, starts, ends = (
            [
                section[field]
                for doc_sections in sections_by_doc
                for section in doc_sections
            ]
            for field in range(4)
        )
        section_indices = RaggedArray(
            np.arange(len(numbers)),
            sizes_to_offsets([len(doc_sections) for doc_sections in sections_by_doc]),
        )
        starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)

        # Offset the spans as if the texts were concatenated, so that a single join covers the whole slice.
        doc_offsets = sizes_to_offsets(lengths + 1)[:-1]
        spans = tokenizer.get().spans(texts)
        token_spans = spans.values + np.repeat(doc_offsets, 2 * spans.sizes).reshape(
            -1, 2
        )
        non_empty = ends > starts
        shifts = doc_offsets[section_indices.owners]
        counts, crossing_counts = np.zeros((2, len(starts)), np.int64)
        counts[non_empty], crossing_counts[non_empty] = allocate_tokens(
            token_spans, (starts + shifts)[non_empty], (ends + shifts)[non_empty], rule
        )

        unassigned_counts = spans.sizes - section_indices.sums(counts)
        null_section_docs = np.flatnonzero(
            (unassigned_counts > 0) | (section_indices.sizes == 0)
        )
        doc_indices = np.concatenate([section_indices.owners, null_section_docs])
        nulls = [None] * len(null_section_docs)
        metadata_columns = (
            column + nulls
            for column in (numbers, names, starts.tolist(), ends.tolist())
        )
        count_columns = (
            np.concatenate([counts, unassigned_counts[null_section_docs]]),
            np.pad(crossing_counts, (0, len(null_section_docs))),
            spans.sizes[doc_indices],
        )
        return doc_ids.take(pa.array(doc_indices)), *metadata_columns, *count_columns

    return map_slices(docs.select(*input_columns), count_tokens, COUNTS_SCHEMA)
