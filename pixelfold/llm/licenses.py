"""Detect the licences declared in documents and classify how they restrict reuse.

A single Aho-Corasick automaton finds all notice phrases and SPDX tags in one pass over a text's words, ignoring case,
punctuation, comment markers and line breaks. The tag expressions and notices are then combined into one expression per
document, which is parsed and evaluated (see ``license_terms``).

No shuffle is required. Texts of any length are scanned in 1 MiB windows, using under 100 bytes per match.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, filterfalse, pairwise
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    WorkerCache,
    make_struct_udf,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from pixelfold.llm.license_terms import (
    ALL_RIGHTS_RESERVED,
    DEFAULT_LICENSE_LEVELS,
    SYMBOLS,
    RestrictionLevel,
    evaluate,
    read_tokens,
    to_postfix,
)
from pixelfold.llm.lists import RaggedArray

# Common licence notice phrases, mapped to their licence labels.
NOTICES = {
    "under the MIT license": "mit",
    "under the MIT licence": "mit",
    "terms of the MIT license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Apache License, Version 2": "apache-2",
    "Apache License 2.0": "apache-2",
    "Apache 2.0 license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "BSD 2-Clause License": "bsd-2-clause",
    "BSD 3-Clause License": "bsd-3-clause",
    "under the ISC license": "isc",
    "Boost Software License": "bsl-1",
    "Mozilla Public License": "mpl",
    "Mozilla Public License, v. 2.0": "mpl-2",
    "Mozilla Public License, version 2.0": "mpl-2",
    "Eclipse Public License": "epl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "GNU General Public License": "gpl",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "GNU General Public License as published by the Free Software Foundation, either version 2": "gpl-2",
    "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
    "GPLv2": "gpl-2",
    "GPLv3": "gpl-3",
    "CC BY 3.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "CC0 1.0": "cc0",
    "Creative Commons Attribution 3.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": ALL_RIGHTS_RESERVED,
}

TAG = "SPDX-License-Identifier"
AFTER_TAG = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
MALFORMED_TAG = "malformed-tag"

# Two notices are alternatives if the gap between them contains "or" and otherwise only version numbers or these words.
CHOICE_WORDS = set(b"or a at license licence of option terms the under your".split())
CHOICE_GAP = 12

# Size limit for the phrases, which are broadcast so that each worker can build its own automaton.
MAX_PHRASE_BYTES = 2**22

WINDOW_BYTES = 2**20

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
FOLD = bytes(
    b if b > 127 or chr(b) in string.ascii_letters + string.digits else ord(" ")
    for b in range(256)
).lower()

REPORT = (
    "n_words BIGINT,"
    " notices ARRAY<STRUCT<phrase: STRING, label: STRING, places: BIGINT, first_word: BIGINT, last_word: BIGINT>>,"
    " labels ARRAY<STRING>, expression STRING, terms STRING, score DOUBLE"
)


class Match(NamedTuple):
    """A phrase match spanning words ``[start, end)`` and ending at byte ``offset``. SPDX tags have no label."""

    start: int
    end: int
    offset: int
    phrase: str
    label: str | None


class Matches(Sequence):
    """Matches in one text, sorted by start and then longest first. Each is stored as four integers until accessed."""

    def __init__(self, hits: np.ndarray, phrases: Sequence[tuple[str, str | None]]):
        self._places, self._phrases = hits, phrases

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int) -> Match:
        start, end, offset, phrase_id = self._places[index].tolist()
        return Match(start, end, offset, *self._phrases[phrase_id])


class Scanner(NamedTuple):
    """An automaton that emits phrase ids, plus the word count, normalised text and label for each id."""

    automaton: ahocorasick.Automaton
    lengths: np.ndarray
    phrases: list[tuple[str, str | None]]


def _build_scanner(notices: Mapping[str, str]) -> Scanner:
    """Build a scanner over bytes decoded as Latin-1. Phrases are padded with spaces to match whole words only."""
    automaton = ahocorasick.Automaton()
    lengths = []
    phrases = []
    for phrase, label in {**notices, TAG: None}.items():
        words = phrase.encode().translate(FOLD).split()
        normalised = b" ".join(words)
        automaton.add_word(f" {normalised.decode('latin-1')} ", len(phrases))
        lengths.append(len(words))
        phrases.append((normalised.decode(), label))
    automaton.make_automaton()
    return Scanner(automaton, np.array(lengths), phrases)


def _find_matches(
    scanner: Scanner, texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the concatenated texts, returning their word offsets and each hit's start, end, offset and phrase id."""
    search = scanner.automaton.iter(" ")
    next(search, None)
    hits = [np.empty((0, 4), np.int64)]
    word_offsets = np.zeros_like(texts.bounds)
    n_words = 0
    stream_offset = 1
    in_word = False
    for window_start in range(0, len(texts.values), WINDOW_BYTES):
        normalised = np.frombuffer(
            texts.values[window_start : window_start + WINDOW_BYTES]
            .tobytes()
            .translate(FOLD),
            np.uint8,
        )
        is_word_byte = normalised != ord(" ")
        follows_word = np.r_[in_word, is_word_byte[:-1]]
        word_ends = np.flatnonzero(follows_word & ~is_word_byte) + window_start
        stream = normalised[is_word_byte | follows_word]
        search.set(stream.tobytes().decode("latin-1"))
        positions, phrase_ids = np.fromiter(search, (np.int64, 2)).T
        if len(positions):
            last_word_indices = np.searchsorted(
                np.flatnonzero(stream == ord(" ")), positions - stream_offset
            )
            ends = n_words + last_word_indices + 1
            hits.append(
                np.column_stack(
                    [
                        ends - scanner.lengths[phrase_ids],
                        ends,
                        word_ends[last_word_indices],
                        phrase_ids,
                    ]
                )
            )
        word_offsets += np.searchsorted(word_ends, texts.bounds)
        n_words = n_words + len(word_ends)
        stream_offset = stream_offset + len(stream)
        in_word = is_word_byte[-1]
    return word_offsets, np.concatenate(hits)


def _find(
    scanner: Scanner, texts: RaggedArray
) -> tuple[np.ndarray, dict[int, Sequence[Match]]]:
    """Return each text's word count and the matches keyed by row index. Every text must end in a space."""
    (word_offsets, hits), matches = _find_matches(scanner, texts), defaultdict(tuple)
    hit_offsets = np.searchsorted(hits[:, 2], texts.bounds)
    for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
        row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
        row_hits -= word_offsets[row], word_offsets[row], texts.bounds[row], 0
        order = np.lexsort((-row_hits[:, 1], row_hits[:, 0]))
        # Drop false matches that begin in a previous text; their negative starts sort first.
        matches[row] = Matches(
            row_hits[order[np.count_nonzero(row_hits[:, 0] < 0) :]], scanner.phrases
        )
    return np.diff(word_offsets), matches


def _parse_tag_expressions(
    text: memoryview, tags: Iterable[Match]
) -> Iterator[tuple[str, ...]]:
    """Yield the tokens of each SPDX tag's expression. A tag without ``:`` or ``=`` is only a mention and is skipped."""
    for start, end in pairwise(chain((tag.offset for tag in tags), [len(text)])):
        if separator := AFTER_TAG.match(text, start):
            tokens = tuple(read_tokens(text[:end], separator.end()))
            try:
                to_postfix(tokens)
            except ValueError:
                tokens = (MALFORMED_TAG,)
            yield tokens


def _are_alternatives(text: memoryview, first: Match, second: Match) -> bool:
    if not 0 < (gap := second.start - first.end) <= CHOICE_GAP:
        return False
    gap_words = bytes(text[first.offset : second.offset]).translate(FOLD).split()[:gap]
    return b"or" in gap_words and all(
        word in CHOICE_WORDS or word.isdigit() for word in gap_words
    )


def _group_alternatives(
    text: memoryview, notices: Iterable[Match]
) -> Iterator[Iterable[str]]:
    """Yield the labels of each standalone notice or run of alternatives, skipping matches nested in a longer one."""
    alternatives, previous = {}, None
    for notice in notices:
        if previous is None or notice.end > previous.end:
            if previous and not _are_alternatives(text, previous, notice):
                yield alternatives
                alternatives = {}
            alternatives[notice.label] = previous = notice
    if alternatives:
        yield alternatives


def _notice_expressions(
    text: memoryview, notices: Iterable[Match]
) -> Iterator[tuple[str, ...]]:
    """Return the tokens of an OR expression for each distinct group of alternatives."""
    distinct_groups = dict.fromkeys(map(tuple, _group_alternatives(text, notices)))
    return (
        tuple(chain.from_iterable(("OR", label) for label in group))[1:]
        for group in distinct_groups
    )


def _build_license_expression(
    text: memoryview, tags: Iterable[Match], notices: Iterable[Match]
) -> list[str]:
    """Combine a text's tags and notices into a single tokenized licence expression."""
    clauses = dict.fromkeys(_parse_tag_expressions(text, tags))
    declared = {"OR", *chain.from_iterable(clauses)}
    clauses |= dict.fromkeys(
        clause
        for clause in _notice_expressions(text, notices)
        if not declared.issuperset(clause)
    )
    if len(clauses) > 1:
        clauses.pop((ALL_RIGHTS_RESERVED,), None)
    parenthesised = (
        ("(", *clause, ")") if "OR" in clause and len(clauses) > 1 else clause
        for clause in clauses
    )
    return [token for clause in parenthesised for token in ("AND", *clause)][1:]


def _classify_licenses(
    text: memoryview, matches: Sequence[Match], license_levels: Mapping[str, int]
) -> tuple:
    """Compute all ``REPORT`` fields except ``n_words`` for one text."""
    is_notice, notice_stats = attrgetter("label"), {}
    for notice in filter(is_notice, matches):
        n_occurrences, first_start, _ = notice_stats.get(
            (notice.phrase, notice.label), (0, notice.start, None)
        )
        notice_stats[notice.phrase, notice.label] = (
            n_occurrences + 1,
            first_start,
            notice.start,
        )
    tokens = _build_license_expression(
        text, filterfalse(is_notice, matches), filter(is_notice, matches)
    )
    level = (
        evaluate(to_postfix(tokens), license_levels)
        if tokens
        else RestrictionLevel.UNSTATED
    )
    labels = {
        token
        for previous, token in pairwise(["(", *tokens])
        if token not in SYMBOLS and previous != "WITH"
    }
    return (
        [(*key, *stats) for key, stats in sorted(notice_stats.items())],
        sorted(labels.union(label for _, label in notice_stats)),
        " ".join(tokens).replace("( ", "(").replace(" )", ")") or None,
        level.name.lower(),
        level / RestrictionLevel.RESERVED,
    )


def _report_struct(
    docs: DataFrame, notices: Mapping[str, str], terms: Mapping[str, RestrictionLevel]
) -> Column:
    if not all(phrase.encode().translate(FOLD).strip() for phrase in notices) or {
        "",
        *SYMBOLS,
    } & {*notices.values()}:
        raise ValueError("every notice needs a word, and a label that is no operator")
    if (
        sum(len(text.encode()) for text in (*notices, *notices.values(), *terms))
        > MAX_PHRASE_BYTES
    ):
        raise ValueError(
            f"the notices and labels take more than {MAX_PHRASE_BYTES} bytes"
        )
    scanner_cache = WorkerCache(docs.sparkSession, _build_scanner, dict(notices))
    license_levels = dict(terms)

    def scan_batch(texts):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = RaggedArray.from_arrow(
            pc.binary_join_element_wise(texts, empty, space)
        )
        n_words, matches = _find(scanner_cache.get(), padded)
        reports = [_classify_licenses(memoryview(b""), [], license_levels)] * len(texts)
        for row, row_matches in matches.items():
            reports[row] = _classify_licenses(
                padded.values[padded.bounds[row] : padded.bounds[row + 1]].data,
                row_matches,
                license_levels,
            )
        return n_words, *zip(*reports)

    return make_struct_udf(scan_batch, REPORT)(sanitized_text())


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    terms: Mapping[str, RestrictionLevel] = DEFAULT_LICENSE_LEVELS,
) -> DataFrame:
    """Scan each document for licences and add the ``REPORT`` columns.

    Words are runs of ASCII alphanumeric or non-ASCII characters, indexed from 0. ``notices`` lists each matched phrase
    with its occurrence count and its first and last start positions; ``labels`` holds the sorted, distinct licences
    from notices and tags.

    ``expression`` combines all declared licences with AND. A notice is omitted if a tag already names its licence, and
    "all rights reserved" applies only if nothing else is declared. An unparseable tag becomes the unknown licence
    ``malformed-tag``. ``terms`` is the name of the expression's ``RestrictionLevel``, and ``score`` is that level
    scaled from 0 to 1.

    Texts that declare no licence, including null or empty ones, get a null expression and a score of 0. Rows are
    processed independently, so duplicates get identical results. Empty input produces empty output.
    """
    return with_struct_fields(docs, _report_struct(docs, notices, terms))


def filter_by_license(
    docs: DataFrame,
    max_level: RestrictionLevel = RestrictionLevel.PERMISSIVE,
    include_unstated: bool = True,
    notices: Mapping[str, str] = NOTICES,
    terms: Mapping[str, RestrictionLevel] = DEFAULT_LICENSE_LEVELS,
) -> DataFrame:
    """Return rows no more restricted than ``max_level``, unchanged; ``include_unstated`` keeps unlicensed rows."""
    report_col = unique_column_name(docs, "report")
    allowed_levels = [
        level.name.lower()
        for level in RestrictionLevel
        if level <= max_level
        and (include_unstated or level > RestrictionLevel.UNSTATED)
    ]
    return (
        docs.withColumn(report_col, _report_struct(docs, notices, terms))
        .filter(F.col(report_col)["terms"].isin(allowed_levels))
        .drop(report_col)
    )
