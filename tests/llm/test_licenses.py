"""Test license scanning against a word-by-word reference search and Python's parser. All notices are synthetic."""

import re
import string
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelfold.llm import licenses
from pixelfold.llm.license_terms import (
    DEFAULT_LICENSE_LEVELS,
    RestrictionLevel,
    evaluate,
    label_of,
    read_tokens,
    to_postfix,
)
from pixelfold.llm.licenses import filter_by_license, scan_licenses
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.queries import scan_for_licenses
from tests import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

STATEMENTS = {
    "// SPDX-License-Identifier: MIT": ("mit", "permissive"),
    "/* SPDX-License-Identifier: GPL-3.0-or-later OR Apache-2.0 */": (
        "gpl-3 OR apache-2",
        "permissive",
    ),
    "spdx-license-identifier: mit or isc and gpl-2.0+\nand more": (
        "mit OR isc AND gpl-2",
        "permissive",
    ),
    "<!-- SPDX-License-Identifier: (MIT OR ISC) AND GPL-2.0-->": (
        "(mit OR isc) AND gpl-2",
        "copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": (
        "gpl-2 WITH linux-syscall-note",
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0 WITH Home-made": (
        "gpl-2 WITH home-made",
        "copyleft",
    ),
    '"SPDX-License-Identifier": "CC0-1.0"': ("cc0", "public_domain"),
    "SPDX-License-Identifier: LicenseRef-ours see the file": (
        "licenseref-ours",
        "unknown",
    ),
    "The code (SPDX-License-Identifier: MIT) and its manual": ("mit", "permissive"),
    "(SPDX-License-Identifier: (GPL-2.0 OR MPL-2.0))": (
        "(gpl-2 OR mpl-2)",
        "weak_copyleft",
    ),
    "(SPDX-License-Identifier: MIT OR)": ("malformed-tag", "unknown"),
    "SPDX-License-Identifier: (MIT OR": ("malformed-tag", "unknown"),
    "SPDX-License-Identifier:\nMIT": ("malformed-tag", "unknown"),
    "Put an SPDX license identifier in each file.": (None, "unstated"),
    "SPDX-License-Identifier: MIT OR GPL-3.0\nGNU General Public License, version 3": (
        "mit OR gpl-3",
        "permissive",
    ),
    "SPDX-License-Identifier: MIT OR ISC\nPhotos: CC BY-NC-SA": (
        "(mit OR isc) AND cc-by-nc-sa",
        "restricted",
    ),
    "Under the Apache License, Version 2.0, or, at your option, the GPLv3.": (
        "apache-2 OR gpl-3",
        "permissive",
    ),
    "Code: GPLv2 or later. The fonts are under the MIT license.": (
        "gpl-2 AND mit",
        "copyleft",
    ),
    "All rights reserved.\n * Redistribution and use in source\n * and binary forms": (
        "bsd",
        "permissive",
    ),
    "All rights reserved. All Rights Reserved!": ("all-rights-reserved", "reserved"),
    "thunder the mit licenses, écc by nc": (None, "unstated"),
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(text, phrases):
    words = split_words(text)
    patterns = [(split_words(phrase), label) for phrase, label in phrases.items()]
    return sorted(
        (start, label)
        for pattern, label in patterns
        for start in range(len(words))
        if words[start : start + len(pattern)] == pattern
    )


def assert_scan_matches_reference(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        text = dict(texts)[row.doc_id]
        starts, labels = ([match[i] for match in places(text, BASE)] for i in (0, 1))
        expected_base = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(set(labels))),
        )
        assert row[1:6] == (len(split_words(text)), *expected_base)
        assert row.labels == ",".join(
            sorted({label for _, label in places(text, licenses.NOTICES)})
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_sample_documents_match_reference(spark, tiny_dir):
    rows = scan_for_licenses(spark, tiny_dir).collect()
    assert_scan_matches_reference(
        rows,
        [
            (row["doc_id"], row["text"])
            for row in brute_force.table(tiny_dir, "documents")
        ],
    )
    assert any(row.labels for row in rows)


def test_edge_case_rows_and_boundary_phrases_match_reference(spark, tmp_path):
    texts = [
        "CC by",
        "nc",
        "cc_BY-nc cc\nby\0nc",
        "cc cc by by nc",
        "UNDER THE MIT LICENSE",
        "under the mİt license",
    ]
    texts += [
        "apache license version 20",
        "x " * 30_000 + "-" * 2**21 + "Apache License (Version 2.0) cc by nc",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    with_conflicting_columns(documents(spark, rows, 1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_scan_matches_reference(
        scan_for_licenses(spark, str(tmp_path)).collect(), [row[:2] for row in rows]
    )


@given(
    st.lists(st.text("aAb é.\n", max_size=25), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_finds_overlapping_phrases_across_window_boundaries(texts, window_bytes):
    phrases = {
        "a": "one",
        "a a": "two",
        "a b a": "three",
        "é b": "accent",
        "ab": "joined",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(licenses, "WINDOW_BYTES", window_bytes)
        padded_texts = RaggedArray.of([f"{text} ".encode() for text in texts], np.uint8)
        n_words, matches = licenses._find(
            licenses._build_scanner(phrases), padded_texts
        )
    for row, text in enumerate(texts):
        assert n_words[row] == len(split_words(text))
        assert sorted((match.start, match.label) for match in matches[row]) == places(
            text, phrases
        )
        assert all(
            len(split_words(text.encode()[: match.offset].decode())) == match.end
            for match in matches[row]
        )


def test_long_text_scan_memory_is_bounded_by_window_size():
    text = np.frombuffer(b"some words " * 5_000_000 + b"cc by nc ", np.uint8)
    tracemalloc.start()
    _, matches = licenses._find(
        licenses._build_scanner(BASE), RaggedArray(text, np.array([0, len(text)]))
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches[0][0].start == 10_000_000 and peak < 20 * licenses.WINDOW_BYTES


def test_repeated_notices_use_bounded_memory_per_match(monkeypatch):
    monkeypatch.setattr(licenses, "WINDOW_BYTES", 2**13)
    text = np.frombuffer(b"cc by nc " * 50_000, np.uint8)
    scanner = licenses._build_scanner(BASE)
    tracemalloc.start()
    _, matches = licenses._find(scanner, RaggedArray(text, np.array([0, len(text)])))
    notices, _, expression, *_ = licenses._classify_licenses(
        text.data, matches[0], DEFAULT_LICENSE_LEVELS
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (notices, expression) == (
        [("cc by nc", "cc-by-nc", 50_000, 0, 149_997)],
        "cc-by-nc",
    )
    assert peak < 100 * 50_000


def test_combines_spdx_tags_and_notices_into_one_expression(spark):
    rows = {
        row.text: row
        for row in scan_licenses(documents(spark, list(STATEMENTS))).collect()
    }
    assert {
        text: (row.expression, row.terms) for text, row in rows.items()
    } == STATEMENTS
    assert all(
        row.score == RestrictionLevel[row.terms.upper()] / 7 for row in rows.values()
    )
    assert rows["SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note"].labels == [
        "gpl-2"
    ]


EXPRESSIONS = st.recursive(
    st.sampled_from(["cc0", "mit", "lgpl", "gpl", "other"]),
    lambda inner: st.tuples(inner, st.sampled_from([" AND ", " OR "]), inner).map(
        "".join
    )
    | inner.map("({})".format),
)


@given(EXPRESSIONS)
def test_evaluate_returns_least_restrictive_level_satisfying_expression(expression):
    def is_satisfied(level):
        names = re.findall("[a-z0]+", expression)
        return eval(
            expression.lower(),
            {
                name: DEFAULT_LICENSE_LEVELS.get(name, RestrictionLevel.UNKNOWN)
                <= level
                for name in names
            },
        )

    assert evaluate(to_postfix(read_tokens(expression.encode()))) == min(
        filter(is_satisfied, RestrictionLevel)
    )


@pytest.mark.parametrize(
    "tokens",
    [
        "",
        "( )",
        "a b",
        "a OR",
        "OR a",
        "( a",
        "a )",
        "a AND OR b",
        "( a ) WITH b",
        "a WITH ( b )",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(tokens):
    with pytest.raises(ValueError):
        to_postfix(tokens.split())


def test_deeply_nested_expressions_and_label_normalization():
    assert (
        evaluate(
            to_postfix(read_tokens(b"(GPL-2.0 OR " * 20_000 + b"MIT" + b")" * 20_000))
        )
        == RestrictionLevel.PERMISSIVE
    )
    identifiers = [
        "Apache-2.0",
        "LGPL-2.1-only",
        "CC-BY-NC-4.0",
        "CC-BY-3.0-DE",
        "BSD-3-Clause",
    ]
    assert list(map(label_of, identifiers)) == [
        "apache-2",
        "lgpl-2.1",
        "cc-by-nc",
        "cc-by",
        "bsd-3-clause",
    ]
    assert set(licenses.NOTICES.values()) <= set(DEFAULT_LICENSE_LEVELS)


def test_scan_preserves_extra_columns_and_filter_preserves_schema(spark):
    rows = scan_licenses(make_edge_case_documents(spark)).collect()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "score"
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "CC BY 4.0", "GPLv3", "CC BY-NC", "Nur für Mitglieder"])
    )

    def get_allowed_ids(*args, **kwargs):
        filtered_df = filter_by_license(docs, *args, **kwargs)
        assert filtered_df.schema == docs.schema
        return sorted(row.doc_id for row in filtered_df.collect())

    assert (get_allowed_ids(), get_allowed_ids(RestrictionLevel.COPYLEFT, False)) == (
        [0, 1, 4],
        [1, 2],
    )
    assert get_allowed_ids(
        notices={"nur für Mitglieder": "club"},
        terms={"club": RestrictionLevel.RESTRICTED},
    ) == [0, 1, 2, 3]


def test_handles_empty_input_and_rejects_invalid_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for notices in ({"...": "dots"}, {"either": "OR"}, {"long " * 2**20: "long"}):
        with pytest.raises(ValueError, match="notice"):
            scan_licenses(documents(spark, []), notices)
