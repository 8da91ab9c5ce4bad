"""Small synthetic test corpora, including deliberately malformed and repetitive texts."""

import random
import re

from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelfold.runtime import create_local_frame

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "fields",
    "row",
    "members",
    "report",
    "prediction",
    "stays",
    "key",
    "host",
    "node",
    "role",
    "block",
    "ids",
    "start",
    "score",
    "kept",
    "class_id",
    "fingerprint",
    "n_tokens",
    "_salt",
    "odd.name",
)

SYLLABLES = {
    "en": ("th", "er", "ing", "ou", "wh", "ly", "ed", "sh"),
    "de": ("sch", "ung", "ei", "ü", "keit", "ge", "pf", "ß"),
    "ru": ("ст", "но", "ов", "ие", "пр", "ка", "ть", "же"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "a",
    "  two  spaces   and\n\n\nfeeds \n ",
    "It's 1,234.50 € — naïve ﬁ İ ΣΑΣ 中文字符 🙂‍↕ é ́x",
    "no break    em 　 \x85 \x1c \x00nul",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁mark ▁ x▁ y",
    "123 456 !!! ### $%&|<>*",
    "x" * 5_000,
    "same line\n" * 40,
]

edge_case_texts = st.text(
    st.sampled_from("  ab\n\tAe'st1.,!▁é 　́中🙂"), max_size=40
) | st.text(max_size=20)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="en"):
    """Generate deterministic synthetic text with 12 words per line."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).rstrip()


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from texts or from (doc_id, text[, lang[, source]]) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_frame(spark, rows, SCHEMA).repartition(partitions)


def make_edge_case_rows():
    """Return (doc_id, text, lang, source) rows covering unusual and long texts, nulls, extreme IDs and duplicates."""
    rows = [(3 * i - 7, text, "en", "site") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i, generate_text(i, 60 + 40 * i, lang), lang, "site")
        for i, lang in enumerate(SYLLABLES)
    ]
    rows += [
        (2**63 - 1, generate_text("long", 40_000), "en", None),
        (-(2**63), generate_text("low", 70, "de"), None, "other"),
    ]
    return [
        *rows,
        (None, generate_text("nameless", 80), None, None),
        rows[-3],
        rows[-3],
    ]


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))
