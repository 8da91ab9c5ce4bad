"""Entry points that run corpus operators with default settings on the ``documents`` or ``embeddings`` table.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Vocabulary files are loaded from ``tokenizer_dir``, which
defaults to the TOKENIZER_DIR environment variable. Each ``..._SQL`` constant is a DuckDB reference implementation of
the query above it, and the tests check that their results match.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm import (
    languages,
    licenses,
    packing,
    pieces,
    quality,
    scoring,
    similarity,
    spelling,
    token_counts,
    token_files,
    whitening,
)
from pixelfold.llm.tokens import load_tokenizer, tokenize, get_tokenizer_path
from pixelfold.runtime import new_scratch_path, spread

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Matches the first sentence with its trailing whitespace, then each line with its trailing newlines.
LEAD_AND_PARAGRAPHS = re.compile(
    r"(?P<lead>\A[^\n.!?]*[.!?]+\s*)|(?P<paragraph>[^\n]+\n*)"
)

# Scale (grid points per unit) and zero point for quantising embeddings.
GRID_POINTS, GRID_ZERO = 64, 1_000_000
WHITENED_COMPONENTS = 16

# Shorter words have too many neighbours at edit distance 1 for a match to be meaningful.
MIN_VARIANT_LENGTH = 7

# License notices whose match counts and positions are reported separately.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC32 of doc_id, so that other tools can reproduce the split.

    The result is null for a null id, which excludes the row from training.
    """
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language mixture of every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = languages.train_language_model(docs.filter(~held_out))
    predictions = languages.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    tokenizer = load_tokenizer(
        docs.sparkSession, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    packed = packing.pack_documents(docs, tokenizer, WORD_END_ID)
    return packed.select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a new directory of Huffman-coded files, then read them back and list the documents."""
    output_path = output_dir or new_scratch_path(spark)
    tokenizer = load_tokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    token_files.write_token_files(
        tokenize(read_documents(spark, data_dir), tokenizer, BYTE_END_ID), output_path
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids round-trip to the original text."""
    model = pieces.load_sentencepiece_model(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pieces.encode_pieces(docs, model, verify=True).drop("text")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and pass/fail flags of each document, using ``source`` as the host."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(DISTINCT body) OVER (PARTITION BY source) AS host_docs
    FROM documents
),
lines AS (
    SELECT doc_id, line, host_docs, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(regexp_replace(lower(line), '[\x00-/:-`{-\x7F]', '', 'g'), '[0-9]', '0', 'g') AS plain,
           count(DISTINCT version) OVER (PARTITION BY source, plain) AS line_docs
    FROM (SELECT doc_id, source, host_docs, md5(body) AS version, unnest(string_split(body, chr(10))) AS line FROM docs)
),
by_line AS (
    SELECT doc_id, count(line) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines, sum(if(removed, size, 0))::BIGINT AS n_removed_words
    FROM (SELECT *, plain != '' AND line_docs > 5 AND 100 * line_docs > host_docs AS removed FROM lines) GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
         unnest([0, 1, 2]) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM docs JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""


def count_tokens_by_section(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's lead sentence and paragraphs, assigning each by largest character overlap."""
    tokenizer = load_tokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return token_counts.count_section_tokens(
        read_documents(spark, data_dir), tokenizer, LEAD_AND_PARAGRAPHS
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents and score every document."""
    held_out = in_fold(0, 10)
    scores = scoring.score_documents(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return similarity.jaccard_join(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS members FROM docs
),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reach AS (
    SELECT * FROM links UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reach GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding by flooring it to an integer grid, and return its first 16 whitened components.

    ``n`` is the number of distinct quantised vectors. ``deviation`` is exactly n squared times the squared distance
    from their mean, or null on 64-bit overflow. Vectors excluded from the fit or outside the grid range are dropped.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    quantised = F.transform(
        "embedding",
        lambda value: F.floor(value.cast("double") * GRID_POINTS) + GRID_ZERO,
    )
    vectors = embeddings.filter(
        whitening.is_valid_vector("embedding", 2**61 / GRID_POINTS)
    ).select("vec_id", quantised.alias("x"))
    model = whitening.fit_whitening(vectors, "x", WHITENED_COMPONENTS)
    count, origin, remainder, _ = model.projection

    def to_bigint_array_sql(values):
        return f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS ARRAY<BIGINT>)"

    scaled_sql = (
        f"try_multiply({count}L, entry - get({to_bigint_array_sql(origin)}, k))"
    )
    centred_sql = f"transform(x, (entry, k) -> try_subtract({scaled_sql}, get({to_bigint_array_sql(remainder)}, k)))"
    deviation_sql = f"aggregate({centred_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap))) AS deviation"
    whitened_df = whitening.whiten(vectors.selectExpr("*", deviation_sql), model, "x")
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(model)).alias("identity_error"),
    )


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a much more frequent spelling at edit distance 1."""
    words = spelling.extract_words(
        read_documents(spark, data_dir), min_length=MIN_VARIANT_LENGTH
    )
    return spelling.group_variants(spelling.count_words(words, MIN_VARIANT_LENGTH))


def scan_for_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their combined terms, and the match positions of three common notices."""
    scanned = licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(base.places, 0L, (so_far, places) -> so_far + places) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.last_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "expression",
        "terms",
    )
