"""Queries for manifests, incoming file lists, folds and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.defaults import SEED, SMOOTHING
from pixelfold.functions.vectors import one_hot
from pixelfold.operators import folds, manifest
from pixelfold.operators.ranking import number_rows, shuffle_sort_keys
from pixelfold.plans import manifests
from pixelfold.queries import LIST_ROOT, TRAIN_ROOT
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables

SAMPLES_SQL = (
    "SELECT * FROM train_manifest WHERE image_id <> '' AND label BETWEEN 0 AND 4"
)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.samples(read_table(spark, data_dir, "train_manifest"))


def prepare_training_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and shuffle the training manifest, resolve file paths and assign five stratified folds."""
    train_manifest = read_table(spark, data_dir, "train_manifest")
    return manifests.prepare_manifest(
        train_manifest, ResultStore(spark, output_dir), TRAIN_ROOT
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and distinct images per class, flagging classes too small for five folds."""
    return manifest.class_counts(_samples(spark, data_dir))


CLASS_COUNTS_SQL = f"""
SELECT label::INT AS label, count(row_id) AS samples, count(DISTINCT image_id) AS images,
       count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS share, count(row_id) < 5 AS too_small
FROM range(5) classes(label) LEFT JOIN ({SAMPLES_SQL}) USING (label)
GROUP BY label
"""


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two deterministic permutations of the full manifest, using seeds 42 and 43."""
    seeded = read_table(spark, data_dir, "train_manifest").select(
        F.explode(F.lit([SEED, SEED + 1])).alias("seed"), "*"
    )
    return number_rows(seeded, shuffle_sort_keys("row_id", "seed"), ["seed"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to five stratified folds in manifest order."""
    return folds.with_folds(
        _samples(spark, data_dir).select("row_id", "label"), ["row_id"]
    )


STRATIFIED_FOLDS_SQL = f"""
WITH ordered AS (SELECT *, min(row_id) OVER (PARTITION BY label) AS class_start FROM ({SAMPLES_SQL})),
dealt AS (SELECT label, (row_number() OVER (ORDER BY class_start, row_id) - 1) % 5 AS fold FROM ordered),
seats AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS seat FROM dealt),
queue AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY row_id) AS seat FROM ordered)
SELECT row_id, label, fold::INT AS fold FROM queue JOIN seats USING (label, seat)
"""


def cv_split_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch each fold's training and validation splits, and write them partitioned by fold and split."""
    stratified, _ = folds.stratify_with_positions(
        _samples(spark, data_dir).select("row_id", "label"), ["row_id"]
    )
    return ResultStore(spark, output_dir).replace(
        "splits", folds.build_batched_splits(stratified), ["fold", "split"]
    )


CV_SPLIT_BATCHES_SQL = f"""
WITH every_fold AS (SELECT unnest(range(5))::INT AS fold, row_id, label, fold AS own FROM ({STRATIFIED_FOLDS_SQL})),
roles AS (SELECT fold, row_id, label, if(fold = own, 'valid', 'train') AS split FROM every_fold),
numbered AS (SELECT *, row_number() OVER (PARTITION BY fold, split ORDER BY row_id) - 1 AS seq FROM roles)
SELECT *, seq // if(split = 'train', 12, 32) AS batch_no FROM numbered
"""


def split_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count, batch count and class distribution per fold and split."""
    return folds.split_sizes(
        spark, folds.compute_fold_quotas(_samples(spark, data_dir), ["row_id"])
    )


SPLIT_SIZE_REPORT_SQL = f"""
WITH splits AS (SELECT fold::INT AS fold, unnest(['train', 'valid']) AS split FROM range(5) folds(fold))
SELECT fold, split, count(row_id) AS samples, count(DISTINCT batch_no) AS batches,
       [{", ".join(f"count(*) FILTER (label = {label})" for label in range(5))}] AS class_counts
FROM splits LEFT JOIN ({CV_SPLIT_BATCHES_SQL}) USING (fold, split)
GROUP BY fold, split
"""


def debug_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 samples of each split for a smoke test."""
    splits = folds.debug_splits(stratified_folds(spark, data_dir), "row_id")
    return splits.select("fold", "split", "row_id", "label", "seq")


DEBUG_SPLITS_SQL = f"SELECT fold, split, row_id, label, seq::INT AS seq FROM ({CV_SPLIT_BATCHES_SQL}) WHERE seq < 100"


def smoothed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's one-hot target, with and without label smoothing of 0.4."""
    targets = one_hot("label").alias("one_hot"), one_hot(
        "label", smoothing=SMOOTHING
    ).alias("target")
    return _samples(spark, data_dir).select("row_id", *targets)


SMOOTHED_TARGETS_SQL = f"""
SELECT row_id, [(k = label)::DOUBLE FOR k IN range(5)] AS one_hot,
       [if(k = label, 0.6, 0.1)::DOUBLE FOR k IN range(5)] AS target
FROM ({SAMPLES_SQL})
"""


def attach_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add file path, status and size to each manifest row to identify images that training cannot load."""
    tables = read_tables(spark, data_dir, "train_manifest", "image_files")
    return manifests.audit_images(*tables, ResultStore(spark, output_dir), TRAIN_ROOT)


ATTACH_IMAGES_SQL = f"""
WITH listed AS (
    SELECT *, if(image_id[1] = '/', image_id, '{TRAIN_ROOT}/' || nullif(image_id, '')) AS image_path FROM train_manifest
)
SELECT row_id, label, image_path,
       CASE WHEN image_path IS NULL THEN 'no_path'
            WHEN file_path IS NULL THEN 'missing'
            WHEN octet_length(content) >= 33 AND starts_with(hex(content), '89504E470D0A1A0A0000000D49484452') THEN 'ok'
            ELSE 'unreadable' END AS status,
       octet_length(content) AS byte_count
FROM listed LEFT JOIN image_files ON image_path = file_path
"""

# A comma is a delimiter only after an even number of quotes. An odd total means the line has an unclosed quote.
CSV_FIELDS_SQL = r"""
WITH lines AS (
    SELECT DISTINCT * REPLACE (regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS line) FROM csv_lines
),
pieces AS (
    SELECT *, list_transform(string_split(line, '"'),
                             lambda piece, i: if(i % 2 = 1, replace(piece, ',', chr(1)), piece)) AS marked
    FROM lines WHERE line <> ''
)
SELECT *, CASE WHEN len(marked) % 2 = 1 THEN [
    if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    FOR field IN string_split(array_to_string(marked, '"'), chr(1))
] END AS fields
FROM pieces
"""


def read_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV manifests into typed rows, with a rejection reason for each invalid line."""
    return manifests.ingest_manifests(
        read_table(spark, data_dir, "csv_lines"), ResultStore(spark, output_dir)
    )


READ_MANIFEST_FILES_SQL = f"""
WITH manifests AS (SELECT * FROM ({CSV_FIELDS_SQL}) WHERE kind = 'manifest'),
headers AS (SELECT csv_path, fields AS names FROM manifests WHERE line_no = 1),
judged AS (
    SELECT *, fields[list_position(names, 'image_id')] AS image,
           trim(fields[list_position(names, 'label')], ' ') AS digit,
           CASE WHEN NOT coalesce(list_has_all(names, ['image_id', 'label']), false) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
                WHEN image = '' THEN 'no_image_id'
                WHEN NOT regexp_full_match(digit, '[0-4]') THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM manifests LEFT JOIN headers USING (csv_path) WHERE line_no > 1
)
SELECT csv_path, line_no, status, if(status = 'ok', image, NULL) AS image_id,
       if(status = 'ok', digit, NULL)::INT AS label
FROM judged
"""


def read_file_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV file lists, returning each entry's position and image path."""
    return manifests.ingest_file_lists(
        read_table(spark, data_dir, "csv_lines"),
        ResultStore(spark, output_dir),
        LIST_ROOT,
    )


READ_FILE_LISTS_SQL = f"""
WITH entries AS (
    SELECT *, if(fields[1][1] = '/', fields[1], '{LIST_ROOT}/' || fields[1]) AS folder, fields[2] AS name
    FROM ({CSV_FIELDS_SQL}) WHERE kind = 'file_list'
)
SELECT csv_path, line_no, row_number() OVER (PARTITION BY csv_path ORDER BY line_no) - 1 AS seq,
       CASE WHEN len(fields) = 2 AND name <> ''
            THEN if(name[1] = '/', name, folder || if(folder[-1] = '/', '', '/') || name) END AS image_path
FROM entries
"""


def merge_manifest_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming manifests into the stored manifest and return the latest label for each image."""
    tables = read_tables(spark, data_dir, "train_manifest", "csv_lines")
    return manifests.merge_deliveries(*tables, ResultStore(spark, output_dir))


MERGE_MANIFEST_DELIVERIES_SQL = f"""
WITH stored AS (SELECT image_id, arg_max(label, row_id) AS previous_label FROM ({SAMPLES_SQL}) GROUP BY image_id),
delivered AS (
    SELECT image_id, label AS new_label FROM ({READ_MANIFEST_FILES_SQL}) JOIN csv_lines USING (csv_path, line_no)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, csv_path DESC, line_no DESC) = 1
)
SELECT image_id, coalesce(new_label, previous_label) AS label, previous_label,
       CASE WHEN previous_label IS NULL THEN 'inserted'
            WHEN new_label <> previous_label THEN 'updated' ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN delivered USING (image_id)
"""
