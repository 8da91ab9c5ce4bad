"""Jobs that ingest labelled manifests and file lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, NUM_FOLDS, SEED
from pixelfold.operators import deliveries
from pixelfold.operators.folds import (
    check_class_sizes,
    split_sizes,
    stratify_with_positions,
)
from pixelfold.operators.images import with_file_status
from pixelfold.operators.manifest import sample_checks, samples, with_manifest_paths
from pixelfold.operators.ranking import number_rows, shuffle_sort_keys
from pixelfold.operators.rows import get_rejected_rows
from pixelfold.runtime import materialise, run_concurrently
from pixelfold.sources.lists import read_manifest_source
from pixelfold.sources.results import ResultStore

DELIVERY_ORDER = ("received_at", "csv_path", "line_no")


def prepare_manifest(
    source: DataFrame | str,
    results: ResultStore,
    root: str,
    seed: int = SEED,
    folds: int = NUM_FOLDS,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Validate and shuffle a manifest (DataFrame or CSV path), add image paths and assign stratified folds.

    Writes ``manifest``, partitioned by fold, and ``split_sizes``. Invalid rows go to ``quarantine``.
    """
    spark = results.spark
    manifest = read_manifest_source(spark, source)
    valid_df = with_manifest_paths(samples(manifest, classes), root).select(
        "row_id", "image_path", "label"
    )
    stratified, fold_counts = stratify_with_positions(
        valid_df, shuffle_sort_keys("row_id", seed), classes, folds
    )
    check_class_sizes(fold_counts)
    set_size = F.lit(sum(map(sum, fold_counts.values()))).cast("bigint")
    sizes = split_sizes(spark, fold_counts, classes, folds).withColumn(
        "set_size", set_size
    )
    return run_concurrently(
        spark,
        lambda: results.replace("manifest", stratified.drop("earlier"), ["fold"]),
        lambda: results.report("split_sizes", sizes),
        lambda: results.report(
            "quarantine", get_rejected_rows(manifest, sample_checks(classes))
        ),
    )[0]


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("status != 'ok'").select(
        "csv_path", "line_no", "status", "line"
    )


def ingest_manifests(
    csv_lines: DataFrame, results: ResultStore, classes: int = NUM_CLASSES
) -> DataFrame:
    """Validate the delivered manifest lines. Writes parsed rows to ``accepted`` and invalid lines to ``quarantine``."""
    lines = materialise(deliveries.manifest_lines(csv_lines, classes))
    run_concurrently(
        results.spark,
        lambda: results.replace(
            "accepted", lines.filter("status = 'ok'").drop("status", "line")
        ),
        lambda: results.report("quarantine", _get_rejected_lines(lines)),
    )
    return lines.drop("received_at", "line")


def ingest_file_lists(
    csv_lines: DataFrame, results: ResultStore, root: str
) -> DataFrame:
    """Add a sequence number and image path to each delivered file list entry. Malformed lines go to ``quarantine``."""
    lines = number_rows(
        deliveries.file_list_lines(csv_lines, root), ["line_no"], ["csv_path"]
    )
    results.report(
        "quarantine",
        lines.filter("image_path IS NULL").select("csv_path", "line_no", "line"),
    )
    return lines.select("csv_path", "line_no", "seq", "image_path")


def merge_deliveries(
    manifest: DataFrame,
    csv_lines: DataFrame,
    results: ResultStore,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Upsert delivered labels into the stored ``manifest`` and report each image as inserted, updated or unchanged.

    Original rows have no delivery timestamp, so any delivery overrides them. Among duplicate original rows, the last
    one is kept.
    """
    table = results.keyed_table("manifest", ["image_id"], DELIVERY_ORDER)
    original = samples(manifest, classes).selectExpr(
        "image_id",
        "label",
        "timestamp(NULL) AS received_at",
        "string(NULL) AS csv_path",
        "row_id AS line_no",
    )
    previous_labels, lines = run_concurrently(
        results.spark,
        lambda: table.upsert(original),
        lambda: materialise(deliveries.manifest_lines(csv_lines, classes)),
    )
    run_concurrently(
        results.spark,
        lambda: table.upsert(lines.filter("status = 'ok'").select(original.columns)),
        lambda: results.report("quarantine", _get_rejected_lines(lines)),
    )
    joined = table.compact().join(
        previous_labels.selectExpr("image_id", "label AS previous_label"),
        "image_id",
        "left",
    )
    outcome_sql = "if(previous_label IS NULL, 'inserted', if(label = previous_label, 'unchanged', 'updated'))"
    return joined.selectExpr(
        "image_id", "label", "previous_label", f"{outcome_sql} AS outcome"
    )


def audit_images(
    manifest: DataFrame, image_files: DataFrame, results: ResultStore, root: str
) -> DataFrame:
    """Join every manifest row to its file status. Rows that would fail to load in training go to ``problems``."""
    listing = with_manifest_paths(manifest, root).select(
        "row_id", "label", "image_path"
    )
    audited = materialise(with_file_status(listing, image_files))
    results.report("problems", audited.filter("status != 'ok'"))
    return audited
