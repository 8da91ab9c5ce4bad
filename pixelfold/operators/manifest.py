"""Operators for the labelled manifest and the inference file list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, NUM_FOLDS
from pixelfold.functions.names import join_path
from pixelfold.functions.vectors import is_valid_label
from pixelfold.operators.rows import Checks, accepted


def sample_checks(classes: int = NUM_CLASSES) -> Checks:
    return {
        "no_image_id": F.expr("image_id IS NOT NULL AND image_id != ''"),
        "bad_label": is_valid_label("label", classes),
    }


def samples(manifest: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Return rows with a non-empty image ID and a valid label. Rows for the same image are not deduplicated."""
    return accepted(manifest, sample_checks(classes))


def with_manifest_paths(manifest: DataFrame, root: str) -> DataFrame:
    return manifest.withColumn(
        "image_path", F.when(F.expr("image_id != ''"), join_path(root, "image_id"))
    )


def with_list_paths(file_list: DataFrame, root: str) -> DataFrame:
    return file_list.withColumn("image_path", join_path(root, "folder", "file_name"))


def class_counts(
    samples_df: DataFrame, classes: int = NUM_CLASSES, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return sample count, distinct image count and share for every class, even if empty. Flag fewer samples than folds."""
    per_image_df = samples_df.groupBy("label", "image_id").count()
    totals_df = per_image_df.selectExpr(
        "sum(count) AS everything",
        *(
            f"ifnull(sum(count) FILTER (WHERE label = {k}), 0) AS samples_{k}"
            for k in range(classes)
        ),
        *(f"count_if(label = {k}) AS images_{k}" for k in range(classes)),
    )
    stack_args = ", ".join(f"{k}, samples_{k}, images_{k}" for k in range(classes))
    per_class_df = totals_df.selectExpr(
        f"stack({classes}, {stack_args}) AS (label, samples, images)", "everything"
    )
    return per_class_df.selectExpr(
        "label",
        "samples",
        "images",
        "samples / everything AS share",
        f"samples < {num_folds} AS too_small",
    )
