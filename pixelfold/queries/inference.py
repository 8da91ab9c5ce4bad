"""Queries that run inference on the test images with saved networks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pixelfold.functions.augment import TTA_RECIPES, Recipe
from pixelfold.kernels.network import Network
from pixelfold.operators.ensemble import VIEW_KEY, find_missing_views
from pixelfold.operators.manifest import with_list_paths
from pixelfold.plans import inference
from pixelfold.queries import LIST_ROOT
from pixelfold.runtime import materialise
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_network, load_networks

# Test-time augmentation (TTA) overrides for ensemble members that do not use random crops.
MEMBER_RECIPES = {"birch_wide_2": TTA_RECIPES["cutout"]}


def _network(spark: SparkSession, data_dir: str, model: str, fold: int) -> Network:
    return load_network(read_table(spark, data_dir, "model_weights"), model, fold)


def predict_test_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "alder_net",
    fold: int = 0,
) -> DataFrame:
    """Predict scores and a class name for each listed file using one saved network."""
    file_list, files, class_names = read_tables(
        spark, data_dir, "test_list", "image_files", "class_names"
    )
    network = _network(spark, data_dir, model, fold)
    return inference.predict_list(
        file_list,
        files,
        network,
        class_names,
        ResultStore(spark, output_dir),
        LIST_ROOT,
    )


def predict_debug_run(
    spark: SparkSession, data_dir: str, model: str = "alder_net", fold: int = 0
) -> DataFrame:
    """Smoke-test inference on the first 500 test rows, flagging those included in the preview."""
    file_list, files, class_names = read_tables(
        spark, data_dir, "test_list", "image_files", "class_names"
    )
    scored = inference.predict_first_rows(
        file_list, files, _network(spark, data_dir, model, fold), class_names, LIST_ROOT
    )
    return scored.select("list_row", "seq", "in_preview", "predicted", "class_name")


def predict_delivered_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "dogwood-s",
    fold: int = 0,
) -> DataFrame:
    """Score each line of the incoming file lists and write one result CSV per list."""
    csv_lines, files, class_names = read_tables(
        spark, data_dir, "csv_lines", "image_files", "class_names"
    )
    network = _network(spark, data_dir, model, fold)
    return inference.predict_deliveries(
        csv_lines,
        files,
        network,
        class_names,
        ResultStore(spark, output_dir),
        LIST_ROOT,
    )


def predict_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "birch_wide_2",
    fold: int = 0,
) -> DataFrame:
    """Stop a scoring job after its first chunk, then resume it from its stored results."""
    tables = read_tables(spark, data_dir, "test_list", "image_files")
    job_args = (
        *tables,
        _network(spark, data_dir, model, fold),
        ResultStore(spark, output_dir),
        LIST_ROOT,
    )
    inference.predict_in_chunks(*job_args, stop_after_chunks=1)
    return inference.predict_in_chunks(*job_args)


def predict_with_tta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "alder_net",
    fold: int = 0,
    views: str = "random_crop",
) -> DataFrame:
    """Return per-view and mean scores for four randomly warped, flipped and cropped views of each readable test file."""
    tables = read_tables(spark, data_dir, "test_list", "image_files")
    network = _network(spark, data_dir, model, fold)
    results = ResultStore(spark, output_dir)
    scored = inference.predict_with_views(
        *tables, network, results, LIST_ROOT, TTA_RECIPES[views]
    )
    return scored.filter("status = 'ok'").drop("image_path", "status")


def predict_with_cutout_tta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``predict_with_tta`` with centre-crop and cutout augmentation."""
    return predict_with_tta(spark, data_dir, output_dir, "birch_wide_2", views="cutout")


def predict_ensemble_from_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict class names from the image files using the full ensemble of models, folds and views."""
    file_list, files, class_names = read_tables(
        spark, data_dir, "test_list", "image_files", "class_names"
    )
    networks = load_networks(
        read_table(spark, data_dir, "model_weights").filter("input_size > 0")
    )
    scored = inference.predict_with_ensemble(
        file_list,
        files,
        networks,
        class_names,
        ResultStore(spark, output_dir),
        LIST_ROOT,
    )
    return scored.drop("image_path", "status")


def predict_ensemble_with_member_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipes: Mapping[str, Recipe] = MEMBER_RECIPES,
) -> DataFrame:
    """Build the final submission, with each ensemble member scoring four random views from its own TTA recipe.

    Returns one row per test row, member and view.
    """
    file_list, files, class_names = read_tables(
        spark, data_dir, "test_list", "image_files", "class_names"
    )
    networks = load_networks(
        read_table(spark, data_dir, "model_weights").filter("input_size > 0")
    )
    recipes = {
        network.model: TTA_RECIPES["random_crop"] for network in networks
    } | dict(recipes)
    results = ResultStore(spark, output_dir)
    scored_views = inference.predict_with_member_views(
        file_list, files, networks, recipes, class_names, results, LIST_ROOT
    )
    return scored_views.selectExpr(
        "list_row",
        "model",
        "view_no",
        "plan.warp",
        "plan.hflip",
        "plan.vflip",
        "plan.transpose AS transposed",
        "slice(coalesce(plan.random_crop, plan.center_crop), 1, 2) AS crop",
        "slice(plan.cutout, 1, 2) AS cutout",
        "view_scores",
        "scores",
        "predicted",
        "class_name",
    )


def score_missing_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute logits from the image files for only the missing model, fold and view combinations."""
    file_list, files, view_logits = read_tables(
        spark, data_dir, "test_list", "image_files", "view_logits"
    )
    member_weights = read_table(spark, data_dir, "model_weights").filter(
        "input_size > 0"
    )
    listing = with_list_paths(file_list, LIST_ROOT).select("list_row", "image_path")
    missing_views = materialise(
        find_missing_views(listing, view_logits, member_weights).select(
            *VIEW_KEY, "image_path"
        )
    )
    outputs = inference.score_pending_views(
        missing_views,
        files,
        load_networks(member_weights),
        ResultStore(spark, output_dir),
    )
    return outputs.drop("image_path")
