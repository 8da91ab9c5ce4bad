"""Tests for physical plan structure and resilience to task failures."""

import re
from functools import partial

import pytest

from pixelfold.functions.augment import TRAINING_RECIPES
from pixelfold.operators import images
from pixelfold.plans import tensors, validation
from pixelfold.queries import TRAIN_ROOT
from pixelfold.queries.catalog import QUERIES
from pixelfold.runtime import create_local_frame
from pixelfold.sources.tables import read_table, read_tables

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_metrics_prune_columns_and_do_not_shuffle_logits(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["per_class_f1"](spark, tiny_dir))
    assert "soft_label" not in plan and "logged_at" not in plan
    assert re.search(r"PushedFilters: .*LessThan\(label,5\)", plan)
    shuffle_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("logits" in columns for columns in shuffle_inputs)


def test_epoch_metrics_scan_once_and_limit_each_epoch_to_one_batch_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        validation.epoch_metrics(
            *read_tables(spark, tiny_dir, "valid_logits", "train_runs")
        )
    )
    assert plan.split("== Initial Plan ==")[0].count("Scan parquet") == 1
    assert "row_number(), 32, Partial" in plan


@pytest.mark.usefixtures("many_partitions")
def test_scoring_listed_files_does_not_shuffle_image_bytes(
    spark, tiny_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(images, "spread", lambda scan, key: scan)
    listing = create_local_frame(
        spark, [("/DATA/a.png",), ("/DATA/z.png",)], "image_path STRING"
    )
    files = read_table(spark, tiny_dir, "image_files")

    def compute_heights(listed_files):
        return images.map_images(
            listed_files, lambda image: (len(image),), "height INT"
        )

    plan = plan_of(images.process_listed_files(listing, files, compute_heights))
    assert "LessThanOrEqual(file_path,/DATA/z.png)" in plan
    shuffle_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("job", "repeats"),
    [
        (tensors.training_batches, 1000),
        (tensors.validation_batches, 0),
    ],
)
def test_resize_first_scans_image_bytes_once_without_shuffle(
    spark, odd_dir, results, plans_of_job, job, repeats
):
    manifest, files = read_tables(spark, odd_dir, "train_manifest", "image_files")
    manifest = manifest.union(
        spark.range(repeats).selectExpr("id + 5000", "'p3.png'", "2")
    )
    (plan,) = plans_of_job(lambda: job(manifest, files, results, TRAIN_ROOT))
    scans = re.findall(r"Scan parquet +(\(\d+\))", plan.split("== Initial Plan ==")[0])
    assert (
        sum(
            scan in scans
            for scan in re.findall(r"(\(\d+\)) Scan parquet *\nOutput .*content", plan)
        )
        == 1
    )
    assert not any(
        "content" in columns for columns in re.findall(r"Exchange\nInput .*", plan)
    )


@pytest.mark.usefixtures("many_partitions")
def test_crop_first_on_bucketed_table_does_not_shuffle_image_bytes(
    spark, odd_dir, results, plans_of_job
):
    manifest, files = read_tables(spark, odd_dir, "train_manifest", "image_files")
    files.write.bucketBy(4, "file_path").saveAsTable(
        "bucketed_files", path=f"{results.path}/files"
    )
    job = partial(
        tensors.training_batches,
        results=results,
        root=TRAIN_ROOT,
        recipe=TRAINING_RECIPES["area_crop"],
    )
    plans = plans_of_job(lambda: job(manifest, spark.table("bucketed_files")))
    assert plans and not any(
        "content" in columns
        for columns in re.findall(r"Exchange\nInput .*", "".join(plans))
    )
    assert sorted(results.read("batches").collect()) == sorted(
        job(manifest, files).collect()
    )


def test_head_cross_validation_scans_feature_maps_and_joins_manifest_once(
    spark, tiny_dir, queries_of_job
):
    store, execution_ids = queries_of_job(
        lambda: QUERIES["head_cross_validate"](spark, tiny_dir)
    )
    plans = [
        store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    assert sum("activations#" in plan for plan in plans) == 1
    assert sum(bool(re.search(r"Left keys.*image_id", plan)) for plan in plans) == 1


@pytest.mark.parametrize("name", ["prepare_training_manifest", "cv_split_batches"])
def test_folds_and_splits_do_not_use_python_workers(
    spark, tiny_dir, queries_of_job, name
):
    store, execution_ids = queries_of_job(
        lambda: QUERIES[name](spark, tiny_dir).collect()
    )
    plans = "".join(
        store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )
    assert "Window" in plans and not re.search("InArrow|EvalPython", plans)


@pytest.mark.parametrize(
    "name",
    [
        "phase_loss",
        "tempered_log_exp",
        "tempered_softmax_converged",
        "bi_tempered_soft_targets",
        "escort_probs",
    ],
)
def test_codegen_for_long_expressions_stays_within_jit_limit(
    spark, tiny_dir, plan_of, name
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(QUERIES[name](spark, tiny_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
