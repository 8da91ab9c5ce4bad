"""Test the inference jobs against a brute-force reference forward pass."""

import csv
import math
from dataclasses import replace
from functools import partial
from itertools import groupby
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelfold.functions.augment import TTA_RECIPES, sample_plan
from pixelfold.kernels.pixels import apply_plan
from pixelfold.plans import inference
from pixelfold.queries import LIST_ROOT
from pixelfold.queries import inference as queries
from pixelfold.queries.datasets import READ_FILE_LISTS_SQL
from pixelfold.queries.ensembles import MISSING_VIEW_SCORES_SQL
from pixelfold.queries.validation import evaluate_networks_on_images
from pixelfold.runtime import create_local_frame
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_network
from tests import brute_force
from tests.brute_force import predict_test_list, predict_path, make_scorer
from tests.compare import assert_same_rows, csv_lines, collect_rows, run_sql


def test_predict_test_list_outputs_scores_class_names_and_problems(
    spark, data_dir, results
):
    expected = predict_test_list(data_dir, make_scorer(data_dir, "alder_net"))
    assert_same_rows(
        collect_rows(queries.predict_test_list(spark, data_dir, results.path)), expected
    )
    assert csv_lines(results.table("class_names").paths()[0]) == [
        row[-1] or "" for row in expected
    ]
    assert_same_rows(
        collect_rows(results.read("problems")),
        [row[:3] for row in expected if row[2] != "ok"],
    )


@pytest.mark.usefixtures("many_partitions")
def test_rerun_with_different_network_overwrites_outputs(spark, odd_dir, results):
    queries.predict_test_list(spark, odd_dir, results.path)
    queries.predict_test_list(spark, odd_dir, results.path, "alder_net", 1)
    expected = predict_test_list(odd_dir, make_scorer(odd_dir, "alder_net", 1))
    assert_same_rows(collect_rows(results.read("scores")), expected)
    (folder,) = results.table("class_names").paths()
    assert csv_lines(folder) == [row[-1] or "" for row in expected]


def test_predict_list_accepts_headerless_csv(spark, odd_dir, results, tmp_path):
    entries = [
        ("train_images", "p3.png"),
        ("a,b", 'c"d'),
        ("just one field",),
        ("", "root.png"),
    ]
    with open(tmp_path / "list.csv", "w", newline="") as file:
        csv.writer(file).writerows(entries)
    files, weights, names = read_tables(
        spark, odd_dir, "image_files", "model_weights", "class_names"
    )
    network = load_network(weights, "alder_net", 0)
    scored = inference.predict_list(
        str(tmp_path / "list.csv"), files, network, names, results, LIST_ROOT, "softmax"
    )
    paths = ["/DATA/train_images/p3.png", '/DATA/a,b/c"d', None, "/DATA/root.png"]

    def predict_probs(image):
        return brute_force.softmax(
            brute_force.logits(brute_force.network(odd_dir, "alder_net"), image)
        )

    assert_same_rows(
        collect_rows(scored),
        [
            (row, path, *predict_path(odd_dir, path, predict_probs))
            for row, path in enumerate(paths)
        ],
    )


@pytest.mark.parametrize(
    ("column", "damage"),
    [
        ("stem", "slice(stem, 1, 64)"),
        ("stem_bias", "array_append(stem_bias, 1D)"),
        ("head", "if(true, NULL, head)"),
        ("head_bias", "array(1D, 2D, 3D, 4D, double('nan'))"),
        ("head_bias", "array(1D, 2D, 3D, 4D, NULL)"),
        ("input_size", "15"),
        ("model", "'another'"),
        ("fold", "0"),
    ],
)
def test_load_network_rejects_missing_ambiguous_or_malformed_weights(
    spark, odd_dir, column, damage
):
    weights = read_table(spark, odd_dir, "model_weights").withColumn(
        column, F.expr(damage)
    )
    with pytest.raises(ValueError, match="alder_net"):
        load_network(weights, "alder_net", 0)


def test_debug_run_matches_full_run(spark, data_dir):
    all_rows = predict_test_list(data_dir, make_scorer(data_dir, "alder_net"))
    expected = [
        (row[0], seq, seq <= 10, *row[-2:]) for seq, row in enumerate(all_rows[:500])
    ]
    assert_same_rows(collect_rows(queries.predict_debug_run(spark, data_dir)), expected)


def test_debug_run_selects_lowest_list_rows(spark, odd_dir):
    file_list, files = read_tables(spark, odd_dir, "test_list", "image_files")
    weights, names = read_tables(spark, odd_dir, "model_weights", "class_names")
    scored = inference.predict_first_rows(
        file_list, files, load_network(weights, "alder_net", 0), names, LIST_ROOT, 3
    )
    assert sorted(collect_rows(scored.select("list_row", "seq"))) == [
        (-6, 0),
        (-3, 1),
        (0, 2),
    ]


def read_exported_csvs(results):
    folders = results.read("csv_folders").collect()
    assert len({row.csv_path for row in folders}) == len(folders)
    return {row.csv_path: csv_lines(f"{results.path}/{row.folder}") for row in folders}


def test_exports_one_csv_per_delivered_list(spark, data_dir, results):
    score = make_scorer(data_dir, "dogwood-s")
    expected = [
        (
            csv_path,
            line_no,
            *(
                predict_path(data_dir, path, score)
                if path
                else ("malformed", None, None, None)
            ),
        )
        for csv_path, line_no, _, path in sorted(
            run_sql(READ_FILE_LISTS_SQL, data_dir)[1]
        )
    ]
    assert_same_rows(
        collect_rows(queries.predict_delivered_lists(spark, data_dir, results.path)),
        expected,
    )
    expected_csvs = {
        csv_path: [row[-1] or "" for row in rows]
        for csv_path, rows in groupby(expected, lambda row: row[0])
    }
    assert read_exported_csvs(results) == expected_csvs
    assert results.read("quarantine").count() == sum(
        row[2] == "malformed" for row in expected
    )


def test_skips_completed_lists_and_reprocesses_appended_list(
    spark, odd_dir, results, tmp_path
):
    lines, files = read_tables(spark, odd_dir, "csv_lines", "image_files")
    weights, names = read_tables(spark, odd_dir, "model_weights", "class_names")
    job_args = files, load_network(weights, "dogwood-s", 0), names, results, LIST_ROOT
    inference.predict_deliveries(
        lines.filter("csv_path != '/inbox/list.csv' OR line_no < 4"), *job_args
    )
    inference.predict_deliveries(lines, *job_args)
    final_scores = inference.predict_deliveries(lines, *job_args)
    assert len(list(Path(results.path).glob("class_names/*/list=*"))) == 3
    baseline_results = ResultStore(spark, tmp_path / "straight")
    assert_same_rows(
        collect_rows(final_scores),
        collect_rows(
            queries.predict_delivered_lists(spark, odd_dir, baseline_results.path)
        ),
    )
    assert read_exported_csvs(results) == read_exported_csvs(baseline_results)


def test_resumed_scoring_matches_uninterrupted_run(spark, data_dir):
    rows = collect_rows(queries.predict_resume_after_stop(spark, data_dir))
    expected = [
        (row[0], *row[2:5])
        for row in predict_test_list(data_dir, make_scorer(data_dir, "birch_wide_2"))
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} == {1, 2}


def test_resume_ignores_uncommitted_output_and_is_idempotent(spark, odd_dir, results):
    file_list, files, weights = read_tables(
        spark, odd_dir, "test_list", "image_files", "model_weights"
    )
    job_args = (
        file_list,
        files,
        load_network(weights, "alder_net", 0),
        results,
        LIST_ROOT,
    )
    first_chunk = inference.predict_in_chunks(*job_args, chunks=3, stop_after_chunks=1)
    uncommitted_path = f"{results.path}/scores/000002-added"
    writer = first_chunk.withColumn("list_row", F.expr("list_row + 30")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        uncommitted_path
    )

    final_rows = collect_rows(inference.predict_in_chunks(*job_args, chunks=4))
    assert sorted(row[0] for row in final_rows) == sorted(
        brute_force.get_test_list_paths(odd_dir)
    )
    assert_same_rows(
        [row for row in final_rows if row[-1] == 1], collect_rows(first_chunk)
    )
    committed_paths = results.table("scores").paths()
    assert_same_rows(collect_rows(inference.predict_in_chunks(*job_args)), final_rows)
    assert results.table("scores").paths() == committed_paths
    other_network = load_network(weights, "alder_net", 1)
    for network in (other_network, replace(other_network, fold=0)):
        with pytest.raises(ValueError, match="another job or network"):
            inference.predict_in_chunks(file_list, files, network, results, LIST_ROOT)


def test_chunk_size_is_bounded(spark, odd_dir, results, monkeypatch):
    monkeypatch.setattr(inference, "CHUNK_ROWS_PER_CORE", 1)
    file_list, files, weights = read_tables(
        spark, odd_dir, "test_list", "image_files", "model_weights"
    )
    job_args = (
        file_list,
        files,
        load_network(weights, "alder_net", 0),
        results,
        LIST_ROOT,
    )
    assert (
        inference.predict_in_chunks(*job_args, stop_after_chunks=1).count()
        == 8
        < file_list.count() / 2
    )


@pytest.mark.parametrize(("parts", "chunks"), [(30, 2), (7, 20)])
def test_unsorted_image_table_is_scanned_once_regardless_of_chunk_count(
    spark, odd_dir, tmp_path, results, rows_scanned, parts, chunks
):
    images = np.random.default_rng(0).integers(0, 256, (120, 3, 4, 3), np.uint8)
    image_rows = [
        (f"/set/{i:03d}.png", brute_force.encode_png(image))
        for i, image in enumerate(images)
    ]
    files = create_local_frame(spark, image_rows, "file_path STRING, content BINARY")
    path = f"{tmp_path}/a 100% table"
    files.repartition(parts, "file_path").write.parquet(path)
    entries = [(row, "", f"{row % 125:03d}.png") for row in range(200)]
    file_list = create_local_frame(
        spark, entries, "list_row BIGINT, folder STRING, file_name STRING"
    )
    network = load_network(read_table(spark, odd_dir, "model_weights"), "alder_net", 0)
    run_job = partial(
        inference.predict_in_chunks,
        file_list,
        spark.read.parquet(path),
        network,
        results,
        "/set",
        chunks,
    )

    initial_scanned, resumed_scanned = (
        sum(rows_scanned(partial(run_job, stop_after), "content"))
        for stop_after in (chunks // 2, None)
    )
    max_file_rows = max(
        pq.read_metadata(file).num_rows for file in Path(path).glob("part-*")
    )
    assert (
        120 <= initial_scanned + resumed_scanned <= 120 + max_file_rows
        and len(results.table("scores").paths()) == chunks
    )
    scores = list(map(make_scorer(odd_dir, "alder_net"), images))
    outcomes = [
        ("ok", image_scores.tolist(), int(image_scores.argmax()))
        for image_scores in scores
    ] + [("missing", None, None)] * 5
    assert_same_rows(
        collect_rows(run_job().drop("attempt")),
        [(row, *outcomes[row % 125]) for row in range(200)],
    )


def test_chunked_scoring_supports_images_not_backed_by_stored_table(
    spark, odd_dir, results
):
    file_list, files, weights = read_tables(
        spark, odd_dir, "test_list", "image_files", "model_weights"
    )
    derived_files = files.mapInArrow(lambda batches: batches, files.schema)
    job_args = (
        file_list,
        derived_files,
        load_network(weights, "alder_net", 0),
        results,
        LIST_ROOT,
    )
    expected = [
        (row[0], *row[2:5], 1)
        for row in predict_test_list(odd_dir, make_scorer(odd_dir, "alder_net"))
    ]
    assert_same_rows(collect_rows(inference.predict_in_chunks(*job_args)), expected)


@pytest.mark.parametrize("rows", [1, 2])
def test_resume_handles_one_and_two_row_lists(spark, odd_dir, results, rows):
    file_list, files, weights = read_tables(
        spark, odd_dir, "test_list", "image_files", "model_weights"
    )
    short_list = file_list.filter(f"list_row < {3 * rows - 6}")
    job_args = (
        short_list,
        files,
        load_network(weights, "alder_net", 0),
        results,
        LIST_ROOT,
    )
    inference.predict_in_chunks(*job_args, stop_after_chunks=1)
    assert (
        sorted(row.attempt for row in inference.predict_in_chunks(*job_args).collect())
        == [1, 2][:rows]
    )


@pytest.mark.parametrize(
    ("query", "model", "recipe"),
    [
        (queries.predict_with_tta, "alder_net", "random_crop"),
        (queries.predict_with_cutout_tta, "birch_wide_2", "cutout"),
    ],
)
def test_tta_scores_and_averages_views(spark, data_dir, query, model, recipe):
    images = brute_force.pictures(data_dir)
    paths = brute_force.get_test_list_paths(data_dir)
    score = make_scorer(data_dir, model)
    view_rows = [
        (path, *image.shape[:2], view)
        for path, image in images.items()
        for view in range(4)
    ]
    views = create_local_frame(
        spark, view_rows, "file_path STRING, height INT, width INT, view INT"
    )
    plans = views.select(
        "file_path", "view", sample_plan(TTA_RECIPES[recipe], ["file_path", "view"])
    ).collect()
    plans = {(path, view): plan.asDict().items() for path, view, plan in plans}

    expected = []
    for row, path in paths.items():
        if path in images:
            view_scores = np.array(
                [
                    score(apply_plan(images[path], plans[path, view]))
                    for view in range(4)
                ]
            )
            baseline_scores = score(images[path])
            mean_scores = view_scores.mean(axis=0)
            expected.append(
                (
                    row,
                    int(baseline_scores.argmax()),
                    view_scores.tolist(),
                    mean_scores.tolist(),
                    int(mean_scores.argmax()),
                )
            )
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)
    if len(expected) >= 80 and recipe == "random_crop":
        assert fmean(row[1] != row[-1] for row in expected) <= 0.2
        assert fmean(np.ptp(row[2], axis=0).max() > 1e-6 for row in expected) > 0.9


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_ensemble_weights_models_equally_regardless_of_fold_count(
    spark, request, results, folder
):
    data_dir = request.getfixturevalue(folder)
    scorers_by_model = {}
    for row in brute_force.table(data_dir, "model_weights"):
        if row["input_size"]:
            scorers_by_model.setdefault(row["model"], []).append(
                make_scorer(data_dir, row["model"], row["fold"])
            )

    def score(image):
        views = image, np.fliplr(image), np.flipud(image), image.transpose(1, 0, 2)
        model_scores = [
            np.mean([scorer(view) for view in views for scorer in fold_scorers], axis=0)
            for fold_scorers in scorers_by_model.values()
        ]
        return np.mean(model_scores, axis=0)

    expected = [(row[0], *row[3:]) for row in predict_test_list(data_dir, score)]
    assert_same_rows(
        collect_rows(
            queries.predict_ensemble_from_images(spark, data_dir, results.path)
        ),
        expected,
    )
    assert csv_lines(results.table("class_names").paths()[0]) == [
        row[-1] or "" for row in expected
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ensemble_member_scores_match_reported_views(spark, request, results, folder):
    data_dir = request.getfixturevalue(folder)
    rows = queries.predict_ensemble_with_member_views(
        spark, data_dir, results.path
    ).collect()
    images = brute_force.pictures(data_dir)
    paths = brute_force.get_test_list_paths(data_dir)
    scores_by_row = {}
    for row in rows:
        view = images[paths[row.list_row]]
        view = apply_plan(view, [("warp", row.warp)])[
            :: -1 if row.vflip else 1, :: -1 if row.hflip else 1
        ]
        view = (view.transpose(1, 0, 2) if row.transposed else view).copy()
        if row.crop:
            crop_shape = [math.ceil(side * 7 / 8) for side in view.shape[:2]]
            assert row.model != "birch_wide_2" or row.crop == [
                (old - new) // 2 for old, new in zip(view.shape, crop_shape)
            ]
            view = view[row.crop[0] :, row.crop[1] :][: crop_shape[0], : crop_shape[1]]
            assert list(view.shape[:2]) == crop_shape
        if row.cutout:
            assert row.model == "birch_wide_2"
            view[row.cutout[0] :, row.cutout[1] :][
                : math.ceil(view.shape[0] / 4), : math.ceil(view.shape[1] / 4)
            ] = 0
        fold_weights = [
            weights
            for weights in brute_force.table(data_dir, "model_weights")
            if weights["model"] == row.model
        ]
        scores = brute_force.sigmoid(
            [brute_force.logits(weights, view) for weights in fold_weights]
        )
        assert np.allclose(row.view_scores, scores.mean(axis=0))
        scores_by_row.setdefault(row.list_row, {})[
            row.model, row.view_no
        ] = row.view_scores

    assert {key: len(views) for key, views in scores_by_row.items()} == {
        key: 16 for key in paths if paths[key] in images
    }
    mean_scores = {
        key: np.mean([*views.values()], axis=0) for key, views in scores_by_row.items()
    }
    names = brute_force.class_names(data_dir)
    for row in rows:
        assert np.allclose(
            row.scores, mean_scores[row.list_row]
        ) and row.predicted == np.argmax(row.scores)
        assert row.class_name == names.get(row.predicted)
    for augmentation in ("warp", "hflip", "vflip", "transposed", "crop"):
        assert abs(
            fmean(bool(row[augmentation]) for row in rows) - 0.5
        ) < 2.5 / math.sqrt(len(rows))
    expected = [
        names.get(mean_scores[key].argmax(), "") if key in mean_scores else ""
        for key in sorted(paths)
    ]
    assert csv_lines(results.table("class_names").paths()[0]) == expected
    assert results.read("problems").count() == len(paths) - len(mean_scores)


def test_evaluates_every_network_on_labelled_images(spark, data_dir, results):
    samples = brute_force.load_image_samples(data_dir)
    expected = []
    labels = [label for _, label, _ in samples]
    for weights in brute_force.table(data_dir, "model_weights"):
        if weights["input_size"]:
            outputs = [brute_force.logits(weights, image) for _, _, image in samples]
            losses = [
                brute_force.loss("CE", logits, label)
                for logits, label in zip(outputs, labels)
            ]
            val_loss = fmean(
                fmean(losses[start : start + 32]) for start in range(0, len(losses), 32)
            )
            predicted = np.argmax(outputs, axis=1)
            metrics = (
                val_loss,
                fmean(predicted == labels),
                brute_force.macro_f1(labels, predicted),
            )
            expected.append((weights["model"], weights["fold"], len(samples), *metrics))
    assert_same_rows(
        collect_rows(evaluate_networks_on_images(spark, data_dir, results.path)),
        expected,
    )
    assert results.read("quarantine").count() == len(
        brute_force.table(data_dir, "train_manifest")
    ) - len(samples)


def test_scores_only_missing_views(spark, data_dir, results):
    transforms = (
        np.asarray,
        np.fliplr,
        np.flipud,
        lambda image: image.transpose(1, 0, 2),
    )
    images = brute_force.pictures(data_dir)
    paths = brute_force.get_test_list_paths(data_dir)
    missing_views = run_sql(MISSING_VIEW_SCORES_SQL, data_dir)[1]
    expected = []
    for row, model, fold, view, *_ in missing_views:
        if paths[row] in images:
            logits = brute_force.logits(
                brute_force.network(data_dir, model, fold),
                transforms[view](images[paths[row]]),
            )
            expected.append((row, model, fold, view, logits.tolist()))
    assert_same_rows(
        collect_rows(queries.score_missing_views(spark, data_dir, results.path)),
        expected,
    )
    assert results.read("problems").count() == len(missing_views) - len(expected)
