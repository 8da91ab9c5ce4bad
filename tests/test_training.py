"""Test training jobs against exact solutions, uninterrupted runs and held-out accuracy thresholds."""

import json
import math
import re
from dataclasses import replace
from itertools import batched, groupby
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelfold.defaults import OPTIMIZERS
from pixelfold.plans import heads
from pixelfold.queries import training as queries
from pixelfold.queries.histories import experiment_leaderboard
from pixelfold.queries.training import HEAD
from pixelfold.queries.validation import cv_summary, validate_epochs
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_tables
from pixelfold.training import sums, trainer, updates
from pixelfold.training.config import TrainConfig
from pixelfold.training.samples import assign_folds
from tests import brute_force, odd_tables
from tests.brute_force import predict_test_list
from tests.compare import assert_same_rows, csv_lines, collect_rows


def held_out_f1(rows):
    return brute_force.macro_f1(
        [row.label for row in rows], [row.predicted for row in rows]
    )


def assert_cross_validated(rows, row_ids, labels):
    assert sorted((row.row_id, row.label) for row in rows) == list(zip(row_ids, labels))
    assert brute_force.is_stratified(rows)
    assert all(row.predicted == np.argmax(row.logits) for row in rows)


def read_saved_weights(results):
    return {
        (row.model, row.fold): row.asDict() for row in results.read("weights").collect()
    }


def exact_minimiser(inputs, targets):
    """Return the optimal weights by running accelerated gradient descent with restarts to convergence."""
    lr = 2 / np.linalg.eigvalsh(inputs.T @ inputs / len(inputs)).max()
    l2_penalty = np.r_[np.full(16, 1e-4), 0]
    weights = lookahead = np.zeros((5, 17))
    while True:
        gradient = (
            brute_force.softmax(inputs @ lookahead.T) - targets
        ).T @ inputs / len(inputs) + l2_penalty * lookahead
        if abs(gradient).max() < 1e-8:
            return lookahead
        updated = lookahead - lr * gradient
        weights, lookahead = updated, updated + 0.995 * (updated - weights) * (
            (gradient * (updated - weights)).sum() < 0
        )


def snapshot_files(directory):
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "options",
    [
        {"learning_rate": 1},
        {"first_loss": "ce"},
        {"second_loss": None},
        {"optimizer": "Adagrad"},
        {"scheduler": "Linear"},
        {"backend": "skimage"},
        {"augmentation": "mixup"},
        {"smoothing": 1.0},
        {"dropout": 1.0},
        {"folds": 1},
        {"epochs": "10"},
        {"input_size": 15},
        {"lr": 0},
        {"model": "../up"},
    ],
)
def test_rejects_unknown_or_invalid_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        TrainConfig.from_options(options)


def test_scores_test_files_with_newly_trained_networks(spark, small_dir, results):
    rows = collect_rows(
        queries.train_and_predict_test_list(spark, small_dir, results.path)
    )
    networks = read_saved_weights(results).values()

    def score_image(image):
        views = image, np.fliplr(image), np.flipud(image), image.transpose(1, 0, 2)
        return brute_force.sigmoid(
            [
                brute_force.logits(network, view)
                for network in networks
                for view in views
            ]
        ).mean(axis=0)

    assert len(networks) == 5
    assert_same_rows(rows, predict_test_list(small_dir, score_image))


def test_greyscale_networks_train_on_luminance_only(spark, small_dir, results):
    rows = sorted(
        queries.train_grey_classifier(spark, small_dir, results.path).collect()
    )
    row_ids, labels, images = zip(*brute_force.load_image_samples(small_dir))
    assert_cross_validated(rows, row_ids, labels)
    assert held_out_f1(rows) >= 0.45
    saved_weights = read_saved_weights(results)
    for row, image in zip(rows, images):
        assert np.allclose(
            row.logits,
            brute_force.logits(
                saved_weights["grey_patch_net", row.fold], brute_force.grey(image)
            ),
        )


def test_fine_tuning_updates_every_stem_and_reduces_training_loss(
    spark, small_dir, results
):
    rows = sorted(
        queries.finetune_saved_networks(spark, small_dir, results.path).collect()
    )
    finetuned = read_saved_weights(results)
    assert len(finetuned) == 20
    for model_key, epochs in groupby(rows, lambda row: row[:2]):
        losses = [epoch.train_loss for epoch in epochs]
        assert len(losses) == 10 and losses[1] < losses[0] and losses[6] < losses[5]
        pretrained = brute_force.network(small_dir, *model_key)
        assert finetuned[model_key]["input_size"] == pretrained["input_size"]
        assert (
            1e-4
            < np.abs(
                np.subtract(finetuned[model_key]["stem"], pretrained["stem"])
            ).max()
            < 0.5
        )
    assert fmean(row.macro_f1 for row in rows) > 0.8


def assert_reports_match_logs(spark, rows, results):
    logged = {(row.run_id, row.epoch): (row.logged_loss, row.logged_f1) for row in rows}
    reported = {
        row[:2]: (row.val_loss, row.macro_f1)
        for row in validate_epochs(spark, results.path).collect()
    }
    assert reported == {
        key: pytest.approx(metrics, abs=1e-4) for key, metrics in logged.items()
    }


def test_recorded_runs_are_valid_report_inputs(spark, small_dir, results):
    rows = queries.train_and_record_runs(spark, small_dir, results.path).collect()
    planned_runs = {
        run["run_id"]: run
        for run in brute_force.table(small_dir, "train_runs")
        if run["in_ensemble"]
    }
    expected_epochs = {
        (run_id, epoch)
        for run_id, run in planned_runs.items()
        for epoch in range(run["epochs"])
    }
    assert {row[:2] for row in rows} == expected_epochs
    assignments = {
        (planned_runs[row.run_id]["fold"], row.sample_no, row.row_id, row.label)
        for row in rows
    }
    assert sorted(entry[2:] for entry in assignments) == [
        sample[:2] for sample in brute_force.load_image_samples(small_dir)
    ]
    for _, fold_assignments in groupby(sorted(assignments), lambda entry: entry[0]):
        assert all(
            entry[1] == sample_no for sample_no, entry in enumerate(fold_assignments)
        )
    assert_reports_match_logs(spark, rows, results)
    assert [
        (row.runs, row.mean_f1 > 0.8)
        for row in cv_summary(spark, results.path).collect()
    ] == [(5, True)] * 4
    assert [
        row.folds for row in experiment_leaderboard(spark, results.path).collect()
    ] == [5] * 4
    for run_id, run in planned_runs.items():
        (log,) = Path(results.path).glob(f"runs/{run_id}/*/log_fold*.txt")
        assert (
            log.read_text().count("\n") == run["epochs"]
            and 1 <= len(list(log.parent.glob("best_score*"))) <= 3
        )


def test_invalid_runs_are_reported(spark, tmp_path, results):
    def make_run(
        run_id, model="alder_net", epochs=2, losses=("SCE", "BTLL", 1), backend="pil"
    ):
        return (
            run_id,
            "a/b",
            model,
            0,
            True,
            odd_tables.START_TIME,
            epochs,
            *losses,
            0.2,
            backend,
            "SGD",
            "Cosine",
        )

    runs = [make_run(1), make_run(2, epochs=1, losses=("Label", "junk", None))]
    runs += [make_run(3, "probe"), make_run(4, epochs=0), make_run(5, backend="")]
    data_dir = odd_tables.write_tables(
        tmp_path / "data", odd_tables.build() | {"train_runs": runs}
    )
    rows = queries.train_and_record_runs(spark, data_dir, results.path).collect()
    assert {row[:2] for row in rows} == {(1, 0), (1, 1), (2, 0)} and len(
        {row[:3] for row in rows}
    ) == len(rows)
    rejected_runs = sorted(row[:2] for row in results.read("refused_runs").collect())
    assert rejected_runs == [(3, "no_network"), (4, "no_epochs"), (5, "bad_options")]
    assert_reports_match_logs(spark, rows, results)
    assert experiment_leaderboard(spark, results.path).count() == 1


def test_warns_when_fit_does_not_converge(spark, odd_dir, results):
    tables = read_tables(spark, odd_dir, "train_manifest", "feature_maps")
    with pytest.warns(RuntimeWarning, match="has not converged after 2 epochs"):
        heads.fit_and_score(*tables, results, replace(queries.CONVERGED_HEAD, epochs=2))


def test_validation_fold_does_not_leak_into_training(spark):
    config = replace(HEAD, features=1, epochs=2)
    samples_df = spark.range(60).selectExpr(
        "id AS row_id", "int(id % 3) AS label", "array(sin(id)) AS features"
    )
    samples_df = assign_folds(samples_df, config)

    def train_heads(fold_zero_label):
        runs = [trainer.init_head_run(config, fold) for fold in range(5)]
        trainer.fit(
            samples_df.withColumn(
                "label", F.expr(f"if(fold = 0, {fold_zero_label}, label)")
            ),
            runs,
        )
        return [run.network.head for run in runs]

    assert [np.allclose(a, b) for a, b in zip(train_heads(3), train_heads(4))] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_debug_mode_limits_each_split_to_100_samples(spark):
    samples_df = spark.range(900).selectExpr("id AS row_id", "int(id % 5) AS label")
    rows = assign_folds(samples_df, replace(HEAD, debug=True)).collect()
    for fold in range(5):
        assert (
            sum(row.trains[fold] for row in rows if row.fold != fold)
            == sum(row.trains[fold] for row in rows)
            == 100
        )
        assert sum(row.validates for row in rows if row.fold == fold) == 100


def test_momentum_descent_matches_reference_at_each_step(spark, data_dir, results):
    _, labels, inputs = brute_force.load_feature_samples(data_dir)
    weights, velocity, expected = np.zeros((5, 17)), 0, []
    for epoch in range(10):
        targets = np.eye(5)[labels] if epoch < 5 else np.eye(5)[labels] / 2 + 0.1
        probs = brute_force.softmax(inputs @ weights.T)
        velocity = (
            0.9 * velocity + (probs - targets).T @ inputs / len(labels) + 1e-4 * weights
        )
        weights = (
            weights
            - (1e-6 + 0.000299 * (1 + math.cos(math.pi * epoch / 10)) / 2) * velocity
        )
        loss = -(targets * np.log(probs)).sum() / len(labels)
        expected += [
            (epoch, label, weights[label].tolist(), loss) for label in range(5)
        ]
    assert_same_rows(
        collect_rows(queries.head_momentum_descent(spark, data_dir, results.path)),
        expected,
        1e-13,
    )
    assert np.allclose(
        read_saved_weights(results)["head", -1]["head_bias"], weights[:, -1]
    )


def test_cross_entropy_heads_converge_to_exact_minimiser(spark, small_dir, results):
    rows = sorted(queries.head_cross_validate(spark, small_dir, results.path).collect())
    row_ids, labels, inputs = brute_force.load_feature_samples(small_dir)
    folds = np.array(brute_force.folds(labels.tolist()))
    assert [row[:3] for row in rows] == list(zip(row_ids, labels, folds))
    final_metrics = {
        row.fold: row for row in results.read("history").orderBy("epoch").collect()
    }
    for fold in range(5):
        fold_rows = [row for row in rows if row.fold == fold]
        weights = exact_minimiser(
            inputs[folds != fold], np.eye(5)[labels[folds != fold]]
        )
        expected_probs = brute_force.softmax(inputs[folds == fold] @ weights.T)
        assert np.allclose([row.probs for row in fold_rows], expected_probs, atol=2e-3)
        assert final_metrics[fold].macro_f1 == pytest.approx(held_out_f1(fold_rows))
        assert final_metrics[fold].accuracy == pytest.approx(
            fmean(row.predicted == row.label for row in fold_rows)
        )
        losses = (-math.log(row.probs[row.label]) for row in fold_rows)
        assert final_metrics[fold].val_loss == pytest.approx(
            fmean(map(fmean, batched(losses, 32)))
        )
    assert held_out_f1(rows) >= 0.7


def test_label_smoothing_head_converges_to_exact_minimiser(spark, data_dir):
    rows = queries.head_label_smoothing(spark, data_dir).collect()
    _, labels, inputs = brute_force.load_feature_samples(data_dir)
    weights = exact_minimiser(inputs, np.eye(5)[labels] / 2 + 0.1)
    features = brute_force.pooled_features(data_dir)
    assert sorted(row.image_id for row in rows) == sorted(features)
    for row in rows:
        assert np.allclose(
            row.probs,
            brute_force.softmax(weights @ [*features[row.image_id], 1]),
            atol=2e-3,
        )
        assert row.predicted == np.argmax(row.probs)


@pytest.mark.parametrize(
    ("query", "name", "limit"),
    [(queries.head_symmetric_ce, "SCE", 3.6), (queries.head_bi_tempered, "BTLL", 0.2)],
)
def test_heads_with_noise_tolerant_losses(
    spark, small_dir, results, query, name, limit
):
    rows = query(spark, small_dir, results.path).collect()
    assert_cross_validated(rows, *brute_force.load_feature_samples(small_dir)[:2])
    assert all(
        row.loss
        == pytest.approx(brute_force.loss(name, row.logits, row.label), abs=1e-10)
        for row in rows
    )
    assert held_out_f1(rows) >= 0.7 and fmean(row.loss for row in rows) < limit
    losses = [
        row.train_loss
        for row in results.read("history").filter("fold = 0").orderBy("epoch").collect()
    ]
    assert len(losses) == 10 and losses == sorted(losses, reverse=True)
    assert len(read_saved_weights(results)) == 5


def test_loss_switch_candidates_match_before_switch_epoch(spark, small_dir, results):
    rows = {
        row[:3]: row
        for row in queries.search_loss_switch_epoch(
            spark, small_dir, results.path
        ).collect()
    }
    scores = {
        switch_epoch: fmean(
            max(rows[switch_epoch, fold, epoch].macro_f1 for epoch in range(10))
            for fold in range(5)
        )
        for switch_epoch in (2, 5, 8)
    }
    best_switch_epoch = max(scores, key=scores.get)
    assert len(rows) == 150 and scores[best_switch_epoch] >= 0.7
    for (switch_epoch, fold, epoch), row in rows.items():
        assert row[3::2] == (
            "CE" if epoch < switch_epoch else "Label",
            pytest.approx(scores[switch_epoch]),
        )
        assert row.chosen == (switch_epoch == best_switch_epoch)
        assert epoch >= switch_epoch or row.macro_f1 == rows[8, fold, epoch].macro_f1
    assert sorted(read_saved_weights(results)) == [
        (f"head_switch{best_switch_epoch}", fold) for fold in range(5)
    ]


def test_head_ensemble_classifies_every_image(spark, small_dir, results):
    rows = {
        row.image_id: row
        for row in queries.train_and_predict_ensemble(
            spark, small_dir, results.path
        ).collect()
    }
    features = brute_force.pooled_features(small_dir)
    saved_weights = read_saved_weights(results)
    samples = [
        (image_id, label)
        for _, image_id, label in brute_force.load_manifest_samples(small_dir)
        if image_id in features
    ]
    assert sorted(rows) == sorted(features) and len(saved_weights) == 15
    heads_by_member = [
        [saved_weights[f"head_{smoothing}", fold] for fold in range(5)]
        for smoothing in (0.4, 0.1, 0.12)
    ]
    for image_id, row in rows.items():
        logits = [
            [brute_force.head_logits(head, features[image_id]) for head in member]
            for member in heads_by_member
        ]
        member_scores = brute_force.sigmoid(logits).mean(axis=1)
        assert np.allclose(row.member_scores, member_scores) and np.allclose(
            row.scores, member_scores.mean(axis=0)
        )
        assert (row.labelled, row.predicted) == (
            image_id in dict(samples),
            np.argmax(row.scores),
        )
        assert row.class_name == brute_force.class_names(small_dir).get(row.predicted)
    assert (
        fmean(rows[image_id].predicted == label for image_id, label in samples) >= 0.8
    )
    unlabelled_predictions = [
        row.class_name or "" for _, row in sorted(rows.items()) if not row.labelled
    ]
    assert csv_lines(results.table("class_names").paths()[0]) == unlabelled_predictions


def test_resumed_training_matches_uninterrupted_run(spark, small_dir, results):
    rows = sorted(
        queries.train_resume_after_stop(spark, small_dir, results.path).collect()
    )
    tables = read_tables(spark, small_dir, "train_manifest", "feature_maps")
    uninterrupted_df = heads.cross_validate_resumably(*tables, ResultStore(spark), HEAD)
    attempt_expr = "if(epoch <= 3, 1, 2)"
    expected_df = uninterrupted_df.selectExpr(
        "fold", "epoch", attempt_expr, "loss_name", "val_loss", "macro_f1", "saved"
    )
    assert_same_rows(rows, collect_rows(expected_df))
    for fold in range(5):
        fold_rows = rows[10 * fold : 10 * fold + 10]
        assert all(
            row.saved
            == (
                row.macro_f1
                > max((r.macro_f1 for r in fold_rows[: row.epoch]), default=0)
            )
            for row in fold_rows
        )
        (log,) = Path(results.path).glob(f"*/log_fold{fold}.txt")
        assert re.findall(r"Epoch (\d+)/10", log.read_text()) == list("0123456789")
        checkpoint_epochs = sorted(
            int(path.stem[-3:]) for path in log.parent.glob("best_score*")
        )
        assert checkpoint_epochs == [row.epoch for row in fold_rows if row.saved][-3:]

    files_before = snapshot_files(results.path)
    assert (
        sorted(
            queries.train_resume_after_stop(spark, small_dir, results.path).collect()
        )
        == rows
    )
    assert snapshot_files(results.path) == files_before
    with pytest.raises(ValueError, match="other options"):
        heads.cross_validate_resumably(*tables, results, replace(HEAD, smoothing=0.1))


@pytest.mark.parametrize("kept_share", [0, 0.5])
def test_resume_skips_truncated_state_file(spark, small_dir, results, kept_share):
    tables = read_tables(spark, small_dir, "train_manifest", "feature_maps")
    config = replace(
        HEAD, optimizer="Lookahead", scheduler="Plateau", lr=0.3, epochs=7, patience=1
    )
    heads.cross_validate_resumably(*tables, results, config, stop_after_epoch=3)
    state_path = max(Path(results.path).glob("state/epochs-*"))
    state_path.write_bytes(
        state_path.read_bytes()[: int(kept_share * state_path.stat().st_size)]
    )

    resumed_df = heads.cross_validate_resumably(*tables, results, config)
    uninterrupted_df = heads.cross_validate_resumably(
        *tables, ResultStore(spark), config
    )
    assert {(row.epoch, row.attempt) for row in resumed_df.collect()} == set(
        enumerate([1, 1, 1, 2, 2, 2, 2])
    )
    assert_same_rows(
        *(
            collect_rows(df.drop("attempt", "elapsed_s"))
            for df in (resumed_df, uninterrupted_df)
        )
    )
    assert all(
        log.read_text().count("\n") == 7
        for log in Path(results.path).glob("*/log_fold*.txt")
    )


def test_interrupted_first_epoch_leaves_no_duplicate_run_directory(
    spark, odd_dir, results
):
    job_args = (
        *read_tables(spark, odd_dir, "train_manifest", "feature_maps"),
        results,
        replace(HEAD, epochs=2),
    )
    heads.cross_validate_resumably(*job_args, stop_after_epoch=0)
    max(Path(results.path).glob("state/epochs-*")).write_text("{")
    heads.cross_validate_resumably(*job_args)
    assert [
        log.read_text().count("\n")
        for log in Path(results.path).glob("*/log_fold*.txt")
    ] == [2] * 5


def test_retains_only_latest_three_checkpoints(spark, small_dir, results):
    tables = read_tables(spark, small_dir, "train_manifest", "feature_maps")
    config = replace(
        HEAD, optimizer="Adam", lr=0.05, steps_per_epoch=3, switch_epoch=None
    )
    heads.cross_validate_resumably(*tables, results, config, stop_after_epoch=4)
    history = (
        heads.cross_validate_resumably(*tables, results, config)
        .filter("fold = 0")
        .orderBy("epoch")
        .collect()
    )
    saved_epochs = [row.epoch for row in history if row.saved]
    assert len(saved_epochs) > 3 and history[-1].macro_f1 > 0.6
    assert (
        sorted(
            int(path.stem[-3:])
            for path in Path(results.path).glob("*_fold0/best_score*")
        )
        == saved_epochs[-3:]
    )


@pytest.mark.parametrize("optimizer", ["Newton", *OPTIMIZERS])
def test_every_optimizer_converges_on_quadratic_loss(optimizer):
    config = replace(HEAD, optimizer=optimizer, features=1, classes=2, weight_decay=0)
    network = trainer.init_head_run(config).network
    optimizer_state = {}
    optimum = np.array([1.0, -2.0, 0.5, 0.0])
    for _ in range(1500):
        network, _ = updates.step(
            config,
            network,
            optimizer_state,
            0.05,
            network.parameters - optimum,
            np.eye(4),
        )
    assert np.allclose(network.parameters, optimum, atol=1e-2)


@pytest.mark.parametrize(
    ("scheduler", "rates"),
    [
        ("Constant", {0: 1, 12: 1}),
        ("Cosine", {0: 1, 5: 0.500005, 10: 1e-5}),
        ("CosWarm", {0: 1, 5: 0.5000005, 10: 1}),
        ("WarmupV2", {0: 0, 1: 1, 4: 0.75, 10: 0}),
        ("Steplr", {0: 1, 2: 0.9025}),
        ("Lambda", {0: 1, 3: 0.25}),
        ("Plateau", {4: 1, 5: 0.5, 8: 0.5, 9: 0.25}),
    ],
)
def test_learning_rate_schedule_with_constant_score(scheduler, rates):
    config = TrainConfig(scheduler=scheduler)
    assert {
        epoch: updates.learning_rate(config, [0.5] * epoch) for epoch in rates
    } == pytest.approx(rates)


def test_tree_aggregation_of_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)

    def compute_moments(batch):
        yield {"moments": np.array([len(batch), sum(batch["id"].to_pylist())])}

    totals = sums.sum_batches(spark.range(0, 1000, 1, 20), 20, compute_moments)
    assert totals["moments"].tolist() == [1000, 499500]
