"""Test local SGD with model averaging against a batch-by-batch reference implementation."""

from dataclasses import replace
from itertools import batched
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark import TaskContext

from pixelfold.plans import heads
from pixelfold.queries.training import MOMENTUM_DESCENT, train_by_model_averaging
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_tables
from pixelfold.training import samples as training_samples
from pixelfold.training import shards, trainer
from pixelfold.training.config import TrainConfig
from pixelfold.training.samples import assign_folds
from tests import brute_force
from tests.compare import assert_same_rows, read_logged_epochs, collect_rows

SHARDED_HEAD_CONFIG = TrainConfig(
    model="head",
    features=2,
    optimizer="SGD",
    lr=0.2,
    epochs=2,
    batch_size=5,
    shard_batches=3,
)


def reference_sharded_training(weights, samples, batch_size, shard_batches):
    """Yield the averaged weights and the mean of the per-batch mean losses after each epoch."""
    for epoch in range(10):
        (lr, loss_fn), shard_weights, shard_sizes, batch_losses = (
            brute_force.get_lr_and_loss(epoch),
            [],
            [],
            [],
        )
        for shard in batched(batched(samples, batch_size), shard_batches):
            local_weights, velocity = weights, 0
            for batch in shard:
                loss_grads = [
                    brute_force.loss_and_gradient(
                        local_weights, patches, label, loss_fn
                    )
                    for label, patches in batch
                ]
                batch_losses.append(fmean(loss for loss, _ in loss_grads))
                velocity = (
                    0.9 * velocity
                    + np.mean([gradient for _, gradient in loss_grads], axis=0)
                    + 1e-4 * local_weights
                )
                local_weights = local_weights - lr * velocity
            shard_weights.append(local_weights)
            shard_sizes.append(sum(map(len, shard)))
        weights = np.average(shard_weights, axis=0, weights=shard_sizes)
        yield weights, fmean(batch_losses)


@pytest.mark.parametrize(
    ("folder", "batch_size", "shard_batches"),
    [("small_dir", 12, 20), ("five_folds_dir", 3, 2)],
)
def test_every_epoch_matches_reference(
    spark, request, results, folder, batch_size, shard_batches
):
    data_dir = request.getfixturevalue(folder)
    batch_options = {"batch_size": batch_size, "shard_batches": shard_batches}
    request.getfixturevalue("many_partitions")
    rows = sorted(
        train_by_model_averaging(
            spark, data_dir, results.path, **batch_options
        ).collect(),
        key=lambda row: row.seq,
    )
    images = {
        (row_id, label): image
        for row_id, label, image in brute_force.load_image_samples(data_dir)
    }
    assert sorted(row[:2] for row in rows) == list(images) and [
        row.seq for row in rows
    ] == list(range(len(rows)))
    assert [row.fold for row in rows] == brute_force.folds([row.label for row in rows])
    assert results.read("quarantine").count() == len(
        brute_force.table(data_dir, "train_manifest")
    ) - len(rows)

    for fold in range(5):
        network = brute_force.network(data_dir, "alder_net", fold)
        all_patches = [
            brute_force.extract_patches(
                brute_force.resize(images[row[:2]], network["input_size"])
            )
            for row in rows
        ]
        train_samples = [
            (row.label, patches)
            for row, patches in zip(rows, all_patches)
            if row.fold != fold
        ]
        val_rows, val_inputs = zip(
            *(
                (row, patches)
                for row, patches in zip(rows, all_patches)
                if row.fold == fold
            )
        )
        labels, f1_scores = [row.label for row in val_rows], []
        reference_epochs = reference_sharded_training(
            brute_force.flatten_weights(network), train_samples, **batch_options
        )
        for (weights, train_loss), log_entry in zip(
            reference_epochs, read_logged_epochs(results.path, fold), strict=True
        ):
            logits = [
                brute_force.forward(weights, patches)[-1] for patches in val_inputs
            ]
            assert np.allclose(
                [row.epoch_logits[log_entry["epoch"]] for row in val_rows],
                logits,
                rtol=0,
                atol=1e-8,
            )
            losses = map(
                brute_force.get_lr_and_loss(log_entry["epoch"])[1], logits, labels
            )
            val_loss = fmean(
                fmean(loss for loss, _ in batch) for batch in batched(losses, 32)
            )
            assert (log_entry["tr loss"], log_entry["val loss"]) == pytest.approx(
                (train_loss, val_loss), abs=1e-5
            )
            f1_scores.append(
                round(brute_force.macro_f1(labels, np.argmax(logits, axis=1)), 12)
            )
        best_epoch = np.argmax(f1_scores)
        assert all(
            (row.best_epoch, row.predicted)
            == (best_epoch, np.argmax(row.epoch_logits[best_epoch]))
            for row in val_rows
        )
        improved_epochs = [
            epoch
            for epoch, score in enumerate(f1_scores)
            if score > max(f1_scores[:epoch], default=0)
        ]
        assert (
            sorted(
                int(path.stem[-3:])
                for path in Path(results.path).glob(f"*_fold{fold}/best*")
            )
            == improved_epochs[-3:]
        )


def circle(spark, num_rows, num_partitions):
    features_expr = "array(sin(id % 5 + sin(id)), cos(id % 5 + cos(id))) AS features"
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id AS row_id", "int(id % 5) AS label", features_expr
    )


def train_and_get_heads(samples, **options):
    runs = [trainer.init_head_run(SHARDED_HEAD_CONFIG, fold) for fold in range(5)]
    list(trainer.epochs(samples, runs, **options))
    return [run.network.head for run in runs]


def test_result_is_invariant_to_partitioning_shard_groups_block_size_and_task_retries(
    spark, monkeypatch
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("this executor is made to fail")

    expected = train_and_get_heads(
        shards.partition_by_shard_group(
            assign_folds(circle(spark, 400, 1), SHARDED_HEAD_CONFIG)
        )
    )
    monkeypatch.setattr(shards, "FEWEST_STRETCHES", 5)
    monkeypatch.setattr(training_samples, "BLOCK_SAMPLES", 7)
    sharded_df = shards.partition_by_shard_group(
        assign_folds(circle(spark, 400, 13).orderBy("features"), SHARDED_HEAD_CONFIG)
    ).coalesce(2)
    assert np.allclose(
        train_and_get_heads(
            sharded_df.mapInArrow(fail_on_first_attempt, sharded_df.schema)
        ),
        expected,
        atol=1e-12,
    )


def test_each_epoch_scans_samples_once_with_few_extra_rows(
    spark, monkeypatch, rows_scanned
):
    monkeypatch.setattr(shards, "FEWEST_STRETCHES", 8)
    sharded_df = shards.partition_by_shard_group(
        assign_folds(circle(spark, 2000, 3), SHARDED_HEAD_CONFIG)
    )
    row_ids_by_epoch = {}

    def record_row_ids(epoch, logits_df):
        row_ids_by_epoch[epoch] = sorted(row.row_id for row in logits_df.collect())

    scans = rows_scanned(
        lambda: train_and_get_heads(sharded_df, keep=record_row_ids), "features"
    )
    assert len(scans) == SHARDED_HEAD_CONFIG.epochs + 1 and 2000 < max(scans) < 2300
    assert row_ids_by_epoch == dict.fromkeys((0, 1), list(range(2000)))


def test_pretrained_backbone_gets_new_head_and_all_layers_are_updated(
    spark, odd_dir, results
):
    options = {
        "backbone": "deep",
        "shard_batches": 2,
        "augmentation": "area_crop",
        "options": {"epochs": 2},
    }
    rows = train_by_model_averaging(spark, odd_dir, results.path, **options).collect()
    images = {
        row_id: image for row_id, _, image in brute_force.load_image_samples(odd_dir)
    }
    finetuned = {
        row.fold: row.asDict(recursive=True)
        for row in results.read("weights").collect()
    }
    (pretrained,) = (
        row
        for row in brute_force.table(odd_dir, "pretrained_backbones")
        if row["model"] == "deep"
    )
    assert sorted(row.row_id for row in rows) == list(images)
    for row in rows:
        expected_logits = brute_force.logits(finetuned[row.fold], images[row.row_id])
        assert np.allclose(row.epoch_logits[row.best_epoch], expected_logits, atol=1e-4)
    for layer, pretrained_layer in zip(
        finetuned[0]["layers"], pretrained["layers"], strict=True
    ):
        assert np.ptp(np.divide(layer["weights"], pretrained_layer["weights"])) > 1e-6


@pytest.mark.parametrize("scheduler", ["CosWarm", "Plateau"])
def test_resumed_training_matches_uninterrupted_run(spark, odd_dir, results, scheduler):
    tables = read_tables(spark, odd_dir, "train_manifest", "feature_maps")
    config = replace(
        SHARDED_HEAD_CONFIG, features=16, epochs=3, scheduler=scheduler, patience=0
    )
    heads.cross_validate_resumably(*tables, results, config, stop_after_epoch=1)
    history_dfs = (
        heads.cross_validate_resumably(*tables, store, config)
        for store in (results, ResultStore(spark))
    )
    assert_same_rows(
        *(collect_rows(df.drop("attempt", "elapsed_s")) for df in history_dfs)
    )


def test_rejects_missing_networks_and_options_incompatible_with_sharding(
    spark, odd_dir
):
    for model_options in (
        {"model": "no_such_net"},
        {"model": "cedar_patch"},
        {"backbone": "no_such_net"},
    ):
        with pytest.raises(ValueError, match="one network for each of 5 folds"):
            train_by_model_averaging(spark, odd_dir, **model_options)
    for options in ({}, MOMENTUM_DESCENT | {"steps_per_epoch": 2}):
        with pytest.raises(ValueError, match="shard_batches"):
            TrainConfig(shard_batches=2, **options)
