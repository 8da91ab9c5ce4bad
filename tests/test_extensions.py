"""Test custom transforms and losses against naive reference implementations."""

import importlib
import json
import math
import re
from itertools import batched
from statistics import fmean, median

import numpy as np
import pytest

from examples.median_blur_focal_loss import (
    FOCAL,
    MEDIAN_BLUR,
    train_with_custom_transform_and_loss,
)
from pixelfold.extensions import Loss, Transform
from pixelfold.functions.losses import custom_loss
from pixelfold.operators import images
from pixelfold.plans import inference, tensors, validation
from pixelfold.queries import LIST_ROOT, TRAIN_ROOT
from pixelfold.runtime import create_local_frame
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_network, read_weights
from pixelfold.training.config import TrainConfig
from tests import brute_force
from tests.compare import assert_same_rows, read_logged_epochs, collect_rows

INVERT = Transform("invert", lambda image: 255 - image)
BRIGHTEN = Transform(
    "brighten", lambda image, rng: image + rng.uniform(1, 60), random=True
)


def blur_image(image):
    height, width, _ = image.shape
    pixels = image.tolist()
    blurred = np.empty_like(image)
    for y, x, channel in np.ndindex(image.shape):
        rows, columns = (max(y - 1, 0), y, min(y + 1, height - 1)), (
            max(x - 1, 0),
            x,
            min(x + 1, width - 1),
        )
        blurred[y, x, channel] = median(
            pixels[row][column][channel] for row in rows for column in columns
        )
    return blurred


def focal(logits, label):
    """Return the focal loss and its analytic gradient with respect to the logits."""
    probs = brute_force.softmax(logits)
    p = probs[label]
    return -((1 - p) ** 2) * math.log(p), (
        2 * (1 - p) * p * math.log(p) - (1 - p) ** 2
    ) * (np.eye(5)[label] - probs)


def test_training_with_median_blur_and_focal_loss(spark, five_folds_dir, results):
    data_dir = five_folds_dir
    rows = sorted(
        train_with_custom_transform_and_loss(spark, data_dir, results.path).collect()
    )
    row_ids, labels, sample_images = zip(*brute_force.load_image_samples(data_dir))
    assert [row[:3] for row in rows] == list(
        zip(row_ids, labels, brute_force.folds(list(labels)))
    )
    input_size = brute_force.network(data_dir, "alder_net")["input_size"]
    samples = [
        (
            row,
            brute_force.extract_patches(
                blur_image(brute_force.resize(image, input_size))
            ),
        )
        for row, image in zip(rows, sample_images)
    ]

    for fold in range(5):
        weights, velocity = (
            brute_force.flatten_weights(
                brute_force.network(data_dir, "alder_net", fold)
            ),
            0,
        )
        val_samples = [(row, patches) for row, patches in samples if row.fold == fold]

        def compute_losses_and_gradients(weights, subset):
            return zip(
                *(
                    brute_force.loss_and_gradient(weights, patches, row.label, focal)
                    for row, patches in subset
                )
            )

        assert [row.start_loss for row, _ in val_samples] == pytest.approx(
            next(compute_losses_and_gradients(weights, val_samples))
        )
        for epoch, log_entry in zip(
            range(10), read_logged_epochs(results.path, fold), strict=True
        ):
            train_losses, gradients = compute_losses_and_gradients(
                weights, [sample for sample in samples if sample[0].fold != fold]
            )
            velocity = 0.9 * velocity + np.mean(gradients, axis=0) + 1e-4 * weights
            weights = weights - brute_force.get_lr_and_loss(epoch)[0] * velocity
            val_losses = next(compute_losses_and_gradients(weights, val_samples))
            expected_losses = fmean(train_losses), fmean(
                map(fmean, batched(val_losses, 32))
            )
            assert (log_entry["tr loss"], log_entry["val loss"]) == pytest.approx(
                expected_losses, abs=1e-5
            )
        for (row, patches), loss in zip(val_samples, val_losses):
            logits = brute_force.forward(weights, patches)[-1]
            assert row[4:] == (
                pytest.approx(logits, abs=1e-8),
                pytest.approx(loss, abs=1e-8),
                logits.argmax(),
            )

    # Loading the saved network requires its transform, so inference uses the same preprocessing as validation.
    with pytest.raises(ValueError, match="needs the transforms .'median_blur'"):
        load_network(read_weights(spark, results.path), "alder_net", 0)
    network = load_network(
        read_weights(spark, results.path), "alder_net", 0, transforms=[MEDIAN_BLUR]
    )
    for row in images.with_logits(
        images.filter_readable(read_table(spark, data_dir, "image_files")), network
    ).collect():
        model_input = blur_image(
            brute_force.resize(
                brute_force.pictures(data_dir)[row.file_path], input_size
            )
        )
        assert np.allclose(
            row.logits, brute_force.logits(network.record(), model_input)
        )


def test_custom_and_builtin_augmentations_apply_randomly_and_reproducibly(
    spark, odd_dir, results
):
    manifest_df, files_df = read_tables(spark, odd_dir, "train_manifest", "image_files")
    recipe = {"resize": 1, INVERT: 0.5, "vflip": 0.5, BRIGHTEN: 0.5}
    rows = sorted(
        tensors.training_batches(
            manifest_df, files_df, results, TRAIN_ROOT, recipe=recipe
        ).collect()
    )
    for row, (_, _, image) in zip(
        rows, brute_force.load_image_samples(odd_dir), strict=True
    ):
        pixels = brute_force.resize(image, 16)[:: -1 if row.plan.vflip else 1].astype(
            float
        )
        pixels = 255 - pixels if row.plan.invert else pixels
        pixels += (
            round(np.random.default_rng(row.plan.brighten).uniform(1, 60))
            if row.plan.brighten
            else 0
        )
        assert np.allclose(
            row.tensor, brute_force.normalise(pixels.clip(0, 255)).ravel(), atol=1e-6
        )
    assert len({tuple(map(bool, row.plan)) for row in rows}) == 8
    rerun_df = tensors.training_batches(
        manifest_df.repartition(5), files_df, results, TRAIN_ROOT, recipe=recipe
    )
    assert sorted(rerun_df.collect()) == rows


def test_custom_transform_supports_test_time_augmentation(spark, odd_dir, results):
    file_list_df, files_df, weights_df = read_tables(
        spark, odd_dir, "test_list", "image_files", "model_weights"
    )
    job_args = (
        file_list_df,
        files_df,
        load_network(weights_df, "alder_net", 0),
        results,
        LIST_ROOT,
    )
    rows = (
        inference.predict_with_views(*job_args, {INVERT: 1}, views=1)
        .filter("status = 'ok'")
        .collect()
    )
    scorer = brute_force.make_scorer(odd_dir, "alder_net")
    images_by_path = brute_force.pictures(odd_dir)
    assert rows and all(
        np.allclose(row.scores, scorer(255 - images_by_path[row.image_path]))
        for row in rows
    )


def test_evaluates_stored_outputs_with_custom_loss(spark, odd_dir):
    outputs_df, runs_df = read_tables(spark, odd_dir, "valid_logits", "train_runs")
    custom_ce = Loss(
        "Mine",
        lambda logits, labels: np.logaddexp.reduce(logits, axis=1)
        - np.choose(labels, logits.T),
    )
    metrics_df = validation.epoch_metrics(
        outputs_df, runs_df.replace("CE", "Mine"), own_losses=[custom_ce]
    )
    assert_same_rows(
        collect_rows(metrics_df.replace("Mine", "CE")),
        collect_rows(validation.epoch_metrics(outputs_df, runs_df)),
    )

    rows = [
        ([0.0, 0.0], 1),
        ([0.0] * 4, 3),
        (None, 0),
        ([], 0),
        ([0.0, math.nan], 0),
        ([0.0, 1.0], 2),
        ([0.0], None),
    ]
    losses_df = create_local_frame(
        spark, rows, "logits ARRAY<FLOAT>, label INT"
    ).select(custom_loss(custom_ce, "logits", "label"))
    assert [row[0] for row in losses_df.collect()] == [
        *map(pytest.approx, np.log([2, 4])),
        *[None] * 5,
    ]


def test_uses_explicit_gradient_and_rejects_invalid_extensions():
    logits = np.array([[1.0, -2, 0, 3, 0]])
    labels = np.array([0])
    assert FOCAL.slopes(logits, labels)[0] == pytest.approx(
        focal(logits[0], 0)[1], abs=1e-9
    )
    assert (
        Loss("Given", FOCAL.value, lambda logits, labels: 2 * logits).slopes(
            logits, labels
        )
        == 2 * logits
    ).all()
    for invalid_call in (
        lambda: Transform("hflip", np.fliplr),
        lambda: Transform("it's", np.fliplr),
        lambda: Transform("flat", np.ravel)(np.zeros((2, 2, 3), np.uint8)),
        lambda: Loss("CE", FOCAL.value),
        lambda: Loss("Mean", lambda logits, labels: logits.mean())(logits, labels),
        lambda: TrainConfig(transforms=[BRIGHTEN]),
        lambda: TrainConfig(augmentation={INVERT: 1}),
        lambda: TrainConfig(augmentation={"resize": 1, "mixup": 0.5}),
    ):
        with pytest.raises(ValueError):
            invalid_call()
