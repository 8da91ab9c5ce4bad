"""Tests for image queries, checked against pixel-by-pixel reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from pixelfold.functions.augment import TRAINING_RECIPES, TTA_RECIPES, sample_plan
from pixelfold.operators import images
from pixelfold.plans import tensors
from pixelfold.queries import TRAIN_ROOT
from pixelfold.queries import pictures as queries
from pixelfold.queries.datasets import attach_images
from pixelfold.runtime import create_local_frame
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_network
from tests import brute_force, odd_tables
from tests.brute_force import looks_uniform
from tests.compare import assert_same_rows, collect_rows

AFFINE_LIMITS = [(-45, 45), (0.9, 1.1), (-0.0625, 0.0625), (-0.0625, 0.0625)]


def pair_with_source_images(df, data_dir, rows_per_file=1):
    """Pair each result row with its source image, asserting that every readable file is present."""
    rows = df.collect()
    images_by_path = brute_force.pictures(data_dir)
    assert Counter(row.file_path for row in rows) == dict.fromkeys(
        images_by_path, rows_per_file
    )
    return [(row, images_by_path[row.file_path]) for row in rows]


def window(image, top, left, height, width):
    assert (
        min(top, left) >= 0
        and top + height <= image.shape[0]
        and left + width <= image.shape[1]
    )
    return image[top : top + height, left : left + width]


def plans(spark, recipe, height, width, count=4000):
    sizes_df = spark.range(count).selectExpr(
        "id", f"{height} AS height", f"{width} AS width"
    )
    return [row[0] for row in sizes_df.select(sample_plan(recipe, ["id"])).collect()]


def test_decoding(spark, data_dir, results):
    expected = []
    for path, decoded in brute_force.decoded_files(data_dir).items():
        if decoded is None:
            expected.append((path, "unreadable", None, None, None, None))
        else:
            image, rows_decoded = decoded
            status = "ok" if rows_decoded == len(image) else "truncated"
            expected.append(
                (path, status, *image.shape[:2], rows_decoded, image.tobytes())
            )
    assert_same_rows(
        collect_rows(queries.decode_images_rgb(spark, data_dir, results.path)), expected
    )
    assert_same_rows(
        collect_rows(results.read("quarantine")),
        [row[:2] for row in expected if row[1] == "unreadable"],
    )


def test_corrupt_headers_are_readable_but_quarantined_without_failing_jobs(
    spark, tmp_path, results
):
    pixels = np.zeros((2, 2, 3), np.uint8)
    valid_png = brute_force.encode_png(pixels)
    # Synthetic header corruption.
    contents = {
        "no such colour type": (brute_force.encode_png(pixels, colour=5), "bad_header"),
        "no width": (valid_png[:16] + bytes(4) + valid_png[20:], "bad_header"),
        "absurd size": (valid_png[:16] + b"\xff" * 8 + valid_png[24:], "too_large"),
        "largest size": (
            valid_png[:16] + b"\x7f\xff\xff\xff" * 2 + valid_png[24:],
            "too_large",
        ),
    }
    files = [
        (f"{TRAIN_ROOT}/{name}", odd_tables.START_TIME, content)
        for name, (content, _) in contents.items()
    ]
    manifest = [(row_id, name, 0) for row_id, name in enumerate(contents)]
    data_dir = odd_tables.write_tables(
        tmp_path / "data", {"image_files": files, "train_manifest": manifest}
    )
    expected = sorted(
        (f"{TRAIN_ROOT}/{name}", status) for name, (_, status) in contents.items()
    )
    assert {row.status for row in attach_images(spark, data_dir).collect()} == {"ok"}
    queries.decode_images_rgb(spark, data_dir, results.path)
    assert sorted(collect_rows(results.read("quarantine"))) == expected

    # The maximum size is valid. No scanlines can be decoded, so jobs with small outputs see a black image.
    expected.remove((f"{TRAIN_ROOT}/largest size", "too_large"))
    (sample,) = queries.build_training_batches(spark, data_dir, results.path).collect()
    assert np.allclose(
        sample.tensor, brute_force.normalise(np.zeros((16, 16, 3))).ravel()
    )
    assert (
        sorted(collect_rows(results.read("quarantine").select("image_path", "reason")))
        == expected
    )
    cropped = sorted(queries.random_resized_crop_images(spark, data_dir).collect())
    assert [row.pixels for row in cropped] == [None, bytes(768), None, None]


def test_decodes_and_scores_67_megapixel_image(spark, odd_dir):
    shades = (np.arange(8200) // 40).astype(np.uint8)
    header = brute_force.encode_png(np.zeros((1, 1, 1), np.uint8), colour=0)[:33]
    data = zlib.compress(
        np.pad(
            np.column_stack([np.ones_like(shades), shades]), ((0, 0), (0, 8199))
        ).tobytes(),
        1,
    )
    content = (
        header[:16]
        + (8200).to_bytes(4) * 2
        + header[24:]
        + len(data).to_bytes(4)
        + b"IDAT"
        + data
    )
    files = images.with_status(
        create_local_frame(
            spark, [("large", content)], "file_path STRING, content BINARY"
        )
    )
    corners = images.map_images(
        files, lambda image: (image[::8199, -1, 2].tolist(),), "corners ARRAY<INT>"
    )
    assert corners.collect() == [("large", "ok", [0, 204])]
    network = load_network(read_table(spark, odd_dir, "model_weights"), "alder_net", 0)
    expected = brute_force.logits(
        brute_force.network(odd_dir, "alder_net"), np.tile(shades[:, None, None], 3)
    )
    assert np.allclose(images.with_logits(files, network).first().logits, expected)


def test_splitting_task_output_into_batches_preserves_results(
    spark, odd_dir, monkeypatch
):
    expected = collect_rows(queries.grey_tensors(spark, odd_dir))
    monkeypatch.setattr(images, "RESULT_BATCH_BYTES", 100)
    monkeypatch.setattr(images, "BLOCK_FILES", 2)
    assert_same_rows(collect_rows(queries.grey_tensors(spark, odd_dir)), expected)


def test_grey_tensors(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.grey_tensors(spark, data_dir), data_dir
    ):
        grey = brute_force.grey(image)
        assert (row.height, row.width, row.pixels) == (*image.shape[:2], grey.tobytes())
        assert np.allclose(row.tensor, grey.ravel() / 255, atol=1e-7)


def test_normalised_tensors(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.normalise_images(spark, data_dir), data_dir
    ):
        assert (row.height, row.width) == image.shape[:2]
        assert np.allclose(row.tensor, brute_force.normalise(image).ravel(), atol=1e-6)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_resized_image_checksums(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for row, image in pair_with_source_images(
        queries.resize_images(spark, data_dir), data_dir
    ):
        resized = brute_force.resize(image, 512)
        assert row[1:] == (
            *image.shape[:2],
            resized.sum(axis=(0, 1)).tolist(),
            zlib.crc32(resized.tobytes()),
        )


def test_flips_and_transposition(spark, data_dir):
    operations = {
        "hflip": np.fliplr,
        "vflip": np.flipud,
        "transpose": lambda image: image.transpose(1, 0, 2),
    }
    for row, image in pair_with_source_images(
        queries.flip_transpose_images(spark, data_dir), data_dir, 3
    ):
        expected = operations[row.operation](image)
        assert (row.height, row.width, row.pixels) == (
            *expected.shape[:2],
            expected.tobytes(),
        )


def test_center_crops(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.center_crop_images(spark, data_dir), data_dir
    ):
        height, width = (math.ceil(side * 7 / 8) for side in image.shape[:2])
        box = (
            (image.shape[0] - height) // 2,
            (image.shape[1] - width) // 2,
            height,
            width,
        )
        assert row[1:] == (*box, window(image, *box).tobytes())


def test_random_crops_match_reported_boxes(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.random_crop_images(spark, data_dir), data_dir
    ):
        assert [row.height, row.width] == [
            math.ceil(side * 7 / 8) for side in image.shape[:2]
        ]
        assert (
            row.pixels
            == window(image, row.top_row, row.left_col, row.height, row.width).tobytes()
        )


def test_cutouts_mask_only_reported_box(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.cutout_images(spark, data_dir), data_dir
    ):
        assert [row.box_height, row.box_width] == [
            math.ceil(side / 4) for side in image.shape[:2]
        ]
        expected = image.copy()
        window(expected, row.top_row, row.left_col, row.box_height, row.box_width)[
            :
        ] = 0
        assert (row.height, row.width, row.pixels) == (
            *image.shape[:2],
            expected.tobytes(),
        )


def test_resized_crops_match_reported_boxes(spark, data_dir):
    for row, image in pair_with_source_images(
        queries.random_resized_crop_images(spark, data_dir), data_dir
    ):
        assert (row.source_height, row.source_width) == image.shape[:2]
        assert row.pixels == brute_force.resize(window(image, *row.box), 16).tobytes()


def test_warps_match_reported_affine_params(spark, data_dir):
    pairs = pair_with_source_images(
        queries.shift_scale_rotate_images(spark, data_dir), data_dir
    )
    affine_params = [(row.angle, row.zoom, row.dx, row.dy) for row, _ in pairs]
    assert all(
        looks_uniform(values, *limits)
        for values, limits in zip(zip(*affine_params), AFFINE_LIMITS)
    )
    for (row, image), params in zip(pairs, affine_params):
        assert (
            np.abs(
                np.frombuffer(row.pixels, np.uint8)
                - brute_force.warp(image, *params).ravel()
            ).max()
            < 0.501
        )


@pytest.mark.parametrize(
    ("operation", "places"), [("random_crop", (3, 4)), ("cutout", (14, 19))]
)
def test_boxes_are_placed_uniformly_and_independently(spark, operation, places):
    count = 20_000
    corners = Counter(
        tuple(plan[operation][:2])
        for plan in plans(spark, {operation: 1}, 18, 24, count)
    )
    expected = count / math.prod(places)
    assert set(corners) == set(np.ndindex(places))
    assert all(
        abs(observed - expected) < 5 * math.sqrt(expected)
        for observed in corners.values()
    )


def test_area_crops_match_rejection_sampling_distribution(spark):
    rng = np.random.default_rng(0)
    areas = rng.uniform(0.08, 1, 100_000) * 600 * 800
    aspects = np.exp(rng.uniform(-1, 1, 100_000) * math.log(4 / 3))
    simulated = np.round(np.sqrt([areas / aspects, areas * aspects])).T
    simulated = simulated[(simulated <= (600, 800)).all(axis=1)]
    boxes = np.array(
        [plan.area_crop for plan in plans(spark, {"area_crop": 1}, 600, 800)]
    )
    std_errors = simulated.std(axis=0) / len(boxes) ** 0.5
    assert (
        abs(boxes[:, 2:].mean(axis=0) - simulated.mean(axis=0)) < 5 * std_errors
    ).all()
    assert looks_uniform((boxes[:, 0] + 0.5) / (601 - boxes[:, 2]), 0, 1)


def test_area_crop_falls_back_to_largest_center_crop(spark):
    assert {
        tuple(plan.area_crop) for plan in plans(spark, {"area_crop": 1}, 3, 900, 50)
    } == {(0, 448, 3, 4)}


def test_boxes_account_for_size_changes_in_earlier_steps(spark):
    for plan in plans(spark, TTA_RECIPES["cutout"], 16, 80, 400):
        height, width = (80, 16) if plan.transpose else (16, 80)
        if plan.center_crop:
            assert plan.center_crop == [
                height // 16,
                width // 16,
                height * 7 // 8,
                width * 7 // 8,
            ]
            height, width = plan.center_crop[2:]
        if plan.cutout:
            assert window(np.zeros((height, width)), *plan.cutout).shape == (
                -(-height // 4),
                -(-width // 4),
            )


def test_rejects_unknown_augmentation(spark):
    with pytest.raises(ValueError, match="unknown augmentation"):
        sample_plan({"blur": 0.5}, ["row_id"])


def test_augment_plan_samples_independently(spark, data_dir):
    rows = queries.augment_plan(spark, data_dir).collect()
    samples = brute_force.load_manifest_samples(data_dir)
    assert sorted(row[:3] for row in rows) == [
        (row, epoch, name) for row, name, _ in samples for epoch in range(10)
    ]
    flags = {row[:2]: row[3:7] for row in rows}
    repeats = sum(
        flags[row_id, epoch] == flags.get((row_id, epoch - 1))
        for row_id, epoch in flags
    )
    combinations = [(count, len(rows)) for count in Counter(flags.values()).values()]
    assert len(combinations) == 16
    for observed, trials in [*combinations, (repeats, 0.9 * len(rows))]:
        assert abs(observed - trials / 16) < 5 * math.sqrt(trials * 15 / 256)
    assert {row[7:] for row in rows if not row.warped} == {(None,) * 4}
    affine_params = [row[7:] for row in rows if row.warped]
    assert all(
        looks_uniform(values, *limits)
        for values, limits in zip(zip(*affine_params), AFFINE_LIMITS)
    )


@pytest.mark.parametrize(
    "query", [queries.build_training_batches, queries.build_cropped_training_batches]
)
def test_training_batches_match_reported_augmentations(spark, data_dir, results, query):
    rows = sorted(query(spark, data_dir, results.path).collect())
    samples = brute_force.load_image_samples(data_dir)
    assert [row[:2] for row in rows] == [sample[:2] for sample in samples]
    assert sorted((row.seq, row.batch_no) for row in rows) == [
        (seq, seq // 12) for seq in range(len(rows))
    ]
    for row, (_, _, image) in zip(rows, samples):
        image = brute_force.resize(
            window(image, *row.box) if "box" in row else image, 16
        )
        image = image.transpose(1, 0, 2) if row.transposed else image
        image = np.fliplr(image) if row.hflip else image
        image = np.flipud(image) if row.vflip else image
        image = brute_force.warp(image, *row.warp) if row.warp else image
        assert np.allclose(
            row.tensor,
            brute_force.normalise(image).ravel(),
            atol=0.009 if row.warp else 1e-6,
        )
    assert results.read("quarantine").count() == len(
        brute_force.table(data_dir, "train_manifest")
    ) - len(samples)


def test_epoch_changes_augmentation_but_not_order(spark, odd_dir):
    first, second = (
        sorted(queries.build_training_batches(spark, odd_dir, epoch=epoch).collect())
        for epoch in (0, 1)
    )
    assert [row[:4] for row in first] == [row[:4] for row in second]
    assert [row[4:7] for row in first] != [row[4:7] for row in second]
    planned = {
        row.row_id: row[3:6]
        for row in queries.augment_plan(spark, odd_dir).filter("epoch = 1").collect()
    }
    assert all(row[4:7] == planned[row.row_id] for row in second)


@pytest.mark.usefixtures("many_partitions")
def test_batches_are_independent_of_input_order_and_partitioning(
    spark, odd_dir, results
):
    manifest, files = read_tables(spark, odd_dir, "train_manifest", "image_files")
    layouts = (manifest, files), (
        manifest.orderBy("label").repartition(7),
        files.repartition(11),
    )
    first, second = (
        sorted(
            tensors.training_batches(
                *tables, results, TRAIN_ROOT, recipe=TRAINING_RECIPES["area_crop"]
            ).collect()
        )
        for tables in layouts
    )
    assert first == second


def test_validation_batches(spark, data_dir, results):
    expected = [
        (
            row_id,
            label,
            *divmod(seq, 32),
            brute_force.normalise(brute_force.resize(image, 16)).ravel().tolist(),
        )
        for seq, (row_id, label, image) in enumerate(
            brute_force.load_image_samples(data_dir)
        )
    ]
    assert_same_rows(
        collect_rows(queries.build_validation_batches(spark, data_dir, results.path)),
        expected,
        1e-6,
    )
    assert results.read("batches").count() == len(expected)


def test_invalid_manifest_rows_are_quarantined_with_reason(spark, odd_dir, results):
    tensors.build_image_samples(
        *read_tables(spark, odd_dir, "train_manifest", "image_files"),
        results,
        TRAIN_ROOT,
    )
    reasons = Counter(row.reason for row in results.read("quarantine").collect())
    assert reasons == {"bad_label": 3, "no_path": 2, "missing": 4, "unreadable": 4}


def test_extracted_features(spark, data_dir, results):
    weights = brute_force.network(data_dir, "birch_wide_2")
    for row, image in pair_with_source_images(
        queries.extract_image_features(spark, data_dir, results.path), data_dir
    ):
        assert np.allclose(
            row.features, brute_force.features(weights, image), rtol=0, atol=1e-10
        )


def test_invalid_feature_maps_are_quarantined_once(spark, odd_dir, results):
    tensors.pool_features(read_table(spark, odd_dir, "feature_maps"), results)
    assert Counter(row.reason for row in results.read("quarantine").collect()) == {
        "bad_shape": 6,
        "not_finite": 3,
    }
