"""Test images too large for a row or an executor's memory. Inputs and expected values are generated from one formula."""

import math
import struct
import tracemalloc
import zlib
from fractions import Fraction
from functools import cache

import numpy as np
import pytest

from pixelfold.functions.jpeg import with_wrapped_jpegs
from pixelfold.kernels import lazy, pixels
from pixelfold.kernels.network import Network, make_member_logits_fn
from pixelfold.operators import images
from pixelfold.plans.inference import predict_folder
from pixelfold.queries.catalog import QUERIES
from pixelfold.queries.pictures import resize_images
from pixelfold.runtime import create_local_frame, run_concurrently
from pixelfold.sources.tables import read_tables
from pixelfold.sources.weights import load_network
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows, collect_rows

SIDE_LENGTH = 19_000
DOWN = np.array([7, 1, 0])
ACROSS = np.array([3, 0, 5])


@cache
def ramps(height, width):
    """Build a PNG with pixel values ``(y * DOWN + x * ACROSS) % 256``. Row 0 uses the Sub filter; the rest use Up."""
    compressor = zlib.compressobj(1)
    up_scanline = b"\2" + bytes(DOWN.tolist()) * width
    data = compressor.compress(b"\1\0\0\0" + bytes(ACROSS.tolist()) * (width - 1))
    band_rows = 2**20 // width + 1
    data += (
        b"".join(
            compressor.compress(up_scanline * min(band_rows, height - y))
            for y in range(1, height, band_rows)
        )
        + compressor.flush()
    )
    header = struct.pack(">I4sIIBB7x", 13, b"IHDR", width, height, 8, 2)
    return brute_force.SIGNATURE + header + len(data).to_bytes(4) + b"IDAT" + data


def expected_resized_gradient(height, width, size):
    def get_weighted_neighbours(side):
        source_coords = (
            min(max((i + Fraction(1, 2)) * side / size - Fraction(1, 2), 0), side - 1)
            for i in range(size)
        )
        lower_index, upper_weight = np.array(
            [(math.floor(coord), int(coord % 1 * 2 * size)) for coord in source_coords]
        ).T
        return (lower_index, 2 * size - upper_weight), (lower_index + 1, upper_weight)

    weighted_sum = sum(
        (y[:, None, None] * DOWN + x[:, None] * ACROSS)
        % 256
        * np.outer(y_weight, x_weight)[..., None]
        for y, y_weight in get_weighted_neighbours(height)
        for x, x_weight in get_weighted_neighbours(width)
    )
    return ((weighted_sum + 2 * size * size) // (4 * size * size)).astype(np.uint8)


@pytest.mark.parametrize(
    ("height", "width"), [(SIDE_LENGTH, SIDE_LENGTH), (2, 70_000_000), (200_000, 3)]
)
def test_resize_is_exact_and_uses_under_160_mb_for_any_shape(height, width):
    content = ramps(height, width)
    tracemalloc.start()
    resized = pixels.resize(lazy.open_images([content])[0], 512)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        np.array_equal(resized, expected_resized_gradient(height, width, 512))
        and peak < 160e6
    )


@pytest.fixture
def passes(monkeypatch):
    """Force lazy decoding for all images and return a list that records the file content of each decode pass."""
    scanned_files, original_tiles = [], lazy.png.tiles
    monkeypatch.setattr(lazy, "FRAME_PIXELS", 0)
    monkeypatch.setattr(
        lazy.png,
        "tiles",
        lambda content: scanned_files.append(content) or original_tiles(content),
    )
    return scanned_files


@pytest.mark.parametrize(
    ("pass_points", "expected_passes"), [(lazy.PASS_POINTS, 2), (1, 2 * 3 * 3)]
)
def test_views_sizes_and_members_share_one_decode_pass_per_file(
    passes, monkeypatch, pass_points, expected_passes
):
    rng = np.random.default_rng(0)
    contents = [ramps(90, 70), ramps(33, 120)]

    def make_network(size, channels):
        return Network(
            "made_up",
            0,
            size,
            rng.normal(size=(6, 4 * channels + 1)),
            rng.normal(size=(5, 7)),
        )

    members = [
        [make_network(8, 3), make_network(16, 3), make_network(8, 3)],
        [make_network(12, 1)],
    ]
    plans = [
        [
            {},
            {"hflip": True, "cutout": (3, 4, 20, 30)},
            {"warp": (30, 1.1, 0.05, -0.02), "transpose": True},
        ],
        [
            {"vflip": True},
            {"random_crop": (2, 5, 25, 60), "warp": (-10, 0.9, 0, 0)},
            {"transpose": True},
        ],
    ]

    def build_views(source_images):
        return [
            [
                pixels.apply_plan(image, plan.items())
                for image in source_images
                for plan in member_plans
            ]
            for member_plans in plans
        ]

    monkeypatch.setattr(lazy, "PASS_POINTS", pass_points)
    actual = make_member_logits_fn(members)(*build_views(lazy.open_images(contents)))
    assert len(passes) == expected_passes
    for member, logits, eager_views in zip(
        members,
        actual,
        build_views([lazy.png.decode(content).picture for content in contents]),
    ):
        assert np.array_equal(
            logits, [network.logits(network.inputs(eager_views)) for network in member]
        )


def test_peak_memory_of_many_full_size_views_is_bounded_by_one_pass(passes):
    (image,) = lazy.open_images([ramps(1500, 1100)])
    tracemalloc.start()
    resized = lazy.resolve_requests(
        pixels.begin_resize(image[::-1], 512) for _ in range(16)
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        (np.array(resized) == expected_resized_gradient(1500, 1100, 512)[::-1]).all()
        and len(passes) == 4
        and peak < 300e6
    )


def test_resizes_and_scores_361_megapixel_image(spark, odd_dir, tmp_path, results):
    (tmp_path / "photos").mkdir()
    (tmp_path / "photos" / "field.png").write_bytes(ramps(SIDE_LENGTH, SIDE_LENGTH))
    data_dir = odd_tables.write_tables(
        tmp_path,
        {
            "image_files": [
                ("field.png", odd_tables.START_TIME, ramps(SIDE_LENGTH, SIDE_LENGTH))
            ]
        },
    )
    weights, names = read_tables(spark, odd_dir, "model_weights", "class_names")
    network = load_network(weights, "alder_net", 0)
    (resized,), (scored,) = run_concurrently(
        spark,
        resize_images(spark, data_dir).collect,
        lambda: predict_folder(tmp_path / "photos", network, names, results).collect(),
    )
    expected_image = expected_resized_gradient(SIDE_LENGTH, SIDE_LENGTH, 512)
    assert resized[1:] == (
        SIDE_LENGTH,
        SIDE_LENGTH,
        expected_image.sum(axis=(0, 1)).tolist(),
        zlib.crc32(expected_image.tobytes()),
    )
    expected_scores = brute_force.make_scorer(odd_dir, "alder_net")(
        expected_resized_gradient(SIDE_LENGTH, SIDE_LENGTH, network.input_size)
    )
    assert scored[1:5] == (
        "ok",
        SIDE_LENGTH,
        SIDE_LENGTH,
        pytest.approx(expected_scores),
    )


@pytest.mark.parametrize(
    "name",
    [
        "random_resized_crop_images",
        "build_cropped_training_batches",
        "extract_image_features",
        "predict_with_cutout_tta",
        "predict_ensemble_from_images",
        "predict_ensemble_with_member_views",
    ],
)
def test_jobs_with_small_outputs_do_not_materialise_full_images(
    spark, odd_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, odd_dir))
    monkeypatch.setattr(lazy, "FRAME_PIXELS", 0)
    monkeypatch.setattr(lazy.png, "Decoded", None)
    assert_same_rows(collect_rows(QUERIES[name](spark, odd_dir)), expected)


def test_banded_jpeg_decode_preserves_rows_and_colours(spark):
    java, width, height = spark._jvm.java, 6400, 5600
    image = java.awt.image.BufferedImage(width, height, 5)
    stream = java.io.ByteArrayOutputStream()
    graphics = image.createGraphics()
    colours = np.random.default_rng(0).integers(20, 236, (10, 10, 3))
    for y, x in np.ndindex(10, 10):
        graphics.setColor(java.awt.Color(*colours[y, x].tolist()))
        graphics.fillRect(x * width // 10, y * height // 10, width // 10, height // 10)
    spark._jvm.javax.imageio.ImageIO.write(image, "jpg", stream)
    files = with_wrapped_jpegs(
        create_local_frame(
            spark,
            [("a.jpg", bytes(stream.toByteArray()))],
            "file_path STRING, content BINARY",
        )
    )
    (row,) = images.with_squares(
        images.with_status(files.repartition(1)), [10]
    ).collect()
    assert abs(np.frombuffer(row.pixels_10, np.uint8) - colours.ravel()).max() <= 3
