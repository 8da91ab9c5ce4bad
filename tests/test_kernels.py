import tracemalloc
import zlib
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pixelfold.defaults import LOSSES
from pixelfold.kernels import lazy, pixels, png
from pixelfold.kernels.backbone import Backbone, Layer
from pixelfold.kernels.gradients import sum_derivatives, loss_terms
from pixelfold.kernels.network import Network
from pixelfold.training import trainer, updates
from pixelfold.training.config import TrainConfig
from tests import brute_force

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=60
)
settings.load_profile("repeatable")

SIDE_LENGTHS = st.integers(1, 12)
PNG_FILTERS = st.lists(st.integers(0, 4), min_size=1, max_size=5)


def pictures(channels=3):
    return arrays(
        np.uint8,
        st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.just(channels)),
        fill=st.nothing(),
    )


def make_noise_image(*shape):
    return np.random.default_rng(0).integers(0, 256, shape, dtype=np.uint8)


@pytest.mark.parametrize("colour", [0, 2, 4, 6])
@given(data=st.data(), filters=PNG_FILTERS)
def test_every_colour_type_and_filter_round_trips(colour, data, filters):
    image = data.draw(pictures(png.CHANNELS[colour]))
    decoded, rows = png.decode(brute_force.encode_png(image, colour, filters))
    assert rows == len(image)
    assert (
        decoded == (image[..., :3] if image.shape[2] >= 3 else image[..., :1])
    ).all()


@pytest.mark.parametrize("filters", [(4,), (3,), (2, 4, 0, 3, 1)])
def test_large_image_round_trips(filters):
    image = make_noise_image(70, 90, 3)
    assert (
        png.decode(brute_force.encode_png(image, filters=filters))[0] == image
    ).all()


@given(indices=pictures(1), filters=PNG_FILTERS)
def test_decode_maps_palette_indices_to_colours(indices, filters):
    palette = make_noise_image(256, 3)
    assert (
        png.decode(brute_force.encode_png(indices, 3, filters, palette))[0]
        == palette[indices[..., 0]]
    ).all()


@given(st.lists(st.tuples(pictures() | pictures(1), PNG_FILTERS), max_size=8))
def test_batch_decode_handles_mixed_sizes_and_filters(cases):
    contents = [
        brute_force.encode_png(image, image.shape[2] - 1, filters)
        for image, filters in cases
    ]
    for (image, _), (decoded, rows) in zip(
        cases, png.decode_all(contents), strict=True
    ):
        assert rows == len(image) and (decoded == image).all()


@given(
    colour=st.sampled_from([0, 2, 4, 6]),
    filters=PNG_FILTERS,
    tile=st.integers(1, 900),
    share=st.floats(0.1, 1.2),
)
def test_tiled_decode_handles_complete_and_truncated_files(
    colour, filters, tile, share
):
    content = brute_force.encode_png(
        make_noise_image(11, 43, png.CHANNELS[colour]), colour, filters
    )
    content = content[: int(share * len(content))]
    expected, complete_rows = brute_force.decode_png(content)
    with patch.multiple(png, TILE_PIXELS=tile, FEWEST_BAND_ROWS=4):
        decoded, rows = png.decode(content)
        assert all(
            len(decoded_tile.rows) * len(decoded_tile.columns) <= max(tile, 32)
            for decoded_tile in png.tiles(content)
        )
    assert rows == complete_rows and np.array_equal(decoded, expected)


def open_lazy_image(content):
    with patch.object(lazy, "FRAME_PIXELS", 0):
        return lazy.open_images([content])[0]


@given(
    picture=pictures(), data=st.data(), size=st.integers(1, 14), to_grey=st.booleans()
)
def test_lazy_image_matches_eager_image_for_any_plan(picture, data, size, to_grey):
    def sample_box():
        top, left = (data.draw(st.integers(0, side - 1)) for side in picture.shape[:2])
        return (
            top,
            left,
            *(
                data.draw(st.integers(1, side - offset))
                for side, offset in zip(picture.shape, (top, left))
            ),
        )

    lazy_image = open_lazy_image(brute_force.encode_png(picture, filters=(4, 1)))
    with patch.multiple(png, TILE_PIXELS=20, FEWEST_BAND_ROWS=3):
        for operation in data.draw(
            st.lists(
                st.sampled_from(sorted(set(pixels.OPERATIONS) - {"resize"})), max_size=5
            )
        ):
            box = sample_box()
            assert pixels.box_means(lazy_image, box) == pytest.approx(
                pixels.crop(picture, box).mean(axis=(0, 1))
            )
            plan = [
                (operation, (31.0, 0.93, 0.06, -0.02) if operation == "warp" else box)
            ]
            picture, lazy_image = pixels.apply_plan(picture, plan), pixels.apply_plan(
                lazy_image, plan
            )
        assert isinstance(lazy_image, lazy.LazyPicture) and np.array_equal(
            pixels.grey(lazy_image), brute_force.grey(picture)
        )
        expected = brute_force.resize(
            brute_force.grey(picture) if to_grey else picture, size
        )
        assert np.array_equal(pixels.resize(lazy_image, size, to_grey), expected)


@pytest.mark.parametrize("interlaced", [0, 1])
@given(levels=pictures(1), depth=st.sampled_from(png.DEPTHS[0]))
def test_decode_supports_greyscale_bit_depths_and_interlacing(
    interlaced, levels, depth
):
    samples = levels[..., 0].astype(int) * 257 >> (16 - depth)
    adam7_pattern = "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
    scanlines = b""
    for pass_id in "1234567" if interlaced else [None]:
        for y, row in enumerate(samples):
            bits = "".join(
                f"{value:0{depth}b}"
                for x, value in enumerate(row)
                if pass_id in (None, adam7_pattern[y % 8][x % 8])
            )
            scanlines += (
                b"\0" + np.packbits(list(map(int, bits))).tobytes() if bits else b""
            )
    header = brute_force.encode_png(levels, 0, depth=depth, interlace=interlaced)[:33]
    data = zlib.compress(scanlines)
    decoded, rows = png.decode(
        content := header + len(data).to_bytes(4) + b"IDAT" + data
    )
    assert (
        rows == len(levels)
        and (decoded[..., 1] == samples * 255 // (2**depth - 1)).all()
    )
    with patch.multiple(png, TILE_PIXELS=1, FEWEST_BAND_ROWS=2):
        assert np.array_equal(
            pixels.resize(open_lazy_image(content), 5), brute_force.resize(decoded, 5)
        )
        corner = decoded[len(decoded) // 2 :, 1:] if decoded.shape[1] > 1 else decoded
        box = *np.subtract(decoded.shape, corner.shape)[:2], *corner.shape[:2]
        assert pixels.box_means(open_lazy_image(content), box) == pytest.approx(
            corner.mean(axis=(0, 1))
        )


def test_truncation_at_any_offset_preserves_complete_rows():
    image = make_noise_image(9, 7, 3)
    content = brute_force.encode_png(image, filters=(1, 4, 2))
    for offset in range(33, len(content)):
        decoded, rows = png.decode(content[:offset])
        assert rows == brute_force.decode_png(content[:offset])[1]
        assert (decoded[:rows] == image[:rows]).all() and not decoded[rows:].any()


def test_missing_rows_decode_to_black_instead_of_first_palette_entry():
    content = brute_force.encode_png(
        make_noise_image(20, 20, 1), 3, palette=make_noise_image(256, 3) | 1
    )
    decoded, rows = png.decode(content[:-200])
    assert 0 < rows < 20 and decoded[:rows].all() and not decoded[rows:].any()


def test_decode_tolerates_any_corrupt_byte_after_header():
    content = brute_force.encode_png(make_noise_image(8, 8, 3) // 64, filters=(0, 3))
    for offset in range(33, len(content)):
        decoded, _ = png.decode(
            content[:offset] + bytes([content[offset] ^ 0x5A]) + content[offset + 1 :]
        )
        assert decoded.shape == (8, 8, 3)


def test_invalid_checksum_does_not_drop_rows():
    image = make_noise_image(4, 4, 3)
    content = brute_force.encode_png(image)
    checksum = zlib.compress(np.insert(image.reshape(4, -1), 0, 0, axis=1).tobytes())[
        -4:
    ]
    decoded, rows = png.decode(content.replace(checksum, b"\0\0\0\0"))
    assert rows == 4 and (decoded == image).all()


@given(picture=pictures() | pictures(1), size=st.sampled_from([1, 2, 7, 8, 12, 16, 32]))
def test_resize_is_exact(picture, size):
    assert np.array_equal(
        pixels.resize(picture, size), brute_force.resize(picture, size)
    )


@pytest.mark.parametrize("size", [384, 500, 512, 2100])
def test_resize_is_exact_at_photo_sizes(size):
    image = make_noise_image(5, 7, 3)
    image[:2] = 255
    assert np.array_equal(pixels.resize(image, size), brute_force.resize(image, size))


@pytest.mark.parametrize("size", [128, 200, 384, 512])
@pytest.mark.parametrize(
    "shape",
    [
        (1, 1, 3),
        (1, 9, 1),
        (4, 4, 3),
        (2, 4, 3),
        (19, 25, 3),
        (30, 600, 1),
        (128, 8, 3),
    ],
)
def test_upscaling_is_exact_for_noise_rounding_ties_and_saturated_pixels(shape, size):
    for image in (
        make_noise_image(*shape),
        make_noise_image(*shape) % 2,
        255 - make_noise_image(*shape) % 2,
        np.full(shape, 255, np.uint8),
    ):
        assert np.array_equal(
            pixels.resize(image, size), brute_force.resize(image, size)
        )


@pytest.mark.parametrize(("shape", "results"), [((24, 32, 3), 2), ((600, 800, 3), 12)])
def test_resize_peak_memory_is_bounded_relative_to_output_size(shape, results):
    image = make_noise_image(*shape)
    tracemalloc.start()
    try:
        resized = pixels.resize(image, 512)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < results * resized.nbytes


@pytest.mark.parametrize(
    "shape", [(0, 4, 3), (1, 1, 3), (257, 5, 1), (512, 512, 3), (700, 3, 3)]
)
def test_fingerprints_of_noisy_white_and_flipped_images(shape):
    for image in (
        make_noise_image(*shape),
        np.full(shape, 255, np.uint8),
        make_noise_image(*shape)[:, ::-1],
    ):
        channel_sums, checksum = pixels.fingerprint(image)
        assert channel_sums.tolist() == image.sum(axis=(0, 1)).tolist()
        assert checksum == zlib.crc32(image.tobytes())


def test_fingerprint_does_not_copy_image():
    image = make_noise_image(512, 512, 3)
    tracemalloc.start()
    try:
        pixels.fingerprint(image)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < image.nbytes / 4


@given(
    picture=pictures(),
    angle=st.floats(-45, 45),
    zoom=st.floats(0.9, 1.1),
    shift=st.floats(-0.0625, 0.0625),
)
def test_warp_matches_exact_interpolation_within_rounding(picture, angle, zoom, shift):
    warp_params = angle, zoom, shift, -shift / 2
    assert (
        np.abs(
            pixels.warp(picture, warp_params) - brute_force.warp(picture, *warp_params)
        ).max()
        < 0.501
    )


def test_warp_rotates_counter_clockwise_and_translates_right_and_down():
    image = make_noise_image(8, 8, 3)
    assert np.array_equal(pixels.warp(image, (90, 1, 0, 0)), np.rot90(image))
    assert np.array_equal(
        pixels.warp(image, (0, 1, 0.25, 0.125))[1:, 2:], image[:-1, :-2]
    )


@pytest.mark.parametrize("operation", ["hflip", "vflip", "transpose"])
@given(picture=pictures())
def test_flipping_twice_restores_image(operation, picture):
    assert np.array_equal(pixels.apply_plan(picture, [(operation, True)] * 2), picture)


@pytest.mark.parametrize("name", LOSSES)
@pytest.mark.parametrize("size", [0, 4])
def test_gradients_match_finite_differences(name, size):
    rng = np.random.default_rng(1)
    network = Network(
        "m",
        0,
        size,
        rng.normal(0, 0.3, (16 if size else 0, 13)),
        rng.normal(0, 0.3, (5, 17)),
    )
    inputs = (
        network.inputs(make_noise_image(6, 5, 5, 3))
        if size
        else rng.normal(size=(6, 16))
    )
    labels = np.array([0, 1, 2, 3, 4, 3])

    def compute_total_loss(parameters):
        outputs = network.with_parameters(parameters).logits(inputs)
        return sum(
            brute_force.loss(name, row, label) for row, label in zip(outputs, labels)
        )

    loss, logit_grad, curvature_factor = loss_terms(
        name, network.logits(inputs), labels, 0.4
    )
    derivatives = sum_derivatives(
        network, inputs, network.features(inputs), logit_grad, curvature_factor
    )
    perturbations = np.eye(network.parameters.size) * 1e-6
    numerical_grad = [
        (
            compute_total_loss(network.parameters + delta)
            - compute_total_loss(network.parameters - delta)
        )
        / 2e-6
        for delta in perturbations
    ]
    assert loss.sum() == pytest.approx(compute_total_loss(network.parameters))
    assert derivatives["gradient"] == pytest.approx(numerical_grad, abs=1e-6)

    def compute_perturbed_logits(delta):
        return network.with_parameters(network.parameters + delta).logits(inputs)

    jacobian = np.stack(
        [
            (compute_perturbed_logits(delta) - compute_perturbed_logits(-delta)) / 2e-6
            for delta in perturbations
        ],
        axis=-1,
    )
    weighted_jacobian = (curvature_factor @ jacobian).reshape(
        -1, network.parameters.size
    )
    assert np.allclose(
        derivatives["curvature"], weighted_jacobian.T @ weighted_jacobian, atol=1e-6
    )


@pytest.mark.parametrize("grey", [False, True])
def test_backbone_gradients_match_finite_differences_for_every_layer(grey):
    rng = np.random.default_rng(2)
    layers = (
        Layer(3, 2, 3, 2, 0, False),
        Layer(2, 3, 3, 2, 1, False),
        Layer(3, 3, 3, 1, 1, True),
    )
    layers += (Layer(3, 4, 2, 2, 0, False),)
    stem = rng.normal(0.05, 0.3, (1, sum(layer.size for layer in layers))).astype(
        np.float32
    )
    network = Backbone(
        "m", 0, 14, stem.astype(float), rng.normal(0, 0.3, (5, 5)), layers
    )
    network = network.for_grey() if grey else network
    images = make_noise_image(2, 14, 14, 3)
    labels = np.array([1, 3])
    dropout_mask = np.array([[2.0, 0, 2, 2], [2, 2, 2, 0]])

    def compute_total_loss(parameters):
        weights = network.with_parameters(parameters).record()
        pooled = [
            brute_force.backbone_features(weights, image) for image in images
        ] * dropout_mask
        outputs = [
            brute_force.head_logits(weights, image_features)
            for image_features in pooled
        ]
        return sum(
            brute_force.loss("Label", row, label) for row, label in zip(outputs, labels)
        )

    features, trace = network.forward(network.inputs(images))
    loss, logit_grad, _ = loss_terms(
        "Label", network.head_logits(features * dropout_mask), labels, 0.4
    )
    perturbations = np.eye(network.parameters.size) * 2**-16
    numerical_grad = [
        (
            compute_total_loss(network.parameters + delta)
            - compute_total_loss(network.parameters - delta)
        )
        * 2**15
        for delta in perturbations
    ]
    assert loss.sum() == pytest.approx(compute_total_loss(network.parameters), rel=1e-5)
    gradient = sum_derivatives(
        network, trace, features * dropout_mask, logit_grad, None, dropout_mask
    )["gradient"]
    assert gradient == pytest.approx(
        numerical_grad, rel=5e-3, abs=1e-4
    ) and np.count_nonzero(gradient) > 0.6 * len(gradient)


def test_head_updates_on_1792_features_reduce_loss_with_bounded_memory():
    config = TrainConfig(features=1792, weight_decay=0.01)
    rng = np.random.default_rng(3)
    network, inputs, labels = (
        trainer.init_head_run(config).network,
        rng.normal(size=(512, 1792)),
        np.arange(512) % 5,
    )
    losses = []
    tracemalloc.start()
    for _ in range(3):
        loss, logit_grad, curvature_factor = loss_terms(
            "CE", network.logits(inputs), labels, 0
        )
        gradient, curvature = (
            total / 512
            for total in sum_derivatives(
                network, inputs, inputs, logit_grad, curvature_factor
            ).values()
        )
        network, _ = updates.step(config, network, {}, 1.0, gradient, curvature)
        losses.append(loss.mean())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6 and losses[0] > 1.5 * losses[1] > 2.25 * losses[2]
