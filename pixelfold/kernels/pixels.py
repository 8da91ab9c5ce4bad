"""Geometric transforms and pixel statistics for images stored as height x width x channels uint8 arrays.

All functions are deterministic: Spark samples the random parameters beforehand, see ``functions.augment``. Up to and
including a resize, the input may also be a ``lazy.LazyPicture``.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np

from pixelfold.kernels.lazy import (
    LazyPicture,
    ImageLike,
    Request,
    resolve_requests,
    tiles,
)

# Mean and standard deviation of R, G and B on the 0-1 scale, as expected by ImageNet-trained networks.
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406])
CHANNEL_STDS = np.array([0.229, 0.224, 0.225])

# ITU-R BT.601 luma weights of R, G and B, in thousandths.
LUMA_WEIGHTS = np.array([299, 587, 114], np.int32)

# Output rows computed per resize step, chosen to keep intermediate values in the CPU cache.
BAND_ROWS = 32

# Matrix multiplication is faster when the output has at least this many bands and this many times the source rows.
STRETCH_FACTOR = 4

# Approximate number of pixels computed per warp step, also chosen to fit in the CPU cache.
WARP_PIXELS = 2**13

# Pixel values from this many rows can be summed without overflowing uint16.
SUMMED_ROWS = 256

# Maximum number of interpolation tap tables cached per worker.
TAPS_CACHE_SIZE = 1024
_TAPS_CACHE = {}


def grey(picture: ImageLike) -> ImageLike:
    """Convert an RGB image to a single luminance channel, rounding half up."""
    if isinstance(picture, LazyPicture):
        return LazyPicture(
            (*picture.shape[:2], 1), lambda *coords: picture.ask(*coords).then(grey)
        )
    return ((picture @ LUMA_WEIGHTS + 500) // 1000).astype(np.uint8)[..., None]


def tensor(pictures: np.ndarray) -> np.ndarray:
    """Convert an image or a stack to a channel-first tensor. RGB is standardised; greyscale is only scaled to 0-1."""
    planes = np.ascontiguousarray(pictures.swapaxes(-1, -2).swapaxes(-2, -3), float)
    planes /= 255
    if pictures.shape[-1] == 3:
        planes -= CHANNEL_MEANS[:, None, None]
        planes /= CHANNEL_STDS[:, None, None]
    return planes


def resize(picture: ImageLike, size: int, to_grey: bool = False) -> np.ndarray:
    """Resize an image to a square with bilinear interpolation, optionally converting it to greyscale first.

    The weights are integers, so the single rounding step is exact.
    """
    result = begin_resize(picture, size, to_grey)
    return resolve_requests([result])[0] if isinstance(result, Request) else result


def begin_resize(
    picture: ImageLike, size: int, to_grey: bool = False
) -> np.ndarray | Request:
    """Like ``resize``, but for a lazy image return a request that ``lazy.resolve_requests`` can batch with others."""
    height, width, _ = picture.shape
    if not isinstance(picture, LazyPicture):
        return _resize_bilinear(picture, height, width, size, to_grey, False)
    rows, columns = (
        _interpolation_taps(length, size, 1)[0].ravel() for length in (height, width)
    )
    return picture.ask(rows[:, None], columns).then(
        lambda pixels: _resize_bilinear(pixels, height, width, size, to_grey, True)
    )


def _resize_bilinear(
    picture: np.ndarray,
    height: int,
    width: int,
    size: int,
    to_grey: bool,
    is_lazy: bool,
) -> np.ndarray:
    """Resize a pixel array to ``size`` x ``size``.

    If ``is_lazy``, the array holds only the pixels at the ``_interpolation_taps`` of both axes, in tap order.
    """
    row_indices, row_weights = _interpolation_taps(height, size, 1)
    if is_lazy or height > 2 * size:
        picture = picture if is_lazy else picture[row_indices.ravel()]
        row_indices = np.arange(2 * size).reshape(2, size)
    picture = grey(picture) if to_grey and picture.shape[2] == 3 else picture
    if height == width == size and not is_lazy:
        return picture
    channels = picture.shape[2]
    col_indices, col_weights = _interpolation_taps(width, size, channels)
    col_indices = (
        np.arange(col_indices.size).reshape(col_indices.shape)
        if is_lazy
        else col_indices
    )
    flat_rows = picture.reshape(len(picture), -1)
    rows = flat_rows.take(col_indices[0], 1) * col_weights[0]
    rows += flat_rows.take(col_indices[1], 1) * col_weights[1]
    # Both passes use weights in units of 1 / (2 * size), so adding size here adds 0.5 to the result for rounding.
    rows += size
    if size >= STRETCH_FACTOR * max(len(rows), BAND_ROWS):
        return _upsample_rows(rows, width, size).reshape(size, size, channels)
    resized = np.empty((size, size * channels), np.uint8)
    for start in range(0, size, BAND_ROWS):
        band = slice(start, start + BAND_ROWS)
        upper, lower = row_pair = rows.take(row_indices[:, band], 0)
        row_pair *= row_weights[:, band, None]
        upper += lower
        upper //= 4 * size * size
        resized[band] = upper
    return resized.reshape(size, size, channels)


def _upsample_rows(rows: np.ndarray, width: int, size: int) -> np.ndarray:
    """Run the vertical pass of ``_resize_bilinear`` as one matrix product per band, for large upscaling factors.

    Every interpolated value is an integer multiple of a fixed step. float32 represents it exactly if the step is a
    power of two and at least 2**-16. Otherwise float64 is used, with an epsilon that is smaller than any step but
    larger than any rounding error.
    """
    height, scale = len(rows), 2 * size
    steps_per_level = scale**2 // (math.gcd(height, size) * math.gcd(width, size))
    is_exact = size.bit_count() == 1 and steps_per_level <= 2**16
    dtype, epsilon = (np.float32, 0) if is_exact else (np.float64, 0.5 / scale)
    row_indices, row_weights = _interpolation_taps(height, size, 1)
    weight_matrix = np.zeros((size, height), dtype)
    np.add.at(
        weight_matrix,
        (np.arange(size), row_indices),
        (row_weights / scale**2).astype(dtype),
    )
    upsampled = np.empty((size, rows.shape[1]), np.uint8)
    for start in range(0, size, BAND_ROWS):
        band = slice(start, start + BAND_ROWS)
        source_band = slice(row_indices[0, start], row_indices[1, band][-1] + 1)
        upsampled[band] = weight_matrix[band, source_band] @ (
            rows[source_band].astype(dtype) + epsilon
        )
    return upsampled


def _interpolation_taps(
    length: int, size: int, channels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two source indices and their integer weights for each output sample along an axis."""
    if (length, size, channels) not in _TAPS_CACHE:
        if len(_TAPS_CACHE) >= TAPS_CACHE_SIZE:
            _TAPS_CACHE.clear()
        scale = 2 * size
        lower, remainder = np.divmod(
            ((2 * np.arange(size) + 1) * length - size).clip(0, (length - 1) * scale),
            scale,
        )
        indices = np.stack([lower, np.minimum(lower + 1, length - 1)])[
            ..., None
        ] * channels + np.arange(channels)
        weights = np.stack([scale - remainder, remainder]).astype(
            np.uint32 if 256 * scale**2 <= 2**32 else np.uint64
        )
        _TAPS_CACHE[length, size, channels] = indices.reshape(2, -1), weights.repeat(
            channels, axis=1
        )
    return _TAPS_CACHE[length, size, channels]


def warp(picture: ImageLike, motion: Sequence[float]) -> ImageLike:
    """Rotate counter-clockwise and scale about the centre, then translate by fractions of the width and height.

    Coordinates outside the image are reflected at the borders.
    """
    height, width, channels = picture.shape
    if isinstance(picture, LazyPicture):

        def request_pixels(*coords):
            src_rows, src_cols, *fractions = _warp_source_coordinates(
                height, width, motion, *coords
            )
            corners = picture.ask(np.stack(src_rows)[:, None], np.stack(src_cols))
            interpolated = corners.then(
                lambda pixels: _interpolate_corners(
                    np.moveaxis(pixels, -1, 2), *fractions
                )
            )
            return interpolated.then(
                lambda pixels: np.moveaxis(pixels, 0, -1).astype(np.uint8)
            )

        return LazyPicture(picture.shape, request_pixels)

    planes = np.moveaxis(picture, 2, 0).reshape(channels, -1).copy()
    warped = np.empty(picture.shape, np.uint8)
    band_rows = max(1, WARP_PIXELS // width)
    rows = np.arange(height)[:, None]
    columns = np.arange(width)
    for band in (
        slice(start, start + band_rows) for start in range(0, height, band_rows)
    ):
        src_rows, src_cols, *fractions = _warp_source_coordinates(
            height, width, motion, rows[band], columns
        )
        corners = (
            [planes.take(row + column, 1) for column in src_cols]
            for row in (src_rows[0] * width, src_rows[1] * width)
        )
        for channel, values in enumerate(_interpolate_corners(corners, *fractions)):
            warped[band, :, channel] = values
    return warped


def warp_stack(stack: np.ndarray, motions: np.ndarray) -> np.ndarray:
    """Apply ``warp`` in batches to a stack of small, equally sized images, each with its own parameters."""
    (count, height, width, channels), warped = stack.shape, np.empty(
        stack.shape, np.uint8
    )
    planes = np.moveaxis(stack, 3, 0).reshape(channels, -1).copy()
    batch_size = max(1, WARP_PIXELS // (height * width))
    first_rows = height * np.arange(count)[:, None, None]
    coords = (np.arange(height)[:, None], np.arange(width))
    for batch in (
        slice(start, start + batch_size) for start in range(0, count, batch_size)
    ):
        src_rows, src_cols, *fractions = _warp_source_coordinates(
            height, width, motions[batch].T[..., None, None], *coords
        )
        row_offsets = ((first_rows[batch] + src_row) * width for src_row in src_rows)
        corners = (
            [planes.take(row + column, 1) for column in src_cols] for row in row_offsets
        )
        for channel, values in enumerate(_interpolate_corners(corners, *fractions)):
            warped[batch, :, :, channel] = values
    return warped


def _warp_source_coordinates(
    height: int, width: int, motion: Sequence, rows: np.ndarray, columns: np.ndarray
) -> tuple:
    """Map each output pixel to its two source rows, two source columns and the fractional offsets between them."""
    angle, zoom, dx, dy = motion
    radians = list(map(math.radians, np.ravel(angle)))
    cos, sin = (
        np.reshape(list(map(trig_fn, radians)), np.shape(angle)) / zoom
        for trig_fn in (math.cos, math.sin)
    )
    x = columns - ((width - 1) / 2 + dx * width)
    y = rows - ((height - 1) / 2 + dy * height)
    *src_cols, col_fraction = _reflect_coordinates(
        cos * x - sin * y + (width - 1) / 2, width
    )
    *src_rows, row_fraction = _reflect_coordinates(
        sin * x + cos * y + (height - 1) / 2, height
    )
    return src_rows, src_cols, row_fraction, col_fraction


def _interpolate_corners(
    corners: Iterable, row_fraction: np.ndarray, col_fraction: np.ndarray
) -> np.ndarray:
    """Bilinearly interpolate each point's 2 x 2 neighbourhood. The result is channel-first, plus 0.5 for rounding."""
    upper, lower = (
        left * (1 - col_fraction) + right * col_fraction for left, right in corners
    )
    return upper + (lower - upper) * row_fraction + 0.5


def _reflect_coordinates(coordinates: np.ndarray, length: int):
    last = length - 1
    reflected = (
        abs(coordinates - 2 * last * np.rint(coordinates / (2 * last)))
        if last
        else np.zeros_like(coordinates)
    )
    lower = reflected.astype(np.intp)
    return lower, np.minimum(lower + 1, last), reflected - lower


def crop(picture: ImageLike, box: Sequence[int]) -> ImageLike:
    top, left, height, width = box
    return picture[top : top + height, left : left + width]


def blank(picture: ImageLike, box: Sequence[int]) -> ImageLike:
    if isinstance(picture, LazyPicture):
        top, left, height, width = box

        def request_pixels(rows, columns):
            is_outside = (
                (rows < top)
                | (rows >= top + height)
                | (columns < left)
                | (columns >= left + width)
            )
            return picture.ask(rows, columns).then(
                lambda pixels: pixels * is_outside[..., None]
            )

        return LazyPicture(picture.shape, request_pixels)
    masked = picture.copy()
    crop(masked, box)[:] = 0
    return masked


def box_means(picture: ImageLike, box: Sequence[int]) -> np.ndarray:
    """Return the mean pixel value of each channel inside a box."""
    top, left, height, width = box

    def slice_overlap(span, start, length):
        return slice(
            *(
                len(range(span.start, edge, span.step))
                for edge in (start, start + length)
            )
        )

    sums = np.zeros(picture.shape[2])
    for rows, columns, pixels in tiles(picture):
        sums += (
            pixels[
                slice_overlap(rows, top, height), slice_overlap(columns, left, width)
            ]
            .sum(axis=0, dtype=np.int64)
            .sum(axis=0)
        )
    return sums / (height * width)


def fingerprint(picture: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the per-channel sums and the CRC-32 of the pixel values in row-major order."""
    sums = np.zeros(picture.shape[2], np.int64)
    for start in range(0, len(picture), SUMMED_ROWS):
        sums += (
            picture[start : start + SUMMED_ROWS]
            .sum(axis=0, dtype=np.uint16)
            .sum(axis=0, dtype=np.int64)
        )
    return sums, zlib.crc32(np.ascontiguousarray(picture))


OPERATIONS = {
    "resize": resize,
    "transpose": lambda picture, _: picture.swapaxes(0, 1),
    "hflip": lambda picture, _: picture[:, ::-1],
    "vflip": lambda picture, _: picture[::-1],
    "warp": warp,
    "center_crop": crop,
    "random_crop": crop,
    "area_crop": crop,
    "cutout": blank,
}


def apply_plan(
    picture: ImageLike,
    plan: Iterable[tuple[str, object]],
    operations: Mapping[str, Callable] = OPERATIONS,
) -> ImageLike:
    """Apply (operation, parameter) pairs in order, skipping steps whose parameter is null or false."""
    for operation, parameter in plan:
        if parameter:
            picture = operations[operation](picture, parameter)
    return picture


# Operations that can be vectorised over a stack of square images.
STACK_OPERATIONS = {
    "transpose": lambda stack, _: stack.swapaxes(1, 2),
    "hflip": lambda stack, _: stack[:, :, ::-1],
    "vflip": lambda stack, _: stack[:, ::-1],
    "warp": warp_stack,
}


def apply_plans(
    stack: np.ndarray, steps: Iterable[tuple[str, np.ndarray, np.ndarray | None]]
) -> np.ndarray:
    """Vectorised ``apply_plan`` for a stack of square images.

    Each step holds an operation, a mask of the images it applies to, and the parameters for those images.
    """
    # Use a planar memory layout so that a flip copies whole rows rather than individual pixels.
    stack = np.moveaxis(np.moveaxis(stack, 3, 1).copy(), 1, 3)
    for operation, mask, parameters in steps:
        if mask.any():
            stack[mask] = STACK_OPERATIONS[operation](stack[mask], parameters)
    return stack
