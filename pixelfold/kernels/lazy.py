"""Lazy evaluation of images that are too large to hold in memory.

Resizing to n x n samples only 2n x 2n source pixels, and flips, crops and warps only change which pixels those are.
These operations are therefore composed as coordinate mappings. The file is then decoded tile by tile, gathering only
the requested pixels for any number of views and sizes at once. The result is pixel-identical to processing the fully
decoded image.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from pixelfold.kernels import png

# Maximum number of pixels to decode into a single array (200 MB at this size).
FRAME_PIXELS = 2**26

# Maximum number of points to batch into one pass over a file. Each takes about 30 bytes during the pass.
PASS_POINTS = 2**22


@dataclass(frozen=True, eq=False)
class Request:
    """A deferred read of pixels from a file. ``finish`` computes the result from their values."""

    content: bytes
    rows: np.ndarray
    columns: np.ndarray
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray

    @property
    def points(self) -> np.broadcast:
        return np.broadcast(self.rows, self.columns)

    def then(self, callback: Callable[[np.ndarray], np.ndarray]) -> "Request":
        return replace(self, finish=lambda pixels: callback(self.finish(pixels)))


@dataclass(frozen=True, eq=False)
class LazyPicture:
    """A lazy image that supports array slicing. ``ask(rows, columns)`` returns a request for those pixels.

    ``content`` holds the file's bytes, and is set only while the image is untransformed.
    """

    shape: tuple[int, int, int]
    ask: Callable[[np.ndarray, np.ndarray], Request]
    content: bytes | None = None

    def __getitem__(self, key: slice | tuple[slice, slice]) -> "LazyPicture":
        slices = key if isinstance(key, tuple) else (key, slice(None))
        row_range, col_range = (
            range(size)[axis_slice] for size, axis_slice in zip(self.shape, slices)
        )
        return LazyPicture(
            (len(row_range), len(col_range), self.shape[2]),
            lambda rows, columns: self.ask(
                row_range.start + row_range.step * rows,
                col_range.start + col_range.step * columns,
            ),
        )

    def swapaxes(self, first: int, second: int) -> "LazyPicture":
        if {first, second} != {0, 1}:
            raise ValueError("only rows and columns can be swapped")
        height, width, channels = self.shape
        return LazyPicture(
            (width, height, channels), lambda rows, columns: self.ask(columns, rows)
        )

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        """Materialise the full image, for code that requires an in-memory array."""
        image = np.zeros(self.shape, dtype or np.uint8)
        for tile in tiles(self):
            image[tile.place] = tile.levels
        return image


ImageLike = np.ndarray | LazyPicture


def _gather_pixels(content: bytes, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Read the pixels at a flat list of coordinates in a single pass over the file."""
    order = np.argsort(rows, kind="stable")
    ys = rows[order]
    xs = columns[order]
    pixels = np.zeros((len(order), 3), np.uint8)
    for tile in png.tiles(content):
        band = slice(
            *np.searchsorted(ys, np.array([tile.rows[0], tile.rows[-1] + 1], ys.dtype))
        )
        y, row_remainder = np.divmod(ys[band] - tile.rows.start, tile.rows.step)
        x, col_remainder = np.divmod(xs[band] - tile.columns.start, tile.columns.step)
        in_tile = (
            (row_remainder == 0)
            & (col_remainder == 0)
            & (x >= 0)
            & (x < len(tile.columns))
        )
        pixels[order[band][in_tile]] = tile.levels[y[in_tile], x[in_tile]]
    return pixels


def _execute_file_requests(requests: Sequence[Request]) -> list[np.ndarray]:
    """Execute several requests against the same file in a single pass and return their results."""
    offsets = np.cumsum([0, *(request.points.size for request in requests)])
    (rows, columns), spans = np.empty((2, offsets[-1]), np.int32), list(
        map(slice, offsets, offsets[1:])
    )
    for request, span in zip(requests, spans):
        rows[span].reshape(request.points.shape)[...] = request.rows
        columns[span].reshape(request.points.shape)[...] = request.columns
    pixels = _gather_pixels(requests[0].content, rows, columns)
    return [
        request.finish(pixels[span].reshape(*request.points.shape, 3))
        for request, span in zip(requests, spans)
    ]


def resolve_requests(items: Iterable[np.ndarray | Request]) -> list[np.ndarray]:
    """Replace each request with its result, batching requests by file up to ``PASS_POINTS`` points."""
    results = []
    pending_by_file = defaultdict(list)
    pending_points = 0

    def flush_pending():
        while pending_by_file:
            _, indices = pending_by_file.popitem()
            for index, result in zip(
                indices, _execute_file_requests([results[index] for index in indices])
            ):
                results[index] = result

    for item in items:
        if isinstance(item, Request):
            if (pending_points := pending_points + item.points.size) > PASS_POINTS:
                flush_pending()
                pending_points = item.points.size
            pending_by_file[id(item.content)].append(len(results))
        results.append(item)
    flush_pending()
    return results


def open_images(contents: Sequence[bytes]) -> list[ImageLike]:
    """Decode image files, or open them lazily if they exceed ``FRAME_PIXELS``. Headers must be valid."""
    fits_in_memory = [png.pixel_count(content) <= FRAME_PIXELS for content in contents]
    decoded = iter(
        png.decode_all(
            [content for content, fits in zip(contents, fits_in_memory) if fits]
        )
    )
    return [
        (
            next(decoded).picture
            if fits
            else LazyPicture(
                (*png.read_dimensions(content), 3), partial(Request, content), content
            )
        )
        for content, fits in zip(contents, fits_in_memory)
    ]


def tiles(picture: ImageLike) -> Iterator[png.Tile]:
    """Yield an image as tiles of bounded size. Pixels not covered by any tile are black."""
    rows, columns = map(range, picture.shape[:2])
    if isinstance(picture, np.ndarray):
        yield png.Tile(rows, columns, picture)
    elif picture.content:
        yield from png.tiles(picture.content)
    else:
        tile_height = max(1, png.TILE_PIXELS // len(columns))
        for tile_rows in (
            rows[start : start + tile_height] for start in rows[::tile_height]
        ):
            yield png.Tile(
                tile_rows,
                columns,
                *_execute_file_requests(
                    [picture.ask(np.array(tile_rows)[:, None], np.arange(len(columns)))]
                ),
            )
