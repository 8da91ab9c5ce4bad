"""Batched PNG decoding that tolerates truncated and corrupt data (PNG specification, sections 5 and 7 to 9)."""

import copy
import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel and bits per sample, by colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
PALETTE = 3
NONE, SUB, UP, AVERAGE, PAETH = range(5)

# Adam7 interlacing passes, as (first row, first column, row step, column step).
PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)

# Private chunk type used to pass an image decoded by the JVM to Python as raw BGR pixels.
DECODED_CHUNK = b"bgRa"

# Images are inflated and unfiltered in tiles of at most this many pixels: row bands, split into strips if too wide.
TILE_PIXELS = 2**22
FEWEST_BAND_ROWS, MOST_BAND_ROWS = 256, 1024

# Images are unfiltered in the same batch if their dimensions are below this size or within a factor of two.
THUMBNAIL_SIDE = 32


class Decoded(NamedTuple):
    """A height x width x 3 RGB image and the number of leading rows that were fully decoded."""

    picture: np.ndarray
    complete_rows: int


class Tile(NamedTuple):
    """The pixel values at the given rows and columns of an image. Greyscale tiles have one channel."""

    rows: range
    columns: range
    levels: np.ndarray

    @property
    def place(self) -> tuple[slice, slice]:
        rows, columns, _ = self
        return slice(rows.start, rows.stop, rows.step), slice(
            columns.start, columns.stop, columns.step
        )


def decode(content: bytes) -> Decoded:
    return decode_all([content])[0]


def decode_all(contents: Sequence[bytes]) -> list[Decoded]:
    """Decode PNG files with valid headers. Rows lost to truncation or corruption are left black."""
    images = {
        _PngReader(content): np.zeros((*read_dimensions(content), 3), np.uint8)
        for content in contents
    }
    for reader, tile in _iter_unfiltered_tiles(list(images)):
        images[reader][tile.place] = tile.levels
    return [Decoded(image, reader.complete_rows) for reader, image in images.items()]


def tiles(content: bytes) -> Iterator[Tile]:
    """Stream the tiles that ``decode`` would assemble, with memory use independent of the image's size and shape."""
    return (tile for _, tile in _iter_unfiltered_tiles([_PngReader(content)]))


def read_dimensions(content: bytes) -> tuple[int, int]:
    """Return the height and width declared in the PNG header."""
    return struct.unpack_from(">II", content, 16)[::-1]


def pixel_count(content: bytes) -> int:
    return math.prod(read_dimensions(content))


class _Inflater:
    """Incremental zlib decompressor that reads up to the point where the stream is truncated or corrupt."""

    def __init__(self, data: bytes):
        self._data = memoryview(data)
        self._stream = zlib.decompressobj()
        self._at = 0
        self._step = 4096

    def read(self, size: int) -> bytes:
        """Return up to ``size`` decompressed bytes.

        zlib discards the output of a failing call, so errors are retried with half the input to locate the corruption.
        """
        parts = []
        while size and self._step and not self._stream.eof:
            checkpoint = self._stream.copy()
            compressed = self._data[self._at : self._at + self._step]
            try:
                parts.append(self._stream.decompress(compressed, size))
            except zlib.error:
                self._stream, self._step = checkpoint, self._step // 2
                continue
            self._at += len(compressed) - len(self._stream.unconsumed_tail)
            size -= len(parts[-1])
            if not compressed:
                break
        return b"".join(parts)

    def line_starts(self, stride: int) -> Iterator["_Inflater"]:
        """Advance past each remaining complete scanline, yielding an inflater positioned at its start."""
        while True:
            line_inflater, remaining = copy.copy(self), stride
            self._stream = self._stream.copy()
            while remaining and (
                bytes_read := len(self.read(min(remaining, TILE_PIXELS)))
            ):
                remaining -= bytes_read
            if remaining:
                return
            yield line_inflater


class _PngReader:
    def __init__(self, content: bytes):
        self._depth, self._colour, self._interlaced = struct.unpack_from(
            ">BB2xB", content, 24
        )
        self._bits, (self._height, self._width) = CHANNELS[
            self._colour
        ] * self._depth, read_dimensions(content)
        self.step = max(1, self._bits // 8)
        self.complete_rows = 0
        self._chunks = defaultdict(list)
        offset = len(SIGNATURE)
        while offset + 8 <= len(content):
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            self._chunks[chunk_type].append(
                memoryview(content)[offset + 8 : offset + 8 + length]
            )
            offset += length + 12

    def plain_tile(self) -> Tile | None:
        """Return the whole image as one tile if the file contains pre-decoded pixels, otherwise None."""
        for chunk in self._chunks[DECODED_CHUNK]:
            if len(chunk) == 3 * self._height * self._width:
                self.complete_rows = self._height
                pixels = np.frombuffer(chunk, np.uint8).reshape(
                    self._height, self._width, 3
                )
                return Tile(range(self._height), range(self._width), pixels[..., ::-1])
        return None

    def filtered_tiles(self) -> Iterator[tuple[range, range, np.ndarray]]:
        """Yield each tile's rows, columns and scanlines. The caller must unfilter them in place before advancing.

        The scanlines are prefixed with the line above and, in every strip but the first, with the pixel to their left.
        """
        stream = _Inflater(b"".join(self._chunks[b"IDAT"]))
        for top, left, row_step, col_step in (
            PASSES if self._interlaced else [(0, 0, 1, 1)]
        ):
            rows = range(top, self._height, row_step)
            columns = range(left, self._width, col_step)
            prior_lines = {}
            if not (rows and columns):
                continue
            # Memory for unfiltering is quadratic in the band height, so narrow images use shorter bands.
            row_limit = 16 + 2 * self._bytes(columns) + math.isqrt(len(rows))
            band_height = min(
                max(TILE_PIXELS // (len(columns) + 7), FEWEST_BAND_ROWS),
                MOST_BAND_ROWS,
                row_limit,
            )
            strip_width = max(8, TILE_PIXELS // min(band_height, len(rows)) // 8 * 8)
            for start in range(0, len(rows), band_height):
                band_rows = rows[start : start + band_height]
                scanlines = None
                for strip, filtered in self._strips(
                    stream, len(band_rows), columns, strip_width
                ):
                    if scanlines is not None:
                        filtered = np.hstack(
                            [
                                _refilter_left_edge(scanlines, self.step),
                                filtered[: len(scanlines) - 1],
                            ]
                        )
                    elif max(filtered[:, 0].tobytes(), default=NONE) > PAETH:
                        filtered = filtered[: np.argmax(filtered[:, 0] > PAETH)]
                    if not (rows_read := len(filtered)):
                        return
                    scanlines = np.zeros((rows_read + 1, filtered.shape[1]), np.uint8)
                    scanlines[0, 1:], scanlines[1:] = (
                        prior_lines.pop(strip, 0),
                        filtered,
                    )
                    yield band_rows[:rows_read], strip, scanlines
                    if rows_read == band_height and start + band_height < len(rows):
                        prior_lines[strip] = scanlines[-1, 1:].copy()
                self.complete_rows = 0 if self._interlaced else start + rows_read
                if rows_read < len(band_rows):
                    return
        self.complete_rows = self._height

    def _bytes(self, columns: range) -> int:
        return (len(columns) * self._bits + 7) // 8

    def _strips(
        self, stream: _Inflater, count: int, columns: range, width: int
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Read up to ``count`` complete scanlines and yield the columns and bytes of each vertical strip.

        The first strip starts with the filter type bytes.
        """
        stride = 1 + self._bytes(columns)
        if len(columns) <= width:
            data = stream.read(count * stride)
            yield columns, np.frombuffer(
                data, np.uint8, len(data) // stride * stride
            ).reshape(-1, stride)
            return
        inflaters = list(islice(stream.line_starts(stride), count))
        for start in range(0, len(columns), width):
            strip = columns[start : start + width]
            size = self._bytes(strip) + (start == 0)
            yield strip, np.frombuffer(
                b"".join(inflater.read(size) for inflater in inflaters), np.uint8
            ).reshape(-1, size)

    def levels(self, scanlines: np.ndarray, columns: range) -> np.ndarray:
        depth = self._depth
        channels = CHANNELS[self._colour]
        scanlines = scanlines[1:, -self._bytes(columns) :]
        if depth < 8:
            bit_offsets = np.arange(len(columns)) * depth
            scanlines = (
                scanlines[:, bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint8)
            ) >> (8 - depth)
            scanlines *= 1 if self._colour == PALETTE else 255 // (2**depth - 1)
        samples = scanlines[:, :: max(1, depth // 8)].reshape(
            len(scanlines), len(columns), channels
        )
        if self._colour == PALETTE:
            palette = b"".join(self._chunks[b"PLTE"]).ljust(768, b"\0")
            return np.frombuffer(palette, np.uint8, 768).reshape(256, 3)[
                samples[..., 0]
            ]
        return samples[..., : 3 if channels >= 3 else 1]


def _iter_unfiltered_tiles(
    readers: Sequence[_PngReader],
) -> Iterator[tuple[_PngReader, Tile]]:
    """Yield tiles from several files round-robin, batching those that are slow to unfilter individually."""
    pending = {}
    for reader in readers:
        if tile := reader.plain_tile():
            yield reader, tile
        else:
            pending[reader] = reader.filtered_tiles()
    while next_tiles := {
        reader: tile
        for reader, tile_iter in pending.items()
        if (tile := next(tile_iter, None))
    }:
        batches, pending = defaultdict(list), {
            reader: pending[reader] for reader in next_tiles
        }
        for reader, (*spans, scanlines) in next_tiles.items():
            if max(scanlines[:, 0].tobytes()) <= UP:
                _unfilter_rows(scanlines, reader.step)
            else:
                batches[
                    reader.step,
                    *((len(span) // THUMBNAIL_SIDE).bit_length() for span in spans),
                ].append(scanlines)
        for (bytes_per_pixel, *_), batch in batches.items():
            _unfilter(batch, bytes_per_pixel)
        for reader, (rows, columns, scanlines) in next_tiles.items():
            yield reader, Tile(rows, columns, reader.levels(scanlines, columns))


def _refilter_left_edge(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Return the filter type and last pixel of each unfiltered scanline, refiltered as if it had no left neighbour."""
    filters = scanlines[1:, :1]
    last_pixels = scanlines[:, -bytes_per_pixel:].astype(np.int16)
    above_weights = np.array((0, 0, 2, 1, 2), np.int16)[filters]
    return np.hstack(
        [
            filters,
            (last_pixels[1:] - (last_pixels[:-1] * above_weights >> 1)).astype(
                np.uint8
            ),
        ]
    )


def _unfilter_rows(scanlines: np.ndarray, bytes_per_pixel: int) -> None:
    """Unfilter, in place, scanlines that use only the None, Sub and Up filters."""
    filters = scanlines[:, 0].tolist()
    values = scanlines[:, 1:]
    if SUB in filters:
        is_sub = scanlines[:, 0] == SUB
        sums = (
            values[is_sub]
            .reshape(-1, values.shape[1] // bytes_per_pixel, bytes_per_pixel)
            .cumsum(axis=1, dtype=np.uint8)
        )
        values[is_sub] = sums.reshape(len(sums), -1)
    for row, filter_type in enumerate(filters):
        if filter_type == UP:
            values[row] += values[row - 1]


def _unfilter(batch: Sequence[np.ndarray], bytes_per_pixel: int) -> None:
    """Unfilter the scanlines of a batch of images in place.

    A pixel depends only on the pixels to its left and above it, so each anti-diagonal is unfiltered in one vectorised
    step. The rows are sheared to make every diagonal contiguous in memory.
    """
    height = max(map(len, batch))
    width = max(scanlines.shape[1] - 1 for scanlines in batch) // bytes_per_pixel
    sheared = np.zeros((height + width, height, len(batch), bytes_per_pixel), np.int16)
    diag_stride, row_stride, *inner_strides = sheared.strides
    unsheared = as_strided(
        sheared[1:],
        (height, width, len(batch), bytes_per_pixel),
        (diag_stride + row_stride, diag_stride, *inner_strides),
    )
    filters = np.zeros(sheared.shape[1:], np.uint8)
    views = [
        unsheared[: len(scanlines), : (scanlines.shape[1] - 1) // bytes_per_pixel, i]
        for i, scanlines in enumerate(batch)
    ]
    for i, (scanlines, view) in enumerate(zip(batch, views, strict=True)):
        filters[: len(scanlines), i], view[:] = scanlines[:, :1], scanlines[
            :, 1:
        ].reshape(view.shape)

    # Every predictor except Paeth is a weighted sum of the left and above values, with weights in units of 1/2.
    left_weights, above_weights = (
        np.array(weights, np.int16)[filters]
        for weights in ((0, 2, 0, 1, 0), (0, 0, 2, 1, 0))
    )
    is_paeth = (filters == PAETH).astype(np.int16)
    has_paeth = is_paeth.any()
    for diag in range(2, height + width):
        start = max(1, diag - width)
        stop = min(height, diag)
        rows = slice(start, stop)
        rows_above = slice(start - 1, stop - 1)
        values = sheared[diag, rows]
        left = sheared[diag - 1, rows]
        above = sheared[diag - 1, rows_above]
        values += (left * left_weights[rows] + above * above_weights[rows]) >> 1
        if has_paeth:
            upper_left = sheared[diag - 2, rows_above]
            delta_above = above - upper_left
            delta_left = left - upper_left
            dist_left = abs(delta_above)
            dist_above = abs(delta_left)
            dist_upper_left = abs(delta_above + delta_left)
            delta_above *= dist_above <= dist_upper_left
            delta_above += (delta_left - delta_above) * (
                dist_left <= np.minimum(dist_above, dist_upper_left)
            )
            values += (upper_left + delta_above) * is_paeth[rows]
        values &= 0xFF
    for scanlines, view in zip(batch, views, strict=True):
        scanlines[:, 1:] = view.reshape(len(scanlines), -1)
