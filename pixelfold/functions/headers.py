"""Validate image headers and read their metadata without decoding the image."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.kernels import png

# A PNG file starts with its signature, then the length (13) and type of the IHDR chunk, which ends at byte 33.
PNG_HEADER_PREFIX = png.SIGNATURE + b"\x00\x00\x00\x0dIHDR"
HEADER_BYTES = 33

# Spark and Arrow hold a row in one buffer, which grows by doubling and must stay under 2 GB.
MAX_ROW_BYTES = 2**30

# Maximum width or height allowed by the PNG format.
MAX_SIDE = 2**31 - 1

# Reasons a file has no result: it is unreadable, its header is invalid, or the result exceeds the row size limit.
ERROR_STATUSES = ("unreadable", "bad_header", "too_large")


def _read_uint32_sql(content: str, offset: int) -> str:
    return (
        f"try_cast(conv(hex(substring({content}, {offset + 1}, 4)), 16, 10) AS BIGINT)"
    )


def is_readable(content: str) -> Column:
    """Check for the PNG signature and a complete header chunk. The pixel data may still be truncated. Never null."""
    has_png_prefix = f"substring({content}, 1, {len(PNG_HEADER_PREFIX)}) = X'{PNG_HEADER_PREFIX.hex()}'"
    return F.expr(
        f"{content} IS NOT NULL AND length({content}) >= {HEADER_BYTES} AND {has_png_prefix}"
    )


def file_status(content: str) -> Column:
    return F.when(is_readable(content), "ok").otherwise("unreadable")


def image_status(content: str, bytes_per_pixel: float = 0) -> Column:
    """Return ``ok`` or one of ``ERROR_STATUSES`` for a job that outputs ``bytes_per_pixel`` bytes per source pixel.

    Resized images, scores and gradients don't grow with the source, so those jobs accept any size the format allows.
    """
    valid_formats = ", ".join(
        f"X'{bit_depth:02x}{colour_type:02x}0000{interlaced:02x}'"
        for colour_type, bit_depths in png.DEPTHS.items()
        for bit_depth in bit_depths
        for interlaced in (0, 1)
    )
    num_pixels = (
        f"double({_read_uint32_sql(content, 16)}) * {_read_uint32_sql(content, 20)}"
    )
    longest_side = (
        f"greatest({_read_uint32_sql(content, 16)}, {_read_uint32_sql(content, 20)})"
    )
    return (
        F.when(~is_readable(content), "unreadable")
        .when(
            F.expr(
                f"{num_pixels} = 0 OR NOT array_contains(array({valid_formats}), substring({content}, 25, 5))"
            ),
            "bad_header",
        )
        .when(
            F.expr(
                f"{num_pixels} * {bytes_per_pixel} > {MAX_ROW_BYTES} OR {longest_side} > {MAX_SIDE}"
            ),
            "too_large",
        )
        .otherwise("ok")
    )


def image_size(content: str) -> dict[str, Column]:
    """Return the ``height`` and ``width`` of a readable file as a mapping for ``withColumns``."""
    return {
        "height": F.expr(f"try_cast({_read_uint32_sql(content, 20)} AS INT)"),
        "width": F.expr(f"try_cast({_read_uint32_sql(content, 16)} AS INT)"),
    }
