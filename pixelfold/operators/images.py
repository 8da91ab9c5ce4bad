"""Image file operators: decoding, augmentation, model inference, and joining file lists to files.

Image bytes are by far the largest input. They are decoded in the task that reads them, and joins use only paths and
small results where possible.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pixelfold.defaults import SEED, THUMBNAIL_SIZE
from pixelfold.functions.augment import Recipe, sample_plan, make_plan_executor
from pixelfold.functions.headers import (
    file_status,
    is_readable,
    image_size,
    image_status,
)
from pixelfold.functions.jpeg import with_decoded_jpegs
from pixelfold.kernels import pixels, png
from pixelfold.kernels.lazy import resolve_requests, open_images
from pixelfold.kernels.network import Classifier, Network
from pixelfold.operators.joins import skew_join, join_payloads
from pixelfold.runtime import spread

# Decoded results can be a thousand times larger than their files, so output batches are flushed at this size.
RESULT_BATCH_BYTES = 16 * 2**20

# Maximum files and pixels per block for decoding and scoring. A network input pixel uses several times the
# memory of a decoded pixel.
BLOCK_FILES = 256
BLOCK_PIXELS = 2**21
RESIZED_PIXEL_COST = 8

# Maximum bytes of resized images to shuffle per sample: slightly more than one 64x64 image.
SMALL_SQUARE_BYTES = 2**14

# Listed paths are broadcast as a Bloom filter of at most FILTER_WORDS 64-bit words, where each path sets four bits
# in one word. Above FILTER_PATHS rows, each path sets two bits so that the filter saturates more slowly.
FILTER_WORDS = 2**22
FILTER_PATHS = 50_000_000


def _blocks(contents: pa.Array, sizes: Sequence[int]) -> Iterator[list[bytes | None]]:
    """Split file contents into blocks, limited by file count and by the larger of the decoded and resized pixel cost."""
    block = []
    block_cost = 0
    resized_pixels = sum(size * size for size in sizes)
    for content in (value.as_py() for value in contents):
        cost = max(
            png.pixel_count(content) if content else 0,
            RESIZED_PIXEL_COST * resized_pixels,
        )
        if block and (block_cost + cost > BLOCK_PIXELS or len(block) == BLOCK_FILES):
            yield block
            block, block_cost = [], 0
        block.append(content)
        block_cost += cost
    yield block


def _map_contents(
    files: DataFrame,
    kernel: Callable,
    results: str,
    arguments: Sequence[str] = (),
    sizes: Sequence[int] = (),
) -> DataFrame:
    files = with_decoded_jpegs(files)
    passthrough_fields = [field for field in files.schema if field.name != "content"]
    result_fields = StructType.fromDDL(results).fields
    passthrough_names = [f.name for f in passthrough_fields]
    output_names = [f.name for f in passthrough_fields + result_fields]
    result_types = [to_arrow_type(field.dataType) for field in result_fields]
    null_result = (None,) * len(result_fields)

    def apply_kernel(batch: pa.RecordBatch) -> Iterator[tuple]:
        start, argument_columns = 0, [batch[name].to_pylist() for name in arguments]
        for block in _blocks(batch["content"], sizes):
            valid_indices = [i for i, content in enumerate(block, start) if content]
            columns = list(filter(None, block)), *(
                [values[i] for i in valid_indices] for values in argument_columns
            )
            outputs = iter(kernel(*columns) if valid_indices else ())
            yield from (next(outputs) if content else null_result for content in block)
            start += len(block)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, start, buffer_bytes = [], 0, 0
            for stop, values in enumerate(apply_kernel(batch), start=1):
                buffer.append(values)
                buffer_bytes += sum(
                    memoryview(value).nbytes
                    for value in values
                    if isinstance(value, bytes | np.ndarray)
                )
                if buffer_bytes >= RESULT_BATCH_BYTES or stop == len(batch):
                    columns = [
                        pa.array(values, arrow_type)
                        for values, arrow_type in zip(zip(*buffer), result_types)
                    ]
                    yield pa.record_batch(
                        [
                            *batch[start:stop].select(passthrough_names).columns,
                            *columns,
                        ],
                        output_names,
                    )
                    buffer, start, buffer_bytes = [], stop, 0

    return files.mapInArrow(
        process_batches, StructType(passthrough_fields + result_fields)
    )


def map_blocks(
    files: DataFrame,
    kernel: Callable[..., Iterable[tuple]],
    results: str,
    arguments: Sequence[str] = (),
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Replace ``content``, which must be a valid image or null, with ``results``. Null content yields null results.

    ``kernel`` takes a list of RGB images plus one list per column in ``arguments``, and returns one tuple per image. If
    it only uses ``kernels.pixels`` operations and ends with a resize, pass the target ``sizes`` so that images of any
    size are processed in bounded memory.
    """

    def decode_and_apply(contents, *columns):
        images = (
            open_images(contents)
            if sizes
            else [decoded.picture for decoded in png.decode_all(contents)]
        )
        return kernel(images, *columns)

    return _map_contents(files, decode_and_apply, results, arguments, sizes)


def map_images(
    files: DataFrame,
    kernel: Callable[..., tuple],
    results: str,
    arguments: Sequence[str] = (),
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Apply ``map_blocks`` with a kernel that takes one image at a time."""
    return map_blocks(files, partial(map, kernel), results, arguments, sizes)


def filter_readable(image_files: DataFrame, pixel_bytes: float = 0) -> DataFrame:
    """Return ``file_path``, ``content``, ``height`` and ``width`` for the readable files.

    Files with an invalid image header, or whose result would be too large for a row, are kept with null content.
    """
    files = spread(
        image_files.where(is_readable("content")).select("file_path", "content"),
        "file_path",
    )
    valid_content = F.when(
        image_status("content", pixel_bytes) == "ok", F.col("content")
    )
    return files.withColumns(image_size("content") | {"content": valid_content})


def with_status(
    image_files: DataFrame, pixel_bytes: float = 0, keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the ``keep`` columns, ``status`` and ``content`` for all files. Content is null unless status is ``ok``."""
    status_df = image_files.select(
        *keep, image_status("content", pixel_bytes).alias("status"), "content"
    )
    return status_df.selectExpr(
        *keep, "status", "if(status = 'ok', content, NULL) AS content"
    )


def decode_files(image_files: DataFrame) -> DataFrame:
    """Decode each file's RGB ``pixels`` and size. ``status`` is ``ok``, ``truncated`` or in ``headers.ERROR_STATUSES``."""

    def decode_block(contents):
        return (
            (*image.shape[:2], complete_rows, image.tobytes())
            for image, complete_rows in png.decode_all(contents)
        )

    files = spread(with_status(image_files, pixel_bytes=3), "file_path")
    decoded_df = _map_contents(
        files, decode_block, "height INT, width INT, complete_rows INT, pixels BINARY"
    )
    return decoded_df.withColumn(
        "status", F.expr("if(complete_rows < height, 'truncated', status)")
    )


def augment_files(
    files: DataFrame, recipe: Recipe, seed: int = SEED, size: int = THUMBNAIL_SIZE
) -> DataFrame:
    """Replace each readable file's content with a sampled augmentation ``plan`` and the resulting ``pixels``."""
    planned_df = files.withColumn(
        "plan",
        F.when(F.isnotnull("content"), sample_plan(recipe, ["file_path"], seed, size)),
    )
    sizes = [size] if recipe.get("resize") == 1 else []
    apply_plan = make_plan_executor(recipe)

    def augment_image(picture, plan):
        return (apply_plan(picture, plan.items()).tobytes(),)

    return map_images(planned_df, augment_image, "pixels BINARY", ["plan"], sizes)


def with_box_means(files: DataFrame, box_column: str, name: str) -> DataFrame:
    """Replace ``content`` with the mean R, G and B values inside a bounding box. Supports images of any size."""

    def compute_means(contents, boxes):
        return zip(map(pixels.box_means, open_images(contents), boxes))

    return _map_contents(files, compute_means, f"{name} ARRAY<DOUBLE>", [box_column])


def resized_column_name(size: int) -> str:
    return f"pixels_{size}"


def with_squares(
    files: DataFrame, sizes: Sequence[int], grey: bool = False
) -> DataFrame:
    """Replace ``content`` with one resized square image column per size, named by ``resized_column_name``."""
    if not sizes:
        return files.drop("content")

    def resize(picture):
        return tuple(
            map(
                np.ndarray.tobytes,
                resolve_requests(
                    pixels.begin_resize(picture, size, grey) for size in sizes
                ),
            )
        )

    return map_images(
        files,
        resize,
        ", ".join(f"{resized_column_name(size)} BINARY" for size in sizes),
        (),
        sizes,
    )


def stack_resized_images(
    rows: pa.RecordBatch, size: int, column: str | None = None
) -> np.ndarray:
    """Stack a batch's resized images into one array within a task. ``column`` defaults to ``resized_column_name(size)``."""
    pixel_data = b"".join(rows[column or resized_column_name(size)].to_pylist())
    return np.frombuffer(pixel_data, np.uint8).reshape(len(rows), size, size, -1)


def are_small_images(sizes: Sequence[int]) -> bool:
    """Return whether joining resized images to samples is cheaper than joining samples to their source files."""
    return 0 < sum(3 * size * size for size in sizes) <= SMALL_SQUARE_BYTES


def to_flat_tensor(picture: np.ndarray) -> np.ndarray:
    """Convert an image to a flat float32 network input in channel, row, column (CHW) order."""
    return pixels.tensor(picture).astype(np.float32).ravel()


def with_features(files: DataFrame, network: Network) -> DataFrame:
    """Replace ``content`` with the network's pooled ``features``."""
    schema = "features ARRAY<DOUBLE>"
    sizes = [network.input_size]
    return map_blocks(
        files,
        lambda images: zip(network.features(network.inputs(images))),
        schema,
        (),
        sizes,
    )


def extract_features(content: Column, network: Network) -> Column:
    """Column version of ``with_features``, for decoded or null content. The other columns stay in the JVM."""

    @F.arrow_udf("array<double>")
    def extract(contents: pa.Array) -> pa.Array:
        features = []
        for block in _blocks(contents, [network.input_size]):
            valid_contents = list(filter(None, block))
            block_features = iter(
                network.features(network.inputs(open_images(valid_contents)))
                if valid_contents
                else ()
            )
            features += (
                next(block_features) if file_content else None for file_content in block
            )
        return pa.array(features, pa.list_(pa.float64()))

    # Mark as nondeterministic, or Catalyst would inline the UDF into filters on its result and decode every file twice.
    return extract.asNondeterministic()(content)


def with_logits(files: DataFrame, network: Classifier) -> DataFrame:
    """Replace ``content`` with the network's ``logits``."""
    schema = "logits ARRAY<DOUBLE>"
    sizes = [network.input_size]
    return map_blocks(
        files,
        lambda images: zip(network.logits(network.inputs(images))),
        schema,
        (),
        sizes,
    )


def prefilter_listed_files(image_files: DataFrame, file_list: DataFrame) -> DataFrame:
    """Return the files referenced by ``image_path`` in ``file_list``. Long lists may produce false positives.

    The path range is pushed down to the scan, which can then skip whole folders. A broadcast Bloom filter prunes
    the remaining files, with a false positive rate that grows with the list. No image bytes are shuffled.
    """
    row_count, min_path, max_path = file_list.selectExpr(
        "count(*)", "min(image_path)", "max(image_path)"
    ).first()
    in_range_df = image_files.where(F.col("file_path").between(min_path, max_path))
    files = spread(in_range_df.select("file_path", "content"), "file_path")
    shifts = (52, 58) if row_count > FILTER_PATHS else (40, 46, 52, 58)
    word_sql, mask_sql = _bloom_filter_position_sql("image_path", shifts)
    bloom_filter_df = file_list.groupBy(F.expr(f"{word_sql} AS word")).agg(
        F.expr(f"bit_or({mask_sql}) AS bits")
    )
    word_sql, mask_sql = _bloom_filter_position_sql("file_path", shifts)
    return files.join(
        F.broadcast(bloom_filter_df),
        F.expr(f"{word_sql} = word AND ({mask_sql}) & ~bits = 0"),
        "left_semi",
    )


def _bloom_filter_position_sql(path: str, shifts: Sequence[int]) -> tuple[str, str]:
    """Return SQL for a path's Bloom filter word index (from the low hash bits) and bitmask (from the high bits)."""
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({path}), {shift}) & 63))"
        for shift in shifts
    )
    return f"pmod(xxhash64({path}), {FILTER_WORDS})", " | ".join(bits)


def join_file_columns(file_list: DataFrame, per_file_df: DataFrame) -> DataFrame:
    """Left join per-file columns to a file list. ``status`` is ``missing`` for rows with no matching file."""
    joined_df = skew_join(
        file_list,
        per_file_df.withColumnRenamed("file_path", "image_path"),
        ["image_path"],
        "left",
    )
    result_columns = [
        name for name in per_file_df.columns if name not in ("file_path", "status")
    ]
    return joined_df.selectExpr(
        *file_list.columns, "ifnull(status, 'missing') AS status", *result_columns
    )


def process_listed_files(
    file_list: DataFrame,
    image_files: DataFrame,
    process: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``status`` and the output of ``process`` to each row of a file list. Each file is processed only once."""
    return join_file_columns(
        file_list, process(with_status(prefilter_listed_files(image_files, file_list)))
    )


def with_file_status(file_list: DataFrame, image_files: DataFrame) -> DataFrame:
    """Add ``status`` (``no_path``, ``missing``, ``unreadable`` or ``ok``) and ``byte_count`` without decoding files."""
    metadata_df = image_files.select(
        "file_path",
        file_status("content").alias("status"),
        F.expr("bigint(length(content)) AS byte_count"),
    )
    return join_file_columns(file_list, metadata_df).withColumn(
        "status", F.expr("if(image_path IS NULL, 'no_path', status)")
    )


def with_content(samples: DataFrame, image_files: DataFrame) -> DataFrame:
    """Inner join samples to their file's ``status``, ``content`` and size, for processing that varies per row.

    Samples are broadcast to avoid shuffling the files. If there are too many to broadcast, the listed files are
    shuffled unless their table is bucketed by ``file_path``, as a ``PhotoTable`` is.
    """
    files = with_status(prefilter_listed_files(image_files, samples)).withColumns(
        image_size("content")
    )
    return join_payloads(
        samples, files.withColumnRenamed("file_path", "image_path"), "image_path"
    )
