"""Jobs that convert image files and feature maps into stored pixels, tensors and features."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import (
    NUM_CLASSES,
    NUM_FEATURES,
    SEED,
    THUMBNAIL_SIZE,
    TRAIN_BATCH_SIZE,
    VALID_BATCH_SIZE,
)
from pixelfold.functions.augment import (
    TRAINING_RECIPES,
    Recipe,
    sample_plan,
    make_plan_executor,
    resizes_first,
)
from pixelfold.functions.headers import ERROR_STATUSES, image_size
from pixelfold.functions.jpeg import with_wrapped_jpegs
from pixelfold.functions.vectors import is_valid_label
from pixelfold.operators import features, images
from pixelfold.operators.features import to_arrow_lists
from pixelfold.operators.images import to_flat_tensor, stack_resized_images
from pixelfold.operators.joins import join_payloads
from pixelfold.operators.manifest import with_manifest_paths
from pixelfold.operators.ranking import number_rows, shuffle
from pixelfold.operators.rows import Checks, accepted, get_rejected_rows
from pixelfold.runtime import materialise, spread, run_concurrently
from pixelfold.sources.photos import PhotoTable, read_image_source
from pixelfold.sources.results import ResultStore

# Number of pixels a task converts to tensors at a time.
TENSOR_BLOCK_PIXELS = 2**17


def image_sample_checks(classes: int = NUM_CLASSES) -> Checks:
    status_checks = {
        status: F.expr(f"status != '{status}'")
        for status in ("missing", *ERROR_STATUSES)
    }
    return {
        "bad_label": is_valid_label("label", classes),
        "no_path": F.isnotnull("image_path"),
        **status_checks,
    }


def build_image_samples(
    manifest: DataFrame,
    image_files: DataFrame,
    results: ResultStore,
    root: str,
    classes: int = NUM_CLASSES,
    sizes: Sequence[int] = (),
    grey: bool = False,
    place: Callable[[DataFrame], DataFrame] = lambda samples: samples,
) -> DataFrame:
    """Return ``row_id``, ``label`` and image data for rows with a valid label and image.

    Rejected rows are written to ``quarantine``. Images are resized to each of ``sizes`` or, if it is empty, returned
    as ``content`` with their dimensions. Image data is joined last so that ``place``, which assigns row numbers or
    folds, does not have to sort it.

    For small sizes, each listed file is validated and resized in the same pass that reads it. Otherwise that pass
    only inspects headers, and the samples are joined to their files afterwards.
    """
    listing = with_manifest_paths(manifest, root).select(
        "row_id", "label", "image_path"
    )
    files = images.with_status(images.prefilter_listed_files(image_files, listing))
    resize_on_read = images.are_small_images(sizes)
    if resize_on_read:
        files = materialise(images.with_squares(files, sizes, grey))
    samples_with_status = materialise(
        images.join_file_columns(listing, files.select("file_path", "status"))
    )
    checks = image_sample_checks(classes)
    valid_samples, _ = run_concurrently(
        results.spark,
        lambda: place(accepted(samples_with_status, checks).drop("status")),
        lambda: results.report(
            "quarantine",
            get_rejected_rows(samples_with_status, checks).select(
                *listing.columns, "reason"
            ),
        ),
    )
    if resize_on_read:
        resized_images = files.drop("status").withColumnRenamed(
            "file_path", "image_path"
        )
        return join_payloads(valid_samples, resized_images, "image_path").drop(
            "image_path"
        )
    joined = images.with_content(valid_samples, image_files).drop(
        "image_path", "status"
    )
    return (
        images.with_squares(joined.drop("height", "width"), sizes, grey)
        if sizes
        else joined
    )


def _with_tensors(samples: DataFrame, recipe: Recipe, size: int) -> DataFrame:
    """Apply each sample's augmentation ``plan`` and replace its image with the resulting ``tensor``."""
    apply_plan = make_plan_executor(recipe)

    def transform_image(image, plan):
        return apply_plan(image, [*plan.items(), ("resize", size)])

    if "content" in samples.columns:
        return images.map_images(
            samples.drop("height", "width"),
            lambda image, plan: (to_flat_tensor(transform_image(image, plan)),),
            "tensor ARRAY<FLOAT>",
            ["plan"],
            [size],
        )
    metadata = samples.drop(images.resized_column_name(size))
    block_rows = max(1, TENSOR_BLOCK_PIXELS // size**2)
    metadata_columns = metadata.columns

    def augment_batches(batches):
        for block in (
            batch[start : start + block_rows]
            for batch in batches
            for start in range(0, len(batch), block_rows)
        ):
            augmented = np.array(
                list(
                    map(
                        transform_image,
                        stack_resized_images(block, size),
                        block["plan"].to_pylist(),
                    )
                )
            )
            yield block.select(metadata_columns).append_column(
                "tensor",
                to_arrow_lists(to_flat_tensor(augmented).reshape(len(block), -1)),
            )

    schema = metadata.withColumn("tensor", F.lit(None).cast("array<float>")).schema
    return spread(samples, "row_id").mapInArrow(augment_batches, schema)


def training_batches(
    manifest: DataFrame,
    image_files: DataFrame,
    results: ResultStore,
    root: str,
    epoch: int = 0,
    recipe: Recipe = TRAINING_RECIPES["standard"],
    size: int = THUMBNAIL_SIZE,
    batch: int = TRAIN_BATCH_SIZE,
    seed: int = SEED,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Write one epoch of shuffled, augmented tensors to ``batches``, each with its augmentation ``plan``.

    The epoch affects the augmentation but not the sample order.
    """
    sizes = [size] if resizes_first(recipe) else []
    shuffle_samples = partial(shuffle, key="row_id", seed=seed)
    shuffled = build_image_samples(
        manifest, image_files, results, root, classes, sizes, place=shuffle_samples
    )
    batched = shuffled.selectExpr("*", f"seq div {batch} AS batch_no")
    samples_with_plan = batched.withColumn(
        "plan", sample_plan(recipe, ["row_id", f"{epoch:d}"], seed, size)
    )
    return results.replace("batches", _with_tensors(samples_with_plan, recipe, size))


def validation_batches(
    manifest: DataFrame,
    image_files: DataFrame,
    results: ResultStore,
    root: str,
    size: int = THUMBNAIL_SIZE,
    batch: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Write resized, normalised tensors to ``batches`` in manifest order."""
    number_samples = partial(number_rows, order=["row_id"])
    numbered = build_image_samples(
        manifest, image_files, results, root, classes, [size], place=number_samples
    )
    batched = numbered.selectExpr(
        "*", f"seq div {batch} AS batch_no", f"int(seq % {batch}) AS slot"
    ).drop("seq")
    recipe = TRAINING_RECIPES["none"]
    samples_with_plan = batched.withColumn("plan", sample_plan(recipe, [], size=size))
    return results.replace(
        "batches", _with_tensors(samples_with_plan, recipe, size).drop("plan")
    )


def decode_images(source: DataFrame | str, results: ResultStore) -> DataFrame:
    """Decode a table or directory of image files into ``pictures``, and report failures in ``quarantine``."""
    decoded = results.replace(
        "pictures", images.decode_files(read_image_source(results.spark, source))
    )
    results.report(
        "quarantine",
        decoded.filter(F.col("status").isin(*ERROR_STATUSES)).select(
            "file_path", "status"
        ),
    )
    return decoded


def describe_photos(listing: DataFrame, photos: PhotoTable) -> DataFrame:
    """Join file metadata to each row by ``image_path``. File contents are read once and are not shuffled.

    Adds the file's ``byte_count``, CRC-32 ``checksum`` and ``status``, the image's ``height`` and ``width``, and
    ``crop_means``, the mean R, G and B values of its centre crop.
    """
    file_stats = {
        "byte_count": F.length("content").cast("bigint"),
        "checksum": F.crc32("content"),
    }
    files = with_wrapped_jpegs(
        images.prefilter_listed_files(photos.originals(), listing).withColumns(
            file_stats
        )
    )
    files_with_size = images.with_status(
        files, keep=["file_path", *file_stats]
    ).withColumns(image_size("content"))
    files_with_box = files_with_size.withColumn(
        "box", sample_plan({"center_crop": 1}, [])["center_crop"]
    )
    return images.join_file_columns(
        listing, images.with_box_means(files_with_box, "box", "crop_means").drop("box")
    )


def pool_features(
    feature_maps: DataFrame, results: ResultStore, channels: int = NUM_FEATURES
) -> DataFrame:
    """Mean-pool each valid feature map into a vector. Report malformed and non-finite maps in ``quarantine``."""
    pooled = materialise(features.mean_pool_all_maps(feature_maps, channels))
    checks = features.feature_map_checks(channels)
    results.report(
        "quarantine", get_rejected_rows(pooled, checks).select("image_id", "reason")
    )
    return accepted(pooled, checks)
