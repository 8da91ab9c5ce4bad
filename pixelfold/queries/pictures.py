"""Image decoding, augmentation, batching and feature extraction queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.defaults import EPOCHS, PHOTO_SIZE
from pixelfold.functions.augment import (
    BOX_SIZE_RATIOS,
    TRAINING_RECIPES,
    WARP_RANGES,
    sample_plan,
)
from pixelfold.functions.vectors import argmax, sigmoid
from pixelfold.kernels import pixels
from pixelfold.operators import features, images, manifest
from pixelfold.operators.images import to_flat_tensor
from pixelfold.plans import tensors
from pixelfold.queries import TRAIN_ROOT
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_network, load_networks

SOURCE_SIZE = ("height AS source_height", "width AS source_width")
CROPPED_SIZE = ("box_height AS height", "box_width AS width")
BATCHED_SAMPLE = ("row_id", "label", "seq", "batch_no")
FLIPS = ("plan.transpose AS transposed", "plan.hflip", "plan.vflip")
MOTION = tuple(f"plan.warp[{i}] AS {name}" for i, name in enumerate(WARP_RANGES))


def _load_readable_files(
    spark: SparkSession, data_dir: str, pixel_bytes: float = 3
) -> DataFrame:
    return images.filter_readable(
        read_table(spark, data_dir, "image_files"), pixel_bytes
    )


def _apply_box_operation(
    spark: SparkSession, data_dir: str, operation: str
) -> DataFrame:
    area_ratio = 1 if operation == "cutout" else BOX_SIZE_RATIOS[operation] ** 2
    augmented = images.augment_files(
        _load_readable_files(spark, data_dir, pixel_bytes=3 * area_ratio),
        {operation: 1},
    )
    box_cols = ("top_row", "left_col", "box_height", "box_width")
    return augmented.selectExpr(
        "*", *(f"plan.{operation}[{i}] AS {name}" for i, name in enumerate(box_cols))
    )


def decode_images_rgb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each file to RGB pixels, keeping partial data from truncated files and flagging unreadable ones."""
    return tensors.decode_images(
        read_table(spark, data_dir, "image_files"), ResultStore(spark, output_dir)
    )


def grey_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to greyscale, returning raw bytes and a tensor scaled to [0, 1]."""

    def to_greyscale(image):
        grey = pixels.grey(image)
        return grey.tobytes(), to_flat_tensor(grey)

    return images.map_images(
        _load_readable_files(spark, data_dir, pixel_bytes=5),
        to_greyscale,
        "pixels BINARY, tensor ARRAY<FLOAT>",
    )


def normalise_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a normalised channel-first tensor at its original size."""
    files = _load_readable_files(spark, data_dir, pixel_bytes=12)
    return images.map_images(
        files, lambda image: (to_flat_tensor(image),), "tensor ARRAY<FLOAT>"
    )


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to the full 512x512 network input size and return its channel sums and checksum."""

    def resize_and_fingerprint(image):
        return pixels.fingerprint(pixels.resize(image, PHOTO_SIZE))

    files = _load_readable_files(spark, data_dir, pixel_bytes=0).selectExpr(
        "file_path", *SOURCE_SIZE, "content"
    )
    return images.map_images(
        files,
        resize_and_fingerprint,
        "channel_sums ARRAY<BIGINT>, checksum BIGINT",
        sizes=[PHOTO_SIZE],
    )


def flip_transpose_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizontal flip, vertical flip and transpose of each image, decoding it only once."""
    operations = ("hflip", "vflip", "transpose")
    transformed = images.map_images(
        _load_readable_files(spark, data_dir),
        lambda image: tuple(
            pixels.apply_plan(image, [(operation, True)]).tobytes()
            for operation in operations
        ),
        ", ".join(f"{operation} BINARY" for operation in operations),
    )
    return transformed.unpivot(
        ["file_path", "height", "width"], operations, "operation", "pixels"
    ).selectExpr(
        "file_path",
        "operation",
        "if(operation = 'transpose', width, height) AS height",
        "if(operation = 'transpose', height, width) AS width",
        "pixels",
    )


def center_crop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center-crop each image to 7/8 of its height and width."""
    cropped = _apply_box_operation(spark, data_dir, "center_crop")
    return cropped.selectExpr(
        "file_path", "top_row", "left_col", *CROPPED_SIZE, "pixels"
    )


def random_crop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each image to 7/8 of its height and width at a reproducible random position."""
    cropped = _apply_box_operation(spark, data_dir, "random_crop")
    return cropped.selectExpr(
        "file_path", *CROPPED_SIZE, "top_row", "left_col", "pixels"
    )


def cutout_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out a box of 1/4 of each image's height and width at a reproducible random position."""
    masked = _apply_box_operation(spark, data_dir, "cutout")
    return masked.select(
        "file_path",
        "height",
        "width",
        "box_height",
        "box_width",
        "top_row",
        "left_col",
        "pixels",
    )


def random_resized_crop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each image to a reproducible random area and aspect ratio, then resize it to the network input size."""
    cropped = images.augment_files(
        _load_readable_files(spark, data_dir, pixel_bytes=0),
        {"area_crop": 1, "resize": 1},
    )
    return cropped.selectExpr(
        "file_path", *SOURCE_SIZE, "plan.area_crop AS box", "pixels"
    )


def shift_scale_rotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random shift, scale and rotation to each image."""
    warped = images.augment_files(_load_readable_files(spark, data_dir), {"warp": 1})
    return warped.selectExpr("file_path", "height", "width", *MOTION, "pixels")


def augment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the augmentations applied to each sample in each of the ten training epochs."""
    samples = manifest.samples(read_table(spark, data_dir, "train_manifest"))
    sample_epochs = samples.selectExpr(
        "row_id", f"explode(sequence(0, {EPOCHS - 1})) AS epoch", "image_id"
    )
    plans = sample_epochs.withColumn(
        "plan", sample_plan(TRAINING_RECIPES["standard"], ["row_id", "epoch"])
    )
    return plans.selectExpr(
        *sample_epochs.columns, *FLIPS, "plan.warp IS NOT NULL AS warped", *MOTION
    )


def build_training_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epoch: int = 0
) -> DataFrame:
    """Build one epoch of shuffled, augmented and normalised training tensors in batches of 12."""
    tables = read_tables(spark, data_dir, "train_manifest", "image_files")
    batches = tensors.training_batches(
        *tables, ResultStore(spark, output_dir), TRAIN_ROOT, epoch
    )
    return batches.selectExpr(*BATCHED_SAMPLE, *FLIPS, "plan.warp", "tensor")


def build_cropped_training_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epoch: int = 0
) -> DataFrame:
    """Build batches like ``build_training_batches``, first cropping each image to a random area and aspect ratio."""
    tables = read_tables(spark, data_dir, "train_manifest", "image_files")
    recipe = TRAINING_RECIPES["area_crop"]
    batches = tensors.training_batches(
        *tables, ResultStore(spark, output_dir), TRAIN_ROOT, epoch, recipe
    )
    return batches.selectExpr(
        *BATCHED_SAMPLE, "plan.area_crop AS box", *FLIPS, "plan.warp", "tensor"
    )


def build_validation_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build resized and normalised validation tensors in batches of 32, in manifest order."""
    tables = read_tables(spark, data_dir, "train_manifest", "image_files")
    return tensors.validation_batches(
        *tables, ResultStore(spark, output_dir), TRAIN_ROOT
    )


def extract_image_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "birch_wide_2",
    fold: int = 0,
) -> DataFrame:
    """Extract one feature vector per readable file using a saved network without its head."""
    network = load_network(read_table(spark, data_dir, "model_weights"), model, fold)
    features_df = images.with_features(
        _load_readable_files(spark, data_dir, pixel_bytes=0).select(
            "file_path", "content"
        ),
        network,
    )
    return ResultStore(spark, output_dir).replace("features", features_df)


def mean_pool_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply global average pooling to each valid feature map."""
    return tensors.pool_features(
        read_table(spark, data_dir, "feature_maps"), ResultStore(spark, output_dir)
    )


MEAN_POOL_FEATURES_SQL = """
SELECT image_id, n::INT AS positions,
       [list_avg(activations[channel * n + 1:(channel + 1) * n]::DOUBLE[]) FOR channel IN range(16)] AS features
FROM (SELECT DISTINCT *, height::BIGINT * width AS n FROM feature_maps WHERE height > 0 AND width > 0)
WHERE len(activations) / 16 = n AND len([x FOR x IN activations IF isfinite(x)]) / 16 = n
"""


def linear_head_scores(
    spark: SparkSession, data_dir: str, model: str = "probe"
) -> DataFrame:
    """Compute logits, scores and the predicted class for each pooled feature map using each fold's saved head."""
    feature_maps, weights = read_tables(
        spark, data_dir, "feature_maps", "model_weights"
    )
    heads = load_networks(weights.filter(F.col("model") == model))
    fold_logits = F.arrays_zip(
        F.lit([head.fold for head in heads]).cast("array<int>"), "head_logits"
    )
    scored = features.with_head_logits(
        features.mean_pool_valid_maps(feature_maps), heads
    )
    outputs = scored.select("image_id", F.inline(fold_logits).alias("fold", "logits"))
    return outputs.withColumns(
        {"scores": sigmoid("logits"), "predicted": argmax("logits")}
    )


LINEAR_HEAD_SCORES_SQL = f"""
WITH outputs AS (
    SELECT image_id, fold,
           [list_dot_product(head[16 * k + 1:16 * k + 16]::DOUBLE[], features) + head_bias[k + 1]
            FOR k IN range(5)] AS logits
    FROM (SELECT *, 'probe' AS model FROM ({MEAN_POOL_FEATURES_SQL})) JOIN model_weights USING (model)
)
SELECT *, [1 / (1 + exp(-x)) FOR x IN logits] AS scores, list_position(logits, list_max(logits)) - 1 AS predicted
FROM outputs
"""
