"""Backbone feature maps: global average pooling and scoring with linear heads."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, NUM_FEATURES
from pixelfold.functions.vectors import is_valid_label, is_finite_vector
from pixelfold.kernels.network import Network
from pixelfold.operators.joins import skew_join
from pixelfold.operators.rows import Checks, accepted


def feature_map_checks(channels: int = NUM_FEATURES) -> Checks:
    """Checks on the rows of ``pool_every_map``. A null, NaN or infinite activation shows in its channel's mean."""
    return {
        "bad_shape": F.isnotnull("positions"),
        "not_finite": is_finite_vector("features", channels),
    }


def mean_pool_valid_maps(
    feature_maps: DataFrame, channels: int = NUM_FEATURES
) -> DataFrame:
    """One vector of channel means per usable map."""
    return accepted(
        mean_pool_all_maps(feature_maps, channels), feature_map_checks(channels)
    )


def mean_pool_all_maps(
    feature_maps: DataFrame, channels: int = NUM_FEATURES
) -> DataFrame:
    """``positions`` and channel means of each map; an ill-shaped one has no positions.

    Repeats are dropped after pooling, when the rows are short.
    """

    # Lambda functions are interpreted value by value; numpy pools a whole batch in the time it takes to read it.
    @F.arrow_udf("array<double>")
    def channel_means(maps: pa.Array) -> pa.Array:
        positions = np.repeat(maps.value_lengths().to_numpy() // channels, channels)
        values = maps.flatten().to_numpy(zero_copy_only=False)
        with np.errstate(invalid="ignore"):
            sums = np.add.reduceat(values, positions.cumsum() - positions, dtype=float)
        return to_arrow_lists((sums / positions).reshape(-1, channels))

    shaped = F.expr(
        f"height > 0 AND width > 0 AND size(activations) = {channels}D * height * width"
    )
    activations = F.when(shaped, F.col("activations")).otherwise(
        F.expr(f"array_repeat(float('nan'), {channels})")
    )
    positions = F.when(shaped, F.expr("height * width")).alias("positions")
    pooled = feature_maps.select(
        "image_id", positions, channel_means(activations).alias("features")
    )
    return pooled.dropDuplicates(["image_id"])


def labelled_features(
    manifest: DataFrame, pooled: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """``row_id``, ``label`` and ``features`` of the manifest rows that have a class and a usable map."""
    labelled = manifest.filter(is_valid_label("label", classes))
    return skew_join(
        labelled, pooled.select("image_id", "features"), ["image_id"]
    ).select("row_id", "label", "features")


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as one row each."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """An Arrow column with one list, or list of lists, per row of ``values``."""
    column = pa.array(values.ravel())
    for length in values.shape[:0:-1]:
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, length, dtype=np.int32), column
        )
    return column


def with_head_logits(pooled: DataFrame, heads: Sequence[Network]) -> DataFrame:
    """Add ``head_logits``: one list of logits per head, from one matrix product per Arrow batch."""
    if any(head.input_size for head in heads):
        raise ValueError("pooled features can only be scored by heads without a stem")
    if not heads:
        return pooled.withColumn("head_logits", F.array().cast("array<array<double>>"))

    @F.arrow_udf("array<array<double>>")
    def head_logits(features: pa.Array) -> pa.Array:
        inputs = to_feature_matrix(features)
        return to_arrow_lists(np.stack([head.logits(inputs) for head in heads], axis=1))

    return pooled.withColumn("head_logits", head_logits("features"))
