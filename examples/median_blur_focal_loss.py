"""Train with a custom image transform (median blur) and a custom loss (focal loss)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.extensions import Loss, Transform
from pixelfold.functions.losses import custom_loss
from pixelfold.functions.vectors import argmax
from pixelfold.plans.networks import cross_validate_saved
from pixelfold.queries import TRAIN_ROOT
from pixelfold.queries.training import MOMENTUM_DESCENT, ONE_LOSS
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_tables
from pixelfold.sources.weights import load_networks
from pixelfold.training.config import TrainConfig


def median_blur(picture: np.ndarray) -> np.ndarray:
    """Apply a 3x3 median filter to each channel, padding the borders by replicating edge pixels."""
    windows = sliding_window_view(
        np.pad(picture, ((1, 1), (1, 1), (0, 0)), "edge"), (3, 3), (0, 1)
    )
    return np.sort(windows.reshape(*picture.shape, 9))[..., 4]


def focal_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute cross-entropy with well-classified samples down-weighted (Lin et al. 2017)."""
    log_prob = logits[np.arange(len(labels)), labels] - np.logaddexp.reduce(
        logits, axis=1
    )
    return -(np.expm1(log_prob) ** 2) * log_prob


MEDIAN_BLUR = Transform("median_blur", median_blur)
FOCAL = Loss("Focal", focal_loss)
CONFIG = TrainConfig(
    transforms=[MEDIAN_BLUR],
    first_loss=FOCAL,
    augmentation="none",
    **ONE_LOSS,
    **MOMENTUM_DESCENT
)


def train_with_custom_transform_and_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sample's out-of-fold focal loss before and after ten full-batch steps on blurred images."""
    manifest, files, weights = read_tables(
        spark, data_dir, "train_manifest", "image_files", "model_weights"
    )
    networks = load_networks(weights.filter("model = 'alder_net'"))
    result_store = ResultStore(spark, output_dir)
    out_of_fold = cross_validate_saved(
        manifest, files, networks, result_store, TRAIN_ROOT, CONFIG, shuffled=False
    )
    return out_of_fold.withColumn("logits", F.element_at("epoch_logits", -1)).select(
        "row_id",
        "label",
        "fold",
        custom_loss(FOCAL, "start_logits", "label").alias("start_loss"),
        "logits",
        custom_loss(FOCAL, "logits", "label").alias("loss"),
        argmax("logits").alias("predicted"),
    )
