"""Prepare training samples and split them into blocks of network inputs, built from pooled features or images."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import DEBUG_SPLIT_ROWS, VALID_BATCH_SIZE
from pixelfold.functions.augment import WARP_RANGES, sample_plan
from pixelfold.kernels import pixels
from pixelfold.kernels.lazy import ImageLike, open_images
from pixelfold.kernels.network import Network, input_signature
from pixelfold.operators.features import to_feature_matrix
from pixelfold.operators.folds import stratify_with_positions
from pixelfold.operators.images import BLOCK_PIXELS as DECODED_PIXELS
from pixelfold.operators.images import resized_column_name, stack_resized_images
from pixelfold.operators.ranking import shuffle_sort_keys
from pixelfold.runtime import get_parallelism
from pixelfold.training.config import TrainConfig
from pixelfold.training.shards import assign_shard_groups

# Maximum number of samples and input pixels in each block that a task processes.
BLOCK_SAMPLES = 512
BLOCK_PIXELS = 2**18

# Approximate maximum size of a partition of cached samples, in bytes.
SHARE_BYTES = 2**28

# Column name prefix for unaugmented images with the networks' transforms applied. The suffix is the input size.
TRANSFORMED = "transformed_"


def assign_folds(
    samples: DataFrame, config: TrainConfig, shuffled: bool = True
) -> DataFrame:
    """Add each sample's global position ``seq``, stratified ``fold``, in-fold position ``sample_no`` and split flags.

    See ``with_split_flags`` for the flags. Sharded training also applies ``shards.assign_shard_groups``.
    """
    sort_keys = shuffle_sort_keys("row_id", config.seed) if shuffled else ["row_id"]
    columns = ["row_id", "label"] if config.shard_batches else samples.columns
    stratified_df, quotas = stratify_with_positions(
        samples.select(columns), sort_keys, config.classes, config.folds
    )
    fold_sizes = [
        sum(quota[fold] for quota in quotas.values()) for fold in range(config.folds)
    ]
    splits_df = with_split_flags(stratified_df, config, fold_sizes)
    if config.shard_batches:
        return samples.drop("label").join(
            assign_shard_groups(splits_df, config, sum(fold_sizes)), "row_id"
        )
    return splits_df.drop("earlier")


def with_split_flags(
    stratified_df: DataFrame, config: TrainConfig, fold_sizes: Sequence[int]
) -> DataFrame:
    """Add training and validation flags derived from ``seq`` and ``earlier``.

    ``trains`` holds one flag per fold's model, and ``validates`` applies to the model of the sample's own fold.
    ``weight`` is the reciprocal of the sample's validation batch size, so the validation loss is a mean of batch
    means. Debug runs keep only the first samples of each split.
    """
    row_limit = DEBUG_SPLIT_ROWS if config.debug else 2**62
    train_flags_sql = ", ".join(
        f"fold != {fold} AND seq - earlier[{fold}] < {row_limit}"
        for fold in range(config.folds)
    )
    fold_size_sql = (
        f"array({', '.join(f'{min(size, row_limit)}L' for size in fold_sizes)})[fold]"
    )
    numbered_df = stratified_df.selectExpr(
        "*", "earlier[fold] AS sample_no", f"array({train_flags_sql}) AS trains"
    )
    batch_size_sql = f"greatest(1, least({VALID_BATCH_SIZE}, {fold_size_sql} - sample_no + sample_no % {VALID_BATCH_SIZE}))"
    flagged_df = numbered_df.selectExpr(
        "*", f"sample_no < {row_limit} AS validates", f"1 / {batch_size_sql} AS weight"
    )
    return (
        flagged_df.filter("validates OR array_contains(trains, true)")
        if config.debug
        else flagged_df
    )


def repartition_evenly(samples: DataFrame, size: int) -> DataFrame:
    """Repartition about ``size`` bytes of samples into balanced partitions, with the same number per core.

    Each epoch waits for its slowest task, so the partitions must not inherit skew from the source image files.
    """
    parallelism = get_parallelism(samples.sparkSession)
    return samples.repartition(
        parallelism * 2 ** (size // (parallelism * SHARE_BYTES)).bit_length(), "row_id"
    )


def with_transformed_images(
    samples: DataFrame, networks: Sequence[Network]
) -> DataFrame:
    """Precompute the user's transforms on the resized images, since the result is the same in every epoch.

    If networks with the same input size use different transforms, that size gets no column and is transformed on
    every pass instead.
    """
    networks_by_size = {
        network.input_size: network for network in networks if network.transforms
    }
    for network in networks:
        if (
            network.transforms
            != networks_by_size.get(network.input_size, network).transforms
        ):
            del networks_by_size[network.input_size]

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[start : start + BLOCK_SAMPLES]
            for batch in batches
            for start in range(0, len(batch), BLOCK_SAMPLES)
        ):
            for size, network in networks_by_size.items():
                images = network.transformed(stack_resized_images(rows, size))
                rows = rows.append_column(
                    f"{TRANSFORMED}{size}",
                    pa.array(map(np.ndarray.tobytes, images), pa.binary()),
                )
            yield rows

    new_columns = {
        f"{TRANSFORMED}{size}": F.lit(None).cast("binary") for size in networks_by_size
    }
    return (
        samples.mapInArrow(transform_partition, samples.withColumns(new_columns).schema)
        if networks_by_size
        else samples
    )


def fingerprint(samples: DataFrame) -> str:
    """Return a content hash of the samples that is independent of row order and partitioning."""
    source_columns = sorted(
        name for name in samples.columns if not name.startswith(TRANSFORMED)
    )
    return "%d:%s" % tuple(
        samples.agg(F.count("*"), F.bit_xor(F.xxhash64(*source_columns))).first()
    )


def build_augmentation_plans(
    config: TrainConfig, epoch: int, sizes: Iterable[int]
) -> dict[str, Column]:
    """Build one augmentation plan column per input size.

    All sizes apply the same steps, but box coordinates after the resize depend on the size.
    """
    if list(config.recipe) == ["resize"]:
        return {}
    return {
        f"plan_{size}": sample_plan(
            config.recipe, ["row_id", str(epoch)], config.seed, size
        )
        for size in sizes
    }


def _extract_plan_step(
    plans: pa.StructArray, name: str
) -> tuple[str, np.ndarray, np.ndarray | None]:
    """Convert one field of a plan column to a step for ``pixels.apply_plans``."""
    values = plans.field(name)
    if pa.types.is_boolean(values.type):
        return name, values.to_numpy(zero_copy_only=False), None
    apply_mask = values.is_valid().to_numpy(zero_copy_only=False)
    return name, apply_mask, values.flatten().to_numpy().reshape(-1, len(WARP_RANGES))


class SampleBlock:
    """A slice of an Arrow batch of samples. Prepared inputs are cached and reused by models that share them."""

    def __init__(self, rows: pa.RecordBatch, apply_plan: Callable):
        self.rows, self._apply_plan = rows, apply_plan
        self._columns = {}
        self._inputs = {}
        self._draws = {}

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a column as a NumPy array. List columns become 2D arrays with one row per sample."""
        if column not in self._columns:
            values = self.rows[column]
            is_list = pa.types.is_list(values.type)
            flat = (values.flatten() if is_list else values).to_numpy(
                zero_copy_only=False
            )
            self._columns[column] = flat.reshape(len(values), -1) if is_list else flat
        return self._columns[column]

    def of_fold(self, column: str, fold: int) -> np.ndarray:
        """Return each sample's value for ``fold`` from a per-fold array column (``trains`` or ``batches``)."""
        return self[column][:, fold]

    @cached_property
    def _whole_pictures(self) -> list[ImageLike]:
        return open_images(self.rows["content"].to_pylist())

    def inputs(self, network: Network, augmented: bool = False) -> np.ndarray:
        """Return the network's preprocessed inputs, or the pooled features for a head-only model."""
        if not (size := network.input_size):
            return to_feature_matrix(self.rows["features"])
        augmented = augmented and f"plan_{size}" in self.rows.schema.names
        cache_key = input_signature(network), augmented
        if cache_key not in self._inputs:
            if (
                network.transforms
                and not augmented
                and f"{TRANSFORMED}{size}" in self.rows.schema.names
            ):
                self._inputs[cache_key] = network.normalised(
                    stack_resized_images(self.rows, size, f"{TRANSFORMED}{size}")
                )
            else:
                self._inputs[cache_key] = network.prepare(
                    self._squares(size, network.grey, augmented)
                )
        return self._inputs[cache_key]

    def _squares(self, size: int, grey: bool, augmented: bool) -> np.ndarray:
        if resized_column_name(size) in self.rows.schema.names:
            images = stack_resized_images(self.rows, size)
            if not augmented:
                return images
            step_names = [
                field.name
                for field in self.rows[f"plan_{size}"].type
                if field.name != "resize"
            ]
            if size * size <= pixels.WARP_PIXELS and set(step_names) <= set(
                pixels.STACK_OPERATIONS
            ):
                return pixels.apply_plans(
                    images,
                    (
                        _extract_plan_step(self.rows[f"plan_{size}"], name)
                        for name in step_names
                    ),
                )
        else:
            images = (
                map(pixels.grey, self._whole_pictures) if grey else self._whole_pictures
            )
        plans = (
            self.rows[f"plan_{size}"].to_pylist()
            if augmented
            else [{}] * len(self.rows)
        )
        steps = ([*plan.items(), ("resize", size)] for plan in plans)
        return np.array(list(map(self._apply_plan, images, steps)))

    def dropout(
        self, row_mask: np.ndarray, config: TrainConfig, epoch: int, features: int
    ) -> np.ndarray:
        """Return the scaled dropout mask for the selected rows. It is deterministic per seed, row ID and epoch."""
        if not config.dropout:
            return np.ones((1, features))
        if (cache_key := (abs(config.seed), epoch, features)) not in self._draws:
            seeds = (
                [abs(config.seed), row_id % 2**64, epoch]
                for row_id in self["row_id"].tolist()
            )
            self._draws[cache_key] = np.array(
                [np.random.default_rng(seed).random(features) for seed in seeds]
            )
        return (self._draws[cache_key][row_mask] >= config.dropout) / (
            1 - config.dropout
        )


def split_into_blocks(
    batch: pa.RecordBatch, max_input_size: int, apply_plan: Callable = pixels.apply_plan
) -> Iterator[SampleBlock]:
    block_size = min(BLOCK_SAMPLES, BLOCK_PIXELS // max(max_input_size, 1) ** 2)
    if "content" in batch.schema.names:
        heights, widths = (
            batch[dim].to_numpy().astype(np.int64) for dim in ("height", "width")
        )
        block_size = min(
            block_size, DECODED_PIXELS // (heights * widths).max(initial=1)
        )
    block_size = max(1, block_size)
    return (
        SampleBlock(batch[start : start + block_size], apply_plan)
        for start in range(0, len(batch), block_size)
    )
