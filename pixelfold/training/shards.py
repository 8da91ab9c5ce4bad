"""Run many optimizer steps per pass with local mini-batch updates and model averaging (McDonald, Hall and Mann 2010).

Each fold's training samples are split, in order, into batches, and the batches are grouped into *shards*. Within an
epoch, every shard starts from the same weights and takes one step per batch. The resulting models are then averaged,
weighted by sample count. Shards depend only on sample order, so the result is independent of partitioning.

Samples are assigned once to *shard groups* (the ``stretch`` column). A group covers a contiguous range of the sample
order and holds the shards, from all folds, that start in that range. Only samples near a group boundary are
duplicated. An epoch is then a single scan with no shuffle: each image is preprocessed once for all models that train
on it, and a task holds one block of samples at a time.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.vectors import vector_of
from pixelfold.kernels.network import Network
from pixelfold.runtime import get_parallelism, checkpoint_frame
from pixelfold.training import updates
from pixelfold.training.config import TrainConfig
from pixelfold.training.sums import Sums, add

# Sentinel batch ID for a row that a model does not train on in this shard group.
NO_BATCH = -1

# Maximum length of a shard group, in shards, and the minimum group count below which groups are made shorter.
STRETCH_SHARDS, FEWEST_STRETCHES = 8, 256

# Datasets with fewer shards than this are stored separately per fold, so that the folds train in parallel.
FEWEST_SHARED_SHARDS = 4


def assign_shard_groups(
    splits_df: DataFrame, config: TrainConfig, samples: int
) -> DataFrame:
    """Return one row per sample and shard group (``stretch``) that uses it, with per-fold batch IDs in ``batches``.

    ``splits_df`` is the output of ``samples.with_split_flags``. Only one row per sample has ``validates`` set.
    """
    shard_size = config.batch_size * config.shard_batches
    exploded_df = splits_df.selectExpr("*", "posexplode(earlier) AS (model, before)")
    positions_df = exploded_df.filter(
        "trains[model] OR validates AND model = fold"
    ).selectExpr(
        "row_id",
        "seq",
        "model",
        "model = fold AS judges",
        "if(model = fold, before, seq - before) AS place",
    )
    if samples < FEWEST_SHARED_SHARDS * shard_size:
        group_id_sql = f"place div {shard_size} * {config.folds} + model"
    else:
        group_size = shard_size * min(
            max(1, samples // shard_size // FEWEST_STRETCHES), STRETCH_SHARDS
        )
        group_id_sql = f"min(seq) OVER (PARTITION BY model, judges, place div {shard_size}) div {group_size}"
    batch_id_sql = f"if(judges, {NO_BATCH}, place div {config.batch_size})"
    batch_ids = vector_of(
        f"max(if(model = {fold}, {batch_id_sql}, {NO_BATCH}))"
        for fold in range(config.folds)
    )
    grouped = positions_df.withColumn("stretch", F.expr(group_id_sql)).groupBy(
        "row_id", "stretch"
    )
    assignments_df = grouped.agg(
        batch_ids.alias("batches"), F.bool_or("judges").alias("validates")
    )
    return splits_df.drop("earlier", "trains", "validates").join(
        assignments_df, "row_id"
    )


def partition_by_shard_group(samples: DataFrame) -> DataFrame:
    """Repartition and checkpoint the output of ``assign_shard_groups`` so each task reads whole groups in order."""
    spark = samples.sparkSession
    num_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = samples.repartitionById(
        num_partitions, F.expr(f"int(stretch % {num_partitions})")
    )
    return checkpoint_frame(partitioned_df.sortWithinPartitions("stretch", "seq"))


class ShardTrainer:
    """Trains one model on the shards in a task's partition. Batches and shards may span any number of blocks."""

    def __init__(self, config: TrainConfig, network: Network, lr: float):
        self._config = config
        self._start = network
        self._rate = lr
        self._network = network
        self._memory = {}
        self._shard_samples = 0
        self._batch = NO_BATCH
        self._batch_sums = {}
        self._sums = {}

    def feed(
        self, batches: np.ndarray, compute_sums: Callable[[Network, np.ndarray], Sums]
    ) -> None:
        """Train on one block, given each row's batch ID in ``batches``.

        ``compute_sums`` returns the training sums for a network and a row mask.
        """
        for batch_id in dict.fromkeys(batches[batches != NO_BATCH].tolist()):
            self._move_to(batch_id)
            self._batch_sums = add(
                [self._batch_sums, compute_sums(self._network, batches == batch_id)]
            )

    def finish(self) -> Sums:
        """Flush the last batch and shard, and return the accumulated sums.

        These are the step count (``steps``), the sum of mean batch losses (``batch_loss``), the sample count
        (``trained``) and the shards' parameter deltas weighted by sample count (``moves``).
        """
        self._move_to(NO_BATCH)
        return self._sums

    def _move_to(self, batch_id: int) -> None:
        if self._batch not in (batch_id, NO_BATCH):
            self._step()
            if (
                batch_id // self._config.shard_batches
                != self._batch // self._config.shard_batches
            ):
                self._end_shard()
        self._batch = batch_id

    def _step(self) -> None:
        batch_sums, self._batch_sums = self._batch_sums, {}
        gradient = batch_sums["gradient"] / batch_sums["trained"]
        self._network, _ = updates.step(
            self._config, self._network, self._memory, self._rate, gradient, None
        )
        self._shard_samples += batch_sums["trained"]
        self._sums = add(
            [
                self._sums,
                {
                    "steps": 1,
                    "batch_loss": batch_sums["train_loss"] / batch_sums["trained"],
                },
            ]
        )

    def _end_shard(self) -> None:
        weighted_delta = self._shard_samples * (
            self._network.parameters - self._start.parameters
        )
        self._sums = add(
            [self._sums, {"trained": self._shard_samples, "moves": weighted_delta}]
        )
        self._network, self._memory, self._shard_samples = self._start, {}, 0
