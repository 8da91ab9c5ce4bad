"""Train any number of runs in a shared epoch loop and compute their out-of-fold predictions."""

import time
import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import partial
from statistics import mean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.augment import make_plan_executor
from pixelfold.functions.vectors import argmax
from pixelfold.kernels.backbone import Backbone
from pixelfold.kernels.gradients import (
    FULL_CURVATURE_WEIGHTS,
    CurvatureAccumulator,
    sum_derivatives,
    loss_terms,
)
from pixelfold.kernels.network import PATCH_PIXELS, Network
from pixelfold.operators.features import to_arrow_lists
from pixelfold.runtime import broadcast, get_parallelism, create_local_frame
from pixelfold.training import updates
from pixelfold.training.config import TrainConfig
from pixelfold.training.samples import (
    SampleBlock,
    split_into_blocks,
    build_augmentation_plans,
)
from pixelfold.training.shards import ShardTrainer
from pixelfold.training.sums import Sums, sum_and_write_rows, sum_partitions

# Sentinel fold for a model that trains on all samples.
NO_FOLD = -1

# Every task returns a full set of sums, so limit a pass to the number of tasks needed to balance load across cores.
TASKS_PER_CORE = 4

# Greyscale tensors are not standardised, so stem initialisation assumes roughly this mean and standard deviation.
GREY_MEAN, GREY_SPREAD = 0.45, 0.225

# Runs that share their passes over the samples must agree on these options.
SHARED_OPTIONS = "seed folds classes steps_per_epoch batch_size shard_batches grey augmentation debug".split()

# Callback that writes an epoch's validation logits, given the epoch number and a ``LOGITS_SCHEMA`` DataFrame.
EpochOutputWriter = Callable[[int, DataFrame], object]


class EpochRecord(NamedTuple):
    """A finished epoch. It is ``saved`` if its macro-F1 beats 0 and all earlier ones; a loss needs samples."""

    epoch: int
    attempt: int
    loss_name: str
    lr: float
    train_loss: float | None
    val_loss: float | None
    accuracy: float
    macro_f1: float
    saved: bool
    elapsed_s: float


RECORD_SCHEMA = (
    "epoch INT, attempt INT, loss_name STRING, lr DOUBLE, train_loss DOUBLE, val_loss DOUBLE, accuracy DOUBLE,"
    " macro_f1 DOUBLE, saved BOOLEAN, elapsed_s DOUBLE"
)
OUTPUT_SCHEMA = (
    "row_id BIGINT, seq BIGINT, sample_no BIGINT, label INT, fold INT, run INT"
)
LOGITS_SCHEMA = f"{OUTPUT_SCHEMA}, logits ARRAY<DOUBLE>"


@dataclass
class TrainingRun:
    """Training state for one model, with ``network.fold`` held out for validation.

    ``best`` is the network from the best epoch so far, and ``memory`` is the optimizer state. ``settled`` marks
    convergence: a step's predicted loss decrease is below the tolerance. ``folder`` is the parent of the run directory.
    """

    config: TrainConfig
    network: Network
    folder: str = ""
    best: Network = field(init=False)
    memory: dict = field(default_factory=dict)
    history: list[EpochRecord] = field(default_factory=list)
    settled: bool = False

    def __post_init__(self):
        transforms = tuple(self.config.transforms) or self.network.transforms
        self.best = self.network = replace(self.network, transforms=transforms)


def init_head_run(config: TrainConfig, fold: int = NO_FOLD) -> TrainingRun:
    """Create a run for a zero-initialised linear head over pooled features."""
    empty_stem = np.empty((0, 3 * PATCH_PIXELS + 1))
    return TrainingRun(
        config,
        Network(
            config.model,
            fold,
            0,
            empty_stem,
            np.zeros((config.classes, config.features + 1)),
        ),
    )


def init_network_run(config: TrainConfig, fold: int) -> TrainingRun:
    """Create a run for an image network with a seeded random stem and a zero-initialised head."""
    fan_in = PATCH_PIXELS * (1 if config.grey else 3)
    stem = np.random.default_rng(abs(config.seed)).normal(
        0, (2 / fan_in) ** 0.5, (config.features, fan_in + 1)
    )
    if config.grey:
        stem[:, :-1] /= GREY_SPREAD
        stem[:, -1] -= GREY_MEAN * stem[:, :-1].sum(axis=1)
    head = np.zeros((config.classes, config.features + 1))
    return TrainingRun(
        config, Network(config.model, fold, config.input_size, stem, head)
    )


def epochs(
    samples: DataFrame,
    runs: Sequence[TrainingRun],
    attempt: int = 1,
    keep: EpochOutputWriter | None = None,
) -> Iterator[int]:
    """Train the runs, resuming after the last recorded epoch, and yield each epoch number once it is recorded.

    Each run has its own epoch count. ``samples`` should be cached or materialised. An epoch's validation pass also
    sends the logits to the ``keep`` callback and starts the next epoch, either by computing the sums for its first
    step or by training all of its shards.
    """
    config = runs[0].config
    if mismatched_options := [
        name
        for name in SHARED_OPTIONS
        if len({repr(getattr(run.config, name)) for run in runs}) > 1
    ]:
        raise ValueError(f"runs that train together must agree on {mismatched_options}")
    if config.shard_batches and "batches" not in samples.columns:
        raise ValueError("shard_batches is only for jobs that cross-validate")
    max_tasks = TASKS_PER_CORE * get_parallelism(samples.sparkSession)
    partitions = min(samples.rdd.getNumPartitions(), max_tasks)
    models = [(run.config, run.network) for run in runs]
    # Broadcast the code and model definitions once per job, so that each pass only has to broadcast the weights.
    with broadcast(
        samples.sparkSession, partial(_summarise_partition, models)
    ) as summariser:
        yield from _train_epochs(
            partial(_run_pass, samples.coalesce(max_tasks), partitions, summariser),
            runs,
            attempt,
            keep,
        )


def _train_epochs(
    run_pass: Callable,
    runs: Sequence[TrainingRun],
    attempt: int,
    keep: EpochOutputWriter | None,
) -> Iterator[int]:
    config = runs[0].config
    # Shards step during the pass, so a learning rate that depends on that pass's validation score needs a second pass.
    fuse_passes = not config.shard_batches or all(
        run.config.scheduler != "Plateau" for run in runs
    )
    precomputed_step = None
    for epoch in range(
        max(len(run.history) for run in runs),
        max_epochs := max(run.config.epochs for run in runs),
    ):
        active_runs = {
            run_idx: run
            for run_idx, run in enumerate(runs)
            if epoch < run.config.epochs
        }
        if all(run.settled for run in active_runs.values()):
            return
        start_time, step_losses = time.monotonic(), []
        for step in range(config.steps_per_epoch):
            if precomputed_step != (epoch, step):
                sums = run_pass(active_runs, trained=(epoch, step))
            step_losses.append(
                [
                    _apply_optimizer_step(run, sums[run_idx])
                    for run_idx, run in active_runs.items()
                ]
            )
        precomputed_step = (
            (epoch + 1, 0) if fuse_passes and epoch + 1 < max_epochs else None
        )
        sums = run_pass(
            active_runs, trained=precomputed_step, validated=epoch, keep=keep
        )
        for (run_idx, run), losses in zip(active_runs.items(), zip(*step_losses)):
            _record_epoch(
                run, attempt, losses, sums[run_idx], time.monotonic() - start_time
            )
            if (
                run.config.tolerance
                and not run.settled
                and epoch + 1 == run.config.epochs
            ):
                name = f"model {run.network.model!r}, fold {run.network.fold}"
                warnings.warn(
                    f"{name} has not converged after {epoch + 1} epochs",
                    RuntimeWarning,
                    stacklevel=2,
                )
        yield epoch


def fit(samples: DataFrame, runs: Sequence[TrainingRun]) -> None:
    """Train the runs to completion. Warn if a run has a tolerance but has not converged by its last epoch."""
    for _ in epochs(samples, runs):
        pass


def _rate(run: TrainingRun, epoch: int) -> float:
    """Return the learning rate for an epoch that is not yet recorded.

    Missing scores for earlier epochs are padded with zeros, so the schedule must not depend on their values.
    """
    scores = [record.macro_f1 for record in run.history]
    return updates.learning_rate(run.config, scores + [0.0] * (epoch - len(scores)))


def _run_pass(
    samples: DataFrame,
    partitions: int,
    summariser: Callable,
    runs: Mapping[int, TrainingRun],
    trained: tuple[int, int] | None,
    validated: int | None = None,
    keep: EpochOutputWriter | None = None,
) -> dict[int, Sums]:
    """Scan the samples once and return each run's sums.

    ``trained`` is the ``(epoch, step)`` to train and ``validated`` is the epoch to validate. Either may be ``None``.
    """
    (epoch, step), shared_config = (
        trained or (None, None),
        next(iter(runs.values())).config,
    )
    rates = {
        run_idx: _rate(run, epoch)
        for run_idx, run in runs.items()
        if trained and epoch < run.config.epochs
    }
    if trained:
        in_step = F.expr(
            f"pmod(xxhash64({shared_config.seed}, row_id, 'step'), {shared_config.steps_per_epoch}) = {step}"
        )
        plans = build_augmentation_plans(
            shared_config,
            epoch,
            {run.network.input_size for run in runs.values()} - {0},
        )
        samples = samples.withColumns({"in_step": in_step} | plans)
        if validated is None:
            samples = samples.filter("in_step")

    def summarise(batches):
        return summariser()(batches, weights(), rates, epoch, validated, with_logits)

    size_bytes = sum(8 * _estimate_sums_length(run) for run in runs.values())
    with_logits = keep is not None
    with broadcast(
        samples.sparkSession,
        {run_idx: run.network.parameters for run_idx, run in runs.items()},
    ) as weights:
        if with_logits:
            sums = sum_and_write_rows(
                samples,
                partitions,
                summarise,
                size_bytes,
                LOGITS_SCHEMA,
                partial(keep, validated),
            )
        else:
            sums = sum_partitions(samples, partitions, summarise, size_bytes)
    sums_by_run = {run_idx: {} for run_idx in runs}
    for (run_idx, name), value in sums.items():
        sums_by_run[run_idx][name] = value
    return sums_by_run


def _summarise_partition(
    models: Sequence[tuple[TrainConfig, Network]],
    batches: Iterator[pa.RecordBatch],
    weights: Mapping[int, np.ndarray],
    rates: Mapping[int, float],
    trained: int | None,
    validated: int | None,
    with_logits: bool,
) -> Iterator[Sums | pa.RecordBatch]:
    """Yield one partition's sums and optional logits for the models in ``weights``. Only those in ``rates`` train."""
    active_models = {
        run_idx: (models[run_idx][0], models[run_idx][1].with_parameters(params))
        for run_idx, params in weights.items()
    }
    shared_config = models[0][0]
    max_input_size = max(network.input_size for _, network in active_models.values())
    shard_trainers = {
        run_idx: ShardTrainer(*active_models[run_idx], lr)
        for run_idx, lr in rates.items()
        if shared_config.shard_batches
    }
    curvature_accumulators = {
        run_idx: CurvatureAccumulator() for run_idx in active_models
    }
    for block in (
        block
        for batch in batches
        for block in split_into_blocks(
            batch, max_input_size, make_plan_executor(shared_config.recipe)
        )
    ):
        for run_idx, (config, network) in active_models.items():
            block_sums, compute_sums = {}, partial(
                _compute_training_sums,
                block,
                config,
                trained,
                curvature_accumulators[run_idx],
            )
            if run_idx in shard_trainers:
                shard_trainers[run_idx].feed(
                    block.of_fold("batches", network.fold), compute_sums
                )
            elif run_idx in rates:
                train_mask = network.fold == NO_FOLD or block.of_fold(
                    "trains", network.fold
                )
                block_sums |= compute_sums(network, block["in_step"] & train_mask)
            if (
                validated is not None
                and (val_mask := _get_validation_mask(block, network)).any()
            ):
                logits = network.logits(block.inputs(network)[val_mask])
                block_sums |= _compute_validation_sums(
                    block, config, validated, val_mask, logits
                )
                if with_logits:
                    yield _build_output_batch(
                        block, val_mask, run_idx, "logits", logits
                    )
            yield {(run_idx, name): value for name, value in block_sums.items()}
    for run_idx, accumulator in (
        *shard_trainers.items(),
        *curvature_accumulators.items(),
    ):
        yield {(run_idx, name): value for name, value in accumulator.finish().items()}


def _estimate_sums_length(run: TrainingRun) -> int:
    """Estimate the number of elements in a run's sums. For a small image network, curvature also covers the stem."""
    network = run.network
    num_weights = run.network.stem.size + run.network.head.size
    head_only = isinstance(network, Backbone) or not network.input_size
    curvature_dim = (
        min(network.head.size, FULL_CURVATURE_WEIGHTS) if head_only else num_weights
    )
    return num_weights + (curvature_dim**2 if run.config.optimizer == "Newton" else 0)


def _compute_training_sums(
    block: SampleBlock,
    config: TrainConfig,
    epoch: int,
    waiting: CurvatureAccumulator,
    network: Network,
    chosen: np.ndarray,
) -> Sums:
    if not chosen.any():
        return {}
    inputs = block.inputs(network, augmented=True)
    labels = block["label"][chosen]
    inputs = inputs if chosen.all() else inputs[chosen]
    features, trace = network.forward(inputs)
    dropout_mask = block.dropout(chosen, config, epoch, features.shape[1])
    features = features * dropout_mask
    logits = network.head_logits(features)
    needs_curvature = config.optimizer == "Newton"
    loss, logit_gradient, curvature_root = loss_terms(
        config.loss_at(epoch), logits, labels, config.smoothing, needs_curvature
    )
    if needs_curvature and isinstance(network, Backbone):
        waiting.add(features, curvature_root)
        curvature_root = None
    derivatives = sum_derivatives(
        network, trace, features, logit_gradient, curvature_root, dropout_mask
    )
    return {"trained": len(labels), "train_loss": loss.sum(), **derivatives}


def _get_validation_mask(block: SampleBlock, network: Network) -> np.ndarray:
    if network.fold == NO_FOLD:
        return np.zeros(len(block.rows), bool)
    return block["validates"] & (block["fold"] == network.fold)


def _compute_validation_sums(
    block: SampleBlock,
    config: TrainConfig,
    epoch: int,
    chosen: np.ndarray,
    logits: np.ndarray,
) -> Sums:
    labels = block["label"][chosen]
    predicted = logits.argmax(axis=1)
    weights = block["weight"][chosen]
    loss = loss_terms(
        config.loss_at(epoch), logits, labels, config.smoothing, curved=False
    )[0]
    true_positives = np.bincount(labels[labels == predicted], minlength=config.classes)
    f1_denominators = np.bincount(np.r_[labels, predicted], minlength=config.classes)
    return {
        "val_loss": loss @ weights,
        "batches": weights.sum(),
        "hits": true_positives,
        "mentions": f1_denominators,
    }


def _build_output_batch(
    block: SampleBlock,
    chosen: np.ndarray,
    run_idx: int,
    column: str,
    values: np.ndarray,
) -> pa.RecordBatch:
    rows = block.rows.select(["row_id", "seq", "sample_no", "label", "fold"]).filter(
        chosen
    )
    return rows.append_column(
        "run", pa.array([run_idx] * len(rows), pa.int32())
    ).append_column(column, to_arrow_lists(values))


def _apply_optimizer_step(run: TrainingRun, sums: Sums) -> float | None:
    """Update the run's weights and return the mean training loss. With no samples, skip it and return ``None``."""
    num_samples = sums.get("trained")
    if not num_samples:
        run.settled = run.config.tolerance > 0
        return None
    if run.config.shard_batches:
        run.network = run.network.with_parameters(
            run.network.parameters + sums["moves"] / num_samples
        )
        return float(sums["batch_loss"] / sums["steps"])
    curvature = next(
        (
            sums[name] / num_samples
            for name in ("curvature", "class_curvature")
            if name in sums
        ),
        None,
    )
    lr = _rate(run, len(run.history))
    run.network, predicted_decrease = updates.step(
        run.config,
        run.network,
        run.memory,
        lr,
        sums["gradient"] / num_samples,
        curvature,
    )
    uses_final_loss = run.config.loss_at(len(run.history)) == run.config.loss_at(
        run.config.epochs - 1
    )
    run.settled = uses_final_loss and predicted_decrease < run.config.tolerance
    return float(sums["train_loss"] / num_samples)


def _record_epoch(
    run: TrainingRun, attempt: int, step_losses: Sequence, sums: Sums, elapsed: float
) -> None:
    epoch = len(run.history)
    losses = [loss for loss in step_losses if loss is not None]
    train_loss = sum(losses) / len(losses) if losses else None
    val_loss, accuracy, macro_f1 = None, 0.0, 0.0
    if "hits" in sums:
        true_positives = sums["hits"]
        f1_denominators = sums["mentions"]
        val_loss = float(sums["val_loss"] / sums["batches"])
        accuracy = float(2 * true_positives.sum() / f1_denominators.sum())
        # Use exact fractions so that rounding cannot turn a tie with an earlier epoch into an improvement.
        macro_f1 = float(
            mean(
                Fraction(2 * int(tp), int(denom))
                for tp, denom in zip(true_positives, f1_denominators)
                if denom
            )
        )
    is_best = macro_f1 > max((record.macro_f1 for record in run.history), default=0.0)
    if is_best or not run.history:
        run.best = run.network
    metrics = _rate(run, epoch), train_loss, val_loss, accuracy, macro_f1
    run.history.append(
        EpochRecord(
            epoch, attempt, str(run.config.loss_at(epoch)), *metrics, is_best, elapsed
        )
    )


def build_history_table(spark: SparkSession, runs: Sequence[TrainingRun]) -> DataFrame:
    """Return the training history with one row per model, fold and epoch."""
    rows = [
        (run.network.model, run.network.fold, *record)
        for run in runs
        for record in run.history
    ]
    return create_local_frame(spark, rows, f"model STRING, fold INT, {RECORD_SCHEMA}")


def compute_out_of_fold_outputs(
    samples: DataFrame, networks: Mapping[int, Network], output: str = "logits"
) -> DataFrame:
    """Compute each network's ``logits`` or ``features`` on its held-out fold. ``run`` holds its key in ``networks``."""
    max_input_size = max(network.input_size for network in networks.values())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in split_into_blocks(batch, max_input_size)
        ):
            for run_idx, network in networks.items():
                if (val_mask := _get_validation_mask(block, network)).any():
                    yield _build_output_batch(
                        block,
                        val_mask,
                        run_idx,
                        output,
                        getattr(network, output)(block.inputs(network)[val_mask]),
                    )

    return samples.filter("validates").mapInArrow(
        score_partition, f"{OUTPUT_SCHEMA}, {output} ARRAY<DOUBLE>"
    )


def compute_out_of_fold_logits(
    samples: DataFrame, networks: Sequence[Network]
) -> DataFrame:
    """Return each sample's ``row_id``, ``label`` and ``fold`` with its out-of-fold ``logits`` and ``predicted``."""
    scored_df = compute_out_of_fold_outputs(samples, dict(enumerate(networks)))
    return scored_df.select(
        "row_id", "label", "fold", "logits", argmax("logits").alias("predicted")
    )
