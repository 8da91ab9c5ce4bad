"""Jobs that evaluate training runs and saved networks, and maintain their logs and checkpoint lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, MAX_CHECKPOINTS, VALID_BATCH_SIZE
from pixelfold.extensions import Loss
from pixelfold.functions import names
from pixelfold.functions.losses import cross_entropy
from pixelfold.functions.vectors import SPELT_CLASSES
from pixelfold.kernels.network import Classifier, make_shared_input_logits_fn
from pixelfold.operators import evaluation, images, logs
from pixelfold.operators.classes import class_metrics
from pixelfold.operators.joins import join_small_table
from pixelfold.operators.logits import (
    EPOCH,
    VALIDATED_SAMPLE,
    labelled_checks,
    get_labelled_outputs,
    select_distinct_sample_metrics,
    with_predictions,
)
from pixelfold.operators.manifest import with_manifest_paths
from pixelfold.operators.rows import accepted, get_rejected_rows
from pixelfold.operators.runs import with_unknown_loss
from pixelfold.plans.tensors import image_sample_checks
from pixelfold.runtime import get_parallelism, materialise, run_concurrently
from pixelfold.sources.results import ResultStore


def epoch_metrics(
    valid_logits: DataFrame,
    runs: DataFrame,
    batch_size: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
    own_losses: Sequence[Loss] = (),
) -> DataFrame:
    """Compute loss, accuracy and macro-F1 per epoch of each known run, using the epoch's active loss function.

    A run may use a built-in loss or any of the custom losses in ``own_losses``.
    """
    scored = evaluation.with_run_loss(
        get_labelled_outputs(valid_logits, classes), runs, classes, own_losses
    )
    samples = select_distinct_sample_metrics(
        scored, "sample_no", "label", "predicted", "loss"
    )
    if classes > SPELT_CLASSES:
        # With many classes, counts and losses are aggregated separately. Materialise to avoid rescoring in each branch.
        samples = materialise(samples)
    metrics = evaluation.compute_batched_metrics(
        samples, EPOCH, ["sample_no", "row_id"], batch_size, classes
    )
    metrics_with_loss_name = evaluation.with_loss_name(metrics, runs)
    return metrics_with_loss_name.select(
        *EPOCH, "samples", "loss_name", "val_loss", "accuracy", "macro_f1"
    )


def validate_epochs(
    valid_logits: DataFrame,
    runs: DataFrame,
    results: ResultStore,
    batch_size: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
    own_losses: Sequence[Loss] = (),
) -> DataFrame:
    """Write ``epoch_metrics``. Report rows with invalid logits, an invalid label or an unknown run in ``quarantine``."""

    def write_quarantine():
        joined = join_small_table(
            valid_logits, runs.selectExpr("run_id", "true AS known"), ["run_id"], "left"
        )
        rejected = get_rejected_rows(
            joined, {**labelled_checks(classes), "unknown_run": F.isnotnull("known")}
        )
        results.report(
            "quarantine",
            rejected.select(*VALIDATED_SAMPLE, "label", "logits", "reason"),
        )

    def write_metrics():
        return results.replace(
            "epoch_metrics",
            epoch_metrics(valid_logits, runs, batch_size, classes, own_losses),
        )

    return run_concurrently(results.spark, write_metrics, write_quarantine)[0]


def evaluate_predictions(
    predictions: DataFrame, results: ResultStore, group_by: Sequence[str] = EPOCH
) -> DataFrame:
    """Write accuracy and macro-F1 per group, computed from ``label`` and ``predicted`` for any number of classes."""
    return results.report("class_metrics", class_metrics(predictions, group_by))


def compute_sample_losses(
    valid_logits: DataFrame,
    runs: DataFrame,
    results: ResultStore,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Compute per-sample loss with each run's loss function. Write runs with an unknown loss to ``unknown_losses``."""
    results.replace("unknown_losses", with_unknown_loss(runs))
    scored = evaluation.with_run_loss(
        get_labelled_outputs(valid_logits, classes), runs, classes
    )
    return select_distinct_sample_metrics(scored, "loss_name", "loss")


def write_epoch_logs(
    batch_losses: DataFrame,
    valid_logits: DataFrame,
    runs: DataFrame,
    results: ResultStore,
    batch_size: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Upsert each epoch's record into ``epochs``, and export that table to ``logs`` as one text file per run.

    A rerun appends only epochs that are new or were changed by late-arriving rows. Each epoch appears once.
    """
    valid_metrics = epoch_metrics(valid_logits, runs, batch_size, classes).filter(
        "val_loss IS NOT NULL"
    )
    metrics = evaluation.train_epoch_losses(batch_losses).join(
        valid_metrics, list(EPOCH)
    )
    enriched = join_small_table(
        metrics, runs.select("run_id", "fold", "epochs", "switch_epoch"), ["run_id"]
    )
    records = enriched.select(
        *EPOCH,
        "lr",
        "train_loss",
        "val_loss",
        "accuracy",
        "macro_f1",
        "elapsed_s",
        names.format_epoch_line().alias("line"),
    )
    table = results.keyed_table("epochs", EPOCH, ["revision"])
    revision = 1
    if table.exists():
        existing = table.read()
        revision += existing.selectExpr("ifnull(max(revision), 0)").first()[0]
        join_conditions = [f"new.{name} = old.{name}" for name in (*EPOCH, "line")]
        join_conditions += [
            f"abs(new.{name} - old.{name}) <= 1e-12 * abs(new.{name})"
            for name in records.columns[2:-1]
        ]
        records = records.alias("new").join(
            existing.alias("old"), F.expr(" AND ".join(join_conditions)), "left_anti"
        )
    table.upsert(records.withColumn("revision", F.lit(revision)))

    merged = table.read().drop("revision")
    partitioned = merged.repartition(
        get_parallelism(results.spark), "run_id"
    ).sortWithinPartitions(*EPOCH)
    results.table("logs").save(
        partitioned.select("run_id", "line").write.format("text").partitionBy("run_id")
    )
    return merged


def select_checkpoints(
    valid_logits: DataFrame,
    runs: DataFrame,
    results: ResultStore,
    max_checkpoints: int = MAX_CHECKPOINTS,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Return a checkpoint per improving epoch. List retained checkpoints in ``kept`` and the rest in ``to_delete``."""
    class_counts = evaluation.compute_epoch_class_counts(
        get_labelled_outputs(valid_logits, classes), classes
    )
    improving = evaluation.improving_epochs(class_counts, max_checkpoints)
    checkpoint_name = names.checkpoint_name("fold", "epoch").alias("checkpoint_name")
    epochs_with_fold = join_small_table(
        improving, runs.select("run_id", "fold"), ["run_id"]
    )
    checkpoints = materialise(
        epochs_with_fold.select(*EPOCH, "macro_f1", checkpoint_name, "kept", "is_best")
    )
    run_concurrently(
        results.spark,
        lambda: results.replace("kept", checkpoints.filter("kept").drop("kept")),
        lambda: results.replace(
            "to_delete",
            checkpoints.filter("NOT kept").select(*EPOCH, "checkpoint_name"),
        ),
    )
    return checkpoints


def evaluate_networks(
    manifest: DataFrame,
    image_files: DataFrame,
    networks: Sequence[Classifier],
    results: ResultStore,
    root: str,
    batch_size: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Compute loss, accuracy and macro-F1 for each image classifier on the labelled files.

    Rejected rows are written to ``quarantine``. Each file is decoded once for all networks.
    """
    if any(network.classes != classes for network in networks):
        raise ValueError(f"every network must have {classes} classes")
    logits_fn = make_shared_input_logits_fn(networks)
    sizes = sorted({network.input_size for network in networks})

    def score_block(block):
        return zip(
            logits_fn(block)
            .reshape(-1, len(block), classes)
            .swapaxes(0, 1)
            .reshape(len(block), -1)
        )

    def score_files(files):
        return images.map_blocks(
            files, score_block, "outputs ARRAY<DOUBLE>", sizes=sizes
        )

    listing = with_manifest_paths(manifest, root).select(
        "row_id", "label", "image_path"
    )
    processed = materialise(
        images.process_listed_files(listing, image_files, score_files)
    )
    checks = image_sample_checks(classes)
    results.report(
        "quarantine",
        get_rejected_rows(processed, checks).select(*listing.columns, "reason"),
    )

    model_names = F.lit([network.model for network in networks]).cast("array<string>")
    folds = F.lit([network.fold for network in networks]).cast("array<int>")
    by_member = accepted(processed, checks).select(
        "*", F.posexplode(folds).alias("member", "fold")
    )
    outputs = by_member.selectExpr(
        "*", f"slice(outputs, member * {classes} + 1, {classes}) AS logits"
    )
    scored = with_predictions(outputs, classes).withColumn(
        "loss", cross_entropy("log_probs", "label")
    )
    metrics = evaluation.compute_batched_metrics(
        scored, ["member", "fold"], ["row_id"], batch_size, classes
    )
    return metrics.select(F.get(model_names, "member").alias("model"), "*").drop(
        "member"
    )


def ingest_logs(run_logs: DataFrame, results: ResultStore) -> DataFrame:
    """Parse epoch log lines into typed ``epoch_records``, and report other non-empty lines in ``quarantine``."""
    return run_concurrently(
        results.spark,
        lambda: results.replace("epoch_records", logs.epoch_records(run_logs)),
        lambda: results.report("quarantine", logs.foreign_lines(run_logs)),
    )[0]
