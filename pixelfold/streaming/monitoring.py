"""Streaming jobs that monitor training runs in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES
from pixelfold.functions import metrics
from pixelfold.functions.losses import cross_entropy
from pixelfold.functions.vectors import is_finite
from pixelfold.operators import logs
from pixelfold.operators.logits import EPOCH, VALIDATED_SAMPLE, get_labelled_outputs
from pixelfold.sources.results import ResultStore
from pixelfold.streaming.sinks import maintain_summary, maintain_incremental_aggregates


def maintain_validation_metrics(
    valid_logits: DataFrame,
    results: ResultStore,
    classes: int = NUM_CLASSES,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-epoch mean cross-entropy, accuracy and macro-F1 in ``metrics``. Duplicate rows are counted once."""
    outputs_df = get_labelled_outputs(valid_logits, classes)
    scored_df = outputs_df.select(
        *VALIDATED_SAMPLE,
        "label",
        "predicted",
        cross_entropy("log_probs", "label").alias("loss")
    )
    partial_aggs = [
        *metrics.class_count_aggregates(classes),
        F.sum("loss").alias("loss"),
    ]
    merge_aggs = [*metrics.merge_class_counts(classes), partial_aggs[-1]]
    output_cols = (
        "samples",
        F.expr("loss / samples AS mean_loss"),
        metrics.accuracy(classes),
        metrics.macro_f1(classes),
    )
    return maintain_incremental_aggregates(
        scored_df,
        EPOCH,
        ["row_id"],
        partial_aggs,
        merge_aggs,
        output_cols,
        results,
        "metrics",
        every,
    )


def maintain_train_loss_windows(
    batch_losses: DataFrame,
    results: ResultStore,
    window: str = "10 minutes",
    every: str | None = None,
) -> DataFrame:
    """Maintain each run's throughput and mean training loss per ``logged_at`` window in ``windows``."""
    finite_loss = F.when(is_finite("loss"), F.col("loss")).alias("loss")
    windowed_df = batch_losses.select(
        *EPOCH, "batch_no", "batch_rows", finite_loss, F.window("logged_at", window)
    )
    steps_df = windowed_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    agg_exprs = {
        "batches": "count(*)",
        "samples": "sum(batch_rows)",
        "bad_batches": "count_if(loss IS NULL)",
        "loss": "sum(loss)",
    }
    partial_aggs = [F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
    merge_aggs = [F.sum(name).alias(name) for name in agg_exprs]
    output_cols = (
        "batches",
        "samples",
        "bad_batches",
        F.expr("try_divide(loss, batches - bad_batches) AS mean_loss"),
    )
    group_cols = ["run_id", "window_start"]
    dedup_cols = ["epoch", "batch_no"]
    return maintain_incremental_aggregates(
        steps_df,
        group_cols,
        dedup_cols,
        partial_aggs,
        merge_aggs,
        output_cols,
        results,
        "windows",
        every,
    )


def best_checkpoints(
    run_logs: DataFrame, results: ResultStore, every: str | None = None
) -> DataFrame:
    """Maintain each log's best score and checkpoint in ``best_checkpoints``, using the latest score per epoch."""
    epochs_table = results.keyed_table(
        "epochs", logs.LOGGED_EPOCH, ["line_no"], ["log_path"]
    )
    epoch_lines_df = logs.epoch_lines(run_logs).select(
        *logs.LOGGED_EPOCH, "line_no", "fold", "val_f1"
    )
    return maintain_summary(
        epoch_lines_df,
        epochs_table,
        logs.best_checkpoints,
        results,
        "best_checkpoints",
        every,
    )
