"""Aggregate per-sample outputs into evaluation metrics for epochs, runs and experiments.

``outputs`` are validation outputs as returned by ``logits.get_labelled_outputs``; duplicate rows are counted once.
With few classes, counts are computed as columns in one aggregation. With many, they are computed as rows, so the query
plan does not grow with the number of classes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import (
    NUM_CLASSES,
    MAX_CHECKPOINTS,
    LOSSES,
    SMOOTHING,
    VALID_BATCH_SIZE,
)
from pixelfold.extensions import Loss
from pixelfold.functions import losses, metrics
from pixelfold.functions.vectors import (
    SPELT_CLASSES,
    entries,
    is_finite,
    sigmoid,
    sum_sql,
    vector_of,
)
from pixelfold.operators.classes import (
    compute_class_counts,
    explode_class_counts,
    class_counts_to_vectors,
)
from pixelfold.operators.joins import join_small_table
from pixelfold.operators.logits import (
    EPOCH,
    VALIDATED_SAMPLE,
    deduplicate_vectors,
    select_distinct_sample_metrics,
)
from pixelfold.operators.ranking import (
    find_break_even_bins,
    compute_break_even_thresholds,
    with_preceding_max,
)

# Macro-F1 differences within this tolerance are treated as rounding error.
F1_TOLERANCE = 1e-12


def with_loss_name(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the rows of known runs, and add the epoch's active ``loss_name`` and the run's ``smoothing``."""
    schedules = runs.select(
        "run_id", "first_loss", "second_loss", "switch_epoch", "smoothing"
    )
    active_loss = losses.active_loss_name(
        "epoch", "first_loss", "second_loss", "switch_epoch"
    )
    return join_small_table(rows, schedules, ["run_id"]).select(
        *rows.columns, active_loss.alias("loss_name"), "smoothing"
    )


def with_run_loss(
    outputs: DataFrame,
    runs: DataFrame,
    classes: int = NUM_CLASSES,
    own_losses: Sequence[Loss] = (),
) -> DataFrame:
    """Add ``loss_name`` and the per-sample ``loss`` under the run's loss function; null for an unknown loss name."""
    if classes > SPELT_CLASSES:
        loss = losses.vectorized_loss_by_name_column(
            "loss_name", "logits", "label", "smoothing", classes
        )
    else:
        loss = losses.loss_by_name_column(
            "loss_name", "log_probs", "label", "smoothing", classes
        )
    for custom_loss in own_losses:
        loss = F.coalesce(
            losses.custom_loss(
                custom_loss, f"if(loss_name = '{custom_loss}', logits, NULL)", "label"
            ),
            loss,
        )
    return with_loss_name(outputs, runs).withColumn("loss", loss).drop("smoothing")


def _aggregate_totals(
    scored: DataFrame, group_cols: Sequence[str], classes: int
) -> DataFrame:
    grouped = scored.groupBy(*group_cols)
    loss_sum = F.expr("sum(loss) AS loss_sum")
    if classes <= SPELT_CLASSES:
        return grouped.agg(*metrics.class_count_aggregates(classes), loss_sum)
    return class_counts_to_vectors(
        compute_class_counts(scored, group_cols), group_cols, classes
    ).join(grouped.agg(loss_sum), list(group_cols))


def compute_batched_metrics(
    scored: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    batch_size: int = VALID_BATCH_SIZE,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Compute ``samples``, ``val_loss``, ``accuracy`` and ``macro_f1`` per group from labels, predictions and losses.

    ``val_loss`` is the mean of the means of consecutive batches. Rows in full batches all have the same weight, so the
    order matters only for the final partial batch. Instead of ranking every row, each task emits a group's last
    ``batch_size`` rows, and their weight is corrected afterwards.
    """
    totals = _aggregate_totals(scored, group_cols, classes)
    desc_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(f'{name} DESC' for name in order)}"
    tail_losses = (
        scored.selectExpr(
            *group_cols, "loss", f"row_number() OVER ({desc_window}) AS from_end"
        )
        .filter(f"from_end <= {batch_size}")
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(from_end, loss))).loss AS last_losses"
            )
        )
    )
    remainder = f"int(samples % {batch_size})"
    joined = totals.join(tail_losses, list(group_cols)).selectExpr(
        "*",
        f"aggregate(slice(last_losses, 1, {remainder}), 0D, (so_far, loss) -> so_far + loss) AS short_sum",
    )
    batch_mean_sum = (
        f"(loss_sum - short_sum) / {batch_size} + short_sum / greatest({remainder}, 1)"
    )
    val_loss = F.expr(
        f"({batch_mean_sum}) / ((samples + {batch_size - 1}) div {batch_size}) AS val_loss"
    )
    return joined.select(
        *group_cols,
        "samples",
        val_loss,
        metrics.accuracy(classes),
        metrics.macro_f1(classes),
    )


def _with_bitmap_position(outputs: DataFrame) -> DataFrame:
    return outputs.selectExpr(
        "*", "shiftright(row_id, 6) AS word", "shiftleft(1L, int(row_id & 63)) AS bit"
    )


def _build_class_bitmaps(outputs: DataFrame, classes: int) -> DataFrame:
    """Build bitmaps ``label_k`` and ``predicted_k`` of the samples in class k, per epoch and block of 64 row IDs.

    Setting a bit is idempotent, so this deduplicates samples like ``distinct`` but shuffles only one row for up to
    64 samples.
    """
    class_cols = ("label", "predicted")
    masks = (
        f"bit_or(if({col} = {k}, bit, 0)) AS {col}_{k}"
        for col in class_cols
        for k in range(classes)
    )
    return (
        _with_bitmap_position(outputs).groupBy(*EPOCH, "word").agg(*map(F.expr, masks))
    )


def _cells(outputs: DataFrame) -> DataFrame:
    """Count distinct ``samples`` per epoch, ``label`` and ``predicted``."""
    cell_key = *EPOCH, "label", "predicted"
    bit_counts = (
        _with_bitmap_position(outputs)
        .groupBy(*cell_key, "word")
        .agg(F.expr("bit_count(bit_or(bit)) AS samples"))
    )
    return bit_counts.groupBy(*cell_key).agg(F.sum("samples").alias("samples"))


def compute_epoch_class_counts(
    outputs: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute the ``metrics.class_count_aggregates`` columns and ``macro_f1`` per run and epoch."""
    if classes > SPELT_CLASSES:
        stack_sql = "stack(2, label, samples, 0L, if(label = predicted, samples, 0L), predicted, 0L, samples, 0L)"
        stacked = _cells(outputs).select(
            *EPOCH, F.expr(stack_sql).alias("label", *metrics.CLASS_COUNT_CONDITIONS)
        )
        return class_counts_to_vectors(stacked, EPOCH, classes).select(
            "*", metrics.macro_f1(classes)
        )
    masks = {
        "true_count": "label_{0}",
        "predicted_count": "predicted_{0}",
        "hits": "label_{0} & predicted_{0}",
    }
    count_exprs = (
        vector_of(f"sum(bit_count({mask.format(k)}))" for k in range(classes)).alias(
            name
        )
        for name, mask in masks.items()
    )
    counts = _build_class_bitmaps(outputs, classes).groupBy(*EPOCH).agg(*count_exprs)
    return counts.select(
        "*",
        F.expr(f"{sum_sql(entries('true_count', classes))} AS samples"),
        metrics.macro_f1(classes),
    )


def confusion_matrix(outputs: DataFrame) -> DataFrame:
    """Return the non-empty confusion matrix cells per run and epoch, each with its share of the true class."""
    label_share = f"samples / sum(samples) OVER (PARTITION BY {', '.join(EPOCH)}, label) AS label_share"
    return _cells(outputs).selectExpr("*", label_share)


def class_report(outputs: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Compute precision, recall and F1 per run and epoch for each class seen as a label or prediction."""
    return explode_class_counts(
        compute_epoch_class_counts(outputs, classes), EPOCH
    ).selectExpr(
        "*",
        "hits / greatest(predicted_count, 1) AS class_precision",
        "hits / greatest(true_count, 1) AS class_recall",
        "2 * hits / (true_count + predicted_count) AS f1",
    )


def compare_losses(
    outputs: DataFrame, smoothing: float = SMOOTHING, classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute the sum and mean of every built-in loss per run and epoch in a single pass."""
    loss_cols = (
        losses.named_loss(name, "log_probs", "label", smoothing, classes).alias(name)
        for name in LOSSES
    )
    by_epoch = select_distinct_sample_metrics(outputs, *loss_cols).groupBy(*EPOCH)
    sums = by_epoch.agg(
        F.expr("count(*) AS samples"), *(F.sum(name).alias(name) for name in LOSSES)
    )
    by_loss = sums.unpivot([*EPOCH, "samples"], list(LOSSES), "loss_name", "loss_sum")
    return by_loss.selectExpr(
        *EPOCH, "loss_name", "samples", "loss_sum", "loss_sum / samples AS loss_mean"
    )


def loss_quantiles(
    outputs: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 250
) -> DataFrame:
    """Estimate cross-entropy quantiles per run and epoch from a mergeable sketch, with rank error 1/``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    samples = select_distinct_sample_metrics(
        outputs, losses.cross_entropy("log_probs", "label").alias("loss")
    )
    quantiles = F.percentile_approx("loss", fractions, accuracy).alias("quantiles")
    by_epoch = samples.groupBy(*EPOCH).agg(F.expr("count(*) AS samples"), quantiles)
    return by_epoch.selectExpr(
        *EPOCH,
        "samples",
        *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles)),
    )


def class_thresholds(outputs: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Find the logit threshold that selects as many samples as the class's support, per run, epoch and class."""
    stack_args = ", ".join(
        f"{k}, {logit}" for k, logit in enumerate(entries("logits", classes))
    )

    def unpivot_logits(rows):
        stack_sql = f"stack({classes}, {stack_args}) AS (label, score)"
        stacked = rows.selectExpr(*EPOCH, "row_id AS key", "label AS truth", stack_sql)
        return stacked.selectExpr(
            *EPOCH,
            "label",
            "key",
            "double(score) AS score",
            "truth = label AS relevant",
        )

    # Bin counts need deduplicated input; the rows within the selected bins can be deduplicated afterwards.
    deduped = deduplicate_vectors(
        outputs.select(*VALIDATED_SAMPLE, "label", "logits"), ["logits"], classes
    )
    group_cols = [*EPOCH, "label"]
    thresholds = compute_break_even_thresholds(
        unpivot_logits(outputs),
        find_break_even_bins(unpivot_logits(deduped), group_cols),
        group_cols,
    )
    return thresholds.selectExpr("*", "hits / n AS hit_rate")


def train_epoch_losses(batch_losses: DataFrame) -> DataFrame:
    """Compute each epoch's training loss (averaged by batch and by sample), final learning rate and elapsed time."""
    steps = batch_losses.select(
        *EPOCH, "batch_no", "batch_rows", "loss", "lr", "elapsed_ms"
    ).distinct()
    flagged = steps.withColumn("usable", is_finite("loss") & F.expr("batch_rows > 0"))
    agg_exprs = (
        "count_if(usable) AS batches",
        "count_if(NOT usable) AS skipped",
        "avg(loss) FILTER (WHERE usable) AS train_loss",
        "sum(double(loss) * batch_rows) FILTER (WHERE usable) / sum(batch_rows) FILTER (WHERE usable) AS sample_loss",
        "max_by(lr, batch_no) AS lr",
        "ifnull(sum(elapsed_ms), 0) / 1000 AS elapsed_s",
    )
    return flagged.groupBy(*EPOCH).agg(*map(F.expr, agg_exprs)).filter("batches > 0")


def improving_epochs(epochs: DataFrame, keep: int = MAX_CHECKPOINTS) -> DataFrame:
    """Return the epochs whose macro-F1 exceeds 0 and that of every earlier epoch in the run.

    The latest ``keep`` of them are flagged ``kept``, and the last one ``is_best``.
    """
    history = with_preceding_max(
        epochs.select(*EPOCH, "macro_f1"), ["run_id"], "epoch", "macro_f1", "previous"
    )
    improving = history.filter(f"macro_f1 - ifnull(previous, 0) > {F1_TOLERANCE}").drop(
        "previous"
    )
    recency_rank = "row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC)"
    return improving.selectExpr(
        "*", f"{recency_rank} <= {keep} AS kept", f"{recency_rank} = 1 AS is_best"
    )


def best_epochs(epochs: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the highest macro-F1. Runs that never score above 0 are omitted."""
    with_max_f1 = epochs.selectExpr(
        "*", "max(macro_f1) OVER (PARTITION BY run_id) AS peak"
    )
    tied_best = with_max_f1.filter(f"peak > 0 AND peak - macro_f1 <= {F1_TOLERANCE}")
    with_earliest = tied_best.selectExpr(
        "*", "min(epoch) OVER (PARTITION BY run_id) AS earliest"
    )
    return with_earliest.filter("epoch = earliest").drop("peak", "earliest")


def out_of_fold(
    outputs: DataFrame, runs: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Return the out-of-fold scores of each run at its best epoch. Other rows are filtered out before any shuffle."""
    run_outputs = join_small_table(
        outputs, runs.select("run_id", "model", "fold"), ["run_id"]
    )
    held_out = join_small_table(
        run_outputs,
        best_epochs(compute_epoch_class_counts(run_outputs, classes)).select(*EPOCH),
        EPOCH,
    )
    columns = ("run_id", "row_id", "model", "fold", "epoch", "label")
    deduped = deduplicate_vectors(
        held_out.select(*columns, "predicted", "logits"), ["logits"], classes
    )
    return deduped.select(
        *columns, sigmoid("logits", classes).alias("scores"), "predicted"
    )


def cross_validation_summary(
    outputs: DataFrame, runs: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Summarise the best macro-F1 of each experiment's runs, along with metrics pooled over those best epochs."""
    best = join_small_table(
        best_epochs(compute_epoch_class_counts(outputs, classes)),
        runs.select("run_id", "experiment"),
        ["run_id"],
    )
    agg_exprs = (
        "count(*) AS runs",
        "avg(macro_f1) AS mean_f1",
        "min(macro_f1) AS min_f1",
        "max(macro_f1) AS max_f1",
    )
    if classes > SPELT_CLASSES:
        counts = class_counts_to_vectors(
            explode_class_counts(best, ["experiment"]), ["experiment"], classes
        )
        pooled = (
            best.groupBy("experiment")
            .agg(*map(F.expr, agg_exprs))
            .join(counts, "experiment")
        )
    else:
        pooled = best.groupBy("experiment").agg(
            *map(F.expr, agg_exprs), *metrics.merge_class_counts(classes)
        )
    metric_cols = {
        "pooled_accuracy": metrics.accuracy(classes),
        "pooled_f1": metrics.macro_f1(classes),
    }
    return pooled.withColumns(metric_cols).drop(*metrics.CLASS_COUNT_CONDITIONS)
