"""Per-sample classification losses, as expressions over log-probabilities and a class label.

Compute the log-probabilities once with ``vectors.log_softmax`` and reuse them across losses.
Aggregate a loss with Spark's built-in ``avg`` or ``sum``.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.defaults import (
    BI_TEMPERED_T1,
    NUM_CLASSES,
    LOSSES,
    PROBABILITY_FLOOR,
    SMOOTHING,
    TARGET_FLOOR,
    TARGET_EPSILON,
)
from pixelfold.extensions import Loss
from pixelfold.functions.vectors import double, sum_elements_sql

# Approximate number of logits per block in the vectorized losses used for large class counts.
LOGITS_PER_BLOCK = 2**15


def cross_entropy(log_probs: str, label: str) -> Column:
    return F.expr(f"0 - get({log_probs}, {label})")


def label_smoothing(
    log_probs: str,
    label: str,
    smoothing: float | str = SMOOTHING,
    classes: int = NUM_CLASSES,
) -> Column:
    """Compute cross-entropy with ``smoothing`` (a number or a column) of the target spread over the other classes."""
    smoothing_sql = double(smoothing)
    non_target_sum = sum_elements_sql(
        log_probs, classes, lambda log_prob, k: f"if({label} = {k}, 0, {log_prob})"
    )
    return F.expr(
        f"0 - (1 - {smoothing_sql}) * get({log_probs}, {label}) - {smoothing_sql} / {classes - 1} * {non_target_sum}"
    )


def reverse_cross_entropy(
    log_probs: str, label: str, classes: int = NUM_CLASSES
) -> Column:
    """Compute cross-entropy with prediction and target swapped: a linear penalty on non-target probability mass."""
    floor = double(PROBABILITY_FLOOR)
    non_target_mass = sum_elements_sql(
        log_probs,
        classes,
        lambda log_prob, k: f"if({label} = {k}, 0, greatest(exp({log_prob}), {floor}))",
    )
    return F.expr(f"{double(-math.log(TARGET_FLOOR))} * {non_target_mass}")


def symmetric_cross_entropy(
    log_probs: str,
    label: str,
    alpha: float = 1.0,
    beta: float = 1.0,
    classes: int = NUM_CLASSES,
) -> Column:
    """Compute symmetric cross-entropy, which is robust to label noise (Wang et al. 2019)."""
    return alpha * cross_entropy(log_probs, label) + beta * reverse_cross_entropy(
        log_probs, label, classes
    )


def bounded_logistic_loss(
    log_probs: str, label: str, t1: float = BI_TEMPERED_T1, classes: int = NUM_CLASSES
) -> Column:
    """Compute the bi-tempered loss in closed form for a hard label and the standard softmax (t2 = 1).

    Use ``operators.tempered.with_bi_tempered_loss`` for soft targets and other temperatures.
    """
    if not 0 <= t1 < 1:
        raise ValueError("t1 must be at least 0 and below 1")
    one_minus_t1 = double(1 - t1)
    two_minus_t1 = double(2 - t1)
    target_term = f"({double((1 + TARGET_EPSILON) ** (1 - t1))} - exp({one_minus_t1} * get({log_probs}, {label}))) / {one_minus_t1}"
    power_sum = sum_elements_sql(
        log_probs, classes, lambda log_prob, _: f"exp({two_minus_t1} * {log_prob})"
    )
    return F.expr(f"{target_term} + ({power_sum} - 1) / {two_minus_t1}")


def custom_loss(loss: Loss, logits: str, label: str) -> Column:
    """Evaluate a user-defined loss on raw logits. Return null unless they are finite and the label is in range."""

    @F.arrow_udf("double")
    def evaluate(logit_arrays: pa.Array, labels: pa.Array) -> pa.Array:
        lengths = logit_arrays.value_lengths().fill_null(0).to_numpy()
        losses = np.zeros(len(logit_arrays))
        for classes in np.unique(lengths[lengths > 0]):
            row_mask = lengths == classes
            logit_matrix = (
                logit_arrays.filter(row_mask).flatten().to_numpy().reshape(-1, classes)
            )
            losses[row_mask] = loss(logit_matrix, labels.filter(row_mask).to_numpy())
        return pa.array(losses, mask=lengths == 0)

    is_valid = f"{label} >= 0 AND {label} < size({logits}) AND forall({logits}, logit -> abs(logit) < double('inf'))"
    return evaluate(
        F.expr(f"if({is_valid}, CAST({logits} AS ARRAY<DOUBLE>), NULL)"), label
    )


def named_loss(
    name: str,
    log_probs: str,
    label: str,
    smoothing: float | str = SMOOTHING,
    classes: int = NUM_CLASSES,
) -> Column:
    """Return the built-in loss with the given run option name."""
    match name:
        case "CE":
            return cross_entropy(log_probs, label)
        case "Label":
            return label_smoothing(log_probs, label, smoothing, classes)
        case "SCE":
            return symmetric_cross_entropy(log_probs, label, classes=classes)
        case "BTLL":
            return bounded_logistic_loss(log_probs, label, classes=classes)
    raise ValueError(f"unknown loss {name!r}; choose from {LOSSES}")


def loss_by_name_column(
    loss_name: str,
    log_probs: str,
    label: str,
    smoothing: float | str = SMOOTHING,
    classes: int = NUM_CLASSES,
) -> Column:
    """Compute the loss named in each row's ``loss_name`` column. Return null for an unknown name."""
    loss = None
    for name in LOSSES:
        loss = F.when(
            F.col(loss_name) == name,
            named_loss(name, log_probs, label, smoothing, classes),
        ).otherwise(loss)
    return loss


def _compute_block_losses(
    name: str, logits: np.ndarray, labels: np.ndarray, smoothing: np.ndarray
) -> np.ndarray:
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted_logits - np.log(
        np.exp(shifted_logits).sum(axis=1, keepdims=True)
    )
    target_log_probs = log_probs[np.arange(len(labels)), labels]
    non_target_mask = labels[:, None] != np.arange(logits.shape[1])
    match name:
        case "Label":
            return (
                0
                - (1 - smoothing) * target_log_probs
                - smoothing
                / (logits.shape[1] - 1)
                * log_probs.sum(axis=1, where=non_target_mask)
            )
        case "SCE":
            non_target_mass = np.maximum(np.exp(log_probs), PROBABILITY_FLOOR).sum(
                axis=1, where=non_target_mask
            )
            return 0 - target_log_probs - math.log(TARGET_FLOOR) * non_target_mass
        case "BTLL":
            one_minus_t1 = 1 - BI_TEMPERED_T1
            two_minus_t1 = 2 - BI_TEMPERED_T1
            target_term = (
                (1 + TARGET_EPSILON) ** one_minus_t1
                - np.exp(one_minus_t1 * target_log_probs)
            ) / one_minus_t1
            return (
                target_term
                + (np.exp(two_minus_t1 * log_probs).sum(axis=1) - 1) / two_minus_t1
            )
    return 0 - target_log_probs


def vectorized_loss_by_name_column(
    loss_name: str, logits: str, label: str, smoothing: float | str, classes: int
) -> Column:
    """Vectorized ``loss_by_name_column`` for many classes. Rows need one finite logit per class and a label in range.

    Spark interprets array loops element by element, so these losses are computed for a block of rows at a time.
    """
    rows_per_block = max(1, LOGITS_PER_BLOCK // classes)

    @F.arrow_udf("double")
    def evaluate(
        loss_names: pa.Array,
        logit_arrays: pa.Array,
        labels: pa.Array,
        smoothing_factors: pa.Array,
    ) -> pa.Array:
        losses = np.zeros(len(loss_names))
        is_computed = np.zeros(len(loss_names), bool)
        label_values, smoothing_values = (
            column.to_numpy(zero_copy_only=False)
            for column in (labels, smoothing_factors)
        )
        for name in LOSSES:
            name_mask = pc.equal(loss_names, name)
            indices = pc.indices_nonzero(
                pc.and_(name_mask, smoothing_factors.is_valid())
                if name == "Label"
                else name_mask
            ).to_numpy()
            for block in (
                indices[start : start + rows_per_block]
                for start in range(0, len(indices), rows_per_block)
            ):
                logit_matrix = (
                    logit_arrays.take(block)
                    .flatten()
                    .to_numpy()
                    .reshape(len(block), classes)
                )
                losses[block], is_computed[block] = (
                    _compute_block_losses(
                        name, logit_matrix, label_values[block], smoothing_values[block]
                    ),
                    True,
                )
        return pa.array(losses, mask=~is_computed)

    return evaluate(
        loss_name,
        F.col(logits).cast("array<double>"),
        label,
        F.expr(f"double({double(smoothing)})"),
    )


def active_loss_name(
    epoch: str, first_loss: str, second_loss: str, switch_epoch: str
) -> Column:
    """Return the name of the loss a run uses in an epoch. A null switch epoch means the run never switches."""
    return F.expr(f"if({epoch} >= {switch_epoch}, {second_loss}, {first_loss})")
