"""Validate and deduplicate stored model outputs, and derive predictions from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from pixelfold.defaults import NUM_CLASSES
from pixelfold.functions.vectors import (
    SPELT_CLASSES,
    argmax,
    entries,
    is_valid_label,
    is_finite_vector,
    log_softmax,
)
from pixelfold.operators.rows import Checks, accepted

EPOCH = ("run_id", "epoch")
VALIDATED_SAMPLE = (*EPOCH, "row_id")


def logit_checks(classes: int = NUM_CLASSES) -> Checks:
    return {"bad_logits": is_finite_vector("logits", classes)}


def labelled_checks(classes: int = NUM_CLASSES) -> Checks:
    return {**logit_checks(classes), "bad_label": is_valid_label("label", classes)}


def deduplicate_vectors(
    rows: DataFrame, vector_columns: Sequence[str], classes: int = NUM_CLASSES
) -> DataFrame:
    """Drop duplicate rows and cast the per-class ``vector_columns`` to double precision.

    Short vectors are unpacked into scalar columns for the shuffle, so Spark can use hash aggregation and codegen.
    """
    scalar_columns = [name for name in rows.columns if name not in vector_columns]
    if classes > SPELT_CLASSES:
        return rows.distinct().selectExpr(
            *scalar_columns,
            *(f"CAST({name} AS ARRAY<DOUBLE>) AS {name}" for name in vector_columns),
        )
    aliases = {
        name: [f"_{name}_{k}" for k in range(classes)] for name in vector_columns
    }
    unpack_exprs = (
        f"{expr} AS {alias}"
        for name in vector_columns
        for expr, alias in zip(entries(name, classes), aliases[name])
    )
    pack_exprs = (
        f"array({', '.join(f'double({alias})' for alias in aliases[name])}) AS {name}"
        for name in vector_columns
    )
    return (
        rows.selectExpr(*scalar_columns, *unpack_exprs)
        .distinct()
        .selectExpr(*scalar_columns, *pack_exprs)
    )


def get_valid_outputs(
    outputs: DataFrame,
    columns: Sequence[str] = VALIDATED_SAMPLE,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Return ``columns`` and ``logits`` for distinct rows with finite logits. ``columns`` must uniquely identify a row."""
    return deduplicate_vectors(
        accepted(outputs, logit_checks(classes)).select(*columns, "logits"),
        ["logits"],
        classes,
    )


def get_labelled_outputs(
    valid_logits: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Return validation outputs with finite logits and a valid label, adding ``predicted`` and ``log_probs``.

    Duplicates are not removed; call ``select_distinct_sample_metrics`` afterwards.
    """
    return with_predictions(accepted(valid_logits, labelled_checks(classes)), classes)


def select_distinct_sample_metrics(
    outputs: DataFrame, *metrics: str | Column
) -> DataFrame:
    """Return deduplicated ``metrics`` per validation sample. Metrics are computed first to avoid shuffling logits."""
    return outputs.select(*VALIDATED_SAMPLE, *metrics).distinct()


def with_predictions(outputs: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Add ``predicted`` and ``log_probs``. Spark prunes either column if it is unused."""
    return outputs.withColumns(
        {"predicted": argmax("logits"), "log_probs": log_softmax("logits", classes)}
    )
