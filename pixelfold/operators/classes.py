"""Classification metrics for any table with a true ``label`` and a ``predicted`` class.

Classes can have any type and cardinality, and need not be known in advance. Only observed classes are counted, one per
row, so the query plan is the same for five classes as for a million. Counts are partially aggregated in each task
before the shuffle, regardless of class skew. Rows with a null label or prediction are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.metrics import CLASS_COUNT_CONDITIONS


def compute_class_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``true_count``, ``predicted_count``, ``hits`` and ``f1`` per group and observed class (``label``)."""
    exploded = df.dropna(subset=["label", "predicted"]).select(
        *group_cols,
        F.expr("label = predicted AS _right"),
        F.posexplode(F.array("label", "predicted")).alias("_as_prediction", "_class"),
    )
    agg_exprs = (
        "count_if(_as_prediction = 0) AS true_count",
        "count_if(_as_prediction = 1) AS predicted_count",
        "count_if(_right) div 2 AS hits",
        "count_if(_right) / count(*) AS f1",
    )
    return exploded.groupBy(*group_cols, F.col("_class").alias("label")).agg(
        *map(F.expr, agg_exprs)
    )


def class_counts_to_vectors(
    counts: DataFrame, group_cols: Sequence[str], classes: int
) -> DataFrame:
    """Aggregate each group's class counts into a ``samples`` total and one dense vector per count column.

    ``label`` must be a class index. Each group is reduced to one row per class before it is collected into an array.
    """
    by_class = counts.groupBy(*group_cols, "label").agg(
        *(F.sum(name).alias(name) for name in CLASS_COUNT_CONDITIONS)
    )
    sorted_counts = F.sort_array(
        F.collect_list(F.struct(F.expr("int(label) AS label"), *CLASS_COUNT_CONDITIONS))
    ).alias("_cells")
    by_group = by_class.groupBy(*group_cols).agg(
        sorted_counts, F.sum("true_count").alias("samples")
    )
    zeros_before = (
        "array_repeat(0L, _cell.label - ifnull(get(_cells, _at - 1).label + 1, 0))"
    )
    zeros_after = f"array_repeat(0L, {classes - 1} - try_element_at(_cells, -1).label)"
    template = f"flatten(transform(_cells, (_cell, _at) -> {zeros_before} || array(_cell.{{0}}))) || {zeros_after}"
    return by_group.select(
        *group_cols,
        *(F.expr(template.format(name)).alias(name) for name in CLASS_COUNT_CONDITIONS),
        "samples",
    )


def explode_class_counts(vectors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode count vectors into one row per observed class (``label``); the inverse of ``class_counts_to_vectors``."""
    exploded = vectors.select(
        *group_cols,
        F.posexplode(F.arrays_zip(*CLASS_COUNT_CONDITIONS)).alias("label", "_cell"),
    )
    return exploded.select(*group_cols, "label", "_cell.*").filter(
        "true_count + predicted_count > 0"
    )


def class_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``samples``, the number of observed ``classes``, ``accuracy`` and ``macro_f1`` per non-empty group."""
    agg_exprs = (
        "sum(true_count) AS samples",
        "int(count(*)) AS classes",
        "sum(hits) / sum(true_count) AS accuracy",
        # Decimal sums are order-independent, so identical predictions get exactly the same score.
        "double(sum(CAST(f1 AS DECIMAL(26, 25)))) / nullif(count(*), 0) AS macro_f1",
    )
    return (
        compute_class_counts(df, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
        .filter("samples > 0")
    )
