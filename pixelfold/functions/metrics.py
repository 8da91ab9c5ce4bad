"""Accuracy and macro-F1 from per-class counts.

Counts are additive, so they support map-side aggregation, merge across groups and work in streaming queries.
A group of any size therefore shuffles one small row per task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES
from pixelfold.functions.vectors import sum_elements_sql, sum_vector, vector_of

CLASS_COUNT_CONDITIONS = {
    "true_count": "label = {0}",
    "predicted_count": "predicted = {0}",
    "hits": "label = {0} AND predicted = {0}",
}


def class_count_aggregates(classes: int = NUM_CLASSES) -> list[Column]:
    """Return aggregates over ``label`` and ``predicted``: ``samples``, and per-class counts for each condition."""
    return [F.expr("count(*) AS samples")] + [
        vector_of(f"count_if({condition.format(k)})" for k in range(classes)).alias(
            name
        )
        for name, condition in CLASS_COUNT_CONDITIONS.items()
    ]


def merge_class_counts(classes: int = NUM_CLASSES) -> list[Column]:
    """Return aggregates that sum the class counts of several groups."""
    return [F.expr("sum(samples) AS samples")] + [
        sum_vector(name, classes).alias(name) for name in CLASS_COUNT_CONDITIONS
    ]


def accuracy(classes: int = NUM_CLASSES) -> Column:
    return F.expr(
        f"{sum_elements_sql('hits', classes, lambda hits, _: hits)} / samples AS accuracy"
    )


def macro_f1(classes: int = NUM_CLASSES) -> Column:
    """Compute the unweighted mean of F1 over the classes that occur as a label or as a prediction."""
    occurrences_sql = "(get(true_count, {0}) + get(predicted_count, {0}))".format
    f1_sum = sum_elements_sql(
        "hits",
        classes,
        lambda hits, k: f"2 * {hits} / greatest({occurrences_sql(k)}, 1)",
    )
    num_present_classes = sum_elements_sql(
        "hits", classes, lambda _, k: f"least({occurrences_sql(k)}, 1)"
    )
    return F.expr(f"{f1_sum} / {num_present_classes} AS macro_f1")
