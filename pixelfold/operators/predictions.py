"""Convert logits to scores, predicted classes and class names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES
from pixelfold.functions.vectors import argmax, class_scores, is_valid_label
from pixelfold.runtime import collect_if_small


def with_scores(
    outputs: DataFrame, activation: str = "sigmoid", classes: int = NUM_CLASSES
) -> DataFrame:
    """Replace ``logits`` with ``scores`` and ``predicted``. Both are null when ``logits`` is null."""
    scores = F.when(F.isnotnull("logits"), class_scores("logits", activation, classes))
    return with_predicted(outputs.withColumn("scores", scores).drop("logits"))


def with_predicted(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("predicted", argmax("scores"))


def with_class_names(
    predictions: DataFrame, class_names: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Add ``class_name``, which is null for unmapped classes. At most one name per class is inlined in the query plan."""
    rows = collect_if_small(
        class_names.filter(is_valid_label("label", classes)).select(
            "label", "class_name"
        ),
        classes,
    )
    if rows is None or len(dict(rows)) < len(rows):
        raise ValueError("the label map names a class more than once")
    names = F.array(*map(F.lit, map(dict(rows).get, range(classes)))).cast(
        "array<string>"
    )
    return predictions.withColumn("class_name", F.get(names, "predicted"))
