"""Streaming jobs for image scoring and ensemble averaging."""

from functools import partial

from pyspark.sql import DataFrame

from pixelfold.defaults import NUM_CLASSES
from pixelfold.kernels.network import Classifier
from pixelfold.operators import images
from pixelfold.operators.ensemble import ATTEMPT_ORDER, VIEW_KEY, ensemble_scores
from pixelfold.operators.logits import logit_checks
from pixelfold.operators.predictions import with_class_names, with_scores
from pixelfold.operators.rows import accepted
from pixelfold.plans.submission import get_view_table
from pixelfold.sources.results import ResultStore
from pixelfold.streaming import runner
from pixelfold.streaming.sinks import maintain_summary


def score_images(
    image_files: DataFrame,
    network: Classifier,
    class_names: DataFrame,
    results: ResultStore,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming file's status, scores and class to the Parquet folder ``scores``, exactly once."""
    classes = network.classes
    path = f"{results.path}/scores"
    logits_df = images.with_logits(images.with_status(image_files), network)
    predictions_df = with_class_names(
        with_scores(logits_df, classes=classes), class_names, classes
    )
    runner.run(
        predictions_df.writeStream.format("parquet").option("path", path),
        results,
        every,
    )
    return results.spark.read.schema(predictions_df.schema).parquet(path)


def maintain_ensemble_predictions(
    view_logits: DataFrame,
    results: ResultStore,
    classes: int = NUM_CLASSES,
    every: str | None = None,
) -> DataFrame:
    """Maintain ensemble scores per ``list_row`` in ``predictions``, using the latest valid attempt for each view."""
    valid_df = accepted(view_logits, logit_checks(classes)).select(
        *VIEW_KEY, *ATTEMPT_ORDER, "logits"
    )
    summary_fn = partial(ensemble_scores, classes=classes)
    return maintain_summary(
        valid_df, get_view_table(results), summary_fn, results, "predictions", every
    )
