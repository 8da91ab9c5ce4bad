"""Streaming queries. Each processes the available data and resumes when rerun with the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.queries.ensembles import SIGMOID_SQL, mean_scores_cte_sql
from pixelfold.queries.histories import HISTORY_SQL
from pixelfold.queries.losses import LABELLED_OUTPUTS_SQL
from pixelfold.queries.validation import EPOCH_F1_SQL, PREDICTED_SQL
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_tables, stream_table
from pixelfold.sources.weights import load_network
from pixelfold.streaming import monitoring, scoring


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cedar_patch",
    fold: int = 0,
) -> DataFrame:
    """Classify image files as they arrive."""
    weights, class_names = read_tables(spark, data_dir, "model_weights", "class_names")
    files = stream_table(spark, data_dir, "image_files")
    return scoring.score_images(
        files,
        load_network(weights, model, fold),
        class_names,
        ResultStore(spark, output_dir),
    )


def stream_validation_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each epoch's loss, accuracy and macro-F1 as validation outputs arrive."""
    return monitoring.maintain_validation_metrics(
        stream_table(spark, data_dir, "valid_logits"), ResultStore(spark, output_dir)
    )


STREAM_VALIDATION_METRICS_SQL = f"""
SELECT run_id, epoch, samples, avg(ce) AS mean_loss, accuracy, macro_f1
FROM ({LABELLED_OUTPUTS_SQL}) JOIN ({EPOCH_F1_SQL}) USING (run_id, epoch) GROUP BY ALL
"""


def stream_ensemble_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each test image's ensemble prediction as logits arrive from new views, models and retries."""
    view_logits = stream_table(spark, data_dir, "view_logits")
    return scoring.maintain_ensemble_predictions(
        view_logits, ResultStore(spark, output_dir)
    ).drop("models")


STREAM_ENSEMBLE_SCORES_SQL = f"""
{mean_scores_cte_sql(SIGMOID_SQL)} SELECT list_row, views, scores, {PREDICTED_SQL} AS predicted FROM by_row
"""


def stream_best_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training logs and track each run's best model checkpoint."""
    return monitoring.best_checkpoints(
        stream_table(spark, data_dir, "run_logs"), ResultStore(spark, output_dir)
    )


STREAM_BEST_CHECKPOINT_SQL = f"""
SELECT log_path, count(*)::INT AS epochs_seen, max(val_f1) AS best_f1,
       max(epoch) FILTER (val_f1 > previous_best) AS best_epoch,
       arg_max(name, epoch) FILTER (val_f1 > previous_best) AS checkpoint_name
FROM ({HISTORY_SQL}) GROUP BY log_path
"""


def stream_train_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each run's training loss and throughput over ten-minute tumbling windows."""
    return monitoring.maintain_train_loss_windows(
        stream_table(spark, data_dir, "batch_losses"), ResultStore(spark, output_dir)
    )


STREAM_TRAIN_LOSS_SQL = """
SELECT run_id, to_timestamp(floor(epoch(logged_at) / 600) * 600) AS window_start, count(*) AS batches,
       sum(batch_rows)::BIGINT AS samples, count(*) FILTER (isfinite(loss) IS NOT TRUE) AS bad_batches,
       avg(loss::DOUBLE) FILTER (isfinite(loss)) AS mean_loss
FROM (SELECT DISTINCT * FROM batch_losses) GROUP BY ALL
"""
