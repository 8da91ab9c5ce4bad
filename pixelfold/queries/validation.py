"""Epoch metrics, checkpoint selection and cross-validation summaries."""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import ensemble, evaluation
from pixelfold.operators.logits import get_labelled_outputs
from pixelfold.operators.runs import registered
from pixelfold.plans import validation
from pixelfold.queries import TRAIN_ROOT
from pixelfold.queries.losses import LABELLED_OUTPUTS_SQL, PHASE_LOSS_SQL
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_networks

CHECKPOINT_NAME_SQL = "printf('best_score_fold%d_%03d.pth', fold, epoch)"


def metrics_sql(rows: str, key: str) -> str:
    """Build SQL for the sample count, accuracy and macro-F1 per ``key`` from a table of labels and predictions."""
    return f"""
    SELECT {key}, (sum(mentions) // 2)::BIGINT AS samples, sum(right_mentions) / sum(mentions) AS accuracy,
           avg(right_mentions / mentions) AS macro_f1
    FROM (
        SELECT {key}, class, count(*) AS mentions, count(*) FILTER (label = predicted) AS right_mentions
        FROM (SELECT *, unnest([label, predicted]) AS class FROM {rows}) GROUP BY ALL
    ) GROUP BY ALL
    """


EPOCH_F1_SQL = metrics_sql(f"({LABELLED_OUTPUTS_SQL})", "run_id, epoch")

BEST_EPOCH_OUTPUTS_SQL = f"""
WITH level AS (SELECT * FROM ({EPOCH_F1_SQL}) QUALIFY macro_f1 >= max(macro_f1) OVER (PARTITION BY run_id) - 1e-12),
best AS (SELECT * FROM level WHERE macro_f1 > 0 QUALIFY epoch = min(epoch) OVER (PARTITION BY run_id))
SELECT * FROM ({LABELLED_OUTPUTS_SQL}) JOIN best USING (run_id, epoch) JOIN train_runs USING (run_id)
"""


def _read_labelled_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_outputs(read_table(spark, data_dir, "valid_logits"))


def _read_out_of_fold_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensemble_runs = read_table(spark, data_dir, "train_runs").filter("in_ensemble")
    return evaluation.out_of_fold(
        _read_labelled_outputs(spark, data_dir), ensemble_runs
    )


def register_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's output folder and any invalid options that must be fixed before it starts."""
    return registered(read_table(spark, data_dir, "train_runs")).select(
        "run_id", "run_folder", "problems", "accepted"
    )


REGISTER_RUNS_SQL = """
SELECT run_id,
       strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d_%H:%M:%S_') || model || '_fold' || fold AS run_folder,
       [name FOR name IN [
           if(backend IN ('pil', 'cv2'), NULL, 'backend'),
           if(first_loss IN ('SCE', 'CE', 'Label', 'BTLL'), NULL, 'first_loss'),
           if(switch_epoch IS NULL OR second_loss IN ('SCE', 'CE', 'Label', 'BTLL'), NULL, 'second_loss'),
           if(optimizer IN ('Adam', 'RAdam', 'AdamW', 'SGD', 'Lookahead'), NULL, 'optimizer'),
           if(scheduler IN ('Cosine', 'Steplr', 'Lambda', 'Plateau', 'WarmupV2', 'CosWarm'), NULL, 'scheduler'),
           if(smoothing >= 0 AND smoothing < 1, NULL, 'smoothing')
       ] IF name IS NOT NULL] AS problems,
       len(problems) = 0 AS accepted
FROM train_runs
"""


def validate_epochs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each epoch's validation loss (mean of batch means, using the active loss), accuracy and macro-F1."""
    tables = read_tables(spark, data_dir, "valid_logits", "train_runs")
    return validation.validate_epochs(*tables, ResultStore(spark, output_dir))


VALIDATE_EPOCHS_SQL = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, epoch ORDER BY sample_no, row_id) - 1) // 32 AS batch
    FROM ({PHASE_LOSS_SQL})
    JOIN (SELECT DISTINCT run_id, epoch, row_id, sample_no FROM valid_logits) USING (run_id, epoch, row_id)
),
batches AS (SELECT run_id, epoch, loss_name, batch, avg(loss) AS loss FROM batched GROUP BY ALL),
epochs AS (SELECT run_id, epoch, loss_name, avg(loss) AS val_loss FROM batches GROUP BY ALL)
SELECT run_id, epoch, samples, loss_name, val_loss, accuracy, macro_f1
FROM epochs JOIN ({EPOCH_F1_SQL}) USING (run_id, epoch)
"""


def train_epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch records into each epoch's training loss, final learning rate and duration."""
    return evaluation.train_epoch_losses(read_table(spark, data_dir, "batch_losses"))


TRAIN_EPOCH_LOSS_SQL = """
SELECT run_id, epoch, count(*) FILTER (usable) AS batches, count(*) FILTER (NOT usable) AS skipped,
       avg(loss::DOUBLE) FILTER (usable) AS train_loss,
       sum(loss::DOUBLE * batch_rows) FILTER (usable) / sum(batch_rows) FILTER (usable) AS sample_loss,
       arg_max(lr, batch_no) AS lr, sum(coalesce(elapsed_ms, 0)) / 1000 AS elapsed_s
FROM (SELECT DISTINCT *, coalesce(isfinite(loss), false) AND batch_rows > 0 AS usable FROM batch_losses)
GROUP BY run_id, epoch HAVING bool_or(usable)
"""


def write_epoch_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join training and validation results into epoch records and append them to each run's text log."""
    tables = read_tables(spark, data_dir, "batch_losses", "valid_logits", "train_runs")
    return validation.write_epoch_logs(*tables, ResultStore(spark, output_dir))


def select_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the epochs that improve a run's macro-F1, flagging the three retained checkpoints and the best one."""
    tables = read_tables(spark, data_dir, "valid_logits", "train_runs")
    return validation.select_checkpoints(*tables, ResultStore(spark, output_dir))


SELECT_CHECKPOINTS_SQL = f"""
WITH epochs AS ({EPOCH_F1_SQL}),
improving AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS age FROM epochs AS later
    WHERE macro_f1 > 1e-12 AND NOT EXISTS (
        SELECT 1 FROM epochs WHERE run_id = later.run_id AND epoch < later.epoch AND macro_f1 >= later.macro_f1 - 1e-12
    )
)
SELECT run_id, epoch, macro_f1, {CHECKPOINT_NAME_SQL} AS checkpoint_name, age <= 3 AS kept, age = 1 AS is_best
FROM improving JOIN train_runs USING (run_id)
"""


def evaluate_networks_on_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute loss, accuracy and macro-F1 for every saved network on the labelled image files."""
    manifest, files, weights = read_tables(
        spark, data_dir, "train_manifest", "image_files", "model_weights"
    )
    networks = load_networks(weights.filter("input_size > 0"))
    return validation.evaluate_networks(
        manifest, files, networks, ResultStore(spark, output_dir), TRAIN_ROOT
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every run and epoch."""
    return evaluation.confusion_matrix(_read_labelled_outputs(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, epoch, label, predicted, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, epoch, label) AS label_share
FROM ({LABELLED_OUTPUTS_SQL}) GROUP BY run_id, epoch, label, predicted
"""


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for every run and epoch."""
    return evaluation.class_report(_read_labelled_outputs(spark, data_dir))


PER_CLASS_F1_SQL = f"""
WITH counts AS (
    SELECT run_id, epoch, class, count(*) FILTER (label = class) AS true_count,
           count(*) FILTER (predicted = class) AS predicted_count, count(*) FILTER (label = predicted) AS hits
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM ({LABELLED_OUTPUTS_SQL})) GROUP BY ALL
)
SELECT run_id, epoch, class AS label, true_count, predicted_count, hits,
       coalesce(hits / nullif(predicted_count, 0), 0) AS class_precision,
       coalesce(hits / nullif(true_count, 0), 0) AS class_recall, 2 * hits / (true_count + predicted_count) AS f1
FROM counts
"""


def top_n_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-N logit threshold and hit rate per run, epoch and class, where N is the class's support."""
    return evaluation.class_thresholds(_read_labelled_outputs(spark, data_dir))


TOP_N_CLASS_THRESHOLDS_SQL = f"""
WITH ranked AS (
    SELECT *, count(*) FILTER (label = class) OVER (PARTITION BY run_id, epoch, class) AS n,
           row_number() OVER (PARTITION BY run_id, epoch, class ORDER BY z[class + 1] DESC, row_id) AS place
    FROM (SELECT run_id, epoch, row_id, label, z, unnest(range(5))::INT AS class FROM ({LABELLED_OUTPUTS_SQL}))
)
SELECT run_id, epoch, class AS label, n, min(z[class + 1]) AS threshold, count(*) FILTER (ranked.label = class) AS hits,
       hits / n AS hit_rate
FROM ranked WHERE place <= n GROUP BY run_id, epoch, class, n
"""


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the out-of-fold scores of every ensemble run at its best epoch, partitioned by model."""
    stored = ResultStore(spark, output_dir).replace(
        "out_of_fold", _read_out_of_fold_outputs(spark, data_dir), ["model"]
    )
    # An empty partition value is read back as null.
    return stored.fillna("", ["model"])


OUT_OF_FOLD_PREDICTIONS_SQL = f"""
SELECT run_id, row_id, model, fold, epoch, label, [1 / (1 + exp(-x)) FOR x IN z] AS scores, predicted
FROM ({BEST_EPOCH_OUTPUTS_SQL}) WHERE in_ensemble
"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each experiment's cross-validation metrics using the best epoch of each fold."""
    return evaluation.cross_validation_summary(
        _read_labelled_outputs(spark, data_dir),
        read_table(spark, data_dir, "train_runs"),
    )


CV_SUMMARY_SQL = f"""
WITH outputs AS ({BEST_EPOCH_OUTPUTS_SQL}),
spread AS (
    SELECT experiment, count(*) AS runs, avg(macro_f1) AS mean_f1, min(macro_f1) AS min_f1, max(macro_f1) AS max_f1
    FROM (SELECT DISTINCT experiment, run_id, macro_f1 FROM outputs) GROUP BY experiment
)
SELECT spread.*, samples, accuracy AS pooled_accuracy, macro_f1 AS pooled_f1
FROM spread JOIN ({metrics_sql("outputs", "experiment")}) USING (experiment)
"""


def ensemble_subset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold accuracy and macro-F1 for model subsets to guide ensemble selection."""
    return ensemble.compute_subset_metrics(_read_out_of_fold_outputs(spark, data_dir))


MEAN_SCORES_SQL = (
    "[avg(scores[1]), avg(scores[2]), avg(scores[3]), avg(scores[4]), avg(scores[5])]"
)
PREDICTED_SQL = "list_position(scores, list_max(scores)) - 1"

ENSEMBLE_SUBSET_METRICS_SQL = f"""
WITH RECURSIVE by_model AS (
    SELECT row_id, label, model, {MEAN_SCORES_SQL} AS scores FROM ({OUT_OF_FOLD_PREDICTIONS_SQL}) GROUP BY 1, 2, 3
),
models AS (SELECT DISTINCT model FROM by_model),
subsets(names) AS (
    SELECT [model] FROM models UNION ALL SELECT names || [model] FROM subsets JOIN models ON model > names[-1]
),
averaged AS (
    SELECT array_to_string(names, '+') AS members, label, {MEAN_SCORES_SQL} AS scores
    FROM subsets JOIN by_model ON list_contains(names, model)
    WHERE len(names) <= 2 OR len(names) >= (SELECT count(*) - 1 FROM models)
    GROUP BY names, row_id, label HAVING count(*) = len(names)
),
voted AS (SELECT *, {PREDICTED_SQL} AS predicted FROM averaged)
{metrics_sql("voted", "members")}
"""
