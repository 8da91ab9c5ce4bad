"""Training history queries over the text logs of all experiments."""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import logs
from pixelfold.plans import validation
from pixelfold.queries.validation import CHECKPOINT_NAME_SQL
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.history(read_table(spark, data_dir, "run_logs"))


def parse_epoch_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse epoch log lines into typed records, flagging those superseded after a restart."""
    return validation.ingest_logs(
        read_table(spark, data_dir, "run_logs"), ResultStore(spark, output_dir)
    )


PARSE_EPOCH_LOGS_SQL = r"""
WITH matched AS (
    SELECT DISTINCT log_path, line_no,
        regexp_extract(line,
            '^Fold (\d{1,9}), Epoch (\d{1,9})/(\d{1,9}), lr: (\d+\.\d{7}),tr loss: (?:(\d+\.\d{5})|nan|inf), ' ||
            'val loss: (?:(\d+\.\d{5})|nan|inf),val_acc: (\d+\.\d{4}), val_f1: (\d+\.\d{4}),time: (\d{1,9})' ||
            '(?:, loss: ([A-Za-z]+))?\r?$',
            ['fold', 'epoch', 'epochs', 'lr', 'train_loss', 'val_loss', 'val_acc', 'val_f1', 'elapsed_s', 'loss_name']
        ) AS v,
        regexp_extract(log_path, '^/weights/([^/]+)/\d{4}-\d\d-\d\d_\d\d:\d\d:\d\d_([^/]+)_fold\d+/log_fold\d+\.txt$',
            ['experiment', 'model']) AS place
    FROM run_logs
)
SELECT log_path, line_no, nullif(place.experiment, '') AS experiment, nullif(place.model, '') AS model,
       v.fold::INT AS fold, v.epoch::INT AS epoch, v.epochs::INT AS epochs, v.lr::DOUBLE AS lr,
       nullif(v.train_loss, '')::DOUBLE AS train_loss, nullif(v.val_loss, '')::DOUBLE AS val_loss,
       v.val_acc::DOUBLE AS val_acc, v.val_f1::DOUBLE AS val_f1, v.elapsed_s::INT AS elapsed_s,
       nullif(v.loss_name, '') AS loss_name,
       line_no < max(line_no) OVER (PARTITION BY log_path, v.epoch::INT) AS superseded
FROM matched WHERE v.fold <> ''
"""

HISTORY_SQL = f"""
SELECT *, {CHECKPOINT_NAME_SQL} AS name, coalesce(max(val_f1) OVER earlier, 0) AS previous_best
FROM ({PARSE_EPOCH_LOGS_SQL}) WHERE NOT superseded
WINDOW earlier AS (PARTITION BY log_path ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged epochs, flagging those whose validation F1 exceeds the previous best in the same log."""
    return logs.with_improvements(
        _read_history(spark, data_dir).select("log_path", "epoch", "val_f1")
    )


BEST_EPOCHS_SQL = f"""
SELECT log_path, epoch, val_f1, previous_best, val_f1 > previous_best AS improved FROM ({HISTORY_SQL})
"""


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checkpoint files to retain and to delete for each logged run."""
    return logs.checkpoint_retention(_read_history(spark, data_dir))


CHECKPOINT_RETENTION_SQL = f"""
WITH saved AS (
    SELECT log_path, coalesce(list(name ORDER BY epoch) FILTER (val_f1 > previous_best), []) AS names
    FROM ({HISTORY_SQL}) GROUP BY log_path
)
SELECT log_path, list_filter(names, lambda name, i: i > len(names) - 3) AS kept,
       list_filter(names, lambda name, i: i <= len(names) - 3) AS to_delete, names[-1] AS best
FROM saved
"""


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete runs with the epoch to resume from and the best checkpoint so far."""
    return logs.unfinished_runs(_read_history(spark, data_dir))


UNFINISHED_RUNS_SQL = f"""
SELECT log_path, max(epoch) + 1 AS next_epoch, arg_max(epochs, epoch) - max(epoch) - 1 AS remaining,
       arg_max(name, epoch) FILTER (val_f1 > previous_best) AS best_checkpoint
FROM ({HISTORY_SQL}) GROUP BY log_path HAVING remaining > 0
"""


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged experiments by cross-validated macro-F1."""
    return logs.leaderboard(_read_history(spark, data_dir))


EXPERIMENT_LEADERBOARD_SQL = f"""
WITH by_fold AS (
    SELECT experiment, model, fold, max(val_f1) AS f1, sum(elapsed_s) AS seconds
    FROM ({HISTORY_SQL}) WHERE model IS NOT NULL GROUP BY ALL
)
SELECT experiment, model, count(*)::INT AS folds, avg(f1) AS mean_f1, min(f1) AS worst_f1,
       sum(seconds)::BIGINT AS total_seconds,
       if(count(*) = 5, rank() OVER (PARTITION BY count(*) ORDER BY sum(f1::DECIMAL(18, 4)) DESC), NULL) AS place
FROM by_fold GROUP BY experiment, model
"""


def best_loss_switch_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged loss-switch epochs by mean F1 and flag the best one for each model."""
    return logs.loss_switch_results(_read_history(spark, data_dir))


BEST_LOSS_SWITCH_EPOCH_SQL = f"""
WITH named AS (
    SELECT *, arg_min(loss_name, epoch) FILTER (loss_name IS NOT NULL) OVER (PARTITION BY log_path) AS first_loss
    FROM ({HISTORY_SQL}) WHERE model IS NOT NULL
),
by_log AS (
    SELECT log_path, model, min(epoch) FILTER (loss_name <> first_loss) AS switch_epoch, max(val_f1) AS f1
    FROM named GROUP BY ALL
),
by_switch AS (
    SELECT model, switch_epoch, count(*) AS runs, avg(f1) AS mean_f1, max(avg(f1)) OVER (PARTITION BY model) AS peak
    FROM by_log WHERE switch_epoch IS NOT NULL GROUP BY model, switch_epoch
)
SELECT * EXCLUDE (peak),
       row_number() OVER (PARTITION BY model ORDER BY mean_f1 < peak - 1e-12, switch_epoch) = 1 AS chosen
FROM by_switch
"""
