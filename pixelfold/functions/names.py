"""Build file paths, run and checkpoint names, and log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# printf formats for a run folder, a checkpoint name without its extension, a log file name and an epoch log line.
RUN_FOLDER_FORMAT = "%s_%s_fold%d"
CHECKPOINT_FORMAT = "best_score_fold%d_%03d"
LOG_FILE_FORMAT = "log_fold%d.txt"
EPOCH_LINE_FORMAT = "Fold %d, Epoch %d/%d, lr: %.7f,tr loss: %.5f, val loss: %.5f,val_acc: %.4f, val_f1: %.4f,time: %.0f"
LOSS_SUFFIX_FORMAT = ", loss: %s"


def join_path(root: str, *parts: str) -> Column:
    """Append columns to ``root`` with single slashes. An absolute part replaces the path; a null part gives null."""
    path = F.lit(root)
    for part in map(F.col, parts):
        appended = F.concat(path, F.when(path.endswith("/"), "").otherwise("/"), part)
        path = F.when(part.startswith("/") & path.isNotNull(), part).otherwise(appended)
    return path


def checkpoint_name(fold: str, epoch: str) -> Column:
    return F.format_string(CHECKPOINT_FORMAT + ".pth", fold, epoch)


def run_folder(started_at: str, model: str, fold: str) -> Column:
    """Build a folder name from the UTC start time, model and fold. Uses Unix time to ignore the session time zone."""
    utc_date = F.expr(
        f"string(date_from_unix_date(int(floor(unix_seconds({started_at}) / 86400))))"
    )
    second_of_day = f"pmod(unix_seconds({started_at}), 86400)"
    time_parts = map(
        F.expr,
        (
            f"{second_of_day} div 3600",
            f"{second_of_day} div 60 % 60",
            f"{second_of_day} % 60",
        ),
    )
    return F.format_string(
        RUN_FOLDER_FORMAT,
        F.format_string("%s_%02d:%02d:%02d", utc_date, *time_parts),
        model,
        fold,
    )


def format_epoch_line() -> Column:
    """Format an epoch record as a log line. The loss name is appended only for runs that switch losses."""
    line = F.format_string(
        EPOCH_LINE_FORMAT,
        "fold",
        "epoch",
        "epochs",
        "lr",
        "train_loss",
        "val_loss",
        "accuracy",
        "macro_f1",
        "elapsed_s",
    )
    suffix = F.when(F.isnull("switch_epoch"), "").otherwise(
        F.format_string(LOSS_SUFFIX_FORMAT, "loss_name")
    )
    return F.concat(line, suffix)
