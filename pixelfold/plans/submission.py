"""Jobs that upsert test-set outputs and average them into the final submission."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES
from pixelfold.operators.ensemble import (
    ATTEMPT_ORDER,
    VIEW_KEY,
    get_latest_views,
    ensemble_scores,
)
from pixelfold.operators.logits import logit_checks
from pixelfold.operators.predictions import with_class_names
from pixelfold.operators.rows import accepted, get_rejected_rows
from pixelfold.runtime import run_concurrently
from pixelfold.sources.results import KeyedTable, ResultStore, class_name_csv_writer


def submit(
    view_logits: DataFrame,
    file_list: DataFrame,
    class_names: DataFrame,
    results: ResultStore,
    activation: str = "sigmoid",
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Write every list row's ensemble scores to ``scores`` and its predicted class to the ``class_names`` CSV.

    List rows that no model scored are reported in ``unscored``; outputs with invalid logits go to ``quarantine``.
    """

    def write_scores():
        averaged = ensemble_scores(
            get_latest_views(view_logits, classes), activation, classes
        )
        predictions = (
            file_list.select("list_row")
            .join(averaged, "list_row", "left")
            .fillna(0, ["models", "views"])
        )
        return results.replace(
            "scores", with_class_names(predictions, class_names, classes)
        )

    rejected = get_rejected_rows(view_logits, logit_checks(classes))
    scores, _ = run_concurrently(
        results.spark, write_scores, lambda: results.report("quarantine", rejected)
    )
    run_concurrently(
        results.spark,
        lambda: results.table("class_names").save(
            class_name_csv_writer(scores, ["list_row"])
        ),
        lambda: results.report(
            "unscored", scores.filter("views = 0").select("list_row")
        ),
    )
    return scores


def get_view_table(results: ResultStore) -> KeyedTable:
    """Return the table holding the latest valid output per list row, model, fold and view."""
    return results.keyed_table("view_scores", VIEW_KEY, ATTEMPT_ORDER, ["list_row"])


def upsert_views(
    view_logits: DataFrame,
    table: KeyedTable,
    results: ResultStore,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Upsert a batch's valid rows into ``table`` and the rest into ``quarantine``. Return its latest valid row per key."""
    checks = logit_checks(classes)
    return run_concurrently(
        results.spark,
        lambda: table.upsert(
            accepted(view_logits, checks).select(*VIEW_KEY, *ATTEMPT_ORDER, "logits")
        ),
        lambda: results.keyed_table("quarantine", ["score_id"], ["scored_at"]).upsert(
            get_rejected_rows(view_logits, checks)
        ),
    )[0]


def backfill_views(
    view_logits: DataFrame,
    results: ResultStore,
    num_batches: int = 3,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Backfill historical outputs in consecutive time windows of equal length, and return the compacted table."""
    min_micros, max_micros = view_logits.selectExpr(
        "unix_micros(min(scored_at))", "unix_micros(max(scored_at))"
    ).first()
    min_micros, span_micros = min_micros or 0, (max_micros or 0) - (min_micros or 0) + 1
    table = get_view_table(results)
    for start, end in pairwise(
        min_micros + span_micros * i // num_batches for i in range(num_batches + 1)
    ):
        in_window = F.expr(
            f"scored_at >= timestamp_micros({start}) AND scored_at < timestamp_micros({end})"
        )
        upsert_views(view_logits.filter(in_window), table, results, classes)
    return table.compact()
