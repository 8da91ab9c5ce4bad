"""Ensemble queries over the stored test logits of all models, folds and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.vectors import argmax, is_finite_vector, margin
from pixelfold.operators import ensemble
from pixelfold.operators.predictions import with_class_names, with_predicted
from pixelfold.operators.ranking import flag_top_n
from pixelfold.plans import submission
from pixelfold.queries.losses import FINITE_LOGITS_SQL, POSITIVE_CLASS
from pixelfold.queries.validation import MEAN_SCORES_SQL, PREDICTED_SQL
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables


def _read_latest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.get_latest_views(read_table(spark, data_dir, "view_logits"))


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scoring attempts, replacing invalid logits with null."""
    finite_logits = F.when(is_finite_vector("logits"), F.col("logits"))
    return read_table(spark, data_dir, "view_logits").select(
        "score_id", finite_logits.alias("logits")
    )


def upsert_view_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all scoring attempts in three batches and return the table of latest outputs."""
    latest_views = submission.backfill_views(
        read_table(spark, data_dir, "view_logits"), ResultStore(spark, output_dir)
    )
    return latest_views.drop("scored_at")


UPSERT_VIEW_SCORES_SQL = f"""
SELECT list_row, model, fold, view_no, score_id, logits FROM view_logits WHERE {FINITE_LOGITS_SQL}
QUALIFY row_number() OVER (PARTITION BY list_row, model, fold, view_no ORDER BY scored_at DESC, score_id DESC) = 1
"""

SIGMOID_SQL = "[1 / (1 + exp(-x)) FOR x IN logits::DOUBLE[]]"
SOFTMAX_SQL = "[1 / list_sum([exp(other - x) FOR other IN logits::DOUBLE[]]) FOR x IN logits::DOUBLE[]]"


def mean_scores_cte_sql(activation: str) -> str:
    """Build a WITH clause defining the mean-score CTEs ``by_fold``, ``by_model`` and ``by_row``."""
    return f"""
    WITH by_view AS (SELECT *, {activation} AS scores FROM ({UPSERT_VIEW_SCORES_SQL})),
    by_fold AS (
        SELECT list_row, model, fold, count(*)::INT AS views, {MEAN_SCORES_SQL} AS scores FROM by_view GROUP BY 1, 2, 3
    ),
    by_model AS (
        SELECT list_row, model, sum(views)::INT AS views, {MEAN_SCORES_SQL} AS scores FROM by_fold GROUP BY 1, 2
    ),
    by_row AS (
        SELECT list_row, count(*)::INT AS models, sum(views)::INT AS views, {MEAN_SCORES_SQL} AS scores
        FROM by_model GROUP BY 1
    )
    """


def tta_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average scores over test-time augmentation (TTA) views for each test image, model and fold."""
    return with_predicted(
        ensemble.compute_fold_scores(_read_latest_views(spark, data_dir))
    )


TTA_MEAN_SQL = f"{mean_scores_cte_sql(SIGMOID_SQL)} SELECT *, {PREDICTED_SQL} AS predicted FROM by_fold"


def ensemble_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the submission: average each test row's scores over views, folds and models, and add its class name."""
    tables = read_tables(spark, data_dir, "view_logits", "test_list", "class_names")
    return submission.submit(*tables, ResultStore(spark, output_dir))


ENSEMBLE_SUBMISSION_SQL = f"""
{mean_scores_cte_sql(SIGMOID_SQL)}
SELECT list_row, coalesce(models, 0) AS models, coalesce(views, 0) AS views, scores,
       {PREDICTED_SQL} AS predicted, class_name
FROM test_list LEFT JOIN by_row USING (list_row) LEFT JOIN class_names ON label = {PREDICTED_SQL}
"""


def ensemble_softmax_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's mean softmax probabilities and the margin between the top two classes."""
    averaged = ensemble.ensemble_scores(_read_latest_views(spark, data_dir), "softmax")
    return averaged.select(
        "list_row", "scores", "predicted", margin("scores").alias("margin")
    )


ENSEMBLE_SOFTMAX_MEAN_SQL = f"""
{mean_scores_cte_sql(SOFTMAX_SQL)}
SELECT list_row, scores, {PREDICTED_SQL} AS predicted, list_sort(scores)[5] - list_sort(scores)[4] AS margin FROM by_row
"""


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of models predicts the same class on the test set."""
    return ensemble.member_agreement(read_table(spark, data_dir, "view_logits"))


MEMBER_AGREEMENT_SQL = f"""
{mean_scores_cte_sql(SIGMOID_SQL)}, voted AS (SELECT *, {PREDICTED_SQL} AS predicted FROM by_model)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_rows,
       count(*) FILTER (a.predicted = b.predicted) AS agreeing, agreeing / shared_rows AS agreement,
       avg(list_avg([abs(a.scores[k] - b.scores[k]) FOR k IN range(1, 6)])) AS mean_gap
FROM voted a JOIN voted b ON a.list_row = b.list_row AND a.model < b.model GROUP BY 1, 2
"""


def missing_view_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model, fold and view outputs still needed to complete the ensemble."""
    file_list, view_logits, weights = read_tables(
        spark, data_dir, "test_list", "view_logits", "model_weights"
    )
    return ensemble.find_missing_views(
        file_list.select("list_row"), view_logits, weights.filter("input_size > 0")
    )


MISSING_VIEW_SCORES_SQL = f"""
WITH members AS (SELECT list(struct_pack(model, fold)) AS everyone FROM model_weights WHERE input_size > 0),
per_member AS (SELECT list_row, unnest((SELECT everyone FROM members), recursive := true) FROM test_list),
expected AS (SELECT *, unnest([0, 1, 2, 3]) AS view_no FROM per_member)
SELECT list_row, model, fold, view_no, count(DISTINCT score_id) AS failed_attempts,
       if(failed_attempts = 0, 'absent', 'invalid') AS reason
FROM expected LEFT JOIN view_logits USING (list_row, model, fold, view_no)
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER ({FINITE_LOGITS_SQL}) = 0
"""


def argmax_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, a tie flag and the class name for each stored output."""
    predictions = _read_attempts(spark, data_dir).select(
        "score_id",
        argmax("logits").alias("predicted"),
        (margin("logits") == 0).alias("tied"),
    )
    return with_class_names(
        predictions.distinct(), read_table(spark, data_dir, "class_names")
    )


ATTEMPTS_SQL = f"SELECT DISTINCT score_id, if({FINITE_LOGITS_SQL}, logits::DOUBLE[], NULL) AS scores FROM view_logits"

ARGMAX_CLASS_NAMES_SQL = f"""
SELECT score_id, {PREDICTED_SQL} AS predicted, len([x FOR x IN scores IF x = list_max(scores)]) > 1 AS tied, class_name
FROM ({ATTEMPTS_SQL}) LEFT JOIN class_names ON label = {PREDICTED_SQL}
"""


def top_n_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exactly the top 10% (rounded up) of stored outputs, ranked by the logit of the last class."""
    scored = _read_attempts(spark, data_dir).selectExpr(
        "score_id", f"double(get(logits, {POSITIVE_CLASS})) AS score"
    )
    return flag_top_n(
        scored.distinct(), "score", "score_id", lambda row_count: -(-row_count // 10)
    )


TOP_N_FLAGS_SQL = f"""
SELECT score_id, scores[5] AS score,
       (row_number() OVER (ORDER BY scores[5] DESC NULLS LAST, score_id) <= (count(*) OVER () + 9) // 10)::INT AS flag
FROM ({ATTEMPTS_SQL})
"""


def approx_top_n_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the logit threshold for the top 10% of outputs, per model and class."""
    return ensemble.approx_top_fraction_thresholds(
        read_table(spark, data_dir, "view_logits")
    )
