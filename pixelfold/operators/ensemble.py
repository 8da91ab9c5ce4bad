"""Average model outputs over augmented views, folds and models, and compare ensemble members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, NUM_TTA_VIEWS
from pixelfold.functions import metrics
from pixelfold.functions.vectors import (
    class_scores,
    entries,
    is_finite_vector,
    mean_vector,
    sum_sql,
    vector_of,
)
from pixelfold.operators.logits import logit_checks, get_valid_outputs
from pixelfold.operators.predictions import with_predicted
from pixelfold.operators.rows import accepted, get_latest_records
from pixelfold.runtime import collect_if_small, materialise

VIEW_KEY = ("list_row", "model", "fold", "view_no")
ATTEMPT_ORDER = ("scored_at", "score_id")

# Members are inlined in the query plan, so a column with more distinct values than this is rejected as a member key.
MAX_MEMBERS = 10_000


def _collect_members(df: DataFrame, *columns: str) -> list[tuple]:
    members = collect_if_small(df.select(*columns).distinct(), MAX_MEMBERS)
    if members is None:
        raise ValueError(
            f"{columns} has more than {MAX_MEMBERS} values, too many for an ensemble"
        )
    return sorted(members)


def get_latest_views(view_logits: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Return the latest valid attempt for each view. An invalid retry never replaces a valid row."""
    valid_df = accepted(view_logits, logit_checks(classes))
    return get_latest_records(
        valid_df.select(*VIEW_KEY, *ATTEMPT_ORDER, "logits"), VIEW_KEY, ATTEMPT_ORDER
    )


def compute_fold_scores(
    views: DataFrame, activation: str = "sigmoid", classes: int = NUM_CLASSES
) -> DataFrame:
    """Average ``scores`` over the available ``views`` for each list row, model and fold."""
    scored = views.withColumn("scores", class_scores("logits", activation, classes))
    return scored.groupBy("list_row", "model", "fold").agg(
        F.expr("int(count(*)) AS views"), mean_vector("scores", classes).alias("scores")
    )


def _average_scores(
    scores: DataFrame, key: list[str], classes: int, *extra_aggs: str
) -> DataFrame:
    count_exprs = map(F.expr, (*extra_aggs, "int(sum(views)) AS views"))
    return scores.groupBy(*key).agg(
        *count_exprs, mean_vector("scores", classes).alias("scores")
    )


def compute_model_scores(
    views: DataFrame, activation: str = "sigmoid", classes: int = NUM_CLASSES
) -> DataFrame:
    """Average ``scores`` per list row and model, weighting folds equally regardless of their view counts.

    ``views`` has one row per view, so each list row's group is small and one shuffle on ``list_row`` serves every
    aggregation level.
    """
    return _average_scores(
        compute_fold_scores(views.repartition("list_row"), activation, classes),
        ["list_row", "model"],
        classes,
    )


def ensemble_scores(
    views: DataFrame, activation: str = "sigmoid", classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute ``models``, ``views``, ``scores`` and ``predicted`` per list row, weighting available models equally."""
    model_scores = compute_model_scores(views, activation, classes)
    return with_predicted(
        _average_scores(model_scores, ["list_row"], classes, "int(count(*)) AS models")
    )


def find_missing_views(
    file_list: DataFrame,
    view_logits: DataFrame,
    members: DataFrame,
    views: int = NUM_TTA_VIEWS,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Return the views with no valid output yet, for each list row and each (model, fold) pair in ``members``."""
    member_keys = _collect_members(members, "model", "fold")
    models, folds = ([member[i] for member in member_keys] for i in range(2))
    pairs = F.arrays_zip(
        F.lit(models).cast("array<string>"), F.lit(folds).cast("array<int>")
    )
    by_member = file_list.select("*", F.inline(pairs).alias("model", "fold"))
    expected = by_member.selectExpr(
        "*", f"explode(sequence(0, {views - 1})) AS view_no"
    )
    # Only failed attempts keep their ID, so successful attempts deduplicate to a single row.
    failed_id = F.when(~is_finite_vector("logits", classes), F.col("score_id")).alias(
        "failed_id"
    )
    attempts = view_logits.select(*VIEW_KEY, failed_id).distinct().groupBy(*VIEW_KEY)
    attempts = attempts.agg(
        F.expr("count(failed_id) AS failures"), F.expr("any(failed_id IS NULL) AS done")
    )
    missing = expected.join(attempts, list(VIEW_KEY), "left").filter("done IS NOT TRUE")
    return missing.selectExpr(
        *expected.columns,
        "ifnull(failures, 0) AS failed_attempts",
        "if(failures > 0, 'invalid', 'absent') AS reason",
    )


def approx_top_fraction_thresholds(
    view_logits: DataFrame,
    one_in_n: int = 10,
    accuracy: int = 4000,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Estimate the cutoff for the top 1/``one_in_n`` of logits per model and class, with rank error 1/``accuracy``."""
    outputs = get_valid_outputs(view_logits, ["score_id", "model"], classes)
    thresholds = vector_of(
        f"0 - percentile_approx(-{e}, 1D / {one_in_n}, {accuracy})"
        for e in entries("logits", classes)
    )
    per_model = outputs.groupBy("model").agg(
        F.expr("count(*) AS outputs"), thresholds.alias("thresholds")
    )
    per_class = per_model.selectExpr(
        "model", "outputs", "posexplode(thresholds) AS (label, threshold)"
    )
    return per_class.selectExpr(
        "model",
        "label",
        "outputs",
        f"(outputs + {one_in_n - 1}) div {one_in_n} AS n",
        "threshold",
    )


def _group_member_scores(scores: DataFrame, *key: str) -> DataFrame:
    """Collect each key's remaining columns into a ``members`` array with one struct per model, sorted by model."""
    member = F.struct("model", *scores.drop("model", *key).columns)
    return scores.groupBy(*key).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def member_agreement(view_logits: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Compute the prediction agreement rate and mean absolute score difference for each pair of models.

    A list row's models are already co-located, so they are paired locally and each task shuffles one partial aggregate
    per pair.
    """
    predictions = with_predicted(
        compute_model_scores(get_latest_views(view_logits, classes), classes=classes)
    ).drop("views")
    exploded = _group_member_scores(predictions, "list_row").selectExpr(
        "members", "posexplode(members) AS (place, a)"
    )
    pairs = exploded.selectExpr(
        "a", "explode(slice(members, place + 2, size(members))) AS b"
    )
    abs_diffs = (
        f"abs({x} - {y})"
        for x, y in zip(entries("a.scores", classes), entries("b.scores", classes))
    )
    agg_exprs = (
        "count(*) AS shared_rows",
        "count_if(a.predicted = b.predicted) AS agreeing",
        "count_if(a.predicted = b.predicted) / count(*) AS agreement",
        f"avg{sum_sql(abs_diffs)} / {classes} AS mean_gap",
    )
    return pairs.groupBy(
        F.expr("a.model AS model_a"), F.expr("b.model AS model_b")
    ).agg(*map(F.expr, agg_exprs))


def compute_subset_metrics(
    held_out: DataFrame, classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute held-out accuracy and macro-F1 for ensembles of one, two, all but one, and all of the models.

    Each subset is evaluated on the samples that all of its models scored.
    """
    held_out = materialise(held_out.select("row_id", "label", "model", "scores"))
    num_models = held_out.select("model").distinct().count()
    by_model = held_out.groupBy("row_id", "label", "model").agg(
        mean_vector("scores", classes).alias("scores")
    )
    # Each subset is an array of indices into the models that scored the sample.
    indexed = _group_member_scores(by_model, "row_id", "label").selectExpr(
        "*", "sequence(0, size(members) - 1) AS everyone"
    )
    candidates_sql = """concat(
        transform(everyone, a -> array(a)),
        flatten(transform(everyone, a -> transform(slice(everyone, a + 2, size(everyone)), b -> array(a, b)))),
        transform(everyone, a -> array_remove(everyone, a)),
        array(everyone))"""
    subsets_sql = f"filter({candidates_sql}, places -> size(places) IN (1, 2, {max(num_models - 1, 1)}, {num_models}))"
    by_subset = indexed.selectExpr(
        "label", "members", f"explode(array_distinct({subsets_sql})) AS places"
    )
    # The sum has the same argmax as the mean.
    sums = (
        f"aggregate(places, 0D, (so_far, at) -> so_far + members[at].scores[{k}])"
        for k in range(classes)
    )
    model_names = F.expr("transform(places, at -> members[at].model) AS names")
    grouped = with_predicted(
        by_subset.select("label", model_names, vector_of(sums).alias("scores"))
    ).groupBy("names")
    return grouped.agg(*metrics.class_count_aggregates(classes)).select(
        F.array_join("names", "+").alias("members"),
        "samples",
        metrics.accuracy(classes),
        metrics.macro_f1(classes),
    )
