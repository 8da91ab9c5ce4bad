"""Probability and loss queries over the stored validation outputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES
from pixelfold.functions import losses
from pixelfold.functions.tempered import escort, exp_t, log_t
from pixelfold.functions.vectors import (
    entries,
    is_valid_label,
    is_share_vector,
    log_softmax,
    one_hot,
    softmax,
    vector_of,
)
from pixelfold.operators import evaluation, tempered
from pixelfold.operators.logits import (
    VALIDATED_SAMPLE,
    deduplicate_vectors,
    get_labelled_outputs,
    logit_checks,
    select_distinct_sample_metrics,
    get_valid_outputs,
)
from pixelfold.operators.rows import accepted
from pixelfold.plans import validation
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables

HEAVY_TAIL, FINITE_SUPPORT = 1.2, 0.5
POSITIVE_CLASS = NUM_CLASSES - 1

FINITE_LOGITS_SQL = "len(logits) = 5 AND len([x FOR x IN logits IF isfinite(x)]) = 5"

# z: logits, u: logits minus their maximum, lp: log-probabilities, p: probabilities.
USABLE_OUTPUTS_SQL = f"""
WITH usable AS (SELECT DISTINCT *, logits::DOUBLE[] AS z FROM valid_logits WHERE {FINITE_LOGITS_SQL}),
shifted AS (SELECT *, list_max(z) AS m, [x - list_max(z) FOR x IN z] AS u FROM usable),
summed AS (SELECT *, list_sum([exp(x) FOR x IN u]) AS mass FROM shifted)
SELECT *, [x - ln(mass) FOR x IN u] AS lp, [exp(x) / mass FOR x IN u] AS p, list_position(z, m) - 1 AS predicted,
       coalesce(len(soft_label) = 5 AND len([x FOR x IN soft_label IF x BETWEEN 0 AND 1]) = 5, false) AS soft
FROM summed
"""

LABELLED_OUTPUTS_SQL = f"""
SELECT *, -lp[label + 1] AS ce, lp[label + 1] - list_sum(lp) AS others_ce,
       ln(10000) * list_sum([greatest(p[k + 1], 1e-7) FOR k IN range(5) IF k <> label]) AS rce,
       (pow(1 + 1e-10, 0.8) - pow(p[label + 1], 0.8)) / 0.8 + (list_sum([pow(x, 1.8) FOR x IN p]) - 1) / 1.8 AS btll
FROM ({USABLE_OUTPUTS_SQL}) WHERE label BETWEEN 0 AND 4
"""

# Bi-tempered loss (t1 = 0.2) of the probabilities q against the target y.
DIVERGENCE_SQL = """list_sum([
    y[k] * (pow(y[k] + 1e-10, 0.8) - 1) / 0.8 - y[k] * (pow(q[k], 0.8) - 1) / 0.8
    - pow(y[k], 1.8) / 1.8 + pow(q[k], 1.8) / 1.8
    FOR k IN range(1, len(y) + 1)
])"""


def _read_valid_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_outputs(read_table(spark, data_dir, "valid_logits"))


def _read_labelled_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_outputs(read_table(spark, data_dir, "valid_logits"))


def _read_outputs_with_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid outputs and add ``votes``: the soft label if valid (flagged by ``soft``), else the one-hot label."""
    outputs = accepted(read_table(spark, data_dir, "valid_logits"), logit_checks())
    labelled = outputs.withColumn("soft", is_share_vector("soft_label")).filter(
        F.col("soft") | is_valid_label("label")
    )
    votes = (
        F.when(F.col("soft"), F.col("soft_label"))
        .otherwise(one_hot("label"))
        .alias("votes")
    )
    return deduplicate_vectors(
        labelled.select(*VALIDATED_SAMPLE, "soft", votes, "logits"), ["votes", "logits"]
    )


def softmax_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numerically stable class probabilities and log-probabilities."""
    prob_cols = softmax("logits").alias("probs"), log_softmax("logits").alias(
        "log_probs"
    )
    return _read_valid_outputs(spark, data_dir).select(*VALIDATED_SAMPLE, *prob_cols)


SOFTMAX_PROBS_SQL = f"SELECT run_id, epoch, row_id, p AS probs, lp AS log_probs FROM ({USABLE_OUTPUTS_SQL})"


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation sample's cross-entropy, predicted class and whether the prediction is correct."""
    loss = losses.cross_entropy("log_probs", "label").alias("loss")
    return select_distinct_sample_metrics(
        _read_labelled_outputs(spark, data_dir),
        loss,
        "predicted",
        F.expr("predicted = label AS correct"),
    )


CROSS_ENTROPY_LOSS_SQL = f"""
SELECT run_id, epoch, row_id, ce AS loss, predicted, predicted = label AS correct FROM ({LABELLED_OUTPUTS_SQL})
"""


def symmetric_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation sample's symmetric cross-entropy and its forward and reverse terms."""
    return select_distinct_sample_metrics(
        _read_labelled_outputs(spark, data_dir),
        losses.cross_entropy("log_probs", "label").alias("ce"),
        losses.reverse_cross_entropy("log_probs", "label").alias("rce"),
        losses.symmetric_cross_entropy("log_probs", "label").alias("loss"),
    )


SYMMETRIC_CROSS_ENTROPY_SQL = f"SELECT run_id, epoch, row_id, ce, rce, ce + rce AS loss FROM ({LABELLED_OUTPUTS_SQL})"


def label_smoothing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation sample's label-smoothing loss at the ensemble members' ratios (10%, 12% and 40%)."""
    loss_cols = (
        losses.label_smoothing("log_probs", "label", pct / 100).alias(f"loss_{pct}")
        for pct in (10, 12, 40)
    )
    return select_distinct_sample_metrics(
        _read_labelled_outputs(spark, data_dir), *loss_cols
    )


LABEL_SMOOTHING_LOSS_SQL = f"""
SELECT run_id, epoch, row_id, 0.9 * ce + 0.025 * others_ce AS loss_10, 0.88 * ce + 0.03 * others_ce AS loss_12,
       0.6 * ce + 0.1 * others_ce AS loss_40
FROM ({LABELLED_OUTPUTS_SQL})
"""


def phase_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each validation sample's loss using the loss function active for its run and epoch."""
    tables = read_tables(spark, data_dir, "valid_logits", "train_runs")
    return validation.compute_sample_losses(*tables, ResultStore(spark, output_dir))


PHASE_LOSS_SQL = f"""
SELECT run_id, epoch, row_id, if(epoch >= switch_epoch, second_loss, first_loss) AS loss_name,
       CASE loss_name WHEN 'CE' THEN ce WHEN 'Label' THEN (1 - smoothing) * ce + smoothing / 4 * others_ce
                      WHEN 'SCE' THEN ce + rce WHEN 'BTLL' THEN btll END AS loss
FROM ({LABELLED_OUTPUTS_SQL}) JOIN train_runs USING (run_id)
"""


def loss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and average all four losses per run and epoch, to compare runs trained with different loss functions."""
    return evaluation.compare_losses(_read_labelled_outputs(spark, data_dir))


LOSS_COMPARISON_SQL = f"""
WITH every_loss AS (
    SELECT run_id, epoch, unnest(['CE', 'Label', 'SCE', 'BTLL']) AS loss_name,
           unnest([ce, 0.6 * ce + 0.1 * others_ce, ce + rce, btll]) AS loss
    FROM ({LABELLED_OUTPUTS_SQL})
)
SELECT run_id, epoch, loss_name, count(*) AS samples, sum(loss) AS loss_sum, avg(loss) AS loss_mean
FROM every_loss GROUP BY ALL
"""


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each epoch's per-sample cross-entropy, which the mean does not show."""
    return evaluation.loss_quantiles(_read_labelled_outputs(spark, data_dir))


def tempered_log_exp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tempered exponential of max-shifted logits and the tempered logarithm of absolute logits."""
    logits = entries("logits", NUM_CLASSES)
    outputs = _read_valid_outputs(spark, data_dir)
    temperature_dfs = (
        outputs.select(
            *VALIDATED_SAMPLE,
            F.lit(t).alias("t"),
            vector_of(
                exp_t(f"{logit} - array_max(logits)", t) for logit in logits
            ).alias("exp_values"),
            vector_of(log_t(f"abs({logit}) + 1e-10D", t) for logit in logits).alias(
                "log_values"
            ),
        )
        for t in (0.2, 1.0, HEAVY_TAIL)
    )
    return reduce(DataFrame.union, temperature_dfs)


TEMPERED_LOG_EXP_SQL = f"""
SELECT run_id, epoch, row_id, t,
       [if(t = 1, exp(x), pow(greatest(0, 1 + (1 - t) * x), 1 / (1 - t))) FOR x IN u] AS exp_values,
       [if(t = 1, ln(abs(x) + 1e-10), (pow(abs(x) + 1e-10, 1 - t) - 1) / (1 - t)) FOR x IN z] AS log_values
FROM (SELECT *, unnest([0.2, 1.0, 1.2]::DOUBLE[]) AS t FROM ({USABLE_OUTPUTS_SQL}))
"""


def tempered_softmax_heavy_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heavy-tailed tempered softmax (t = 1.2), using five fixed-point iterations for the normaliser."""
    return tempered.with_tempered_softmax(
        _read_valid_outputs(spark, data_dir), HEAVY_TAIL
    ).drop("logits")


# Adds the normaliser and the probabilities q at temperature 1.2 to a table named logit_rows.
FIXED_POINT_SQL = """
SELECT *, [pow(1 - 0.2 * (x - normaliser), -5) FOR x IN z] AS q FROM (
    SELECT *, list_max(z) + (pow(estimate, 0.2) - 1) / 0.2 AS normaliser FROM (
        SELECT *, list_reduce([1, 1, 1, 1, 1, 1, 1]::DOUBLE[], lambda previous, step:
                      list_sum([pow(1 - 0.2 * (x - list_max(z)) * pow(previous, -0.2), -5) FOR x IN z])) AS estimate
        FROM logit_rows
    )
)
"""

TEMPERED_SOFTMAX_HEAVY_TAIL_SQL = f"""
WITH logit_rows AS ({USABLE_OUTPUTS_SQL}) SELECT run_id, epoch, row_id, normaliser, q AS probs FROM ({FIXED_POINT_SQL})
"""


def tempered_softmax_finite_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the finite-support tempered softmax (t = 0.5), using five bisection steps for the normaliser.

    Probabilities can be exactly zero.
    """
    return tempered.with_tempered_softmax(
        _read_valid_outputs(spark, data_dir), FINITE_SUPPORT
    ).drop("logits")


TEMPERED_SOFTMAX_FINITE_SUPPORT_SQL = f"""
WITH counted AS (SELECT *, len([x FOR x IN u IF x > -2])::INT AS effective_classes FROM ({USABLE_OUTPUTS_SQL})),
halved AS (
    SELECT *, m + list_avg(list_reduce(
        [[0, 2 - 2 * sqrt(1 / effective_classes)] FOR step IN range(6)],
        lambda ends, step: if(list_sum([pow(greatest(0, 1 + (x - list_avg(ends)) / 2), 2) FOR x IN u]) < 1,
                              [ends[1], list_avg(ends)], [list_avg(ends), ends[2]])
    )) AS normaliser
    FROM counted
)
SELECT run_id, epoch, row_id, effective_classes, normaliser,
       [pow(greatest(0, 1 + (x - normaliser) / 2), 2) FOR x IN z] AS probs
FROM halved
"""


def tempered_softmax_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tempered softmax (t = 0.5 and 1.2), iterating to convergence so the probabilities sum to one."""
    outputs = _read_valid_outputs(spark, data_dir)
    finite_support_df, heavy_tail_df = (
        tempered.with_tempered_softmax(outputs.withColumn("t", F.lit(t)), t, steps=None)
        for t in (FINITE_SUPPORT, HEAVY_TAIL)
    )
    return finite_support_df.unionByName(heavy_tail_df).drop("logits")


def escort_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the escort distribution (t = 1.2), the gradient of the normaliser with respect to the logits."""
    outputs = tempered.with_tempered_softmax(
        _read_valid_outputs(spark, data_dir), HEAVY_TAIL
    )
    return outputs.select(
        *VALIDATED_SAMPLE, escort("probs", HEAVY_TAIL).alias("escort")
    )


ESCORT_PROBS_SQL = f"""
SELECT run_id, epoch, row_id, [pow(x, 1.2) / list_sum([pow(other, 1.2) FOR other IN probs]) FOR x IN probs] AS escort
FROM ({TEMPERED_SOFTMAX_HEAVY_TAIL_SQL})
"""


def tempered_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heavy-tailed tempered sigmoid and the standard sigmoid of the last class's logit."""
    logit = f"logits[{POSITIVE_CLASS}]"
    outputs = tempered.with_tempered_sigmoid(
        _read_valid_outputs(spark, data_dir), logit, HEAVY_TAIL
    )
    return outputs.selectExpr(
        *VALIDATED_SAMPLE, "prob", f"1 / (1 + exp(-{logit})) AS plain_prob"
    )


TEMPERED_SIGMOID_SQL = f"""
WITH logit_rows AS (SELECT * REPLACE ([z[5], 0] AS z) FROM ({USABLE_OUTPUTS_SQL}))
SELECT run_id, epoch, row_id, q[1] AS prob, 1 / (1 + exp(-z[1])) AS plain_prob FROM ({FIXED_POINT_SQL})
"""


def bi_tempered_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation sample's bounded bi-tempered loss (t1 = 0.2, t2 = 1)."""
    return select_distinct_sample_metrics(
        _read_labelled_outputs(spark, data_dir),
        losses.bounded_logistic_loss("log_probs", "label").alias("loss"),
    )


BI_TEMPERED_LOSS_SQL = f"""
SELECT run_id, epoch, row_id, {DIVERGENCE_SQL} AS loss
FROM (SELECT *, p AS q, [(k = label)::DOUBLE FOR k IN range(5)] AS y FROM ({LABELLED_OUTPUTS_SQL}))
"""


def bi_tempered_soft_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bi-tempered loss (t1 = 0.2, t2 = 1.2) against the soft labels, with label smoothing of 0.1."""
    scored = tempered.with_bi_tempered_loss(
        _read_outputs_with_votes(spark, data_dir), "votes", t2=HEAVY_TAIL, smoothing=0.1
    )
    return scored.select(*VALIDATED_SAMPLE, "soft", "loss")


VOTED_OUTPUTS_SQL = f"""
SELECT *, if(soft, soft_label::DOUBLE[], [(k = label)::DOUBLE FOR k IN range(5)]) AS votes
FROM ({USABLE_OUTPUTS_SQL}) WHERE soft OR label BETWEEN 0 AND 4
"""

BI_TEMPERED_SOFT_TARGETS_SQL = f"""
WITH logit_rows AS (SELECT *, [0.875 * x + 0.025 FOR x IN votes] AS y FROM ({VOTED_OUTPUTS_SQL}))
SELECT run_id, epoch, row_id, soft, {DIVERGENCE_SQL} AS loss FROM ({FIXED_POINT_SQL})
"""


def bi_tempered_binary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest bi-tempered loss for the last class, using its annotator vote share as the target."""
    outputs = _read_outputs_with_votes(spark, data_dir).selectExpr(
        "*", f"votes[{POSITIVE_CLASS}] AS target"
    )
    scored = tempered.with_binary_bi_tempered_loss(
        outputs, f"logits[{POSITIVE_CLASS}]", "target"
    )
    return scored.select(*VALIDATED_SAMPLE, "target", "loss")


BI_TEMPERED_BINARY_LOSS_SQL = f"""
SELECT run_id, epoch, row_id, y[1] AS target, {DIVERGENCE_SQL} AS loss FROM (
    SELECT *, [votes[5], 1 - votes[5]] AS y, [1 / (1 + exp(-z[5])), 1 - 1 / (1 + exp(-z[5]))] AS q
    FROM ({VOTED_OUTPUTS_SQL})
)
"""
