"""Test losses, scores and validation reports for large class counts against NumPy, using synthetic outputs."""

import math
import re
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelfold.defaults import LOSSES
from pixelfold.functions import losses, vectors
from pixelfold.operators import evaluation, logits
from pixelfold.operators.predictions import with_class_names, with_scores
from pixelfold.plans.validation import epoch_metrics, validate_epochs
from pixelfold.queries.catalog import QUERIES
from pixelfold.runtime import create_local_frame, materialise, run_concurrently
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows

WIDTH, SMOOTHING = 1000, 0.3
OUTPUTS_SCHEMA = "run_id BIGINT, epoch INT, row_id BIGINT, sample_no BIGINT, label INT, logits ARRAY<DOUBLE>"
RUNS_SCHEMA = "run_id BIGINT, experiment STRING, first_loss STRING, second_loss STRING, switch_epoch INT, smoothing DOUBLE"


@pytest.fixture(scope="module")
def runs(spark):
    return create_local_frame(
        spark,
        [
            (run_id, "wide", name, None, None, SMOOTHING)
            for run_id, name in enumerate(LOSSES)
        ],
        RUNS_SCHEMA,
    )


@pytest.fixture(scope="module")
def sample():
    """Return labels (about a third in the last class) and logits that predict most of them correctly."""
    rng = np.random.default_rng(0)
    labels = np.where(rng.random(75) < 1 / 3, WIDTH - 1, rng.integers(0, WIDTH, 75))
    logit_matrix = rng.random((75, WIDTH))
    logit_matrix[np.arange(75), labels] += 9 * (rng.random(75) < 0.6)
    return labels.tolist(), logit_matrix + 2000


def reference_loss(loss_name, row_logits, label):
    if loss_name != "Label":
        return brute_force.loss(loss_name, row_logits, label)
    target = np.where(np.arange(WIDTH) == label, 1 - SMOOTHING, SMOOTHING / (WIDTH - 1))
    return -target @ np.log(brute_force.softmax(row_logits))


def test_validates_epochs_with_1000_classes_for_every_loss(
    spark, runs, sample, results
):
    labels, logit_matrix = sample
    valid_rows = [
        (run_id, 0, i, i, labels[i], logit_matrix[i].tolist())
        for run_id in range(4)
        for i in range(len(labels))
    ]
    invalid_rows = [
        (0, None),
        (0, [0.0] * (WIDTH - 1)),
        (0, [math.nan] * WIDTH),
        (0, [None] * WIDTH),
        (WIDTH, [0.0] * WIDTH),
    ]
    rows = (
        valid_rows
        + valid_rows[:9]
        + [(0, 0, -1 - i, 0, *row) for i, row in enumerate(invalid_rows)]
    )
    actual_df = validate_epochs(
        materialise(create_local_frame(spark, rows, OUTPUTS_SCHEMA)),
        runs,
        results,
        classes=WIDTH,
    )

    predictions = logit_matrix.argmax(axis=1).tolist()
    expected = []
    metrics = fmean(a == b for a, b in zip(labels, predictions)), brute_force.macro_f1(
        labels, predictions
    )
    for run_id, name in enumerate(LOSSES):
        sample_losses = [
            reference_loss(name, row_logits, label)
            for row_logits, label in zip(logit_matrix, labels)
        ]
        expected.append(
            (
                run_id,
                0,
                75,
                name,
                fmean(fmean(sample_losses[i : i + 32]) for i in (0, 32, 64)),
                *metrics,
            )
        )
    assert_same_rows(collect_rows(actual_df), expected)
    assert (
        sorted(row.reason for row in results.read("quarantine").collect())
        == ["bad_label"] + ["bad_logits"] * 4
    )


@pytest.mark.parametrize("activation", ["sigmoid", "softmax"])
def test_adds_scores_and_class_names_for_1000_classes(spark, sample, activation):
    row_logits = sample[1][0] - 2000
    outputs_df = create_local_frame(
        spark,
        [(0, row_logits.tolist()), (1, None)],
        "list_row INT, logits ARRAY<DOUBLE>",
    )
    class_names_df = spark.range(WIDTH).selectExpr(
        "int(id) AS label", "'kind ' || id AS class_name"
    )
    actual_df = with_class_names(
        with_scores(outputs_df, activation, WIDTH), class_names_df, WIDTH
    )
    scores = getattr(brute_force, activation)(row_logits).tolist()
    predicted = int(row_logits.argmax())
    assert_same_rows(
        collect_rows(actual_df),
        [(0, scores, predicted, f"kind {predicted}"), (1, None, None, None)],
    )


def test_report_plan_size_is_independent_of_class_count(spark, runs):
    outputs_df = materialise(
        create_local_frame(spark, [(0, 0, 0, 0, 0, [0.0])], OUTPUTS_SCHEMA)
    )

    def get_plan_sizes(num_classes):
        labelled_df = logits.get_labelled_outputs(outputs_df, num_classes)
        reports = (
            epoch_metrics(outputs_df, runs, classes=num_classes),
            evaluation.class_report(labelled_df, num_classes),
            evaluation.compare_losses(labelled_df, classes=num_classes),
            evaluation.cross_validation_summary(labelled_df, runs, num_classes),
        )
        return [
            len(
                re.findall(
                    r"\(", report._jdf.queryExecution().optimizedPlan().toString()
                )
            )
            for report in reports
        ]

    assert get_plan_sizes(vectors.SPELT_CLASSES + 1) == get_plan_sizes(100_000)


def test_looped_and_unrolled_expressions_match_exactly(spark, monkeypatch):
    logits_expr = (
        "transform(sequence(1, 5), k -> float(pow(id, 2) * sin(id * k))) AS logits"
    )
    outputs_df = materialise(
        spark.range(60).selectExpr("id", "int(id % 5) AS label", logits_expr)
    )

    def collect_scores_and_losses():
        score_cols = (
            function("logits")
            for function in (vectors.softmax, vectors.sigmoid, vectors.is_share_vector)
        )
        loss_cols = (losses.named_loss(name, "log_probs", "label") for name in LOSSES)
        scored_df = outputs_df.withColumn("log_probs", vectors.log_softmax("logits"))
        return sorted(
            scored_df.select(
                "*", *score_cols, vectors.one_hot("label", 5, 0.1), F.array(*loss_cols)
            ).collect()
        )

    unrolled_rows = collect_scores_and_losses()
    monkeypatch.setattr(vectors, "SPELT_CLASSES", 0)
    assert collect_scores_and_losses() == unrolled_rows


def test_reports_match_with_and_without_class_unrolling(spark, odd_dir, monkeypatch):
    query_names = (
        "validate_epochs",
        "per_class_f1",
        "select_checkpoints",
        "cv_summary",
        "out_of_fold_predictions",
    )
    report_jobs = [
        lambda name=name: collect_rows(QUERIES[name](spark, odd_dir))
        for name in query_names
    ]
    unrolled_results = run_concurrently(spark, *report_jobs)
    for module in (vectors, evaluation, logits):
        monkeypatch.setattr(module, "SPELT_CLASSES", 0)
    for actual, expected in zip(
        run_concurrently(spark, *report_jobs), unrolled_results, strict=True
    ):
        assert expected
        assert_same_rows(actual, expected)


def test_epoch_metrics_scans_wide_logits_once(spark, runs, sample, rows_scanned):
    rows = [
        (i % 4, 0, i, i, label, row_logits.tolist())
        for i, (label, row_logits) in enumerate(zip(*sample))
    ]
    outputs_df = materialise(create_local_frame(spark, rows, OUTPUTS_SCHEMA))
    assert rows_scanned(
        lambda: epoch_metrics(outputs_df, runs, classes=WIDTH).collect(), "logits"
    ) == [len(rows)]


def test_vectorized_losses_match_column_expressions_including_nulls(spark, sample):
    names = (*LOSSES, "Focal", None)
    ratios = (SMOOTHING, None)
    logit_matrix = (sample[1][0].tolist(), [-1e300, 1e300] * 500)
    rows = [
        (name, ratio, row_logits, label)
        for name in names
        for ratio in ratios
        for row_logits in logit_matrix
        for label in (0, 999)
    ]
    outputs_df = create_local_frame(
        spark, rows, "name STRING, ratio DOUBLE, logits ARRAY<DOUBLE>, label INT"
    )
    losses_df = logits.with_predictions(outputs_df, WIDTH).select(
        losses.vectorized_loss_by_name_column(
            "name", "logits", "label", "ratio", WIDTH
        ),
        losses.loss_by_name_column("name", "log_probs", "label", "ratio", WIDTH),
    )
    actual, expected = zip(*losses_df.collect())
    assert actual.count(None) == expected.count(None) == 20
    assert np.array(actual, float) == pytest.approx(
        np.array(expected, float), rel=1e-12, nan_ok=True
    )
