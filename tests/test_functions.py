"""Test formulas with temperatures and class counts that the named queries do not cover."""

import math
import posixpath
from itertools import product

import numpy as np
import pytest

from pixelfold.functions import losses, vectors
from pixelfold.functions.names import join_path
from pixelfold.operators import tempered
from pixelfold.operators.predictions import with_class_names
from pixelfold.queries import losses as queries
from pixelfold.runtime import create_local_frame
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, run_sql


def exp_t(u, t):
    return np.exp(u) if t == 1 else np.maximum(0, 1 + (1 - t) * u) ** (1 / (1 - t))


def exact_normaliser(logits, t):
    low = logits.max(axis=-1, keepdims=True)
    high = low + 1000
    for _ in range(200):
        middle = (low + high) / 2
        too_high = exp_t(logits - middle, t).sum(axis=-1, keepdims=True) < 1
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return low


def make_random_outputs(spark, classes, num_rows=3000):
    rng = np.random.default_rng(classes)
    logits = rng.normal(size=(num_rows, classes)) * 10 ** rng.uniform(
        -3, 3.5, (num_rows, 1)
    )
    rows = [(i, i % classes, values) for i, values in enumerate(logits.tolist())]
    return (
        create_local_frame(spark, rows, "id INT, label INT, logits ARRAY<DOUBLE>"),
        logits,
    )


def test_converged_probabilities_sum_to_one(spark, data_dir):
    outputs = run_sql(
        f"SELECT run_id, epoch, row_id, z FROM ({queries.USABLE_OUTPUTS_SQL})", data_dir
    )[1]
    logits = np.array([row[3] for row in outputs])
    expected = []
    for t in (0.5, 1.2):
        normalisers = exact_normaliser(logits, t)
        probs = exp_t(logits - normalisers, t).tolist()
        expected += [
            (*row[:3], t, float(n), p)
            for row, (n,), p in zip(outputs, normalisers, probs)
        ]
    rows = collect_rows(queries.tempered_softmax_converged(spark, data_dir))
    assert_same_rows(rows, expected, 1e-10)
    assert max(abs(sum(row[-1]) - 1) for row in rows) < 1e-12


@pytest.mark.parametrize(
    ("t", "classes"),
    [(0.2, 5), (0.5, 5), (0.8, 2), (1, 3), (1.2, 5), (1.5, 12), (4, 5)],
)
def test_normaliser_converges_across_temperatures_and_scales(spark, t, classes):
    outputs_df, logits = make_random_outputs(spark, classes)
    rows = sorted(
        tempered.with_tempered_softmax(outputs_df, t, None, classes).collect()
    )
    assert np.allclose(
        [row.probs for row in rows],
        exp_t(logits - exact_normaliser(logits, t), t),
        rtol=0,
        atol=1e-10,
    )


@pytest.mark.parametrize("classes", [2, 7])
def test_bi_tempered_loss_matches_closed_form_special_cases(spark, classes):
    outputs_df, _ = make_random_outputs(spark, classes, 300)
    outputs_df = outputs_df.filter(
        "array_max(logits) - array_min(logits) < 500"
    ).withColumns(
        {
            "log_probs": vectors.log_softmax("logits", classes),
            "target": vectors.one_hot("label", classes),
        }
    )
    entropy = -0.7 * math.log(0.7) - 0.3 * math.log(0.3 / (classes - 1))
    special_cases = [
        ({"t1": 0.6}, losses.bounded_logistic_loss("log_probs", "label", 0.6, classes)),
        ({"t1": 1}, losses.cross_entropy("log_probs", "label")),
        (
            {"t1": 1, "smoothing": 0.3},
            losses.label_smoothing("log_probs", "label", 0.3, classes) - entropy,
        ),
    ]
    for options, closed_form in special_cases:
        losses_df = tempered.with_bi_tempered_loss(
            outputs_df, "target", classes=classes, **options
        )
        actual, expected = np.array(losses_df.select("loss", closed_form).collect()).T
        assert np.allclose(actual, expected, atol=1e-8)


def test_symmetric_cross_entropy_applies_term_weights(spark):
    logits = [0.5, -1.0, 2.0, 0.0, -30.0]
    outputs_df = create_local_frame(
        spark, [(1, logits)], "label INT, logits ARRAY<DOUBLE>"
    )
    weighted_loss = losses.symmetric_cross_entropy(
        "log_probs", "label", alpha=0.1, beta=2
    )
    ce_loss, sce_loss = (brute_force.loss(name, logits, 1) for name in ("CE", "SCE"))
    actual = (
        outputs_df.withColumn("log_probs", vectors.log_softmax("logits"))
        .select(weighted_loss)
        .first()[0]
    )
    assert actual == pytest.approx(0.1 * ce_loss + 2 * (sce_loss - ce_loss))


def test_rejects_unknown_loss_and_activation_names(spark):
    with pytest.raises(ValueError, match="unknown loss"):
        losses.named_loss("Focal", "log_probs", "label")
    with pytest.raises(ValueError, match="unknown activation"):
        vectors.class_scores("logits", "tanh")


def test_join_path_matches_posixpath(spark):
    parts = list(product(["", "a", "a/", "/", "/b", " /c", None], repeat=2))
    paths_df = create_local_frame(spark, parts, "folder STRING, name STRING").select(
        "*", join_path("/root", "folder", "name")
    )
    for *segments, path in paths_df.collect():
        assert path == (
            None if None in segments else posixpath.join("/root", *segments)
        )


def test_with_class_names_rejects_duplicate_labels(spark):
    class_names_df = create_local_frame(
        spark, [(1, "a"), (1, "b")], "label INT, class_name STRING"
    )
    with pytest.raises(ValueError, match="more than once"):
        with_class_names(spark.range(1).selectExpr("1 AS predicted"), class_names_df)
