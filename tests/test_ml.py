"""Test the Spark ML linear head and macro-F1 evaluator against exact minimisers and Spark's LogisticRegression."""

import json
import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from pixelfold.ml import LinearHead, LinearHeadModel, MacroF1Evaluator
from pixelfold.plans.heads import tune_and_refit
from pixelfold.queries.training import HEAD_CANDIDATES, tune_and_refit_head
from pixelfold.runtime import create_local_frame, materialise
from pixelfold.sources.tables import read_tables
from tests import brute_force


def exact_minimiser(inputs, labels, smoothing, weight_decay):
    """Return the optimal head weights using Newton's method with the exact Hessian and a step size of 0.5."""
    targets = np.where(np.eye(5)[labels], 1 - smoothing, smoothing / 4)
    weights = np.zeros((5, 17))
    penalty = np.r_[np.full(16, weight_decay), 0]
    for _ in range(40):
        probs = brute_force.softmax(inputs @ weights.T)
        gradient = (probs - targets).T @ inputs / len(inputs) + penalty * weights
        blocks = [
            [
                inputs.T * probs[:, a] * ((a == b) - probs[:, b]) @ inputs
                for b in range(5)
            ]
            for a in range(5)
        ]
        hessian = np.block(blocks) / len(inputs) + np.diag(np.tile(penalty, 5) + 1e-12)
        weights -= np.linalg.solve(hessian, gradient.ravel()).reshape(5, 17) / 2
    assert abs(gradient).max() < 1e-9
    return weights


def test_tuned_head_and_candidate_scores_match_exact_minimisers(
    spark, small_dir, results
):
    rows = tune_and_refit_head(spark, small_dir, results.path).collect()
    _, labels, inputs = brute_force.load_feature_samples(small_dir)
    folds = np.array(brute_force.folds(labels.tolist()))
    pooled = brute_force.pooled_features(small_dir)

    def compute_validation_f1(val_mask, candidate):
        weights = exact_minimiser(inputs[~val_mask], labels[~val_mask], *candidate)
        return brute_force.macro_f1(
            labels[val_mask], (inputs[val_mask] @ weights.T).argmax(axis=1)
        )

    expected_f1 = [
        fmean(compute_validation_f1(folds == fold, candidate) for fold in range(5))
        for candidate in HEAD_CANDIDATES
    ]
    ((*f1_scores, smoothing, weight_decay),) = {
        (*row.candidate_f1, row.smoothing, row.weight_decay) for row in rows
    }
    assert (
        f1_scores == pytest.approx(expected_f1, abs=1e-9)
        and (smoothing, weight_decay) == HEAD_CANDIDATES[np.argmax(f1_scores)]
    )
    weights = exact_minimiser(inputs, labels, smoothing, weight_decay)
    assert sorted(row.image_id for row in rows) == sorted(pooled)
    for row in rows:
        assert np.allclose(
            row.probs,
            brute_force.softmax(weights @ [*pooled[row.image_id], 1]),
            atol=1e-3,
        )
        assert row.predicted == np.argmax(row.probs)

    report = sorted(results.read("candidates").collect())
    assert [tuple(json.loads(row.settings).values()) for row in report] == list(
        HEAD_CANDIDATES
    )
    assert [row.macro_f1 for row in report] == f1_scores
    assert [row.chosen for row in report] == [
        i == np.argmax(f1_scores) for i in range(4)
    ]
    assert (
        LinearHeadModel.load(results.table("model").paths()[0]).getOrDefault(
            "weightDecay"
        )
        == weight_decay
    )


@pytest.mark.parametrize("size", [1, 2])
def test_selects_first_tied_candidate_with_fewer_samples_than_folds(
    spark, odd_dir, results, size
):
    manifest, feature_maps = read_tables(
        spark, odd_dir, "train_manifest", "feature_maps"
    )
    small_manifest = manifest.filter(
        manifest.row_id.isin(
            brute_force.load_feature_samples(odd_dir)[0][:size].tolist()
        )
    )
    scores = tune_and_refit(
        small_manifest, feature_maps, results, [{"weightDecay": 1.0, "tol": 1e-2}] * 2
    )
    assert scores.count() == len(brute_force.pooled_features(odd_dir))
    assert [row.chosen for row in sorted(results.read("candidates").collect())] == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="candidates must"):
        tune_and_refit(small_manifest, feature_maps, results, [{"decay": 1.0}])


@pytest.fixture(scope="module")
def points(spark):
    columns = (
        "double(id % 3) AS kind",
        "id % 3 + sin(id) AS x",
        "cos(7 * id) - id % 3 % 2 AS y",
        "int(id % 2) AS half",
    )
    return materialise(spark.range(0, 120, 1, 2).selectExpr("id", *columns))


def test_cross_entropy_head_matches_spark_logistic_regression(points):
    samples = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    head = LinearHead(labelCol="kind", classes=3, loss="CE", weightDecay=0.05)
    baseline = LogisticRegression(
        labelCol="kind", regParam=0.05, standardization=False, tol=1e-9
    )
    scored = [
        estimator.fit(samples).transform(samples) for estimator in (head, baseline)
    ]
    actual, expected = (sorted(df.collect()) for df in scored)
    assert scored[0].dtypes == scored[1].dtypes
    assert np.allclose(
        [row.probability for row in actual],
        [row.probability for row in expected],
        atol=1e-3,
    )
    log_loss = MulticlassClassificationEvaluator(labelCol="kind", metricName="logLoss")
    assert log_loss.evaluate(scored[0]) == pytest.approx(
        log_loss.evaluate(scored[1]), abs=1e-3
    )
    expected_f1 = brute_force.macro_f1(
        [row.kind for row in expected], [row.prediction for row in expected]
    )
    assert MacroF1Evaluator(labelCol="kind").evaluate(scored[1]) == pytest.approx(
        expected_f1
    )


def test_cross_validated_pipeline_scores_match_after_save_and_load(points, tmp_path):
    head = LinearHead(labelCol="kind", featuresCol="place", classes=3, tol=1e-3)
    cross_validator = CrossValidator(
        estimator=Pipeline(
            stages=[VectorAssembler(inputCols=["x", "y"], outputCol="place"), head]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(head.smoothing, [0.9, 0.1])
        .build(),
        evaluator=MacroF1Evaluator(labelCol="kind"),
        numFolds=2,
        foldCol="half",
    )
    cv_model = cross_validator.fit(points)
    cv_model.save(f"{tmp_path}/model")
    loaded_model = CrossValidatorModel.load(f"{tmp_path}/model")
    assert (
        loaded_model.bestModel.stages[-1].getOrDefault("smoothing") == 0.1
        and loaded_model.avgMetrics[1] > 0.7
    )
    assert sorted(loaded_model.transform(points).collect()) == sorted(
        cv_model.transform(points).collect()
    )


@pytest.mark.filterwarnings("ignore:.*has not converged")
def test_fit_multiple_shares_data_passes_across_param_grid(points, queries_of_job):
    samples = points.selectExpr("kind AS label", "array(x, y) AS features")
    head = LinearHead(classes=3, maxIter=2)
    grid = ParamGridBuilder().addGrid(head.loss, ["CE", "Label", "SCE", "BTLL"]).build()
    models = {}
    _, grid_queries = queries_of_job(
        lambda: models.update(head.fitMultiple(samples, grid))
    )
    _, single_fit_queries = queries_of_job(
        lambda: models.update(alone=head.fit(samples, grid[2]))
    )
    assert len(grid_queries) == len(single_fit_queries) and np.allclose(
        models[2].network.head, models["alone"].network.head
    )
    assert not np.allclose(models[2].network.head, models[3].network.head)


def test_invalid_rows_fail_fit_and_get_null_scores(spark):
    schema = "label DOUBLE, features ARRAY<FLOAT>"
    valid_rows = [(0.0, [0.0, 1.0]), (1.0, [1.0, 0.0])]
    invalid_rows = [
        (0.0, None),
        (0.0, [1.0]),
        (0.0, [1.0, math.nan]),
        (0.0, [None, 1.0]),
    ]
    head = LinearHead(classes=2, tol=1)
    for row in (
        *invalid_rows,
        (None, [1.0, 1.0]),
        (0.5, [1.0, 1.0]),
        (2.0, [1.0, 1.0]),
    ):
        with pytest.raises(ValueError, match="needs samples"):
            head.fit(create_local_frame(spark, [*valid_rows, row], schema))
    rows = (
        head.fit(create_local_frame(spark, valid_rows, schema))
        .transform(create_local_frame(spark, valid_rows + invalid_rows, schema))
        .collect()
    )
    assert [row.prediction for row in rows[:2]] == [0, 1] and {
        row[2:] for row in rows[2:]
    } == {(None, None, None)}
    assert (
        MacroF1Evaluator().evaluate(
            create_local_frame(spark, [], "label INT, prediction DOUBLE")
        )
        == 0
    )
