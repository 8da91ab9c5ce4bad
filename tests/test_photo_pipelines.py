"""Tests for Spark ML pipelines on raw image bytes, checked against reference forward passes."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler

from pixelfold.extensions import Transform
from pixelfold.functions.jpeg import DECODE
from pixelfold.ml import LinearHead, PictureFeatures
from pixelfold.queries.training import PROBE_SMOOTHING, probe_frozen_backbone
from pixelfold.sources.tables import read_table
from pixelfold.sources.weights import load_backbones, load_network
from tests import brute_force


@pytest.mark.parametrize("kind", ["small", "backbone", "grey backbone"])
def test_reloaded_stage_returns_reference_features_or_null(
    spark, odd_dir, tmp_path, kind
):
    if kind == "small":
        network = load_network(
            read_table(spark, odd_dir, "model_weights"), "alder_net", 0
        )
        weights = brute_force.network(odd_dir, "alder_net")
        reference_fn = brute_force.features
    else:
        network = load_backbones(read_table(spark, odd_dir, "pretrained_backbones"))[0][
            0
        ]
        (weights,) = (
            row
            for row in brute_force.table(odd_dir, "pretrained_backbones")
            if row["model"] == "deep"
        )
        network = network.for_grey() if "grey" in kind else network
        reference_fn = brute_force.backbone_features
    PictureFeatures(network, inputCol="file bytes", outputCol="content").save(
        f"{tmp_path}/stage"
    )
    files = read_table(spark, odd_dir, "image_files").selectExpr(
        "file_path", "content AS `file bytes`", "7 AS status"
    )
    rows = PictureFeatures.load(f"{tmp_path}/stage").transform(files).collect()

    images_by_path = brute_force.pictures(odd_dir)
    assert [row[:3] for row in rows] == files.collect() and len(rows) > len(
        images_by_path
    )
    for row in rows:
        if (image := images_by_path.get(row.file_path)) is None:
            assert row.content is None
        else:
            model_input = (
                np.broadcast_to(brute_force.grey(image), image.shape)
                if network.grey
                else image
            )
            assert np.allclose(
                row.content, reference_fn(weights, model_input), atol=1e-4
            )


def test_feature_filter_decodes_once_and_custom_transforms_cannot_be_saved(
    spark, odd_dir, tmp_path, capsys
):
    network = load_network(read_table(spark, odd_dir, "model_weights"), "alder_net", 0)
    PictureFeatures(network).transform(
        read_table(spark, odd_dir, "image_files")
    ).dropna(subset="features").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    with pytest.raises(ValueError, match="cannot be saved"):
        PictureFeatures(
            replace(network, transforms=(Transform("invert", np.invert),))
        ).save(f"{tmp_path}/stage")


def test_head_merged_with_scaler_matches_separate_stages(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 3 AS label", "100 + id % 3 + sin(id) AS x", "5D AS constant"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    stages = [
        VectorAssembler(inputCols=["x", "constant"], outputCol="raw"),
        scaler,
        LinearHead(classes=3, tol=0.1),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    merged = PipelineModel(
        [fitted.stages[0], fitted.stages[2].behind(fitted.stages[1])]
    )
    assert np.allclose(
        *(
            [row.probability for row in model.transform(df).collect()]
            for model in (fitted, merged)
        )
    )


def test_linear_probe_decodes_once_converges_and_saves_full_pipeline(
    spark, small_dir, results, plans_of_job
):
    plans = plans_of_job(lambda: probe_frozen_backbone(spark, small_dir, results.path))
    rows = sorted(results.read("scores").collect())
    photos = read_table(spark, small_dir, "field_photos")
    assert sum(DECODE in plan for plan in plans) == 1
    (chosen,) = results.read("candidates").filter("chosen").collect()
    assert rows[0].held_out_f1 == chosen.macro_f1 >= 0.5

    pipeline = PipelineModel.load(results.table("model").paths()[0])
    rescored_rows = sorted(pipeline.transform(photos).drop("content").collect())
    for row, rescored in zip(rows, rescored_rows, strict=True):
        assert (row.photo_id, row.predicted) == (rescored.photo_id, rescored.prediction)
        assert row.probs is rescored.pooled is None or np.allclose(
            row.probs, rescored.probability
        )

    # After refitting, the gradient of the mean loss w.r.t. the standardised head weights cancels the weight decay.
    stds = np.std([row.pooled for row in rescored_rows if row.pooled], axis=0, ddof=1)
    samples = [row for row in rescored_rows if row.pooled and row.label in range(5)]
    targets = np.where(
        np.eye(5)[[row.label for row in samples]],
        1 - PROBE_SMOOTHING,
        PROBE_SMOOTHING / 4,
    )
    errors = np.array([row.probability for row in samples]) - targets
    inputs = np.array([row.pooled for row in samples])
    gradient = (
        errors.T
        @ ((inputs - inputs.mean(axis=0)) / np.where(stds, stds, 1))
        / len(samples)
    )
    decay = (
        json.loads(chosen.settings)["weightDecay"]
        * pipeline.stages[1].network.head[:, :-1]
        * stds
    )
    assert abs(gradient + decay).max() < 1e-3 < abs(gradient).max() / 10
