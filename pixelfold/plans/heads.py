"""Jobs that train linear heads on the pooled features of a frozen backbone."""

import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, NUM_FEATURES, NUM_FOLDS
from pixelfold.functions.vectors import is_valid_label, sum_sql, vector_of
from pixelfold.kernels.network import Network
from pixelfold.ml import LinearHead, LinearHeadModel, MacroF1Evaluator, PictureFeatures
from pixelfold.operators.features import (
    labelled_features,
    mean_pool_valid_maps,
    with_head_logits,
)
from pixelfold.operators.folds import stratify
from pixelfold.operators.predictions import with_class_names, with_predicted
from pixelfold.runtime import (
    cached,
    create_local_frame,
    materialise,
    spread,
    run_concurrently,
)
from pixelfold.sources.results import ResultStore, class_name_csv_writer
from pixelfold.sources.weights import load_networks, build_weights_table
from pixelfold.training import trainer
from pixelfold.training.config import TrainConfig
from pixelfold.training.journal import Journal
from pixelfold.training.samples import assign_folds
from pixelfold.training.shards import partition_by_shard_group
from pixelfold.training.trainer import TrainingRun

SEARCH_SCHEMA = "switch_epoch INT, fold INT, epoch INT, loss_name STRING, macro_f1 DOUBLE, mean_best_f1 DOUBLE, chosen BOOLEAN"
CANDIDATES_SCHEMA = "candidate INT, settings STRING, macro_f1 DOUBLE, chosen BOOLEAN"
TUNED_SCHEMA = (
    "image_id STRING, candidate_f1 ARRAY<DOUBLE>, smoothing DOUBLE, weight_decay DOUBLE, probs ARRAY<DOUBLE>,"
    " predicted INT"
)
PROBED_SCHEMA = (
    "photo_id BIGINT, label INT, held_out_f1 DOUBLE, probs ARRAY<DOUBLE>, predicted INT"
)


def _get_pooled_features(feature_maps: DataFrame, config: TrainConfig) -> DataFrame:
    return mean_pool_valid_maps(feature_maps, config.features).select(
        "image_id", "features"
    )


def _materialise_fold_samples(
    manifest: DataFrame, pooled: DataFrame, config: TrainConfig, shuffled: bool = True
) -> AbstractContextManager[DataFrame]:
    """Join samples to their features and assign folds. Materialise the join, as fold assignment reads it repeatedly."""
    samples = assign_folds(
        materialise(labelled_features(manifest, pooled, config.classes)),
        config,
        shuffled,
    )
    return (
        nullcontext(partition_by_shard_group(samples))
        if config.shard_batches
        else cached(samples)
    )


def _init_fold_runs(config: TrainConfig) -> list[TrainingRun]:
    return [trainer.init_head_run(config, fold) for fold in range(config.folds)]


def _save_history_and_weights(
    results: ResultStore, runs: Sequence[TrainingRun], heads: Sequence[Network]
) -> list[Network]:
    """Write per-epoch metrics to ``history`` and the heads to ``weights``, then return the reloaded heads."""
    weights_df, _ = run_concurrently(
        results.spark,
        lambda: results.report("weights", build_weights_table(results.spark, heads)),
        lambda: results.report(
            "history", trainer.build_history_table(results.spark, runs)
        ),
    )
    config = runs[0].config
    reloaded = {
        (head.model, head.fold): head
        for head in load_networks(weights_df, config.classes, config.features)
    }
    return [reloaded[head.model, head.fold] for head in heads]


def trace_gradient_descent(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    config: TrainConfig,
) -> DataFrame:
    """Train one head on all samples and return each class's weights, bias last, after every epoch."""
    run, rows = trainer.init_head_run(config), []
    with cached(
        labelled_features(
            manifest, _get_pooled_features(feature_maps, config), config.classes
        )
    ) as samples:
        for epoch in trainer.epochs(samples, [run]):
            if (loss := run.history[-1].train_loss) is not None:
                rows += [
                    (epoch, label, weights, loss)
                    for label, weights in enumerate(run.network.head.tolist())
                ]
    results.report("weights", build_weights_table(results.spark, [run.network]))
    return create_local_frame(
        results.spark,
        rows,
        "epoch INT, label INT, weights ARRAY<DOUBLE>, train_loss DOUBLE",
    )


def cross_validate(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    config: TrainConfig,
    shuffled: bool = True,
) -> DataFrame:
    """Train one head per fold and write the out-of-fold logits of the saved final heads to ``out_of_fold``.

    ``history`` holds each fold's training loss and its held-out loss, accuracy and macro-F1 for every epoch.
    """
    runs = _init_fold_runs(config)
    with _materialise_fold_samples(
        manifest, _get_pooled_features(feature_maps, config), config, shuffled
    ) as samples:
        trainer.fit(samples, runs)
        saved_heads = _save_history_and_weights(
            results, runs, [run.network for run in runs]
        )
        return results.replace(
            "out_of_fold", trainer.compute_out_of_fold_logits(samples, saved_heads)
        )


def fit_and_score(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    config: TrainConfig,
) -> DataFrame:
    """Train one head on all samples and return ``logits`` per valid feature map, or no rows if there are no samples."""
    run = trainer.init_head_run(config)
    pooled = materialise(_get_pooled_features(feature_maps, config))
    with cached(labelled_features(manifest, pooled, config.classes)) as samples:
        trainer.fit(samples, [run])
    scored = with_head_logits(
        pooled, _save_history_and_weights(results, [run], [run.network])
    )
    return scored.filter(F.lit(run.history[0].train_loss is not None)).selectExpr(
        "image_id", "head_logits[0] AS logits"
    )


def cross_validate_resumably(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    config: TrainConfig,
    stop_after_epoch: int | None = None,
) -> DataFrame:
    """Train one head per fold with logging and checkpointing, resuming from any state saved in the results folder."""
    runs = _init_fold_runs(config)
    journal = Journal(results.spark, results.path, runs)
    with _materialise_fold_samples(
        manifest, _get_pooled_features(feature_maps, config), config
    ) as samples:
        journal.train(samples, stop_after_epoch)
    return trainer.build_history_table(results.spark, runs)


def search_switch_epoch(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    config: TrainConfig,
    switch_epochs: Sequence[int],
) -> DataFrame:
    """Cross-validate all candidate loss-switch epochs in shared passes over the data, and save the best one's heads.

    Candidates are ranked by the mean of each fold's best macro-F1. Ties go to the earliest switch epoch.
    """
    runs_by_switch = {
        switch: _init_fold_runs(
            replace(config, model=f"{config.model}_switch{switch}", switch_epoch=switch)
        )
        for switch in sorted(switch_epochs)
    }
    runs = [run for fold_runs in runs_by_switch.values() for run in fold_runs]
    with _materialise_fold_samples(
        manifest, _get_pooled_features(feature_maps, config), config
    ) as samples:
        trainer.fit(samples, runs)
    scores = {
        switch: fmean(
            max(record.macro_f1 for record in run.history) for run in fold_runs
        )
        for switch, fold_runs in runs_by_switch.items()
    }
    best_switch = max(scores, key=scores.get)
    _save_history_and_weights(
        results, runs, [run.best for run in runs_by_switch[best_switch]]
    )
    rows = [
        (
            switch,
            run.network.fold,
            record.epoch,
            record.loss_name,
            record.macro_f1,
            scores[switch],
            switch == best_switch,
        )
        for switch, fold_runs in runs_by_switch.items()
        for run in fold_runs
        for record in run.history
    ]
    return create_local_frame(results.spark, rows, SEARCH_SCHEMA)


def _build_param_grid(
    head: LinearHead, candidates: Sequence[Mapping[str, object]]
) -> list[dict]:
    if not candidates or not all(
        head.hasParam(name) for candidate in candidates for name in candidate
    ):
        raise ValueError(
            f"candidates must set some of {[param.name for param in head.params]}"
        )
    return [
        {head.getParam(name): value for name, value in candidate.items()}
        for candidate in candidates
    ]


def _run_grid_search(
    labelled: DataFrame,
    head: LinearHead,
    grid: list[dict],
    folds: int,
    results: ResultStore,
) -> tuple[LinearHeadModel | None, list[float]]:
    """Return the refitted best model (None if no samples) and each candidate's macro-F1, also saved to ``candidates``."""
    samples, fold_counts = stratify(labelled, ["row_id"], folds)
    if not (num_samples := sum(map(sum, fold_counts.values()))):
        return None, []
    if num_samples == 1:
        best_model, f1_scores = head.fit(samples, grid[0]), [0.0] * len(grid)
    else:
        cv = CrossValidator(
            estimator=head,
            estimatorParamMaps=grid,
            evaluator=MacroF1Evaluator(),
            foldCol="fold",
        )
        cv_model = (
            cv.setNumFolds(min(folds, num_samples))
            .setParallelism(len(grid))
            .fit(materialise(samples))
        )
        best_model, f1_scores = cv_model.bestModel, list(
            map(float, cv_model.avgMetrics)
        )
    best_index = f1_scores.index(max(f1_scores))
    settings = (
        json.dumps({param.name: value for param, value in candidate.items()})
        for candidate in grid
    )
    rows = [
        (index, params_json, f1_scores[index], index == best_index)
        for index, params_json in enumerate(settings)
    ]
    results.report(
        "candidates", create_local_frame(results.spark, rows, CANDIDATES_SCHEMA)
    )
    return best_model, f1_scores


def tune_and_refit(
    manifest: DataFrame,
    feature_maps: DataFrame,
    results: ResultStore,
    candidates: Sequence[Mapping[str, object]],
    classes: int = NUM_CLASSES,
    channels: int = NUM_FEATURES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Tune a ``LinearHead`` with Spark's ``CrossValidator``, refit the best candidate and score every feature map.

    Candidates are ranked by mean held-out macro-F1, and ties go to the first. Folds are stratified in manifest order.
    With fewer samples than folds this becomes leave-one-out; with a single sample every candidate scores 0.

    Writes each candidate's metric to ``candidates``, the refitted model to ``model``, and the reloaded model's
    predictions to ``scores``. If there are no training samples, only an empty ``scores`` table is written.
    """
    spark = results.spark
    head = LinearHead(classes=classes)
    grid = _build_param_grid(head, candidates)
    pooled = materialise(
        mean_pool_valid_maps(feature_maps, channels).select("image_id", "features")
    )
    best_model, f1_scores = _run_grid_search(
        labelled_features(manifest, pooled, classes), head, grid, folds, results
    )
    if best_model is None:
        return results.replace("scores", create_local_frame(spark, [], TUNED_SCHEMA))
    model = LinearHeadModel.load(results.table("model").save_with(best_model.save))
    scores = model.transform(pooled).select(
        "image_id",
        F.lit(f1_scores).alias("candidate_f1"),
        F.lit(model.getOrDefault(model.smoothing)).alias("smoothing"),
        F.lit(model.getOrDefault(model.weightDecay)).alias("weight_decay"),
        vector_to_array("probability").alias("probs"),
        F.col("prediction").cast("int").alias("predicted"),
    )
    return results.replace("scores", scores)


def probe_backbone(
    photos: DataFrame,
    backbone: Network,
    results: ResultStore,
    candidates: Sequence[Mapping[str, object]],
    classes: int = NUM_CLASSES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Tune a linear probe on a frozen backbone, using photos with ``photo_id``, ``label`` and ``content`` columns.

    Each photo is decoded once, and only its features are materialised and shuffled. Standardisation needs no labels,
    so the scaler is fitted on all photos. The head is selected from ``candidates`` as in ``tune_and_refit``.

    Writes an end-to-end ``PipelineModel`` (file bytes to class) to ``model``, and ``scores`` for all photos, labelled
    or not. Photos that cannot be decoded get nulls. If there are no training samples, ``scores`` is empty.
    """
    head = LinearHead(classes=classes)
    extractor = PictureFeatures(backbone, outputCol="pooled")
    grid = _build_param_grid(head, candidates)
    files = spread(photos.select("photo_id", "label", "content"), "photo_id")
    pooled = materialise(extractor.transform(files).drop("content"))
    valid_df = pooled.filter("pooled IS NOT NULL")
    has_valid_label = is_valid_label("label", classes)
    if valid_df.filter(has_valid_label).isEmpty():
        return results.replace(
            "scores", create_local_frame(results.spark, [], PROBED_SCHEMA)
        )

    scaler = StandardScaler(inputCol="pooled", outputCol="features", withMean=True).fit(
        valid_df
    )
    labelled = scaler.transform(valid_df.filter(has_valid_label)).selectExpr(
        "photo_id AS row_id", "label", "features"
    )
    best_model, f1_scores = _run_grid_search(labelled, head, grid, folds, results)
    pipeline = PipelineModel([extractor, best_model.behind(scaler)])
    _, model = PipelineModel.load(
        results.table("model").save_with(pipeline.save)
    ).stages
    scores = model.transform(pooled).select(
        "photo_id",
        "label",
        F.lit(max(f1_scores)).alias("held_out_f1"),
        F.when(F.isnotnull("probability"), vector_to_array("probability")).alias(
            "probs"
        ),
        F.col("prediction").cast("int").alias("predicted"),
    )
    return results.replace("scores", scores)


def train_and_predict(
    manifest: DataFrame,
    feature_maps: DataFrame,
    class_names: DataFrame,
    results: ResultStore,
    members: Sequence[TrainConfig],
) -> DataFrame:
    """Train every ensemble member on every fold, and write each image's scores averaged over folds, then members.

    Predicted classes for unlabelled images are written to the ``class_names`` CSV in ``image_id`` order.
    """
    if len({member.model for member in members}) < len(members):
        raise ValueError("the members need different model names")
    config = members[0]
    runs = [run for member in members for run in _init_fold_runs(member)]
    pooled = materialise(_get_pooled_features(feature_maps, config))
    with _materialise_fold_samples(manifest, pooled, config) as samples:
        trainer.fit(samples, runs)
    heads = _save_history_and_weights(results, runs, [run.best for run in runs])

    labelled_ids = (
        manifest.filter(is_valid_label("label", config.classes))
        .selectExpr("image_id", "true AS used")
        .distinct()
    )
    flagged = pooled.join(labelled_ids, "image_id", "left").selectExpr(
        "image_id", "used IS NOT NULL AS labelled", "features"
    )
    logits_sql = f"slice(head_logits, member * {config.folds} + 1, {config.folds})"
    fold_mean_sql = f"aggregate({logits_sql}, 0D, (so_far, logits) -> so_far + 1 / (1 + exp(-logits[k]))) / {config.folds}"
    scores_sql = f"transform(sequence(0, {config.classes - 1}), k -> {fold_mean_sql})"
    member_scores = with_head_logits(flagged, heads).selectExpr(
        "image_id",
        "labelled",
        f"transform(sequence(0, {len(members) - 1}), member -> {scores_sql}) AS member_scores",
    )
    sum_exprs = (
        sum_sql(f"member_scores[{i}][{k}]" for i in range(len(members)))
        for k in range(config.classes)
    )
    averaged = with_predicted(
        member_scores.withColumn(
            "scores", vector_of(f"{expr} / {len(members)}" for expr in sum_exprs)
        )
    )
    scores = results.replace(
        "scores", with_class_names(averaged, class_names, config.classes)
    )
    results.table("class_names").save(
        class_name_csv_writer(scores.filter("NOT labelled"), ["image_id"])
    )
    return scores
