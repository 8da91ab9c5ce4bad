"""Cross-validated training of image networks and linear heads."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.defaults import TRAIN_BATCH_SIZE
from pixelfold.functions.augment import Recipe
from pixelfold.functions.jpeg import with_wrapped_jpegs
from pixelfold.functions.losses import named_loss
from pixelfold.functions.vectors import argmax, is_valid_label, log_softmax, softmax
from pixelfold.kernels.backbone import Backbone
from pixelfold.kernels.network import Network
from pixelfold.plans import heads, inference, networks
from pixelfold.queries import LIST_ROOT, TRAIN_ROOT
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_backbones, load_networks
from pixelfold.training.config import TrainConfig

ONE_LOSS = {"second_loss": None, "switch_epoch": None}
MOMENTUM_DESCENT = {
    "optimizer": "SGD",
    "scheduler": "CosWarm",
    "lr": 3e-4,
    "decay_biases": True,
}
HEAD = TrainConfig(model="head")
CONVERGED_HEAD = replace(HEAD, epochs=500, tolerance=1e-7, **ONE_LOSS)

# Label smoothing for each ensemble member, and candidate epochs for switching the loss function.
MEMBER_SMOOTHING = (0.4, 0.1, 0.12)
SWITCH_CANDIDATES = (2, 5, 8)

# Grid of (label smoothing, weight decay) pairs for tuning a head.
HEAD_CANDIDATES = ((0.1, 1e-4), (0.1, 1e-2), (0.4, 1e-4), (0.4, 1e-2))

# Label smoothing and candidate weight decays for a linear probe on standardised backbone features.
PROBE_SMOOTHING = 0.1
PROBE_DECAYS = (0.03, 0.3)

SHARD_BATCHES = 20


def _read_image_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "train_manifest", "image_files")


def _load_saved_networks(spark: SparkSession, data_dir: str) -> list[Network]:
    return load_networks(
        read_table(spark, data_dir, "model_weights").filter("input_size > 0")
    )


def _select_backbone(
    spark: SparkSession, data_dir: str, model: str | None
) -> list[tuple[Backbone, dict]]:
    """Return a list with the (backbone, recipe) pair for ``model``, or an empty list if none is found.

    If ``model`` is None, select the backbone with the smallest input size.
    """
    backbones_df = read_table(spark, data_dir, "pretrained_backbones")
    backbones = load_backbones(
        backbones_df if model is None else backbones_df.filter(F.col("model") == model)
    )
    return sorted(backbones, key=lambda pair: pair[0].input_size)[:1]


def _read_feature_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, ResultStore]:
    return *read_tables(spark, data_dir, "train_manifest", "feature_maps"), ResultStore(
        spark, output_dir
    )


def _with_probs(outputs: DataFrame) -> DataFrame:
    probs_df = outputs.withColumn("logits", softmax("logits")).withColumnRenamed(
        "logits", "probs"
    )
    return probs_df.withColumn("predicted", argmax("probs"))


def _compute_held_out_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None, loss_name: str
) -> DataFrame:
    config = replace(HEAD, first_loss=loss_name, **ONE_LOSS)
    outputs = heads.cross_validate(
        *_read_feature_inputs(spark, data_dir, output_dir), config
    )
    loss = named_loss(loss_name, "log_probs", "label").alias("loss")
    scored = outputs.withColumn("log_probs", log_softmax("logits"))
    return scored.select("row_id", "label", "fold", "logits", loss, "predicted")


def _finetune_on_photos(
    photos: DataFrame,
    backbones: Sequence[tuple[Backbone, dict]],
    results: ResultStore,
    options: Mapping | None,
) -> DataFrame:
    backbone_configs = [
        (backbone, networks.tuning_config(recipe, options))
        for backbone, recipe in backbones
    ]
    manifest = photos.selectExpr(
        "photo_id AS row_id", "string(photo_id) AS image_id", "label"
    )
    labelled_files = photos.filter(is_valid_label("label")).selectExpr(
        "concat('/', photo_id) AS file_path", "content"
    )
    held_out = networks.fine_tune_backbones(
        manifest, with_wrapped_jpegs(labelled_files), backbone_configs, results, "/"
    )
    return held_out.withColumnRenamed("row_id", "photo_id").drop("seq")


def train_cross_validated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TrainConfig | Mapping | None = None,
) -> DataFrame:
    """Train image networks on five folds, save logs and checkpoints, and return out-of-fold predictions."""
    return networks.cross_validate(
        *_read_image_inputs(spark, data_dir),
        ResultStore(spark, output_dir),
        TRAIN_ROOT,
        config,
    )


def train_and_predict_test_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train networks on five folds, then predict the class of each test file using their best saved weights."""
    results = ResultStore(spark, output_dir)
    train_cross_validated(spark, data_dir, results.path)
    test_list, files, class_names = read_tables(
        spark, data_dir, "test_list", "image_files", "class_names"
    )
    trained_networks = load_networks(results.read("weights"))
    return inference.predict_with_ensemble(
        test_list, files, trained_networks, class_names, results, LIST_ROOT
    )


def train_grey_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train networks on greyscale images and return out-of-fold predictions."""
    config = TrainConfig(
        model="grey_patch_net", grey=True, augmentation="none", **ONE_LOSS
    )
    return train_cross_validated(spark, data_dir, output_dir, config).drop("best_epoch")


def finetune_pretrained_backbones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Fine-tune each pretrained backbone on five folds of the full-size photos, using its own training recipe.

    ``options`` take precedence over the recipes.
    """
    photos, backbones_df = read_tables(
        spark, data_dir, "field_photos", "pretrained_backbones"
    )
    return _finetune_on_photos(
        photos, load_backbones(backbones_df), ResultStore(spark, output_dir), options
    )


def finetune_grey_backbone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Fine-tune an RGB backbone on greyscale photos to estimate performance with a monochrome camera.

    A learned adapter maps one channel to three. ``model`` defaults to the backbone with the smallest input size.
    """
    backbones = _select_backbone(spark, data_dir, model)
    options = {**(options or {}), "grey": True}
    return _finetune_on_photos(
        read_table(spark, data_dir, "field_photos"),
        backbones,
        ResultStore(spark, output_dir),
        options,
    )


def finetune_saved_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TrainConfig | Mapping | None = None,
) -> DataFrame:
    """Fine-tune each small saved network's stem and head for ten epochs. Return one row per model, fold and epoch."""
    tables = _read_image_inputs(spark, data_dir)
    results = ResultStore(spark, output_dir)
    history = networks.fine_tune(
        *tables, _load_saved_networks(spark, data_dir), results, TRAIN_ROOT, config
    )
    return history.drop("attempt", "elapsed_s")


def train_by_model_averaging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "alder_net",
    backbone: str | None = None,
    batch_size: int = TRAIN_BATCH_SIZE,
    shard_batches: int = SHARD_BATCHES,
    augmentation: str | Recipe = "none",
    options: Mapping | None = None,
) -> DataFrame:
    """Cross-validate with mini-batch updates, averaging the per-shard models after each epoch.

    Each fold starts from its saved ``model`` weights or, if ``backbone`` is given, from that pretrained backbone
    with a new head.
    """
    shard_options = {
        "batch_size": batch_size,
        "shard_batches": shard_batches,
        "augmentation": augmentation,
    }
    config = TrainConfig.from_options(
        MOMENTUM_DESCENT | shard_options | dict(options or {})
    )
    if backbone is None:
        initial_networks = load_networks(
            read_table(spark, data_dir, "model_weights").filter(F.col("model") == model)
        )
    else:
        backbones = load_backbones(
            read_table(spark, data_dir, "pretrained_backbones").filter(
                F.col("model") == backbone
            )
        )
        initial_networks = [
            network
            for pretrained, _ in backbones
            for network in networks.with_new_heads(pretrained, config)
        ]
    tables = _read_image_inputs(spark, data_dir)
    results = ResultStore(spark, output_dir)
    return networks.cross_validate_saved(
        *tables, initial_networks, results, TRAIN_ROOT, config
    ).drop("model", "start_logits")


def train_and_record_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute the planned ensemble runs, writing outputs and logs for the validation and log reports."""
    ensemble_runs = read_table(spark, data_dir, "train_runs").filter("in_ensemble")
    initial_networks = _load_saved_networks(spark, data_dir)
    tables = _read_image_inputs(spark, data_dir)
    results = ResultStore(spark, output_dir)
    return networks.carry_out_runs(
        ensemble_runs, *tables, initial_networks, results, TRAIN_ROOT
    )


def train_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate linear heads, stopping after epoch 3 and then resuming from the checkpoint."""
    train_args = *_read_feature_inputs(spark, data_dir, output_dir), HEAD
    heads.cross_validate_resumably(*train_args, stop_after_epoch=3)
    history = heads.cross_validate_resumably(*train_args)
    return history.select(
        "fold", "epoch", "attempt", "loss_name", "val_loss", "macro_f1", "saved"
    )


def head_momentum_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a head's weights after each of ten full-batch momentum steps, switching to label smoothing midway."""
    return heads.trace_gradient_descent(
        *_read_feature_inputs(spark, data_dir, output_dir),
        replace(HEAD, **MOMENTUM_DESCENT),
    )


def head_cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit cross-entropy heads to convergence on five folds in manifest order and return held-out probabilities."""
    return _with_probs(
        heads.cross_validate(
            *_read_feature_inputs(spark, data_dir, output_dir),
            CONVERGED_HEAD,
            shuffled=False,
        )
    )


def head_label_smoothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one head to convergence on all samples with label smoothing and return probabilities for every image."""
    config = replace(CONVERGED_HEAD, first_loss="Label")
    return _with_probs(
        heads.fit_and_score(*_read_feature_inputs(spark, data_dir, output_dir), config)
    )


def head_symmetric_ce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train heads with symmetric cross-entropy (robust to label noise) and return held-out logits and losses."""
    return _compute_held_out_losses(spark, data_dir, output_dir, "SCE")


def head_bi_tempered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train heads with the bounded bi-tempered loss (robust to label noise) and return held-out logits and losses."""
    return _compute_held_out_losses(spark, data_dir, output_dir, "BTLL")


def search_loss_switch_epoch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate three epochs for switching from cross-entropy to label smoothing and identify the best."""
    return heads.search_switch_epoch(
        *_read_feature_inputs(spark, data_dir, output_dir), HEAD, SWITCH_CANDIDATES
    )


def tune_and_refit_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Sequence[float]] = HEAD_CANDIDATES,
) -> DataFrame:
    """Tune a head's label smoothing and weight decay by cross-validated macro-F1, refit it and score every image."""
    param_grid = [
        {"smoothing": smoothing, "weightDecay": decay}
        for smoothing, decay in candidates
    ]
    return heads.tune_and_refit(
        *_read_feature_inputs(spark, data_dir, output_dir), param_grid
    )


def probe_frozen_backbone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    decays: Sequence[float] = PROBE_DECAYS,
) -> DataFrame:
    """Classify the photos with a tuned linear probe on a frozen backbone, as a cheap baseline for fine-tuning.

    The classifier is saved as one Spark ML pipeline. ``model`` defaults to the backbone with the smallest input size.
    """
    if not (backbones := _select_backbone(spark, data_dir, model)):
        raise ValueError(f"no pretrained backbone was found for model {model!r}")
    photos = read_table(spark, data_dir, "field_photos")
    results = ResultStore(spark, output_dir)
    param_grid = [
        {"smoothing": PROBE_SMOOTHING, "weightDecay": decay} for decay in decays
    ]
    return heads.probe_backbone(photos, backbones[0][0], results, param_grid)


def train_and_predict_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train three label-smoothing ensemble members on five folds and average their outputs to classify every image."""
    member_configs = [
        replace(HEAD, model=f"head_{s}", first_loss="Label", smoothing=s, **ONE_LOSS)
        for s in MEMBER_SMOOTHING
    ]
    tables = read_tables(
        spark, data_dir, "train_manifest", "feature_maps", "class_names"
    )
    return heads.train_and_predict(
        *tables, ResultStore(spark, output_dir), member_configs
    )
