"""Image features, a linear head and macro-F1 as Spark ML components that support pipelines, tuning and persistence.

Unlike Spark's logistic regression, the head supports label smoothing and noise-robust losses, and all candidates in a
parameter grid share their passes over the data. Spark's built-in "f1" metric weights classes by their support.
"""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, SMOOTHING
from pixelfold.functions.headers import image_status
from pixelfold.functions.jpeg import DECODE, wrap_jpeg
from pixelfold.kernels.network import Network
from pixelfold.operators.classes import class_metrics
from pixelfold.operators.features import to_arrow_lists
from pixelfold.operators.images import extract_features
from pixelfold.runtime import cached
from pixelfold.sources.weights import (
    FULL_WEIGHTS_SCHEMA,
    load_networks,
    build_weights_table,
)
from pixelfold.training import trainer
from pixelfold.training.config import TrainConfig


class _HoldsNetwork(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for pipeline stages that are saved and loaded with their ``network``."""

    network: Network

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NetworkReader(cls)


class _NetworkWriter(DefaultParamsWriter):
    """Saves a stage's params, plus its network as a weights table that other jobs can also read."""

    def saveImpl(self, path: str) -> None:
        network = self.instance.network
        if network.transforms:
            raise ValueError(
                "a stage cannot be saved with transforms of the user's own, because they are code"
            )
        shape = [network.classes, network.head.shape[1] - 1, network.grey]
        self.saveMetadata(self.instance, path, self.sparkSession, {"shape": shape})
        build_weights_table(self.sparkSession, [network]).write.parquet(
            f"{path}/weights"
        )


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> _HoldsNetwork:
        metadata = self.loadMetadata(
            path, self.sparkSession, f"{self.cls.__module__}.{self.cls.__name__}"
        )
        weights = self.sparkSession.read.schema(FULL_WEIGHTS_SCHEMA).parquet(
            f"{path}/weights"
        )
        stage = self.cls(*load_networks(weights, *metadata["shape"]))._resetUid(
            metadata["uid"]
        )
        self.getAndSetParams(stage, metadata)
        return stage


class PictureFeatures(
    Transformer, shared.HasInputCol, shared.HasOutputCol, _HoldsNetwork
):
    """Extracts pooled features from the bytes of PNG and JPEG images of any size, using a frozen network or backbone.

    The output is an ML vector that any Spark estimator accepts, or null if the file is not a valid image. Files are
    decoded in their existing partitions, so repartition a small table first to use all cores.
    """

    def __init__(self, network: Network, **params):
        super().__init__()
        if not network.input_size:
            raise ValueError("a head alone takes no pictures")
        self.network = network
        self._setDefault(inputCol="content", outputCol="features")._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        files = dataset.withColumn(
            self.uid, wrap_jpeg(dataset.sparkSession, self.getInputCol())
        )
        decoded = F.when(image_status(self.uid) == "ok", F.call_udf(DECODE, self.uid))
        features_df = files.withColumn(
            self.uid, extract_features(decoded, self.network)
        )
        features_col = F.col(self.uid)
        vector = F.when(features_col.isNotNull(), array_to_vector(features_col))
        return features_df.withColumn(self.getOutputCol(), vector).drop(self.uid)


class _HeadParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
    shared.HasMaxIter,
    shared.HasTol,
):
    classes = Param(
        Params._dummy(),
        "classes",
        "the number of classes; labels count from 0",
        TypeConverters.toInt,
    )
    loss = Param(
        Params._dummy(),
        "loss",
        "CE, Label, SCE, BTLL, or module:NAME of a Loss",
        TypeConverters.toString,
    )
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "what the Label loss moves off the label",
        TypeConverters.toFloat,
    )
    weightDecay = Param(
        Params._dummy(),
        "weightDecay",
        "twice the price of a squared weight",
        TypeConverters.toFloat,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            classes=NUM_CLASSES,
            loss="Label",
            smoothing=SMOOTHING,
            weightDecay=1e-4,
            maxIter=500,
            tol=1e-8,
        )

    def _features(self, dataset: DataFrame) -> Column:
        """Return the features as an array column, or null unless all values are finite."""
        column = F.col(self.getFeaturesCol())
        is_vector = isinstance(dataset.select(column).schema[0].dataType, VectorUDT)
        values = (
            F.when(column.isNotNull(), vector_to_array(column))
            if is_vector
            else column.cast("array<double>")
        )
        return F.when(F.forall(values, lambda value: F.abs(value) < np.inf), values)


class LinearHead(Estimator, _HeadParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits logits = W * features + b to convergence. Features are ML vectors or arrays; weight decay excludes biases."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def setParams(self, **params) -> "LinearHead":
        return self._set(**params)

    def _config(self, num_features: int) -> TrainConfig:
        option_params = {
            "classes": self.classes,
            "first_loss": self.loss,
            "smoothing": self.smoothing,
        }
        option_params |= {
            "weight_decay": self.weightDecay,
            "epochs": self.maxIter,
            "tolerance": self.tol,
        }
        options = {
            option: self.getOrDefault(param) for option, param in option_params.items()
        }
        return TrainConfig.from_options(
            options | {"model": "head", "features": num_features, "switch_epoch": None}
        )

    def _samples(self, dataset: DataFrame) -> tuple[DataFrame, int]:
        """Validate the dataset and return it in the training schema, along with the number of features."""
        df = dataset.select(
            F.col(self.getLabelCol()).alias("label"),
            self._features(dataset).alias("features"),
        )
        is_valid = f"label >= 0 AND label < {self.getOrDefault(self.classes)} AND label % 1 = 0 AND features IS NOT NULL"
        size_exprs = "min(size(features))", "max(size(features))"
        num_invalid, min_size, max_size = df.selectExpr(
            f"count(*) - count_if({is_valid})", *size_exprs
        ).first()
        if num_invalid or not min_size or min_size != max_size:
            raise ValueError(
                f"a head needs samples with a class and equally many finite features; {num_invalid} are not"
            )
        return (
            df.selectExpr("0L AS row_id", "int(label) AS label", "features"),
            max_size,
        )

    def _fit_together(
        self, dataset: DataFrame, candidates: Sequence["LinearHead"]
    ) -> list["LinearHeadModel"]:
        samples, num_features = self._samples(dataset)
        runs = [
            trainer.init_head_run(candidate._config(num_features))
            for candidate in candidates
        ]
        with (
            cached(samples)
            if dataset.storageLevel == StorageLevel.NONE
            else nullcontext()
        ):
            trainer.fit(samples, runs)
        models = (LinearHeadModel(run.network)._resetUid(self.uid) for run in runs)
        return [
            candidate._copyValues(model) for candidate, model in zip(candidates, models)
        ]

    def _fit(self, dataset: DataFrame) -> "LinearHeadModel":
        return self._fit_together(dataset, [self])[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "LinearHeadModel"]]:
        """Fit one model per param map, sharing passes if all have the same input columns and number of classes."""
        candidates = [self.copy(params) for params in paramMaps]
        if (
            len(
                {
                    (
                        est.getFeaturesCol(),
                        est.getLabelCol(),
                        est.getOrDefault(est.classes),
                    )
                    for est in candidates
                }
            )
            != 1
        ):
            return super().fitMultiple(dataset, paramMaps)
        return iter(list(enumerate(candidates[0]._fit_together(dataset, candidates))))


class LinearHeadModel(Model, _HeadParams, _HoldsNetwork):
    """A fitted linear head and the params used to fit it.

    Adds the logits, softmax probabilities and argmax class (the lowest on ties), using the same columns and types as
    Spark's classifiers. The outputs are null for rows without the expected number of finite features.
    """

    def __init__(self, network: Network | None = None):
        super().__init__()
        self.network = network

    def behind(self, scaler: StandardScalerModel) -> "LinearHeadModel":
        """Return a copy with the upstream ``scaler`` fused into its weights. Unlike the scaler, it accepts nulls."""
        weights = self.network.head[:, :-1]
        biases = self.network.head[:, -1]
        stds = scaler.std.toArray()
        if scaler.getWithStd():
            weights = weights / np.where(stds > 0, stds, np.inf)
        if scaler.getWithMean():
            biases = biases - weights @ scaler.mean.toArray()
        model = self.copy({self.featuresCol: scaler.getInputCol()})
        model.network = replace(self.network, head=np.column_stack([weights, biases]))
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = self.network
        dim = self.network.head.shape[1] - 1

        @F.arrow_udf("logits ARRAY<DOUBLE>, probs ARRAY<DOUBLE>, predicted DOUBLE")
        def predict_batch(features: pa.Array) -> pa.Array:
            is_valid = features.value_lengths().fill_null(0).to_numpy() == dim
            inputs = np.zeros((len(features), dim))
            inputs[is_valid] = (
                features.filter(is_valid).flatten().to_numpy().reshape(-1, dim)
            )
            logits = network.logits(inputs)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            columns = (
                to_arrow_lists(logits),
                to_arrow_lists(probs),
                pa.array(probs.argmax(axis=1), pa.float64()),
            )
            return pa.StructArray.from_arrays(
                columns, ["logits", "probs", "predicted"], mask=pa.array(~is_valid)
            )

        result_col = F.col(self.uid)
        outputs = {
            self.getRawPredictionCol(): F.when(
                result_col.isNotNull(), array_to_vector(result_col["logits"])
            ),
            self.getProbabilityCol(): F.when(
                result_col.isNotNull(), array_to_vector(result_col["probs"])
            ),
            self.getPredictionCol(): result_col["predicted"],
        }
        scored = dataset.withColumn(self.uid, predict_batch(self._features(dataset)))
        return scored.withColumns(
            {name: column for name, column in outputs.items() if name}
        ).drop(self.uid)


class MacroF1Evaluator(
    Evaluator,
    shared.HasLabelCol,
    shared.HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Unweighted mean F1 over the classes seen as a label or prediction, for any classifier; 0 for an empty dataset."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(self.getLabelCol(), self.getPredictionCol()).toDF(
            "label", "predicted"
        )
        return next((row.macro_f1 for row in class_metrics(predictions).collect()), 0.0)
