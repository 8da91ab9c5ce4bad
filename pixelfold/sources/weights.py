"""Load saved networks, validating their sizes and shapes before they are sent to the executors."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pixelfold.defaults import NUM_CLASSES, NUM_FEATURES
from pixelfold.extensions import Transform
from pixelfold.kernels.backbone import Backbone, Layer
from pixelfold.kernels.network import PATCH_PIXELS, Network
from pixelfold.runtime import create_local_frame
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import LAYERS, SCHEMAS

# Per-job limits on the number of networks and the total size of their weights in double precision.
MAX_NETWORKS = 10_000
MAX_WEIGHT_BYTES = 2**28

# Optional columns hold the layers that form a deep network's stem and the names of user-defined transforms.
FULL_WEIGHTS_SCHEMA = f"{SCHEMAS['model_weights']}, {LAYERS}, transforms ARRAY<STRING>"
OPTIONAL_COLUMNS = ("layers", "transforms")


def _estimate_byte_size(column: Column, data_type: DataType) -> Column:
    """Estimate the size of a column value in bytes, assuming eight bytes per number."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_byte_size(column[field.name], field.dataType)
            for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return (
            F.coalesce(F.octet_length(column), F.lit(0))
            if isinstance(data_type, StringType)
            else F.lit(8)
        )
    num_bytes = F.array_size(column).cast("bigint") * 8
    if isinstance(data_type.elementType, StructType | ArrayType | StringType):
        num_bytes = F.aggregate(
            column,
            num_bytes,
            lambda acc, x: acc + _estimate_byte_size(x, data_type.elementType),
        )
    return F.coalesce(num_bytes, F.lit(0))


def _collect_with_size_limit(df: DataFrame) -> list[Row]:
    """Collect row sizes and small rows in one pass. Large rows are collected only after checking the total size."""
    row_size = _estimate_byte_size(F.struct("*"), df.schema)
    small_row = F.when(
        row_size <= MAX_WEIGHT_BYTES // (MAX_NETWORKS + 1), F.struct("*")
    )
    sized_rows = df.select(small_row.alias("row"), row_size.alias("bytes")).take(
        MAX_NETWORKS + 1
    )
    if len(sized_rows) > MAX_NETWORKS:
        raise ValueError(
            f"more than {MAX_NETWORKS} networks are too many to send to every task"
        )
    if (total := sum(entry.bytes for entry in sized_rows)) > MAX_WEIGHT_BYTES:
        raise ValueError(
            f"{total} bytes of weights are more than the {MAX_WEIGHT_BYTES} that a job can send its tasks"
        )
    rows = [entry.row for entry in sized_rows]
    return df.collect() if None in rows else rows


def load_networks(
    weights: DataFrame,
    classes: int = NUM_CLASSES,
    features: int = NUM_FEATURES,
    grey: bool = False,
    transforms: Sequence[Transform] = (),
) -> list[Network]:
    """Load all networks from a weights table, sorted by model and fold. Weights of the wrong shape are rejected.

    Any user-defined transforms a network was trained with must be provided in ``transforms``.
    """
    transforms_by_name = {transform.name: transform for transform in transforms}
    networks = []
    for row in _collect_with_size_limit(weights):
        required = row.asDict().get("transforms") or []
        if missing := [name for name in required if name not in transforms_by_name]:
            raise ValueError(
                f"model {row.model!r}, fold {row.fold} needs the transforms {missing}"
            )
        networks.append(
            replace(
                _checked(row, classes, features, grey),
                transforms=tuple(map(transforms_by_name.get, required)),
            )
        )
    return sorted(networks, key=lambda network: (network.model, network.fold))


def load_network(weights: DataFrame, model: str, fold: int, **shape) -> Network:
    """Load the single image network for a model and fold; ``shape`` is forwarded to ``load_networks``."""
    matching_df = weights.filter(
        (F.col("model") == model) & F.expr(f"fold = {fold:d} AND input_size > 0")
    )
    networks = load_networks(matching_df, **shape)
    if len(networks) != 1:
        raise ValueError(
            f"expected one network for model {model!r}, fold {fold}; found {len(networks)}"
        )
    return networks[0]


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a weights table from checkpoint files (``.json``), a training job's output folder, or Parquet."""
    reader = spark.read.schema(FULL_WEIGHTS_SCHEMA)
    stored_table = ResultStore(spark, path).table("weights")
    if path.endswith(".json"):
        return reader.json(path, mode="FAILFAST")
    return stored_table.read() if stored_table.exists() else reader.parquet(path)


def load_backbones(pretrained_df: DataFrame) -> list[tuple[Backbone, dict]]:
    """Load each pretrained backbone with its training options, sorted by model."""
    backbones = []
    for row in sorted(
        _collect_with_size_limit(pretrained_df), key=lambda row: row.model
    ):
        layers, stem = _parse_layers(row, f"model {row.model!r}")
        train_options = {
            name: row[name] for name in ("epochs", "switch_epoch", "smoothing")
        }
        backbones.append(
            (
                Backbone(row.model, 0, row.input_size, stem, np.empty((0, 1)), layers),
                train_options,
            )
        )
    return backbones


def build_weights_table(spark: SparkSession, networks: Sequence[Network]) -> DataFrame:
    records = [network.record() for network in networks]
    unused_cols = [
        name
        for name in OPTIONAL_COLUMNS
        if not any(name in record for record in records)
    ]
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(FULL_WEIGHTS_SCHEMA)
            if field.name not in unused_cols
        ]
    )
    return create_local_frame(
        spark, [list(map(record.get, schema.names)) for record in records], schema
    )


def _read_matrix(row: Row, column: str, name: str, *shape: int) -> np.ndarray:
    values = np.array(row[column] or [], float)
    if values.size != math.prod(shape) or not np.isfinite(values).all():
        raise ValueError(
            f"{name}: {column} must hold {'x'.join(map(str, shape))} finite numbers"
        )
    return values.reshape(shape)


def _read_matrix_with_bias(
    row: Row, column: str, name: str, num_rows: int, num_cols: int
) -> np.ndarray:
    return np.hstack(
        [
            _read_matrix(row, column, name, num_rows, num_cols),
            _read_matrix(row, f"{column}_bias", name, num_rows, 1),
        ]
    )


def _parse_layers(row: Row, name: str) -> tuple[tuple[Layer, ...], np.ndarray]:
    layers = []
    params = []
    in_size = row.input_size or 0
    in_channels = 3
    if in_size < 1 or not row.layers or None in row.layers:
        raise ValueError(f"{name}: a backbone needs layers and a positive input_size")
    for index, spec in enumerate(row.layers):
        layer = Layer(
            in_channels,
            spec.channels,
            spec.kernel,
            spec.stride,
            spec.padding,
            spec.skip,
        )
        has_positive_sizes = (
            None not in layer and min(layer.channels, layer.kernel, layer.stride) > 0
        )
        if (
            not has_positive_sizes
            or layer.padding < 0
            or layer.kernel > in_size + 2 * layer.padding
        ):
            raise ValueError(f"{name}: layer {index} has impossible sizes")
        out_shape = (
            in_size + 2 * layer.padding - layer.kernel
        ) // layer.stride + 1, layer.channels
        if layer.skip and out_shape != (in_size, in_channels):
            raise ValueError(
                f"{name}: layer {index} adds its input to an output of another shape"
            )
        weights = _read_matrix(
            spec,
            "weights",
            name,
            layer.channels,
            in_channels,
            layer.kernel,
            layer.kernel,
        )
        params += weights.transpose(2, 3, 1, 0).ravel(), _read_matrix(
            spec, "bias", name, layer.channels
        )
        layers.append(layer)
        in_size, in_channels = out_shape
    return tuple(layers), np.concatenate(params)[None]


def _checked(row: Row, classes: int, features: int, grey: bool) -> Network:
    name = f"model {row.model!r}, fold {row.fold}"
    if "layers" in row and row.layers:
        layers, stem = _parse_layers(row, name)
        head = _read_matrix_with_bias(row, "head", name, classes, layers[-1].channels)
        backbone = Backbone(row.model, row.fold, row.input_size, stem, head, layers)
        return (
            backbone.for_grey(_read_matrix_with_bias(row, "stem", name, 3, 1))
            if "stem" in row and row.stem
            else backbone
        )
    if row.input_size is None or row.input_size < 0 or row.input_size % 2:
        raise ValueError(
            f"{name}: input_size must be even and not negative, not {row.input_size}"
        )
    stem = _read_matrix_with_bias(
        row,
        "stem",
        name,
        features if row.input_size else 0,
        PATCH_PIXELS * (1 if grey else 3),
    )
    return Network(
        row.model,
        row.fold,
        row.input_size,
        stem,
        _read_matrix_with_bias(row, "head", name, classes, features),
    )
