"""Load externally trained deep networks in ONNX format for the scoring jobs.

This module requires the optional ``onnxruntime`` package on both the driver and the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pixelfold.defaults import NUM_CLASSES, PHOTO_SIZE
from pixelfold.kernels import pixels
from pixelfold.kernels.network import resize_and_stack
from pixelfold.sources.files import HadoopFolder

MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True, eq=False)
class ExportedNetwork:
    """A ``Classifier`` whose graph maps a batch of normalised channel-first tensors to logits."""

    model: str
    fold: int
    input_size: int
    grey: bool
    classes: int
    digest: str
    graph: Broadcast

    @cached_property
    def _session(self):
        import onnxruntime

        # Use a single thread because Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph.value, options, ["CPUExecutionProvider"]
        )

    def inputs(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return pixels.tensor(
            resize_and_stack(images, self.input_size, self.grey)
        ).astype(np.float32)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Run inference in a single batch, or per image if the model has a fixed batch size of one."""
        input_spec = self._session.get_inputs()[0]
        batches = inputs[:, None] if input_spec.shape[:1] == [1] else [inputs]
        return np.concatenate(
            [self._session.run(None, {input_spec.name: batch})[0] for batch in batches],
            dtype=float,
        )


def load_exported_network(
    spark: SparkSession,
    path: str,
    model: str,
    fold: int = 0,
    input_size: int = PHOTO_SIZE,
    classes: int = NUM_CLASSES,
    grey: bool = False,
) -> ExportedNetwork:
    """Check an ONNX file's size, broadcast it, and validate its output shape by scoring a black image."""
    parent, _, name = str(path).rpartition("/")
    folder = HadoopFolder(spark, parent or ".")
    if folder.size(name) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_MODEL_BYTES} bytes that are sent to every executor"
        )
    content = folder.read_bytes(name)
    digest = hashlib.sha256(b"%d " % input_size + content).hexdigest()
    network = ExportedNetwork(
        model,
        fold,
        input_size,
        grey,
        classes,
        digest,
        spark.sparkContext.broadcast(content),
    )
    network_copy = replace(network)
    shape = network_copy.logits(
        network_copy.inputs([np.zeros((1, 1, 3), np.uint8)])
    ).shape
    if shape != (1, classes):
        raise ValueError(
            f"{path} gives outputs of shape {shape[1:]} instead of {classes} logits"
        )
    return network
