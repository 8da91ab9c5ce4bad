"""A deep convolutional network with a linear head, and its gradient for one batch of images."""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple, Self

import numpy as np

from pixelfold.kernels.network import Network
from pixelfold.kernels.pixels import CHANNEL_MEANS, CHANNEL_STDS


class Layer(NamedTuple):
    """A convolution with a residual connection if ``skip`` is set, followed by ReLU unless ``linear`` is set."""

    inputs: int
    channels: int
    kernel: int
    stride: int
    padding: int
    skip: bool
    linear: bool = False

    @property
    def size(self) -> int:
        return (self.inputs * self.kernel**2 + 1) * self.channels


# Maps luminance in [0, 1] to the three input channels of a colour backbone.
GREY_ADAPTER = Layer(
    inputs=1, channels=3, kernel=1, stride=1, padding=0, skip=False, linear=True
)

# Per-channel weight and bias that make the adapter normalise a greyscale image as if it were RGB.
IDENTITY_ADAPTER_WEIGHTS = np.column_stack(
    [1 / CHANNEL_STDS, -CHANNEL_MEANS / CHANNEL_STDS]
)

# Per layer of a forward pass: the im2col matrix of its padded input (one window per row) and its output.
ForwardCache = list[tuple[np.ndarray, np.ndarray]]


def _window_view(padded: np.ndarray, layer: Layer) -> np.ndarray:
    """Return a sliding-window view of a padded input, indexed by image, output row, output column and kernel row."""
    (batch_size, side, _, channels), itemsize = padded.shape, padded.itemsize
    out_side = (side - layer.kernel) // layer.stride + 1
    col_stride = channels * itemsize
    row_stride = side * channels * itemsize
    strides = (
        side * row_stride,
        layer.stride * row_stride,
        layer.stride * col_stride,
        row_stride,
        itemsize,
    )
    return np.ndarray(
        (batch_size, out_side, out_side, layer.kernel, layer.kernel * channels),
        padded.dtype,
        padded,
        0,
        strides,
    )


def _extract_windows(values: np.ndarray, layer: Layer) -> np.ndarray:
    """Extract the flattened kernel windows (im2col), indexed by image, output row and output column."""
    (batch_size, side, _, channels), pad, padded = (
        values.shape,
        layer.padding,
        np.ascontiguousarray(values),
    )
    if pad:
        padded = np.zeros(
            (batch_size, side + 2 * pad, side + 2 * pad, channels), np.float32
        )
        padded[:, pad:-pad, pad:-pad] = values
    view = _window_view(padded, layer)
    return view.reshape(*view.shape[:3], layer.kernel**2 * channels)


def _apply_weights(windows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute the pre-activations for each window. For single-value windows, a loop is much faster than matmul."""
    if windows.shape[1] > 1:
        outputs = windows @ matrix[:-1]
        return np.add(outputs, matrix[-1], out=outputs)
    outputs = np.empty((len(windows), matrix.shape[1]), np.float32)
    for channel, (weight, bias) in enumerate(matrix.T):
        np.add(windows[:, 0] * weight, bias, out=outputs[:, channel])
    return outputs


def _conv_input_gradient(
    output_grad: np.ndarray, layer: Layer, weights: np.ndarray, side: int
) -> np.ndarray:
    """Backpropagate a convolution's pre-activation gradient to its ``side`` x ``side`` input."""
    batch_size = len(output_grad)
    extent = output_grad.shape[1] * layer.stride
    pad = layer.padding
    padded_side = side + 2 * layer.padding
    input_grad = np.zeros(
        (batch_size, padded_side, padded_side, layer.inputs), np.float32
    )
    if layer.kernel <= layer.stride:
        # Non-overlapping windows need no accumulation, so even a wide kernel takes a single matmul.
        row_weights = weights.reshape(layer.kernel, -1, layer.channels).swapaxes(1, 2)
        np.matmul(
            output_grad[:, :, None],
            row_weights,
            out=_window_view(input_grad, layer).swapaxes(2, 3),
        )
    else:
        offset_grads = output_grad.reshape(-1, layer.channels) @ weights.reshape(
            -1, layer.inputs, layer.channels
        ).swapaxes(1, 2)
        for (y, x), offset_grad in zip(
            product(range(layer.kernel), repeat=2), offset_grads, strict=True
        ):
            region = input_grad[
                :, y : y + extent : layer.stride, x : x + extent : layer.stride
            ]
            region += offset_grad.reshape(region.shape)
    return input_grad[:, pad : pad + side, pad : pad + side]


@dataclass(frozen=True, eq=False)
class Backbone(Network):
    """A deep network whose layer parameters are flattened into the single row of ``stem``.

    Each layer stores its weights in (row, column, input channel, output channel) order, followed by its biases.
    Images are channel-last float32 arrays, so each layer is a single matrix multiplication.
    """

    layers: tuple[Layer, ...]

    @property
    def grey(self) -> bool:
        return self.layers[0] == GREY_ADAPTER

    def for_grey(self, adapter: np.ndarray = IDENTITY_ADAPTER_WEIGHTS) -> Self:
        """Return a copy with a trainable ``GREY_ADAPTER`` prepended, or this network if it is already greyscale."""
        if self.grey:
            return self
        return replace(
            self,
            layers=(GREY_ADAPTER, *self.layers),
            stem=np.append(adapter.T, self.stem)[None],
        )

    @cached_property
    def _matrices(self) -> list[np.ndarray]:
        """Per-layer weight matrices, with one column per output channel and the biases in the last row."""
        parts = np.split(
            self.stem[0].astype(np.float32),
            np.cumsum([layer.size for layer in self.layers])[:-1],
        )
        return [
            part.reshape(-1, layer.channels)
            for part, layer in zip(parts, self.layers, strict=True)
        ]

    @property
    def input_windows(self) -> tuple[int, int, int] | None:
        """Kernel, stride and padding used to extract input windows; None if the first layer is residual."""
        first_layer = self.layers[0]
        return (
            None
            if first_layer.skip
            else (first_layer.kernel, first_layer.stride, first_layer.padding)
        )

    def normalised(self, batch: np.ndarray) -> np.ndarray:
        """Normalise a batch and extract the first layer's windows, by far the largest, once for all folds and models."""
        values = self._scaled(batch)
        return (
            _extract_windows(values, self.layers[0]) if self.input_windows else values
        )

    def _scaled(self, batch: np.ndarray) -> np.ndarray:
        if self.grey:
            return batch / np.float32(255)
        side = self.input_size
        rows = batch.reshape(len(batch), side, -1) * np.tile(
            1 / (255 * CHANNEL_STDS), side
        ).astype(np.float32)
        rows -= np.tile(CHANNEL_MEANS / CHANNEL_STDS, side).astype(np.float32)
        return rows.reshape(batch.shape)

    def forward(self, values: np.ndarray) -> tuple[np.ndarray, ForwardCache]:
        """Return the features (global average pooling of the last layer) and the cache for ``backward``."""
        cache = []
        for layer, matrix in zip(self.layers, self._matrices, strict=True):
            windows = (
                values
                if self.input_windows and not cache
                else _extract_windows(values, layer)
            )
            flat_windows = windows.reshape(-1, len(matrix) - 1)
            outputs = _apply_weights(flat_windows, matrix).reshape(
                *windows.shape[:3], layer.channels
            )
            if layer.skip:
                outputs += values
            values = outputs if layer.linear else np.maximum(outputs, 0, out=outputs)
            cache.append((flat_windows, values))
        return values.mean(axis=(1, 2), dtype=float), cache

    def features(self, inputs: np.ndarray) -> np.ndarray:
        return self.forward(inputs)[0]

    def backward(self, cache: ForwardCache, feature_grad: np.ndarray) -> np.ndarray:
        """Backpropagate ``feature_grad`` and return the gradient with respect to ``stem``, summed over the batch."""
        grad = (feature_grad / cache[-1][1].shape[1] ** 2).astype(np.float32)[
            :, None, None
        ]
        param_grads = []
        for index in reversed(range(len(cache))):
            layer, (flat_windows, outputs) = self.layers[index], cache[index]
            grad = grad if layer.linear else grad * (outputs > 0)
            flat_grad = grad.reshape(-1, layer.channels)
            param_grads[:0] = (flat_grad.T @ flat_windows).T.ravel(), np.einsum(
                "wc->c", flat_grad
            )
            if index:
                input_grad = _conv_input_gradient(
                    grad,
                    layer,
                    self._matrices[index][:-1],
                    cache[index - 1][1].shape[1],
                )
                grad = input_grad + grad if layer.skip else input_grad
        return np.concatenate(param_grads, dtype=float)

    def record(self) -> dict:
        """Serialise the network as a row of a tuned-backbone table.

        Weights are in (output channel, input channel, row, column) order. A greyscale network's adapter is stored
        in ``stem`` and ``stem_bias``.
        """
        layers, adapter = [], {}
        for layer, matrix in zip(self.layers, self._matrices, strict=True):
            weights = (
                matrix[:-1]
                .reshape(layer.kernel, layer.kernel, layer.inputs, -1)
                .transpose(3, 2, 0, 1)
            )
            weights = weights.ravel().tolist()
            bias = matrix[-1].tolist()
            if layer == GREY_ADAPTER:
                adapter = {"stem": weights, "stem_bias": bias}
            else:
                config = {
                    name: value
                    for name, value in layer._asdict().items()
                    if name not in ("inputs", "linear")
                }
                layers.append(config | {"weights": weights, "bias": bias})
        head = {
            "head": self.head[:, :-1].ravel().tolist(),
            "head_bias": self.head[:, -1].tolist(),
        }
        return {**self._identity(), **adapter, "layers": layers, **head}
