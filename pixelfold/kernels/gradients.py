"""Losses and their derivatives for one batch of samples."""

from itertools import combinations_with_replacement

import numpy as np

from pixelfold.defaults import (
    BI_TEMPERED_T1,
    PROBABILITY_FLOOR,
    TARGET_FLOOR,
    TARGET_EPSILON,
)
from pixelfold.extensions import Loss
from pixelfold.kernels.backbone import Backbone
from pixelfold.kernels.network import Network, append_bias_input

# Curvature is evaluated this fraction of the way from the prediction to the target. At a confident prediction it is
# almost zero, so a step would overshoot whenever the target differs, as it does after switching loss functions.
CURVATURE_LEAD = 0.25

# Maximum number of head weights for which the full curvature matrix is accumulated (32 MB at this size).
FULL_CURVATURE_WEIGHTS = 2048

# Number of samples to buffer before updating the curvature of a deep network's head.
CURVATURE_BUFFER_SAMPLES = 64


def loss_terms(
    loss_spec: str | Loss,
    logits: np.ndarray,
    labels: np.ndarray,
    smoothing: float,
    curved: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Return each sample's loss, logit gradient and, if ``curved``, a factor R where R'R approximates the Hessian."""
    classes = logits.shape[1]
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted_logits - np.log(
        np.exp(shifted_logits).sum(axis=1, keepdims=True)
    )
    probs, target = np.exp(log_probs), (labels[:, None] == np.arange(classes)).astype(
        float
    )
    if loss_spec == "Label":
        target = np.where(target, 1 - smoothing, smoothing / (classes - 1))
    loss, logit_grad, scale = -(target * log_probs).sum(axis=1), probs - target, 1.0

    if not isinstance(loss_spec, str):
        loss, logit_grad = loss_spec(logits, labels), loss_spec.slopes(logits, labels)
        # Assume a loss with a larger gradient than cross-entropy has proportionally higher curvature.
        grad_norms = (
            abs(grad).sum(axis=1, keepdims=True) + PROBABILITY_FLOOR
            for grad in (logit_grad, probs - target)
        )
        scale = np.maximum(1, np.divide(*grad_norms))
    elif loss_spec == "SCE":
        penalty = -np.log(TARGET_FLOOR)
        loss = loss + penalty * (
            (1 - target) * np.maximum(probs, PROBABILITY_FLOOR)
        ).sum(axis=1)
        scale = 1 + penalty * (target * probs).sum(axis=1, keepdims=True)
        logit_grad = logit_grad * scale
    elif loss_spec == "BTLL":
        low_exp = 1 - BI_TEMPERED_T1
        high_exp = 2 - BI_TEMPERED_T1
        target_term = target * probs**low_exp
        prob_term = probs**high_exp
        loss = ((1 + TARGET_EPSILON) ** low_exp - target_term.sum(axis=1)) / low_exp + (
            prob_term.sum(axis=1) - 1
        ) / high_exp
        logit_grad = (
            prob_term
            - target_term
            - probs * (prob_term - target_term).sum(axis=1, keepdims=True)
        )

    if not curved:
        return loss, logit_grad, None
    lookahead = probs + CURVATURE_LEAD * (target - probs)
    return (
        loss,
        logit_grad,
        np.sqrt(scale * lookahead)[:, :, None]
        * (np.eye(classes) - lookahead[:, None, :]),
    )


def sum_derivatives(
    network: Network,
    inputs: np.ndarray | list,
    features: np.ndarray,
    logit_grad: np.ndarray,
    root: np.ndarray | None,
    dropout_mask: np.ndarray | float = 1.0,
) -> dict[str, np.ndarray]:
    """Sum the ``gradient`` with respect to ``network.parameters`` over the batch, and the curvature if given ``root``.

    ``features`` must already be multiplied by ``dropout_mask``. Pass a forward cache as ``inputs`` to avoid repeating
    the forward pass. For a deep network, ``curvature`` covers only the head.
    """
    cache = inputs if isinstance(inputs, list) else network.forward(inputs)[1]
    features = _move_sample_axis_last(append_bias_input(features))
    head_weights = network.head[:, :-1]
    gradient = (features @ logit_grad).T.ravel()
    if isinstance(network, Backbone):
        gradient = np.concatenate(
            [
                gradient,
                network.backward(cache, logit_grad @ head_weights * dropout_mask),
            ]
        )
    if isinstance(network, Backbone) or not network.input_size:
        return {"gradient": gradient} | (
            {} if root is None else _head_curvature(features, root)
        )

    jacobian = (
        _move_sample_axis_last(cache[0])
        * _move_sample_axis_last(np.atleast_2d(dropout_mask))[:, None]
    )
    sums = {
        "gradient": np.concatenate(
            [gradient, (jacobian @ (head_weights.T @ logit_grad.T)[:, :, None]).ravel()]
        )
    }
    return (
        sums
        if root is None
        else sums
        | {"curvature": _full_curvature(features, jacobian, root, head_weights)}
    )


def _full_curvature(
    features: np.ndarray,
    jacobian: np.ndarray,
    root: np.ndarray,
    head_weights: np.ndarray,
) -> np.ndarray:
    """Compute the curvature matrix for the head and stem parameters, block by block.

    Each weight row affects a single logit or feature. The block for two rows is therefore the product of their inputs,
    weighted by one scalar per sample: the curvature with respect to those two outputs.
    """
    (classes, num_features), batch_size = head_weights.shape, len(root)
    logit_hessian = _move_sample_axis_last(root.swapaxes(1, 2).copy() @ root)
    cross_hessian = head_weights.T @ logit_hessian
    feature_hessian = np.tensordot(head_weights, cross_hessian, (0, 0))
    head_size = classes * len(features)
    curvature = np.empty((head_size + num_features * jacobian.shape[1],) * 2)
    weighted = np.empty(jacobian.shape)

    def fill_block(row_start, inputs, col_start, weighted_inputs):
        block = inputs @ weighted_inputs.reshape(-1, batch_size).T
        rows = slice(row_start, row_start + len(block))
        columns = slice(col_start, col_start + block.shape[1])
        curvature[rows, columns], curvature[columns, rows] = block, block.T

    for label, start in enumerate(range(0, head_size, len(features))):
        fill_block(
            start, features, start, logit_hessian[label, label:, None] * features
        )
        fill_block(
            start,
            features,
            head_size,
            np.multiply(cross_hessian[label, :, None], jacobian, out=weighted),
        )
    for row, start in enumerate(range(head_size, len(curvature), jacobian.shape[1])):
        fill_block(
            start,
            jacobian[row],
            start,
            np.multiply(
                feature_hessian[row, row:, None], jacobian[row:], out=weighted[row:]
            ),
        )
    return curvature


class CurvatureAccumulator:
    """Buffers samples for a head's curvature to avoid allocating a full matrix for each large image."""

    def __init__(self):
        self._features = []
        self._roots = []
        self._sums = {}

    def add(self, features: np.ndarray, root: np.ndarray) -> None:
        self._features.append(features)
        self._roots.append(root)
        if sum(map(len, self._roots)) >= min(
            CURVATURE_BUFFER_SAMPLES, FULL_CURVATURE_WEIGHTS // root.shape[2]
        ):
            self.finish()

    def finish(self) -> dict[str, np.ndarray]:
        """Flush the buffer and return the accumulated curvature, or an empty dict if no samples were added."""
        features, roots, self._features, self._roots = (
            self._features,
            self._roots,
            [],
            [],
        )
        if roots:
            self._sums = _head_curvature(
                _move_sample_axis_last(append_bias_input(np.vstack(features))),
                np.vstack(roots),
                self._sums,
            )
        return self._sums


def _head_curvature(
    features: np.ndarray, root: np.ndarray, running_sums: dict | None = None
) -> dict[str, np.ndarray]:
    """Compute the head's curvature as one weighted Gram matrix of the features per pair of classes.

    Samples are added to ``running_sums`` one at a time, so rounding does not depend on the batch size.
    A wide head instead gets a single Gram matrix, ``class_curvature``, an upper bound on every class's curvature.
    """
    width, classes = len(features), root.shape[2]
    logit_hessian = root.swapaxes(1, 2).copy() @ root
    if classes * width > FULL_CURVATURE_WEIGHTS:
        weighted = features * np.sqrt(logit_hessian.trace(axis1=1, axis2=2))
        return {
            "class_curvature": (running_sums or {}).get("class_curvature", 0)
            + weighted @ weighted.T
        }
    shape = classes, width, classes, width
    curvature = (
        running_sums["curvature"].reshape(shape) if running_sums else np.zeros(shape)
    )
    if running_sums is None:
        for a, b in combinations_with_replacement(range(classes), 2):
            curvature[a, :, b] = curvature[b, :, a] = (
                features * logit_hessian[:, a, b]
            ) @ features.T
    else:
        a, b = np.triu_indices(classes)
        blocks = curvature[a, :, b]
        for sample, pair_weights in zip(features.T.copy(), logit_hessian[:, a, b]):
            blocks += (sample * pair_weights[:, None])[..., None] * sample
        curvature[a, :, b] = curvature[b, :, a] = blocks
    return {"curvature": curvature.reshape(classes * width, -1)}


def _move_sample_axis_last(values: np.ndarray) -> np.ndarray:
    """Move the sample axis, the only long one, to the last position, where NumPy is fastest."""
    return np.ascontiguousarray(np.moveaxis(values, 0, -1))
