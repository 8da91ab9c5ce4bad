"""User-defined image transforms and losses.

Both wrap plain numpy functions under a name and can be used wherever a built-in step or loss is accepted. Their code
is serialised with the tasks, so executors need only the installed packages it imports. Saved state and weights
reference them by name only, so use a new name whenever a function changes.
"""

import inspect
import re
import sys
import sysconfig
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import cloudpickle

from pixelfold.defaults import LOSSES
from pixelfold.kernels.lazy import ImageLike
from pixelfold.kernels.pixels import OPERATIONS

# Step size for central-difference gradients. It roughly balances truncation error and rounding error.
FINITE_DIFFERENCE_STEP = 2**-17


def _register_pickle_by_value(func: Callable) -> None:
    """Pickle the function's top-level module or package by value, unless it is installed or in the standard library."""
    module = inspect.getmodule(getattr(func, "func", func))
    if source_path := getattr(module, "__file__", None):
        is_installed = {"site-packages", "dist-packages"} & set(Path(source_path).parts)
        if not (
            is_installed
            or Path(source_path).is_relative_to(sysconfig.get_path("stdlib"))
        ):
            cloudpickle.register_pickle_by_value(
                sys.modules[module.__name__.partition(".")[0]]
            )


@dataclass(frozen=True)
class Transform:
    """A custom image transform. ``apply`` maps an HxWxC array of values from 0 to 255 to another; floats are rounded.

    In the ``transforms`` of a config or network, it runs on every image between resizing and normalisation during
    training, validation and scoring. In an augmentation recipe it is applied with the given probability. If ``random``
    is set, it also receives a numpy generator that depends only on the seed, the row and the epoch or view. A step
    that changes the image size must be followed by a resize before any crop or cutout.
    """

    name: str
    apply: Callable[..., np.ndarray]
    random: bool = False

    def __post_init__(self):
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name) or self.name in OPERATIONS:
            raise ValueError(
                f"a transform needs a lower-case name that no built-in step has, not {self.name!r}"
            )
        _register_pickle_by_value(self.apply)

    def __str__(self) -> str:
        return self.name

    def __call__(self, picture: ImageLike, seed: int = 0) -> np.ndarray:
        rng_args = [np.random.default_rng(seed % 2**64)] if self.random else []
        result = np.asarray(self.apply(np.array(picture), *rng_args))
        if result.shape[2:] != picture.shape[2:] or not result.size:
            raise ValueError(
                f"transform {self.name} turned a picture of shape {picture.shape} into {result.shape}"
            )
        return (
            result
            if result.dtype == np.uint8
            else (result.clip(0, 255) + 0.5).astype(np.uint8)
        )


@dataclass(frozen=True)
class Loss:
    """A custom loss. ``value(logits, labels)`` takes a row of logits and a label per sample and returns a loss for each.

    ``slope`` returns the gradient with respect to the logits. If it is omitted, the gradient is estimated by central
    differences, which costs two extra calls per class.
    """

    name: str
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    def __post_init__(self):
        if not re.fullmatch("[A-Za-z]+", self.name) or self.name in LOSSES:
            raise ValueError(
                f"a loss needs a name of letters that no built-in loss has, not {self.name!r}"
            )
        for func in filter(None, (self.value, self.slope)):
            _register_pickle_by_value(func)

    def __str__(self) -> str:
        return self.name

    def _checked(
        self, values: np.ndarray, expected_shape: tuple[int, ...]
    ) -> np.ndarray:
        if np.shape(values) != expected_shape or not np.isfinite(values).all():
            raise ValueError(
                f"loss {self.name} must give finite numbers of shape {expected_shape}"
            )
        return np.asarray(values, float)

    def __call__(self, logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._checked(self.value(logits.copy(), labels.copy()), labels.shape)

    def slopes(self, logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if self.slope:
            return self._checked(self.slope(logits.copy(), labels.copy()), logits.shape)
        perturbations = FINITE_DIFFERENCE_STEP * np.eye(logits.shape[1])
        differences = [
            self(logits + delta, labels) - self(logits - delta, labels)
            for delta in perturbations
        ]
        return np.column_stack(differences) / (2 * FINITE_DIFFERENCE_STEP)
