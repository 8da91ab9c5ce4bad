"""Training run configuration."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from pkgutil import resolve_name
from typing import Self

from pixelfold import defaults
from pixelfold.extensions import Loss, Transform
from pixelfold.functions.augment import SKIPPED_STEP_SQL, TRAINING_RECIPES, Recipe

OPTION_CHOICES = {
    "backend": defaults.BACKENDS,
    "first_loss": defaults.LOSSES,
    "second_loss": (*defaults.LOSSES, None),
    "optimizer": ("Newton", *defaults.OPTIMIZERS),
    "scheduler": ("Constant", *defaults.SCHEDULERS),
    "augmentation": tuple(TRAINING_RECIPES),
}
MIN_VALUES = {
    "folds": 2,
    "classes": 2,
    "epochs": 1,
    "steps_per_epoch": 1,
    "batch_size": 1,
    "shard_batches": 0,
    "features": 1,
    "input_size": 2,
    "patience": 0,
    "weight_decay": 0,
    "tolerance": 0,
}

# Options that accept user-defined losses and transforms.
EXTENSIBLE_OPTIONS = ("first_loss", "second_loss", "augmentation", "transforms")


def _map_option(function: Callable, option: object) -> object:
    """Apply a function to a single value, to each entry of a list, or to each step of a recipe."""
    if isinstance(option, Mapping):
        return {function(step): probability for step, probability in option.items()}
    return (
        list(map(function, option))
        if isinstance(option, list | tuple)
        else function(option)
    )


@dataclass(frozen=True)
class TrainConfig:
    """Options for a training run, which starts with ``first_loss`` and uses ``second_loss`` from ``switch_epoch`` on.

    Each step is one Spark job over 1 / ``steps_per_epoch`` of the samples. The default optimizer is second-order and
    needs about ten steps in total; the others need many more, and a much smaller ``lr``. If ``tolerance`` is set,
    training stops early once no step is expected to reduce the loss by more than that. Both ``backend`` values
    decode images identically. ``debug`` limits each split to its first 100 samples.

    If ``shard_batches`` is set, each epoch is instead one job with a step per ``batch_size`` samples: shards of that
    many batches are trained in parallel and then averaged (see ``shards``). This requires a non-default optimizer.

    Either loss may be a user-defined ``Loss``, and ``augmentation`` may be a custom recipe. User-defined
    ``transforms`` are applied to every image before it is passed to the networks.

    ``dropout`` is the fraction of the head's input features dropped during training. The default optimizer updates
    the layers of a deep network with Adam, at ``backbone_lr`` times the learning rate.
    """

    model: str = "patch_net"
    seed: int = defaults.SEED
    folds: int = defaults.NUM_FOLDS
    classes: int = defaults.NUM_CLASSES
    epochs: int = defaults.EPOCHS
    first_loss: str | Loss = "CE"
    second_loss: str | Loss | None = "Label"
    switch_epoch: int | None = defaults.LOSS_SWITCH_EPOCH
    smoothing: float = defaults.SMOOTHING
    optimizer: str = "Newton"
    scheduler: str = "Constant"
    lr: float = 1.0
    weight_decay: float = 1e-4
    decay_biases: bool = False
    dropout: float = 0.0
    backbone_lr: float = 3e-4
    steps_per_epoch: int = 1
    batch_size: int = defaults.TRAIN_BATCH_SIZE
    shard_batches: int = 0
    patience: int = 3
    tolerance: float = 0.0
    features: int = defaults.NUM_FEATURES
    input_size: int = defaults.THUMBNAIL_SIZE
    grey: bool = False
    augmentation: str | Mapping = "standard"
    transforms: Sequence = ()
    backend: str = "pil"
    debug: bool = False

    def __post_init__(self):
        for option in fields(self):
            value = getattr(self, option.name)
            if not isinstance(
                value, int | float if option.type is float else option.type
            ):
                raise ValueError(f"{option.name} has the wrong type: {value!r}")
            if isinstance(value, str) and value not in OPTION_CHOICES.get(
                option.name, [value]
            ):
                raise ValueError(
                    f"unknown {option.name} {value!r}; choose from {OPTION_CHOICES[option.name]}"
                )
            if option.name in MIN_VALUES and not value >= MIN_VALUES[option.name]:
                raise ValueError(
                    f"{option.name} must be at least {MIN_VALUES[option.name]}"
                )
        if self.switch_epoch is not None and self.second_loss is None:
            raise ValueError("a switch_epoch needs a second_loss")
        if not (0 <= self.smoothing < 1 and 0 <= self.dropout < 1):
            raise ValueError("smoothing and dropout must be at least 0 and below 1")
        if not (self.lr > 0 and self.backbone_lr > 0):
            raise ValueError("lr and backbone_lr must be positive")
        if self.shard_batches and (
            self.optimizer == "Newton" or self.steps_per_epoch > 1 or self.tolerance
        ):
            raise ValueError(
                "shard_batches goes with neither the Newton optimizer, steps_per_epoch nor a tolerance"
            )
        if not all(
            isinstance(transform, Transform) and not transform.random
            for transform in self.transforms
        ):
            raise ValueError(
                "transforms must each be a Transform; a random one belongs in the augmentation"
            )
        if self.recipe.get("resize") != 1 or not all(
            isinstance(s, Transform) or s in SKIPPED_STEP_SQL for s in self.recipe
        ):
            raise ValueError(
                "augmentation must always resize, and its steps must be built in or each a Transform"
            )
        if self.input_size % 2:
            raise ValueError("input_size must be even")
        if not self.model or set(self.model) & set("/\\:"):
            raise ValueError("model must be a name that can be part of a folder name")

    @classmethod
    def from_options(cls, options: Self | Mapping | None) -> Self:
        """Build a config from plain options, resolving ``package.module:NAME`` references to losses or transforms."""
        if isinstance(options, cls):
            return options
        if unknown := sorted(
            set(options or ()) - {option.name for option in fields(cls)}
        ):
            raise ValueError(f"unknown options {unknown}")

        def resolve_reference(value):
            return (
                resolve_name(value)
                if isinstance(value, str) and ":" in value
                else value
            )

        overrides = dict(options or {})
        return cls(
            **overrides
            | {
                name: _map_option(resolve_reference, overrides[name])
                for name in EXTENSIBLE_OPTIONS
                if name in overrides
            }
        )

    def as_options(self) -> dict:
        """Return the options as plain values, representing user-defined losses and transforms by name."""
        serialised = {
            name: _map_option(lambda value: value and str(value), getattr(self, name))
            for name in EXTENSIBLE_OPTIONS
        }
        return vars(self) | serialised | {"steps": list(map(str, self.recipe))}

    @property
    def recipe(self) -> Recipe:
        return (
            TRAINING_RECIPES[self.augmentation]
            if isinstance(self.augmentation, str)
            else self.augmentation
        )

    def loss_at(self, epoch: int) -> str | Loss:
        return (
            self.first_loss
            if self.switch_epoch is None or epoch < self.switch_epoch
            else self.second_loss
        )
