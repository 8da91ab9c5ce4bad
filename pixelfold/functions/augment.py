"""Augmentation plans: which steps are applied to a row, and with what parameters.

Every random value is a hash of the seed, the row's keys and the step, so plans are deterministic across task
retries and independent of partitioning and of other rows. ``kernels.pixels.apply_plan`` executes a plan.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.defaults import SEED, THUMBNAIL_SIZE
from pixelfold.extensions import Transform
from pixelfold.functions.headers import MAX_SIDE
from pixelfold.functions.vectors import double
from pixelfold.kernels import pixels

# A recipe is an ordered mapping from built-in operations and custom transforms to the probability of applying each.
Recipe = Mapping[str | Transform, float]

TRAINING_RECIPES = {
    "none": {"resize": 1},
    "standard": {
        "resize": 1,
        "transpose": 0.5,
        "hflip": 0.5,
        "vflip": 0.5,
        "warp": 0.5,
    },
    "area_crop": {
        "area_crop": 1,
        "resize": 1,
        "transpose": 0.5,
        "hflip": 0.5,
        "vflip": 0.5,
        "warp": 0.5,
    },
}
TTA_RECIPES = {
    "random_crop": {
        "warp": 0.5,
        "hflip": 0.5,
        "vflip": 0.5,
        "transpose": 0.5,
        "random_crop": 0.5,
    },
    "cutout": {
        "warp": 0.5,
        "hflip": 0.5,
        "vflip": 0.5,
        "transpose": 0.5,
        "center_crop": 0.5,
        "cutout": 0.5,
    },
}

# SQL for the value of each plan field when its operation is skipped.
SKIPPED_STEP_SQL = {
    **dict.fromkeys(("hflip", "vflip", "transpose"), "false"),
    **dict.fromkeys(
        ("center_crop", "random_crop", "area_crop", "cutout"),
        "CAST(NULL AS ARRAY<INT>)",
    ),
    "warp": "CAST(NULL AS ARRAY<DOUBLE>)",
    "resize": "CAST(NULL AS INT)",
}

# Warp parameter ranges: rotation in degrees, zoom factor, and shift right and down as fractions of the image size.
WARP_RANGES = {
    "angle": (-45, 45),
    "zoom": (0.9, 1.1),
    "dx": (-0.0625, 0.0625),
    "dy": (-0.0625, 0.0625),
}

# Box size as a fraction of each image dimension. The result is rounded up to whole pixels.
BOX_SIZE_RATIOS = {"center_crop": 7 / 8, "random_crop": 7 / 8, "cutout": 1 / 4}

# An area crop samples an area fraction and an aspect ratio within MAX_ASPECT_RATIO of 1, with up to ten attempts.
CROP_AREA_RANGE = (0.08, 1)
MAX_ASPECT_RATIO = 4 / 3
MAX_CROP_ATTEMPTS = 10

# Takes SQL for additional keys and returns SQL for a uniform random value. Different keys give independent values.
Sampler = Callable[..., str]


def resizes_first(recipe: Recipe) -> bool:
    """Return whether the recipe always starts with a resize, so that a pre-resized image gives the same result."""
    return next(iter(recipe.items())) == ("resize", 1)


def make_plan_executor(*recipes: Recipe) -> Callable:
    """Return ``pixels.apply_plan`` bound to the built-in operations and any custom transforms in these recipes."""
    custom_transforms = {
        step for recipe in recipes for step in recipe if isinstance(step, Transform)
    }
    if len(by_name := {step.name: step for step in custom_transforms}) < len(
        custom_transforms
    ):
        raise ValueError("different transforms need different names")
    return partial(pixels.apply_plan, operations=pixels.OPERATIONS | by_name)


def sample_plan(
    recipe: Recipe, keys: Sequence[str], seed: int = SEED, size: int = THUMBNAIL_SIZE
) -> Column:
    """Sample a plan as a struct with one field per step, named after its operation.

    ``keys`` are the SQL expressions that identify a random draw, such as the row and the epoch. Flips are booleans.
    A warp is [angle, zoom, dx, dy], a box is [top, left, height, width], a resize is the new side length and a
    custom transform is its seed; these are null if the step is skipped. Boxes that come before a resize read the
    ``height`` and ``width`` columns.
    """
    return F.expr(_plan_sql(recipe, keys, seed, size))


def sample_view_plans(
    recipe: Recipe,
    keys: Sequence[str],
    num_views: int,
    seed: int = SEED,
    size: int = THUMBNAIL_SIZE,
) -> Column:
    """Sample an array of independent plans, one per view of an image."""
    return F.expr(
        f"transform(sequence(0, {num_views - 1}), view -> {_plan_sql(recipe, [*keys, 'view'], seed, size)})"
    )


def align_plan_schemas(recipes_by_column: Mapping[str, Recipe]) -> list[Column]:
    """Give the named ``sample_view_plans`` columns a field for every operation, so all recipes share one schema."""

    def fields_sql(recipe):
        return ", ".join(
            f"{f'plan.{name}' if name in recipe else default} AS {name}"
            for name, default in SKIPPED_STEP_SQL.items()
        )

    return [
        F.expr(f"transform({column}, plan -> struct({fields_sql(recipe)}))")
        for column, recipe in recipes_by_column.items()
    ]


def _plan_sql(recipe: Recipe, keys: Sequence[str], seed: int, size: int) -> str:
    """Build the SQL for a plan. Image dimensions are tracked across steps because boxes depend on them."""
    height, width = "height", "width"
    fields = []
    for operation, probability in recipe.items():
        sampler = partial(_uniform_sql, seed, *keys, repr(str(operation)))
        is_applied = (
            "true" if probability >= 1 else f"{sampler()} < {double(probability)}"
        )
        params, output_dims = _step_parameters_sql(
            operation, sampler, height, width, size
        )
        fields.append(
            f"'{operation}', "
            + (f"if({is_applied}, {params}, NULL)" if params else is_applied)
        )
        if output_dims and probability >= 1:
            height, width = output_dims
        elif output_dims:
            height, width = (
                f"if({is_applied}, {new}, {old})"
                for new, old in zip(output_dims, (height, width))
            )
    return f"named_struct({', '.join(fields)})"


def _step_parameters_sql(
    operation: str | Transform, sampler: Sampler, height: str, width: str, size: int
) -> tuple[str | None, tuple | None]:
    """Return SQL for a step's parameters (None if it has none) and output dimensions (None if unchanged)."""
    match operation:
        case Transform():
            return f"1 + bigint({sampler(repr('seed'))} * {double(2**53)})", None
        case "hflip" | "vflip":
            return None, None
        case "transpose":
            return None, (width, height)
        case "resize":
            return str(size), (size, size)
        case "warp":
            warp_params = (
                _uniform_range_sql(sampler(repr(name)), *bounds)
                for name, bounds in WARP_RANGES.items()
            )
            return f"array({', '.join(warp_params)})", None
        case "center_crop" | "random_crop" | "cutout":
            box_dims = tuple(
                f"int(ceil({dim} * {double(BOX_SIZE_RATIOS[operation])}))"
                for dim in (height, width)
            )
            box = _box_sql(
                height,
                width,
                *box_dims,
                None if operation == "center_crop" else sampler,
            )
            return box, None if operation == "cutout" else box_dims
        case "area_crop":
            box = _random_area_box_sql(height, width, sampler)
            return box, (f"{box}[2]", f"{box}[3]")
    raise ValueError(f"unknown augmentation {operation!r}")


def _uniform_sql(*keys: object) -> str:
    """Build the SQL for a uniform value in [0, 1) from the top 53 bits of a hash of the keys."""
    return f"shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) * {double(2**-53)}"


def _uniform_range_sql(uniform: str, low: float, high: float) -> str:
    return f"({double(low)} + {uniform} * {double(high - low)})"


def _box_sql(
    height: str, width: str, box_height: str, box_width: str, sampler: Sampler | None
) -> str:
    """Build the SQL for a box at a uniformly random position inside the image, or centred if ``sampler`` is None."""
    margins = {
        "'top'": f"({height} - {box_height})",
        "'left'": f"({width} - {box_width})",
    }
    offsets = (
        f"int({sampler(name)} * ({margin} + 1))" if sampler else f"int({margin} div 2)"
        for name, margin in margins.items()
    )
    return f"array({', '.join(offsets)}, {box_height}, {box_width})"


def _random_area_box_sql(height: str, width: str, sampler: Sampler) -> str:
    """Build the SQL for the first sampled box that fits, or else the largest centre crop with a valid aspect ratio."""
    area = f"{_uniform_range_sql(sampler(repr('area'), 'attempt'), *CROP_AREA_RANGE)} * {height} * {width}"
    aspect = f"exp({_uniform_range_sql(sampler(repr('aspect'), 'attempt'), -math.log(MAX_ASPECT_RATIO), math.log(MAX_ASPECT_RATIO))})"
    crop_height = _round_pixels_sql(f"sqrt({area} / {aspect})")
    crop_width = _round_pixels_sql(f"sqrt({area} * {aspect})")

    attempts = f"transform(sequence(1, {MAX_CROP_ATTEMPTS}), attempt -> struct({crop_height} AS h, {crop_width} AS w))"
    valid_attempts = (
        f"filter({attempts}, drawn -> drawn.h <= {height} AND drawn.w <= {width})"
    )
    sampled_boxes = f"transform(slice({valid_attempts}, 1, 1), drawn -> {_box_sql(height, width, 'drawn.h', 'drawn.w', sampler)})"

    max_height, max_width = (
        _round_pixels_sql(f"{dim} * {double(MAX_ASPECT_RATIO)}")
        for dim in (width, height)
    )
    fallback_box = _box_sql(
        height,
        width,
        f"least({height}, {max_height})",
        f"least({width}, {max_width})",
        None,
    )
    return f"coalesce(get({sampled_boxes}, 0), {fallback_box})"


def _round_pixels_sql(length: str) -> str:
    """Build the SQL to round a length to whole pixels, clamped between 1 and ``MAX_SIDE``."""
    return f"greatest(1, int(least({length} + 0.5D, {MAX_SIDE})))"
