"""The tempered logarithm and exponential of Amid et al. (2019), and the formulas built from them.

The scalar functions return SQL strings so that ``operators.tempered`` can compose them into its iterations.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES, TARGET_EPSILON
from pixelfold.functions.vectors import double, entries, sum_sql, vector_of

MAX_MULTIPLIED_POWER = 6


def power(base: str, exponent: float) -> str:
    """Build the SQL for ``base`` raised to ``exponent``.

    Common temperatures give small integer exponents, for which repeated multiplication is much faster than ``pow``.
    """
    int_exponent = round(exponent)
    if 0 < abs(int_exponent) <= MAX_MULTIPLIED_POWER and math.isclose(
        exponent, int_exponent, rel_tol=1e-14
    ):
        product = " * ".join([f"({base})"] * abs(int_exponent))
        return f"({product})" if int_exponent > 0 else f"pow({product}, -1)"
    return f"pow({base}, {double(exponent)})"


def exp_base(u: str, t: float) -> str:
    """Build the SQL for the base that ``exp_t`` raises to the power 1 / (1 - t)."""
    return f"greatest(1 + {double(1 - t)} * ({u}), 0D)"


def exp_t(u: str, t: float) -> str:
    return f"exp({u})" if t == 1 else power(exp_base(u, t), 1 / (1 - t))


def log_t(u: str, t: float) -> str:
    if t == 1:
        return f"if(({u}) = 0, double('-inf'), ln({u}))"
    return f"(({power(u, 1 - t)} - 1) / {double(1 - t)})"


def escort(probs: str, t: float, classes: int = NUM_CLASSES) -> Column:
    """Compute the escort distribution: the gradient of the tempered normaliser with respect to the logits."""
    weights = [power(prob, t) for prob in entries(probs, classes)]
    return vector_of(f"{weight} / {sum_sql(weights)}" for weight in weights)


def tempered_divergence(
    target: str, probs: str, t: float, classes: int = NUM_CLASSES
) -> Column:
    """Compute the Bregman divergence underlying the bi-tempered loss. It is bounded for t < 1."""
    if not 0 <= t <= 1:
        raise ValueError("the loss temperature must be from 0 to 1")
    terms = (
        f"if({y} = 0, 0, {y} * ({log_t(f'{y} + {double(TARGET_EPSILON)}', t)} - {log_t(p, t)}))"
        f" + ({power(p, 2 - t)} - {power(y, 2 - t)}) / {double(2 - t)}"
        for y, p in zip(entries(target, classes), entries(probs, classes))
    )
    return F.expr(sum_sql(terms))
