"""Tempered probabilities and the bi-tempered loss of Amid et al. (2019), for a ``logits`` column.

The normaliser has no closed form except at temperature 1. Each iteration is a separate projection of one or two
scalars, so the query plan grows linearly with the step count and runs entirely in generated code. The solvers
operate on ``gaps`` (each logit minus the maximum logit) and compute ``_shift`` (the normaliser minus that maximum).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import BI_TEMPERED_T1, NUM_CLASSES
from pixelfold.functions.tempered import (
    exp_base,
    exp_t,
    log_t,
    power,
    tempered_divergence,
)
from pixelfold.functions.vectors import (
    double,
    entries,
    smooth_labels,
    sum_sql,
    vector_of,
)

DEFAULT_STEPS = 5

# Newton's method converges quadratically to the normaliser from below.
NEWTON_STEPS = 7


def _with_expressions(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def _solve_fixed_point(
    rows: DataFrame, gaps: list[str], t: float, steps: int
) -> DataFrame:
    """Solve for t > 1 with an initial estimate of the partition function z, then ``steps`` fixed-point iterations.

    Each iteration uses z only to scale the gaps by z ** (1 - t), so only that factor is stored, as ``_scale``.
    """
    rows = _with_expressions(rows, _scale="1D")
    for _ in range(steps + 1):
        rows = _with_expressions(
            rows,
            _scale=power(sum_sql(exp_t(f"{gap} * _scale", t) for gap in gaps), 1 - t),
        )
    return _with_expressions(rows, _shift=f"(1 - 1 / _scale) / {double(1 - t)}")


def _solve_bisection(
    rows: DataFrame, gaps: list[str], t: float, steps: int
) -> DataFrame:
    """Solve for t < 1 by bisection. The upper bound depends on how many classes can have non-zero probability."""
    rows = _with_expressions(
        rows,
        effective_classes=sum_sql(
            f"int({gap} > {double(-1 / (1 - t))})" for gap in gaps
        ),
    )
    rows = _with_expressions(
        rows, _range=f"0 - {log_t('1D / greatest(effective_classes, 1)', t)}"
    )
    rows = _with_expressions(rows, _shift="_range / 2")
    mass = sum_sql(exp_t(f"{gap} - _shift", t) for gap in gaps)
    for step in range(steps):
        rows = _with_expressions(
            rows,
            _shift=f"_shift + if({mass} < 1, -_range, _range) * {double(0.25 / 2**step)}",
        )
    return rows


def _solve_newton(rows: DataFrame, gaps: list[str], t: float) -> DataFrame:
    """Find the root of log_t(mass), which unlike the mass itself is nearly linear in the normaliser."""
    mass = sum_sql(exp_t(f"{gap} - _shift", t) for gap in gaps)
    slope = sum_sql(power(exp_base(f"{gap} - _shift", t), t / (1 - t)) for gap in gaps)
    rows = _with_expressions(rows, _shift="0D")
    for _ in range(NEWTON_STEPS):
        rows = _with_expressions(rows, _mass=mass, _slope=slope)
        rows = _with_expressions(
            rows,
            _shift=f"_shift + (_mass - {power('_mass', t)}) / ({double(1 - t)} * _slope)",
        )
    return rows


def with_tempered_softmax(
    rows: DataFrame,
    t: float,
    steps: int | None = DEFAULT_STEPS,
    classes: int = NUM_CLASSES,
    logits: str = "logits",
) -> DataFrame:
    """Add ``normaliser`` and ``probs``. The distribution is heavy-tailed for t > 1 and can have exact zeros for t < 1.

    With a fixed number of ``steps``, the probabilities sum to 1 only approximately, and bisection also adds
    ``effective_classes``. With ``steps=None``, the normaliser is refined to double precision.
    """
    if t <= 0:
        raise ValueError("the temperature must be positive")
    gaps = [f"_gap_{k}" for k in range(classes)]
    df = _with_expressions(rows, _top=f"double(array_max({logits}))")
    df = _with_expressions(
        df,
        **{
            gap: f"{logit} - _top" for gap, logit in zip(gaps, entries(logits, classes))
        },
    )
    if t == 1:
        df = _with_expressions(df, _shift="ln" + sum_sql(exp_t(gap, t) for gap in gaps))
    elif steps is None:
        df = _solve_newton(df, gaps, t)
    else:
        df = (_solve_bisection if t < 1 else _solve_fixed_point)(df, gaps, t, steps)
    probs = vector_of(exp_t(f"{gap} - _shift", t) for gap in gaps)
    result_df = df.withColumns({"normaliser": F.expr("_top + _shift"), "probs": probs})
    return result_df.drop(
        *gaps, "_top", "_shift", "_scale", "_range", "_mass", "_slope"
    )


def with_tempered_sigmoid(
    rows: DataFrame, logit: str, t: float, steps: int | None = DEFAULT_STEPS
) -> DataFrame:
    """Add ``prob``: the tempered softmax of one logit against a logit of zero."""
    probs_df = with_tempered_softmax(
        _with_expressions(rows, _pair=f"array({logit}, 0D)"), t, steps, 2, "_pair"
    )
    return probs_df.selectExpr(*rows.columns, "probs[0] AS prob")


def with_bi_tempered_loss(
    rows: DataFrame,
    target: str,
    t1: float = BI_TEMPERED_T1,
    t2: float = 1.0,
    smoothing: float = 0.0,
    steps: int | None = DEFAULT_STEPS,
    classes: int = NUM_CLASSES,
    logits: str = "logits",
) -> DataFrame:
    """Add ``loss`` against the ``target`` distribution. t1 < 1 bounds the loss, and t2 is the softmax temperature."""
    probs_df = with_tempered_softmax(rows, t2, steps, classes, logits)
    # The lambda in smooth_labels also splits the codegen stage, whose method would be too large for the JVM to compile.
    smoothed_df = probs_df.withColumn("_aim", smooth_labels(target, smoothing, classes))
    return smoothed_df.select(
        *rows.columns, tempered_divergence("_aim", "probs", t1, classes).alias("loss")
    )


def with_binary_bi_tempered_loss(
    rows: DataFrame, logit: str, target: str, **options
) -> DataFrame:
    """Add ``loss`` for a single logit and a positive-class ``target`` probability. See ``with_bi_tempered_loss``."""
    two_class_df = _with_expressions(
        rows,
        _pair=f"array({logit}, 0D)",
        _targets=f"array(double({target}), 1 - double({target}))",
    )
    return with_bi_tempered_loss(
        two_class_df, "_targets", classes=2, logits="_pair", **options
    ).drop("_pair", "_targets")
