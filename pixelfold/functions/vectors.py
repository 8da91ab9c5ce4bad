"""Expressions over class vectors: array columns with one element per class.

The number of classes is known at planning time, so for small class counts the expressions are unrolled per element.
That keeps them in whole-stage codegen, which higher-order functions such as ``transform`` do not support. Large class
counts use higher-order functions, whose plan size is constant. Both forms sum in class order and match exactly.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold.defaults import NUM_CLASSES

# Maximum class count for unrolled expressions. An unrolled softmax has a quadratic number of terms.
SPELT_CLASSES = 16

# Builds a SQL term from the SQL for a vector element and its class index.
Formula = Callable[[str, str], str]


def entries(vector: str, classes: int) -> list[str]:
    """Return SQL for each element of a vector; out-of-bounds elements are null."""
    return [f"get({vector}, {k})" for k in range(classes)]


def sum_sql(terms: Iterable[str]) -> str:
    """Return parenthesised SQL for the sum of the terms."""
    return f"({' + '.join(terms)})"


def double(value: float | str) -> str:
    """Return a SQL double literal for a number, or a column name unchanged."""
    return value if isinstance(value, str) else f"({float(value)!r}D)"


def vector_of(terms: Iterable[str]) -> Column:
    """Build an array column with one element per SQL term."""
    return F.expr(f"array({', '.join(terms)})")


def transform_sql(vector: str, classes: int, formula: Formula) -> str:
    """Return SQL that applies a formula to each element of a vector."""
    if classes > SPELT_CLASSES:
        return f"transform({vector}, (_entry, _class) -> {formula('_entry', '_class')})"
    return f"array({', '.join(formula(element, str(k)) for k, element in enumerate(entries(vector, classes)))})"


def sum_elements_sql(vector: str, classes: int, formula: Formula) -> str:
    """Return SQL that applies a formula to each element of a vector and sums the results."""
    if classes > SPELT_CLASSES:
        return f"aggregate({transform_sql(vector, classes, formula)}, 0D, (_sum, _term) -> _sum + _term)"
    return sum_sql(
        formula(element, str(k)) for k, element in enumerate(entries(vector, classes))
    )


def _bind_value_sql(
    value: str, name: str, classes: int, body: Callable[[str], str]
) -> str:
    """Bind a value so ``body`` evaluates it once. Codegen does this already, but higher-order functions do not."""
    return (
        f"transform(array({value}), {name} -> {body(name)})[0]"
        if classes > SPELT_CLASSES
        else body(value)
    )


def is_finite(value: str) -> Column:
    """Check that a value is not null, infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"coalesce(abs({value}) < double('inf'), false)")


def is_finite_vector(vector: str, classes: int = NUM_CLASSES) -> Column:
    """Check that a vector has exactly one finite number per class. Never returns null."""
    if classes > SPELT_CLASSES:
        # Unlike forall, array_contains supports codegen. It returns null if there is no match and an element is null.
        values = f"CAST({vector} AS ARRAY<DOUBLE>)"
        checks = (
            f"NOT array_contains({values}, double('{non_finite}'))"
            for non_finite in ("NaN", "inf", "-inf")
        )
        return F.expr(
            f"coalesce(size({vector}) = {classes} AND {' AND '.join(checks)}, false)"
        )
    return _all_elements_match(vector, classes, "abs({}) < double('inf')")


def is_share_vector(vector: str, classes: int = NUM_CLASSES) -> Column:
    """Check that a vector has exactly one number in [0, 1] per class. Never returns null."""
    return _all_elements_match(vector, classes, "{0} >= 0 AND {0} <= 1")


def _all_elements_match(vector: str, classes: int, predicate: str) -> Column:
    if classes > SPELT_CLASSES:
        condition = f"forall({vector}, _entry -> {predicate.format('_entry')})"
    else:
        condition = " AND ".join(map(predicate.format, entries(vector, classes)))
    return F.expr(f"coalesce(size({vector}) = {classes} AND {condition}, false)")


def is_valid_label(label: str, classes: int = NUM_CLASSES) -> Column:
    """Check that a label is a valid class index. Never returns null, and supports Parquet predicate pushdown."""
    return F.expr(f"{label} IS NOT NULL AND {label} >= 0 AND {label} < {classes}")


def argmax(vector: str) -> Column:
    """Return the index of the largest element, breaking ties by lowest index."""
    return F.expr(f"int(array_position({vector}, array_max({vector})) - 1)")


def margin(vector: str) -> Column:
    """Return the difference between the two largest elements."""
    return F.expr(f"double(array_max({vector})) - get(sort_array({vector}, false), 1)")


def sigmoid(logits: str, classes: int = NUM_CLASSES) -> Column:
    """Compute an independent sigmoid score per class; the scores need not sum to one."""
    return F.expr(
        transform_sql(logits, classes, lambda logit, _: f"1 / (1 + exp(-{logit}))")
    )


def softmax(logits: str, classes: int = NUM_CLASSES) -> Column:
    """Compute softmax probabilities, subtracting the maximum logit to avoid overflow."""
    return _map_softmax_terms(logits, classes, "exp({gap}) / {mass}")


def log_softmax(logits: str, classes: int = NUM_CLASSES) -> Column:
    """Compute log-probabilities that stay accurate even when the probability underflows to zero."""
    return _map_softmax_terms(logits, classes, "{gap} - ln({mass})")


def _map_softmax_terms(logits: str, classes: int, template: str) -> Column:
    """Evaluate a template per class, where ``gap`` is the logit minus the maximum and ``mass`` is sum(exp(gap))."""

    def build_sql(max_logit):
        shift = f"(double({{}}) - {max_logit})".format

        def build_terms(sum_exp):
            return transform_sql(
                logits,
                classes,
                lambda logit, _: template.format(gap=shift(logit), mass=sum_exp),
            )

        return _bind_value_sql(
            sum_elements_sql(logits, classes, lambda logit, _: f"exp({shift(logit)})"),
            "_mass",
            classes,
            build_terms,
        )

    return F.expr(_bind_value_sql(f"array_max({logits})", "_top", classes, build_sql))


ACTIVATIONS = {"sigmoid": sigmoid, "softmax": softmax}


def class_scores(
    logits: str, activation: str = "sigmoid", classes: int = NUM_CLASSES
) -> Column:
    """Convert logits to class scores using the named activation."""
    if activation not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {activation!r}; choose from {sorted(ACTIVATIONS)}"
        )
    return ACTIVATIONS[activation](logits, classes)


def one_hot(label: str, classes: int = NUM_CLASSES, smoothing: float = 0.0) -> Column:
    """One-hot encode a label: 1 - smoothing at its index, with the remainder split evenly over the other classes."""
    on_value = double(1 - smoothing)
    off_value = double(smoothing / (classes - 1))
    placeholder = f"array_repeat({label}, {classes})"
    return F.expr(
        transform_sql(
            placeholder,
            classes,
            lambda _, k: f"if({label} = {k}, {on_value}, {off_value})",
        )
    )


def smooth_labels(target: str, smoothing: float, classes: int = NUM_CLASSES) -> Column:
    """Apply label smoothing to any distribution; for a one-hot target this equals ``one_hot`` with smoothing."""
    floor = smoothing / (classes - 1)
    return F.expr(
        f"transform({target}, share -> {double(1 - classes * floor)} * share + {double(floor)})"
    )


def mean_vector(vector: str, classes: int = NUM_CLASSES) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return vector_of(f"avg({element})" for element in entries(vector, classes))


def sum_vector(vector: str, classes: int = NUM_CLASSES) -> Column:
    """Aggregate vectors into their element-wise sum."""
    return vector_of(f"sum({element})" for element in entries(vector, classes))
