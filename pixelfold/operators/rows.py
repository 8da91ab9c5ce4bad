"""Row validation and deduplication. Duplicates are combined map-side, regardless of how often a row is repeated."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each rejection reason to a predicate that is true for valid rows. Predicates must never evaluate to null.
Checks = Mapping[str, Column]


def accepted(df: DataFrame, checks: Checks) -> DataFrame:
    return df.filter(reduce(operator.and_, checks.values()))


def first_failed_check(checks: Checks) -> Column:
    """Return the rejection reason of the first failed check, or null for a valid row."""
    return F.coalesce(
        *(F.when(~predicate, reason) for reason, predicate in checks.items())
    )


def get_rejected_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that ``accepted`` filters out, each with its rejection ``reason``."""
    return df.filter(~reduce(operator.and_, checks.values())).withColumn(
        "reason", first_failed_check(checks)
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    value_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    latest_df = df.groupBy(*key).agg(
        F.expr(f"max(struct({', '.join(value_columns)})) AS winner")
    )
    return latest_df.selectExpr(
        *(name if name in key else f"winner.{name}" for name in df.columns)
    )
