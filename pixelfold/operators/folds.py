"""Stratified k-fold assignment, training and validation splits, and batching.

Only one row per class is collected to the driver: its size and its first sample. These determine each class's quota
per fold, and a sample's fold is then derived from its rank within its class.
"""

import warnings
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.defaults import (
    NUM_CLASSES,
    DEBUG_SPLIT_ROWS,
    NUM_FOLDS,
    TRAIN_BATCH_SIZE,
    VALID_BATCH_SIZE,
)
from pixelfold.functions.vectors import sum_sql, vector_of
from pixelfold.operators.ranking import with_preceding_counts, number_rows
from pixelfold.runtime import collect_if_small, create_local_frame, run_concurrently

MAX_CLASSES = 10_000

# Maximum number of quotas to inline in the query plan to avoid a second sort.
MAX_INLINE_QUOTAS = 200

# Maps each label to its sample count in each fold.
Quotas = dict[int, list[int]]


def compute_fold_quotas(
    samples: DataFrame, order: Sequence[str | Column], num_folds: int = NUM_FOLDS
) -> Quotas:
    """Compute each class's sample count per fold by round-robin allocation, ordering classes by first appearance."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    first_seen = F.min(order[0] if len(order) == 1 else F.struct(*order))
    class_stats = collect_if_small(
        samples.groupBy("label").agg(first_seen, F.count("*")), MAX_CLASSES
    )
    if class_stats is None:
        raise ValueError(
            f"label has more than {MAX_CLASSES} values, so it cannot be a class"
        )
    if not all(isinstance(row.label, int) for row in class_stats):
        raise ValueError(
            "every sample needs an integer label; screen the rows with manifest.samples first"
        )
    quotas, offset = {}, 0
    for label, _, size in sorted(class_stats, key=lambda row: row[1]):
        quotas[label] = [
            size // num_folds + ((fold - offset) % num_folds < size % num_folds)
            for fold in range(num_folds)
        ]
        offset += size
    return quotas


def check_class_sizes(quotas: Quotas) -> None:
    """Warn about classes with fewer samples than folds, or raise ``ValueError`` if every class is that small."""
    small_classes = sorted(label for label, quota in quotas.items() if not all(quota))
    if small_classes and len(small_classes) == len(quotas):
        raise ValueError("every class has fewer samples than there are folds")
    if small_classes:
        warnings.warn(
            f"classes {small_classes} have fewer samples than there are folds",
            stacklevel=2,
        )


def _fold_by_rank_sql(quotas: Quotas, rank_sql: str) -> str:
    """Build SQL that maps a sample's rank within its class to a fold. Quotas are filled in order, from fold 0."""
    fold_exprs = {
        label: " + ".join(f"int({rank_sql} >= {end})" for end in accumulate(quota[:-1]))
        for label, quota in quotas.items()
    }
    cases = " ".join(
        f"WHEN {label} THEN {fold_expr}" for label, fold_expr in fold_exprs.items()
    )
    return f"CASE label {cases} END" if cases else "0"


def stratify(
    samples: DataFrame, order: Sequence[str | Column], num_folds: int = NUM_FOLDS
) -> tuple[DataFrame, Quotas]:
    """Assign each sample a stratified ``fold``, and return the samples along with the quotas."""
    ranked, quotas = run_concurrently(
        samples.sparkSession,
        lambda: number_rows(samples, order, ["label"], "_rank"),
        lambda: compute_fold_quotas(samples, order, num_folds),
    )
    return (
        ranked.selectExpr(
            *samples.columns, f"{_fold_by_rank_sql(quotas, '_rank')} AS fold"
        ),
        quotas,
    )


def with_folds(
    samples: DataFrame, order: Sequence[str | Column], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one, overall and within each class."""
    return stratify(samples, order, num_folds)[0]


def stratify_with_positions(
    samples: DataFrame,
    order: Sequence[str | Column],
    classes: int = NUM_CLASSES,
    num_folds: int = NUM_FOLDS,
) -> tuple[DataFrame, Quotas]:
    """Like ``stratify``, but also add ``seq`` (position in ``order``) and ``earlier`` (preceding row count per fold).

    With few classes one sort is enough, because the quotas convert preceding counts per class into counts per fold.
    """
    if classes * num_folds > MAX_INLINE_QUOTAS:
        folds_df, quotas = stratify(samples, order, num_folds)
        return (
            with_preceding_counts(folds_df, order, "fold", num_folds).select(
                *samples.columns, "seq", "fold", "earlier"
            ),
            quotas,
        )
    counts_df, quotas = run_concurrently(
        samples.sparkSession,
        lambda: with_preceding_counts(samples, order, "label", classes),
        lambda: compute_fold_quotas(samples, order, num_folds),
    )

    def preceding_count_sql(fold):
        terms = (
            f"least(greatest(earlier[{k}] - {sum(quota[:fold])}, 0), {quota[fold]})"
            for k, quota in quotas.items()
        )
        return sum_sql(["0L", *terms])

    fold = F.expr(f"{_fold_by_rank_sql(quotas, 'earlier[label]')} AS fold")
    preceding_counts = vector_of(map(preceding_count_sql, range(num_folds))).alias(
        "earlier"
    )
    return counts_df.select(*samples.columns, "seq", fold, preceding_counts), quotas


def expand_splits(folds_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return one row per fold and sample, with ``split`` set to ``valid`` in its own fold and ``train`` elsewhere."""
    columns = [name for name in folds_df.columns if name != "fold"]
    exploded = folds_df.selectExpr(
        f"explode(sequence(0, {num_folds - 1})) AS fold", *columns, "fold AS own_fold"
    )
    return exploded.selectExpr(
        "fold", *columns, "if(fold = own_fold, 'valid', 'train') AS split"
    )


def build_batched_splits(
    positions_df: DataFrame,
    num_folds: int = NUM_FOLDS,
    train_batch_size: int = TRAIN_BATCH_SIZE,
    valid_batch_size: int = VALID_BATCH_SIZE,
) -> DataFrame:
    """Expand the output of ``stratify_with_positions`` into batched splits, each numbered from 0.

    The final partial batch is kept. No sort is needed: a sample's position in a training split is its overall position
    minus the number of preceding samples in that fold.
    """
    splits = expand_splits(positions_df, num_folds)
    position_sql = "if(split = 'valid', earlier[fold], seq - earlier[fold]) AS seq"
    numbered = splits.selectExpr(*splits.drop("seq", "earlier").columns, position_sql)
    return numbered.selectExpr(
        "*",
        f"seq div if(split = 'train', {train_batch_size}, {valid_batch_size}) AS batch_no",
    )


def build_batched_splits_from_folds(
    folds_df: DataFrame,
    order: str,
    num_folds: int = NUM_FOLDS,
    train_batch_size: int = TRAIN_BATCH_SIZE,
    valid_batch_size: int = VALID_BATCH_SIZE,
) -> DataFrame:
    """Apply ``build_batched_splits`` to samples that already have a ``fold``, ordered by ``order``."""
    positions_df = with_preceding_counts(
        folds_df.withColumn("_order", F.col(order)).drop("seq"),
        ["_order"],
        "fold",
        num_folds,
    )
    return build_batched_splits(
        positions_df.drop("_order"), num_folds, train_batch_size, valid_batch_size
    )


def debug_splits(
    folds_df: DataFrame,
    order: str,
    num_folds: int = NUM_FOLDS,
    max_rows: int = DEBUG_SPLIT_ROWS,
) -> DataFrame:
    """Return the first ``max_rows`` samples of every split. Spark applies the limit in each task before the shuffle."""
    numbered = expand_splits(folds_df, num_folds).selectExpr(
        "*", f"row_number() OVER (PARTITION BY fold, split ORDER BY {order}) AS _place"
    )
    return (
        numbered.filter(f"_place <= {max_rows}")
        .withColumn("seq", F.expr("_place - 1"))
        .drop("_place")
    )


def split_sizes(
    spark: SparkSession,
    quotas: Quotas,
    classes: int = NUM_CLASSES,
    num_folds: int = NUM_FOLDS,
    train_batch_size: int = TRAIN_BATCH_SIZE,
    valid_batch_size: int = VALID_BATCH_SIZE,
) -> DataFrame:
    """Compute each split's sample count, batch count and class distribution from the quotas, without ranking samples."""
    by_class = [quotas.get(label, [0] * num_folds) for label in range(classes)]
    report = []
    for fold in range(num_folds):
        valid_counts = [quota[fold] for quota in by_class]
        train_counts = [sum(quota) - quota[fold] for quota in by_class]
        for split, counts, batch_size in (
            ("train", train_counts, train_batch_size),
            ("valid", valid_counts, valid_batch_size),
        ):
            report.append(
                (fold, split, sum(counts), -(-sum(counts) // batch_size), counts)
            )
    schema = "fold INT, split STRING, samples BIGINT, batches BIGINT, class_counts ARRAY<BIGINT>"
    return create_local_frame(spark, report, schema)
