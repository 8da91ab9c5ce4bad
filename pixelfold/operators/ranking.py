"""Distributed row numbering, top-N thresholds and running maxima that avoid sorting a whole group in one task."""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.defaults import SEED
from pixelfold.functions.vectors import sum_sql, vector_of
from pixelfold.operators import joins
from pixelfold.runtime import collect_if_small, create_local_frame, materialise

# Running maxima are computed within blocks of 2**15 positions, then propagated across blocks.
BLOCK_BITS = 15

# Number of bins on each side of zero in the histogram used to locate a score threshold.
SCORE_BINS = 64


def number_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "seq",
) -> DataFrame:
    """Add a zero-based row number within each group. ``order`` must have no ties.

    A range sort distributes the rows into balanced partitions, splitting large groups. The result is materialised
    so that row positions are stable. Each row number is then the row's position within its group and partition,
    plus the group's row count in earlier partitions.
    """
    sorted_df = rows.orderBy(*within, *order)
    indexed_df = materialise(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    stats_df = indexed_df.groupBy(*within, "_part").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_place) AS _first")
    )
    join_condition = F.expr(
        " AND ".join(
            f"placed.{column} <=> shifts.{column}" for column in (*within, "_part")
        )
    )
    joined_df = indexed_df.alias("placed").join(
        _compute_partition_offsets(stats_df, within).alias("shifts"), join_condition
    )
    numbered_df = joined_df.select("placed.*", "_shift").withColumn(
        name, F.expr("_place + _shift")
    )
    return numbered_df.drop("_part", "_place", "_shift")


def _compute_partition_offsets(stats_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the offset from ``_place`` to row number per group and partition (at most groups + partitions rows)."""
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_part"))
    offsets_df = stats_df.select(
        *within, "_part", (running_count - F.expr("_rows + _first")).alias("_shift")
    )
    local_stats = collect_if_small(stats_df, joins.BROADCAST_ROWS)
    if local_stats is None:
        return offsets_df
    preceding_counts, offsets = Counter(), []
    for *group, partition_id, count, first_id in sorted(
        local_stats, key=lambda row: row["_part"]
    ):
        offsets.append(
            (*group, partition_id, preceding_counts[tuple(group)] - first_id)
        )
        preceding_counts[tuple(group)] += count
    return F.broadcast(
        create_local_frame(stats_df.sparkSession, offsets, offsets_df.schema)
    )


def with_preceding_counts(
    rows: DataFrame, order: Sequence[str | Column], column: str, num_values: int
) -> DataFrame:
    """Add a zero-based ``seq``, and ``earlier``: preceding row counts for each ``column`` value in ``range(num_values)``.

    Like ``number_rows``, this counts within balanced range partitions. It gives a row's position in any union of groups.
    """
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()
    )
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_counts = F.array(
        *(
            F.count_if(F.col(column) == value).over(preceding_window)
            for value in range(num_values)
        )
    )
    counted_df = materialise(partitioned_df.withColumn("_inside", local_counts))
    totals_df = counted_df.groupBy("_part").agg(
        *(F.count_if(F.col(column) == value) for value in range(num_values))
    )
    running_counts = np.zeros(num_values, np.int64)
    offsets = []
    for partition_id, *partition_counts in sorted(totals_df.collect()):
        offsets.append((partition_id, running_counts.tolist()))
        running_counts += partition_counts
    offsets_df = create_local_frame(
        rows.sparkSession, offsets, "_part INT, _shift ARRAY<BIGINT>"
    )
    joined_df = counted_df.join(F.broadcast(offsets_df), "_part")
    count_exprs = [f"_inside[{value}] + _shift[{value}]" for value in range(num_values)]
    return joined_df.select(
        *rows.columns,
        F.expr(f"{sum_sql(count_exprs)} AS seq"),
        vector_of(count_exprs).alias("earlier"),
    )


def shuffle_sort_keys(key: str, seed: int | str = SEED) -> list[Column]:
    """Return sort keys for a pseudo-random order that depends only on the seed and each row's unique key."""
    return [F.expr(f"xxhash64({seed}, {key})"), F.col(key)]


def shuffle(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``seq``, a reproducible permutation of 0 to n - 1."""
    return number_rows(rows, shuffle_sort_keys(key, seed))


def with_preceding_max(
    rows: DataFrame, within: Sequence[str], position: str, value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding positions, or null. Positions must be unique integers."""
    block_keys = [*within, "_block"]
    blocks_df = materialise(
        rows.selectExpr("*", f"shiftright({position}, {BLOCK_BITS}) AS _block")
    )

    def preceding_max_sql(column, partition_by, order):
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max({column}) OVER ({window})"

    block_max_df = blocks_df.groupBy(*block_keys).agg(F.expr(f"max({value}) AS _peak"))
    prior_max_df = block_max_df.selectExpr(
        *block_keys, f"{preceding_max_sql('_peak', within, '_block')} AS _carried"
    ).dropna(subset="_carried")
    local_max_df = blocks_df.selectExpr(
        "*", f"{preceding_max_sql(value, block_keys, position)} AS _inside"
    )
    return local_max_df.join(prior_max_df, block_keys, "left").selectExpr(
        *rows.columns, f"greatest(_inside, _carried) AS {name}"
    )


def _score_bin_sql(score: str) -> str:
    """Return SQL that maps scores monotonically to a fixed number of bins, with null in the lowest bin."""
    softsign_sql = f"signum({score}) * (1 - 1 / (1 + abs(double({score}))))"
    return f"ifnull(floor({softsign_sql} * {SCORE_BINS}), {-SCORE_BINS - 1})"


def flag_top_n(
    rows: DataFrame, score: str, key: str, n: int | Callable[[int], int]
) -> DataFrame:
    """Add ``flag``: 1 for the n highest scores, otherwise 0. Null and NaN rank last, and ties go to the lowest key.

    ``n`` may be a function of the row count. A histogram locates the bin containing the n-th row. Only that bin is
    ranked, and every row is then compared with the cutoff row.
    """
    scored_df = materialise(
        rows.selectExpr("*", f"nanvl(double({score}), NULL) AS _score")
    )
    histogram = sorted(
        scored_df.groupBy(F.expr(_score_bin_sql("_score"))).count().collect(),
        reverse=True,
    )
    row_count = sum(count for _, count in histogram)
    remaining = n(row_count) if callable(n) else n
    if not 0 < remaining < row_count:
        return scored_df.select(*rows.columns, F.lit(int(remaining > 0)).alias("flag"))

    for cutoff_bin, count in histogram:
        if remaining <= count:
            break
        remaining -= count
    candidates_df = number_rows(
        scored_df.filter(f"{_score_bin_sql('_score')} = {cutoff_bin}"),
        [F.desc("_score"), key],
    )
    cutoff_score, cutoff_key = (
        candidates_df.filter(f"seq = {remaining - 1}")
        .select("_score", key)
        .collect()[0]
    )
    is_above_cutoff = (
        F.col("_score").isNotNull()
        if cutoff_score is None
        else F.col("_score") > cutoff_score
    )
    is_selected_tie = F.col("_score").eqNullSafe(cutoff_score) & (
        F.col(key) <= cutoff_key
    )
    return scored_df.select(
        *rows.columns,
        F.when(is_above_cutoff | is_selected_tie, 1).otherwise(0).alias("flag"),
    )


def find_break_even_bins(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Find each group's break-even bin, which contains the n-th highest ``score`` for n ``relevant`` rows.

    Returns ``n``, the histogram ``bin``, and the total and relevant row counts in higher bins.
    """
    histogram = rows.groupBy(*within, F.expr(f"{_score_bin_sql('score')} AS bin"))
    histogram = histogram.agg(
        F.expr("count(*) AS size"), F.expr("count_if(relevant) AS found")
    )
    window_prefix = f"PARTITION BY {', '.join(within)} ORDER BY bin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_df = histogram.selectExpr(
        "*",
        f"sum(found) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n",
        f"sum(size) OVER ({window_prefix} CURRENT ROW) - size AS rows_above",
        f"sum(found) OVER ({window_prefix} CURRENT ROW) - found AS hits_above",
    )
    return cumulative_df.filter("rows_above < n AND n <= rows_above + size").drop(
        "size", "found"
    )


def compute_break_even_thresholds(
    rows: DataFrame, bins: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Rank the distinct rows in the bins from ``find_break_even_bins``, breaking ties by lowest ``key``.

    Returns ``n``, ``threshold`` (the lowest flagged score) and ``hits`` (the number of flagged rows that are relevant).
    """
    binned_df = rows.selectExpr("*", f"{_score_bin_sql('score')} AS bin")
    candidates_df = joins.join_small_table(binned_df, bins, [*within, "bin"]).distinct()
    flagged_df = number_rows(candidates_df, [F.desc("score"), "key"], within).filter(
        "rows_above + seq < n"
    )
    return flagged_df.groupBy(*within, "n").agg(
        F.expr("min(score) AS threshold"),
        F.expr("max(hits_above) + count_if(relevant) AS hits"),
    )
