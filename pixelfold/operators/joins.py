"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.runtime import get_bucket_count, get_parallelism, run_concurrently

# Maximum row count and size in bytes for broadcasting a narrow table.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 2**20

# JSON length is a conservative estimate of row size that works for any schema.
ROW_BYTES = "octet_length(to_json(struct(*)))"

# Maximum row size at which a fetch up to the row limit stays within BROADCAST_BYTES.
NARROW_ROW_BYTES = BROADCAST_BYTES // (BROADCAST_ROWS + 1)

# Salt the HOT_KEYS most frequent keys if they reach HOT_KEY_ROWS rows. Lower-ranked keys each hold at most 0.1% of rows.
HOT_KEY_ROWS = 1_000
HOT_KEYS = 1_000

# Hot keys share a budget of SALTS_PER_CORE salts per core. Each extra salt requires at least SALT_ROWS rows.
SALTS_PER_CORE = 8
SALT_ROWS = 100


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of ``df`` with a broadcast hint, or None if it is too large to broadcast.

    The first pass measures row sizes and collects the narrow rows. Wide rows are collected in a second pass once the
    total is known to be small, so no more than ``BROADCAST_BYTES`` is sent to the driver at a time.
    """
    narrow_row_sql = f"if({ROW_BYTES} <= {NARROW_ROW_BYTES}, array(struct(*)), array())"
    collected, sizes = (
        df.selectExpr(f"{narrow_row_sql} AS row", f"{ROW_BYTES} AS size")
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    if len(sizes) > BROADCAST_ROWS or sizes.to_numpy().sum() > BROADCAST_BYTES:
        return None
    narrow_rows = pa.Table.from_struct_array(collected.combine_chunks().flatten())
    all_rows = narrow_rows if len(narrow_rows) == len(sizes) else df.toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(all_rows, df.schema))


def join_small_table(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a small lookup table, such as the runs table. Fall back to ``skew_join`` if it is too large."""
    broadcast_df = broadcast_if_small(lookup_df)
    return (
        skew_join(rows, lookup_df, key, how)
        if broadcast_df is None
        else rows.join(broadcast_df, list(key), how)
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with one row per key, salting any hot keys."""
    hot_keys = _count_hot_keys(rows, key)
    return (
        _salted_join(rows, lookup_df, key, how, hot_keys)
        if hot_keys
        else rows.join(lookup_df, list(key), how)
    )


def join_payloads(rows: DataFrame, payloads: DataFrame, key: str) -> DataFrame:
    """Inner join narrow rows to a table of large values, such as image files, salting hot keys like ``skew_join``.

    If ``rows`` is small enough, it is broadcast to avoid shuffling the payloads. Otherwise, avoiding that shuffle
    requires payloads bucketed by the join key. Only the few payloads with hot keys are replicated across tasks.
    """
    size_df = rows.selectExpr(f"ifnull(sum({ROW_BYTES}), 0)")
    hot_keys, total_bytes = run_concurrently(
        rows.sparkSession,
        lambda: _count_hot_keys(rows, [key]),
        lambda: size_df.first()[0],
    )
    is_hot = F.xxhash64(key).isin(list(hot_keys))
    unskewed_df = rows.filter(~is_hot)
    if total_bytes <= BROADCAST_BYTES:
        strategy = "broadcast"
    else:
        # If each bucket's rows fit in a task's memory, a hash join can stream the payloads without sorting them.
        strategy = (
            "shuffle_hash"
            if total_bytes <= BROADCAST_BYTES * get_bucket_count(payloads, key)
            else "merge"
        )
    joined_df = unskewed_df.hint(strategy).join(payloads, key)
    return (
        joined_df.union(
            _salted_join(
                rows.filter(is_hot), payloads.filter(is_hot), [key], "inner", hot_keys
            )
        )
        if hot_keys
        else joined_df
    )


def find_hot_values(rows: DataFrame, column: str) -> list:
    """Find a column's hot values with a top-k sketch, without shuffling rows. Any missed value is in under 0.1% of rows."""
    top_values = rows.selectExpr(f"approx_top_k({column}, {HOT_KEYS})").first()[0]
    return [value for value, count in top_values if count >= HOT_KEY_ROWS]


def _count_hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its row count, using a single pass over the key columns."""
    counts_df = (
        rows.groupBy(F.xxhash64(*key)).count().filter(f"count >= {HOT_KEY_ROWS}")
    )
    return dict(counts_df.orderBy(F.desc("count")).take(HOT_KEYS))


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating only its matching lookup row."""
    salt_budget = SALTS_PER_CORE * get_parallelism(rows.sparkSession)
    hash_sql = f"xxhash64({', '.join(key)})"
    hot_rows = sum(hot_keys.values())
    salt_counts = {
        key_hash: 1 + min(salt_budget * count // hot_rows, count // SALT_ROWS)
        for key_hash, count in hot_keys.items()
    }
    map_entries_sql = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    is_hot_sql = f"{hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
    num_salts_sql = f"if({is_hot_sql}, map({map_entries_sql})[{hash_sql}], 1)"
    # The partition ID spreads exact duplicates across salts. Unlike row position, it is stable across task retries.
    salted_df = rows.selectExpr(
        "*", f"int(pmod(xxhash64(*, spark_partition_id()), {num_salts_sql})) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
    )
    # Force a sort-merge join, or Spark may broadcast the narrow rows and join all of a hot key's rows in one task.
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )
