"""Sinks that incrementally maintain summaries in stored tables.

All state is kept in those tables instead of a state store, so partition counts follow the session config across
restarts. Writes are idempotent: a micro-batch replayed after a restart writes the same rows again.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.runtime import create_local_frame, session_setting, temporary
from pixelfold.sources.results import KeyedTable, ResultStore
from pixelfold.streaming import runner

MICRO_BATCH_COLUMN = "micro_batch"


def maintain_summary(
    stream_df: DataFrame,
    detail_table: KeyedTable,
    summary_fn: Callable[[DataFrame], DataFrame],
    results: ResultStore,
    table_name: str,
    every: str | None = None,
    prepare_batch: Callable[
        [DataFrame], AbstractContextManager[DataFrame]
    ] = nullcontext,
) -> DataFrame:
    """Maintain one summary row per group of ``detail_table`` and return the summaries.

    Each micro-batch is prepared and upserted into ``detail_table``, and only the affected groups are recomputed.
    This lets a newer row retract an older row's contribution, which a streaming aggregation cannot do.
    """
    summary_table = results.keyed_table(
        table_name, detail_table.group, [MICRO_BATCH_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_history = detail_table.exists()
        with prepare_batch(batch_df) as prepared_df:
            changes_df = detail_table.upsert(prepared_df)
        affected_df = (
            detail_table.read_groups(changes_df) if has_history else changes_df
        )
        summary_table.upsert(
            summary_fn(affected_df).selectExpr(
                "*", f"{batch_id}L AS {MICRO_BATCH_COLUMN}"
            )
        )

    runner.run(stream_df.writeStream.foreachBatch(process_batch), results, every)
    if not summary_table.exists():
        with prepare_batch(
            create_local_frame(results.spark, [], stream_df.schema)
        ) as empty_df:
            return summary_fn(create_local_frame(results.spark, [], empty_df.schema))
    return summary_table.read().drop(MICRO_BATCH_COLUMN)


@contextmanager
def _use_sort_aggregation(spark: SparkSession) -> Iterator[None]:
    """Prefer sort-based aggregation: sharing one sort per key takes less memory than a hash table per aggregation."""
    with (
        session_setting(
            spark, "spark.sql.execution.useObjectHashAggregateExec", "false"
        ),
        session_setting(spark, "spark.sql.execution.replaceHashWithSortAgg", "true"),
    ):
        yield


def maintain_incremental_aggregates(
    stream_df: DataFrame,
    group_cols: Sequence[str],
    dedup_cols: Sequence[str],
    partial_aggs: Sequence[Column],
    merge_aggs: Sequence[Column],
    output_cols: Sequence[Column | str],
    results: ResultStore,
    table_name: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``output_cols`` per group by computing ``partial_aggs`` and combining them with ``merge_aggs``.

    Rows in a group with the same ``dedup_cols`` must be exact duplicates, and are counted once no matter when they
    arrive. The last of those columns must be an integer. Each state row covers 64 of its values and holds a 64-bit
    bitmap word of the values seen, along with their partial aggregates.
    """
    key = [*group_cols, *dedup_cols[:-1], "word"]
    sequence_col = dedup_cols[-1]
    state_table = results.keyed_table(
        f"{table_name}_sums", key, ["counted"], group_cols
    )

    @contextmanager
    def compute_state_updates(batch_df: DataFrame) -> Iterator[DataFrame]:
        # Deduplicate within each bitmap word so that aggregating by word needs no extra shuffle.
        by_word = batch_df.selectExpr(
            "*", f"shiftright({sequence_col}, 6) AS word"
        ).groupBy(key)
        distinct_rows = F.collect_set(
            F.struct([column for column in batch_df.columns if column not in key])
        )
        deduped_df = by_word.agg(distinct_rows.alias("distinct_rows")).select(
            *key, F.inline("distinct_rows")
        )
        incoming_df = deduped_df.selectExpr(
            "*", f"shiftleft(1L, int({sequence_col} & 63)) AS seen"
        )
        seen_mask = F.expr("bit_or(seen) AS seen")
        count_expr = "bit_count(seen) AS counted"
        with _use_sort_aggregation(batch_df.sparkSession):
            if not state_table.exists():
                yield incoming_df.sortWithinPartitions(key).groupBy(key).agg(
                    seen_mask, *partial_aggs
                ).selectExpr("*", count_expr)
                return
            with temporary(incoming_df) as incoming_df:
                state_df = state_table.read_groups(incoming_df).join(
                    incoming_df.select(key).distinct(), key, "left_semi"
                )
                joined_df = incoming_df.join(
                    state_df.selectExpr(*key, "seen AS before"), key, "left"
                )
                delta_df = (
                    joined_df.filter("seen & ifnull(before, 0) = 0")
                    .groupBy(key)
                    .agg(seen_mask, *partial_aggs)
                )
                merged_df = (
                    delta_df.unionByName(state_df.drop("counted"))
                    .groupBy(key)
                    .agg(seen_mask, *merge_aggs)
                )
                yield merged_df.selectExpr("*", count_expr)

    def summarise_state(state_df: DataFrame) -> DataFrame:
        return (
            state_df.groupBy(*group_cols)
            .agg(*merge_aggs)
            .select(*group_cols, *output_cols)
        )

    return maintain_summary(
        stream_df,
        state_table,
        summarise_state,
        results,
        table_name,
        every,
        compute_state_updates,
    )
