"""Membership lookups from row-level functions against a corpus-wide set of 64-bit keys."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    WorkerCache,
    map_slices,
    make_struct_udf,
    unique_column_name,
    with_struct_fields,
)
from pixelfold.llm.lists import RaggedArray
from pixelfold.operators.joins import skew_join

# Maximum number of keys to broadcast (16 MB).
BROADCAST_KEYS = 2**21

Contains = Callable[[np.ndarray], np.ndarray]


def _make_membership_test(members: np.ndarray) -> Contains:
    index = pd.Index(pd.unique(members))
    return lambda keys: index.get_indexer(keys.view(np.int64)) >= 0


class KeySet:
    """The distinct values in the ``key`` column of a materialised table.

    A small set is broadcast to avoid shuffling the texts. A larger set is joined to each row's keys, so that each row
    receives only its matching keys. Both strategies give the same results.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("key")
        self._everywhere = None
        if self.table.count() <= BROADCAST_KEYS:
            self._everywhere = WorkerCache(
                table.sparkSession,
                _make_membership_test,
                self.table.toArrow()["key"].to_numpy(),
            )

    def apply(
        self,
        rows: DataFrame,
        inputs: Sequence[Column],
        key_fn: Callable[..., RaggedArray],
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        """Add the columns returned by ``kernel(contains, *inputs)``, which may only look up ``key_fn(*inputs)``."""
        if broadcast := self._everywhere:
            return with_struct_fields(
                rows,
                make_struct_udf(
                    lambda *columns: kernel(broadcast.get(), *columns), schema
                )(*inputs),
            )

        def explode_keys(*columns):
            keys = key_fn(*columns[:-1]).distinct()
            return columns[-1].take(keys.owners), keys.values.view(np.int64)

        def run_kernel(*columns):
            return kernel(
                _make_membership_test(
                    RaggedArray.from_arrow(columns[-1], np.int64).values
                ),
                *columns[:-1],
            )

        # Including doc_id avoids skew from duplicate texts. Collisions only give a row extra true members, which is safe.
        row_hash = F.xxhash64("doc_id", *inputs)
        hash_col = unique_column_name(rows, "row")
        members_col = unique_column_name(rows, "members")
        row_keys = map_slices(
            rows.select(*inputs, row_hash.alias(hash_col)),
            explode_keys,
            f"`{hash_col}` BIGINT, key BIGINT",
        )
        matches = (
            skew_join(row_keys, self.table, ["key"])
            .groupBy(hash_col)
            .agg(F.collect_set("key").alias(members_col))
        )
        joined = rows.withColumn(hash_col, row_hash).join(matches, hash_col, "left")
        return with_struct_fields(
            joined, make_struct_udf(run_kernel, schema)(*inputs, members_col)
        ).drop(hash_col, members_col)
