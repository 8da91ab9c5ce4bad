"""Tests that ranking and joins on skewed data return correct results and split hot keys across tasks."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pixelfold.operators import images, joins, ranking
from pixelfold.runtime import create_local_frame
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and ids span the full BIGINT range."""
    return spark.range(0, 20_000, 1, 5).selectExpr(
        "xxhash64(id) AS id", "if(id % 2 = 0, -1, id % 301) AS key"
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 5])
def test_number_rows_follows_sort_order_and_splits_hot_key(
    skewed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    numbered = ranking.number_rows(
        skewed.withColumn("key", F.expr("nullif(key, 7)")), ["id"], ["key"]
    ).fillna(7)
    for _, group in groupby(
        sorted(collect_rows(numbered.select("key", "id", "seq"))), lambda row: row[0]
    ):
        row_numbers = [seq for _, _, seq in group]
        assert row_numbers == list(range(len(row_numbers)))
    assert numbered.count() == 20_000 and max_partition_fraction(numbered) < 0.5


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 200).selectExpr("id AS key", "id * 2 AS value")
    joined = joins.skew_join(skewed, lookup_df, ["key"], "left")
    assert sorted(collect_rows(joined)) == sorted(
        collect_rows(skewed.join(lookup_df, "key", "left"))
    )
    assert max_partition_fraction(joined) < 0.25


def test_skew_join_distributes_null_keys_without_matching_them(spark, skewed):
    df = skewed.withColumn("key", F.expr("nullif(key, -1)"))
    joined = joins.skew_join(
        df,
        create_local_frame(spark, [(None, 1), (3, 2)], "key BIGINT, value INT"),
        ["key"],
        "left",
    )
    assert (
        joined.count() == 20_000
        and joined.filter("value = 1").isEmpty()
        and max_partition_fraction(joined) < 0.25
    )


def test_broadcast_if_small_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    assert joins.broadcast_if_small(spark.range(10)).count() == 10
    assert joins.broadcast_if_small(spark.range(11)) is None


@pytest.mark.parametrize(
    ("setting", "value", "strays"), [("FILTER_PATHS", 1, 0), ("FILTER_WORDS", 256, 400)]
)
def test_prefilter_keeps_all_listed_files_with_few_false_positives(
    spark, monkeypatch, setting, value, strays
):
    files = spark.range(20_000).selectExpr(
        "concat('/photos/', id) AS file_path", "binary('') AS content"
    )
    paths = {f"/photos/{i}" for i in range(0, 20_000, 20)}
    listing = create_local_frame(
        spark, [(path,) for path in (*paths, *paths, "gone", None)], "image_path STRING"
    )
    monkeypatch.setattr(images, setting, value)
    selected = [
        row.file_path for row in images.prefilter_listed_files(files, listing).collect()
    ]
    assert paths <= set(selected) and len(selected) <= len(paths) + strays


def test_preceding_max_propagates_across_blocks(spark):
    rng = random.Random(0)
    positions = range(-200_000, 200_000)
    rows = [
        (group, pos, rng.random() + pos / 1e6)
        for group in "ab"
        for pos in rng.sample(positions, 150)
    ]
    df = create_local_frame(spark, rows, "name STRING, position INT, value DOUBLE")
    expected = [
        (
            *row,
            max(
                (v for g, pos, v in rows if g == row[0] and pos < row[1]), default=None
            ),
        )
        for row in rows
    ]
    actual = ranking.with_preceding_max(df, ["name"], "position", "value", "before")
    assert sorted(collect_rows(actual)) == sorted(expected)


@pytest.mark.parametrize("n", [0, 1, 130, 250, 480, 599, 600, 9000])
def test_flags_exactly_top_n_rows(spark, n):
    rng = random.Random(n)
    choices = [
        None,
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e300,
        0.5,
        0.5,
        0.5,
        0.0,
        -0.0,
    ]
    rows = [
        (key, rng.choice([*choices, rng.gauss(0, 1)]))
        for key in rng.sample(range(-5000, 5000), 600)
    ]

    def sort_key(row):
        key, score = row
        return (1, 0, key) if score is None or math.isnan(score) else (0, -score, key)

    flagged = ranking.flag_top_n(
        create_local_frame(spark, rows, "id BIGINT, score DOUBLE"), "score", "id", n
    )
    expected = {
        key: int(rank < n) for rank, (key, _) in enumerate(sorted(rows, key=sort_key))
    }
    assert {row.id: row.flag for row in flagged.collect()} == expected


def test_skew_join_distributes_duplicate_rows(spark, many_partitions):
    duplicates = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "if(id < 0, id, 7) AS key"
    )
    joined = joins.skew_join(
        duplicates, spark.range(10).selectExpr("id AS key", "id * 2 AS value"), ["key"]
    )
    partition_counts = joined.groupBy(F.spark_partition_id(), "value").count().collect()
    assert {row.value for row in partition_counts} == {14}
    assert sum(row["count"] for row in partition_counts) == 32_000
    assert max(row["count"] for row in partition_counts) <= 12_000


@pytest.mark.parametrize("widths", [[], [0, 3, None], [3, 5_000, None]])
def test_broadcast_if_small_preserves_schema_and_rows_of_varying_width(spark, widths):
    df = create_local_frame(spark, zip(widths), "width INT").selectExpr(
        "width AS size",
        "repeat('x', width) AS row",
        "struct(1 AS one, binary('b') AS raw) AS nested",
    )
    broadcast_df = joins.broadcast_if_small(df)
    assert broadcast_df.schema == df.schema and broadcast_df.collect() == df.collect()


def test_broadcast_if_small_rejects_oversized_rows_without_collecting_them(
    spark, monkeypatch
):
    wide_df = spark.range(80).selectExpr(
        "id", f"repeat(string(id % 10), {2**20}) AS payload"
    )
    to_arrow, collected = type(wide_df).toArrow, []
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    assert joins.broadcast_if_small(wide_df) is None
    assert sum(arrow_table.nbytes for arrow_table in collected) < 10_000
