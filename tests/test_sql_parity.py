"""Test that each query with a reference SQL statement returns the same rows as that SQL."""

import inspect

import pytest

from pixelfold.operators import joins
from pixelfold.queries.catalog import QUERIES
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_dir, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(
            QUERIES[name](spark, small_dir), SQL_BY_QUERY[name], small_dir
        )
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(
            QUERIES[name](spark, odd_dir), SQL_BY_QUERY[name], odd_dir
        )
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "attach_images",
        "read_manifest_files",
        "read_file_lists",
        "validate_epochs",
        "top_n_class_thresholds",
    ],
)
def test_matches_sql_with_hot_keys_and_no_broadcast(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "SALT_ROWS", 1)
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_BY_QUERY[name], odd_dir)
