"""Test that every query runs with only the static tables populated and returns the expected row count."""

import pytest

from pixelfold.queries.catalog import QUERIES
from tests import odd_tables

STATIC_TABLES = ("train_runs", "model_weights", "class_names", "pretrained_backbones")
EMPTY_INPUT_ROW_COUNTS = {
    "class_counts": 5,
    "split_size_report": 10,
    "register_runs": 9,
    "train_resume_after_stop": 50,
    "search_loss_switch_epoch": 150,
    "finetune_saved_networks": 80,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    populated_tables = odd_tables.with_five_folds(odd_tables.build())
    tables = {
        name: rows if name in STATIC_TABLES else []
        for name, rows in populated_tables.items()
    }
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, side_by_side, name):
    def check_row_count(name):
        assert len(
            QUERIES[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    side_by_side(check_row_count)
