"""Test that streams reach the same final state regardless of batching, ordering, duplicates or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pixelfold import runtime
from pixelfold.queries import streams
from pixelfold.runtime import session_setting
from pixelfold.sources.results import KeyedTable
from pixelfold.sources.tables import stream_table
from pixelfold.streaming import monitoring
from tests import brute_force, odd_tables
from tests.brute_force import predict_path, make_scorer
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

STREAMING_AGGREGATES = [
    (
        streams.stream_validation_metrics,
        "valid_logits",
        streams.STREAM_VALIDATION_METRICS_SQL,
    ),
    (streams.stream_ensemble_scores, "view_logits", streams.STREAM_ENSEMBLE_SCORES_SQL),
    (streams.stream_best_checkpoint, "run_logs", streams.STREAM_BEST_CHECKPOINT_SQL),
    (streams.stream_train_loss, "batch_losses", streams.STREAM_TRAIN_LOSS_SQL),
]


def append_input_file(data_dir, table, rows):
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = Path(data_dir) / "staged"
    pq.write_table(odd_tables.make_arrow_table(table, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    STREAMING_AGGREGATES,
    ids=[table for _, table, _ in STREAMING_AGGREGATES],
)
def test_handles_late_rows_duplicates_and_crash_before_commit(
    spark, tmp_path, results, monkeypatch, query, table, sql
):
    data_dir = str(tmp_path / "data")
    rows = odd_tables.build()[table]
    random.Random(1).shuffle(rows)
    midpoint = len(rows) // 2
    append_input_file(data_dir, table, rows[:midpoint])
    assert_matches_sql(query(spark, data_dir, results.path), sql, data_dir)

    original_upsert = KeyedTable.upsert

    def crash_after_upsert(self, changes):
        original_upsert(self, changes)
        raise RuntimeError("stopped before the micro-batch was committed")

    append_input_file(data_dir, table, rows[midpoint - 50 : -3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        query(spark, data_dir, results.path)

    append_input_file(data_dir, table, rows[-3:] + rows[:2])
    recovered_df, noop_restart_df = (
        query(spark, data_dir, results.path) for _ in range(2)
    )
    assert_matches_sql(recovered_df, sql, data_dir)
    assert_matches_sql(noop_restart_df, sql, data_dir)


def test_running_stream_keeps_output_table_up_to_date(spark, tmp_path, results):
    data_dir = str(tmp_path / "data")
    log_rows = odd_tables.build()["run_logs"]
    append_input_file(data_dir, "run_logs", [])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.best_checkpoints,
            stream_table(spark, data_dir, "run_logs"),
            results,
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch in (log_rows[:100], log_rows[100:]):
                append_input_file(data_dir, "run_logs", batch)
                query.processAllAvailable()
                current_df = results.read("best_checkpoints").drop("micro_batch")
                assert_matches_sql(
                    current_df, streams.STREAM_BEST_CHECKPOINT_SQL, data_dir
                )
        finally:
            query.stop()
        future.result()


def test_each_image_score_is_written_exactly_once(spark, odd_dir, tmp_path, results):
    tables = odd_tables.build()
    static_tables = {name: tables[name] for name in ("model_weights", "class_names")}
    data_dir = odd_tables.write_tables(tmp_path / "data", static_tables)
    for batch in (tables["image_files"][::2], tables["image_files"][1::2], []):
        append_input_file(data_dir, "image_files", batch)
        scored_df = streams.stream_score_images(spark, data_dir, results.path)
    scorer = make_scorer(odd_dir, "cedar_patch")
    expected = [
        (path, *predict_path(odd_dir, path, scorer))
        for path in brute_force.decoded_files(odd_dir)
    ]
    assert_same_rows(collect_rows(scored_df), expected)
    assert_same_rows(collect_rows(results.read("scores")), expected)


def test_micro_batch_cleans_up_scratch_table(spark, tmp_path, results, monkeypatch):
    monkeypatch.setattr(runtime, "shared_folder", lambda spark: tmp_path / "scratch")
    loss_rows = odd_tables.build()["batch_losses"]
    for batch in (loss_rows[::2], loss_rows[1::2]):
        append_input_file(tmp_path / "data", "batch_losses", batch)
        streams.stream_train_loss(spark, str(tmp_path / "data"), results.path)
    assert list((tmp_path / "scratch").iterdir()) == []


def test_stream_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    streams.stream_train_loss(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_stream_respects_shuffle_partitions_and_keeps_one_state_row_per_64_samples(
    spark, tmp_path, results, monkeypatch
):
    rows = [
        (1, 0, i, i, 0, None, [1, 0, 0, 0, 0], odd_tables.START_TIME)
        for i in range(-64, 576)
    ]
    append_input_file(tmp_path / "data", "valid_logits", rows)
    original_upsert = KeyedTable.upsert
    partition_settings = set()

    def spy_upsert(self, changes):
        partition_settings.add(
            changes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return original_upsert(self, changes)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            streams.stream_validation_metrics(
                spark, str(tmp_path / "data"), results.path
            )
            .first()
            .samples
            == 640
        )
    assert partition_settings == {"3"} and results.read("metrics_sums").count() == 10


def test_metrics_aggregation_shuffles_samples_once(
    spark, tmp_path, results, monkeypatch
):
    rows = [
        (1, 0, i % 200, i % 200, 0, None, [1, 0, 0, 0, 0], odd_tables.START_TIME)
        for i in range(300)
    ]
    append_input_file(tmp_path / "data", "valid_logits", rows)
    original_upsert, plans = KeyedTable.upsert, []

    def spy_upsert(self, changes):
        plans.append(
            self._winners(changes)._jdf.queryExecution().executedPlan().toString()
        )
        return original_upsert(self, changes)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    assert (
        streams.stream_validation_metrics(spark, str(tmp_path / "data"), results.path)
        .first()
        .samples
        == 200
    )
    assert plans[0].count("Exchange") == 1 and "HashAggregate" not in plans[0]


def test_deduplication_keeps_distinct_rows_with_null_keys_or_shared_ids(
    spark, tmp_path, results
):
    samples = [(1, 0, 5, 0)] * 500 + [
        (1, 0, 5, 1),
        (1, 0, None, 0),
        (1, 0, None, 0),
        (1, 0, None, 2),
        (1, 0, 6, None),
    ]
    samples += [(1, None, 5, 0), (1, None, 5, 0), (None, 0, 5, 3)]
    rows = [
        (*key, 0, label, None, [1, 0, 0, 0, 0], odd_tables.START_TIME)
        for *key, label in samples
    ]
    append_input_file(tmp_path / "data", "valid_logits", rows)
    metric_rows = streams.stream_validation_metrics(
        spark, str(tmp_path / "data"), results.path
    ).collect()
    metrics = {
        (row.run_id, row.epoch): (row.samples, row.accuracy) for row in metric_rows
    }
    assert metrics == {(1, 0): (4, 0.5), (1, None): (1, 1), (None, 0): (1, 0)}
