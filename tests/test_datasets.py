"""Test shuffling, fold assignment, and the manifest and file list ingestion jobs."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pixelfold.operators.folds import (
    build_batched_splits_from_folds,
    with_folds,
    stratify_with_positions,
)
from pixelfold.plans import manifests
from pixelfold.queries import datasets as queries
from pixelfold.runtime import create_local_frame
from pixelfold.sources.tables import SCHEMAS, read_table, read_tables
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def make_manifest(spark, labels):
    rows = [(row_id, f"{row_id}.png", label) for row_id, label in enumerate(labels)]
    return create_local_frame(spark, rows, SCHEMAS["train_manifest"])


def test_seeded_shuffles_are_uncorrelated_permutations(spark, data_dir):
    rows = sorted(
        queries.seeded_shuffle(spark, data_dir).collect(), key=lambda row: row[:2]
    )
    manifest = sorted(
        tuple(row.values()) for row in brute_force.table(data_dir, "train_manifest")
    )
    assert [row[:4] for row in rows] == [
        (seed, *row) for seed in (42, 43) for row in manifest
    ]
    permutations = np.reshape([row.seq for row in rows], (2, -1))
    assert (np.sort(permutations) == np.arange(len(manifest))).all()
    correlations = np.corrcoef([*permutations, np.arange(len(manifest))]) - np.eye(3)
    assert abs(correlations).max() < 5 / len(manifest) ** 0.5


@pytest.mark.filterwarnings("ignore:classes")
def test_prepare_manifest_assigns_folds_in_shuffled_order(spark, data_dir, results):
    rows = (
        queries.prepare_training_manifest(spark, data_dir, results.path)
        .orderBy("seq")
        .collect()
    )
    samples = brute_force.load_manifest_samples(data_dir)
    expected = [
        (row_id, name if name[0] == "/" else f"/DATA/train_images/{name}", label)
        for row_id, name, label in samples
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert [row.seq for row in rows] == list(range(len(rows))) and rows != sorted(rows)
    assert [row.fold for row in rows] == brute_force.folds([row.label for row in rows])

    (manifest_path,) = results.table("manifest").paths()
    fold_sizes = Counter(row.fold for row in rows)
    assert spark.read.parquet(f"{manifest_path}/fold=2").count() == fold_sizes[2]
    for split in results.read("split_sizes").collect():
        assert split.set_size == len(rows)
        assert split.samples == (
            fold_sizes[split.fold]
            if split.split == "valid"
            else len(rows) - fold_sizes[split.fold]
        )
    assert results.read("quarantine").count() == len(
        brute_force.table(data_dir, "train_manifest")
    ) - len(rows)


@pytest.mark.usefixtures("many_partitions")
def test_prepare_manifest_is_idempotent_on_reordered_input(spark, small_dir, results):
    manifest_df = read_table(spark, small_dir, "train_manifest")
    first_run_df = manifests.prepare_manifest(manifest_df, results, "/photos")
    manifests.prepare_manifest(
        manifest_df.orderBy("image_id").repartition(13), results, "/photos/"
    )
    assert sorted(results.read("manifest").collect()) == sorted(first_run_df.collect())


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("size", "folds"), [(1, 2), (9, 5), (100, 3), (333, 7)])
def test_stratified_folds_match_reference(spark, size, folds):
    labels = random.Random(size).choices(range(6), [1, 2, 3, 30, 5, 1], k=size)
    folds_df = with_folds(make_manifest(spark, labels), ["row_id"], folds).orderBy(
        "row_id"
    )
    assert [row.fold for row in folds_df.collect()] == brute_force.folds(labels, folds)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("classes", [6, 90])
def test_stratify_counts_preceding_samples_per_fold(spark, classes):
    labels = random.Random(0).choices(range(classes), k=200)
    stratified_df, _ = stratify_with_positions(
        make_manifest(spark, labels), ["row_id"], classes, 3
    )
    folds = brute_force.folds(labels, 3)
    expected = [
        (seq, fold, [folds[:seq].count(fold_id) for fold_id in range(3)])
        for seq, fold in enumerate(folds)
    ]
    assert (
        stratified_df.orderBy("row_id").select("seq", "fold", "earlier").collect()
        == expected
    )


def test_splits_preserve_shuffled_manifest_order(spark, results):
    prepared_df = manifests.prepare_manifest(
        make_manifest(spark, [0, 1] * 20), results, "/photos"
    )
    train_rows = (
        build_batched_splits_from_folds(prepared_df, "seq")
        .filter("fold = 1 AND split = 'train'")
        .orderBy("seq")
        .collect()
    )
    expected = prepared_df.filter("fold != 1").orderBy("seq").collect()
    assert [row.row_id for row in train_rows] == [row.row_id for row in expected]
    assert [(row.seq, row.batch_no) for row in train_rows] == [
        (seq, seq // 12) for seq in range(32)
    ]


def test_with_folds_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="integer label"):
        with_folds(make_manifest(spark, [0, None, 1]), ["row_id"])


def test_warns_if_some_classes_are_too_small_and_raises_if_all_are(spark, results):
    with pytest.warns(UserWarning, match=r"classes \[1, 4\]"):
        manifests.prepare_manifest(
            make_manifest(spark, [0] * 5 + [1] * 4 + [4]), results, "/photos"
        )
    with pytest.raises(ValueError, match="every class"):
        manifests.prepare_manifest(
            make_manifest(spark, [0, 1, 2] * 4), results, "/photos"
        )
    assert results.read("manifest").count() == 10


def test_prepare_manifest_accepts_csv_file(spark, results, tmp_path):
    valid_lines = [f'"a, b",3,{row_id}.png\r' for row_id in range(5)]
    lines = [
        "\N{BYTE ORDER MARK}note,label,image_id\r",
        *valid_lines,
        "",
        "x,three,5.png",
        "x,1",
        "x,1,",
    ]
    (tmp_path / "train.csv").write_text("\n".join(lines), "utf-8")
    prepared_df = manifests.prepare_manifest(
        str(tmp_path / "train.csv"), results, "/photos"
    )
    assert sorted(row[:3] for row in prepared_df.collect()) == [
        (row_id, f"/photos/{row_id}.png", 3) for row_id in range(5)
    ]
    quarantined_rows = sorted(
        (row.row_id, row.reason) for row in results.read("quarantine").collect()
    )
    assert quarantined_rows == [
        (6, "bad_label"),
        (7, "no_image_id"),
        (8, "no_image_id"),
    ]


def test_prepare_manifest_rejects_invalid_schema(spark, results, tmp_path):
    (tmp_path / "train.csv").write_text("image_id,grade\na.png,1\n")
    valid_df = make_manifest(spark, [0] * 5)
    string_labels_df = valid_df.withColumn("label", valid_df.label.cast("string"))
    for source in (
        str(tmp_path / "train.csv"),
        valid_df.drop("label"),
        string_labels_df,
    ):
        with pytest.raises(ValueError, match="label"):
            manifests.prepare_manifest(source, results, "/photos")
    assert not Path(results.path).exists()


def test_manifest_lines_are_accepted_or_quarantined_with_raw_text(
    spark, odd_dir, results
):
    validated_df = queries.read_manifest_files(spark, odd_dir, results.path)
    accepted_df = results.read("accepted")
    quarantine_df = results.read("quarantine")
    assert_same_rows(
        collect_rows(accepted_df.drop("received_at")),
        collect_rows(validated_df.filter("status = 'ok'").drop("status")),
    )
    assert_same_rows(
        collect_rows(quarantine_df.drop("line")),
        [row[:3] for row in collect_rows(validated_df.filter("status != 'ok'"))],
    )
    assert ("/inbox/marked.csv", 7, "malformed", '1,"open,a') in collect_rows(
        quarantine_df
    )


def test_malformed_file_list_lines_are_quarantined(spark, odd_dir, results):
    queries.read_file_lists(spark, odd_dir, results.path)
    quarantined_lines = sorted(row.line for row in results.read("quarantine").collect())
    assert quarantined_lines == ['"open,b', "a,b,c", "one", "train_images,"]


def test_merge_deliveries_is_order_independent_and_idempotent(spark, odd_dir, results):
    manifest_df, lines_df = read_tables(spark, odd_dir, "train_manifest", "csv_lines")
    for delivery_filter in (
        "csv_path LIKE '%marked%'",
        "csv_path NOT LIKE '%marked%'",
        "csv_path LIKE '%Upper%'",
    ):
        merged_df = manifests.merge_deliveries(
            manifest_df, lines_df.filter(delivery_filter), results
        )
    assert_matches_sql(merged_df, queries.MERGE_MANIFEST_DELIVERIES_SQL, odd_dir)


def test_rows_without_a_loadable_file_are_reported(spark, odd_dir, results):
    audited_df = queries.attach_images(spark, odd_dir, results.path)
    assert_same_rows(
        collect_rows(results.read("problems")),
        [row for row in collect_rows(audited_df) if row[3] != "ok"],
    )
