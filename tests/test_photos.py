"""Tests for photo folder ingestion and backbone fine-tuning. All photos and corrupt files are synthetic."""

import json
import math
import re
import shutil
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.cli import main
from pixelfold.functions.headers import image_size
from pixelfold.functions.jpeg import DECODE, with_wrapped_jpegs
from pixelfold.operators import images
from pixelfold.plans import inference, tensors
from pixelfold.queries.training import finetune_pretrained_backbones
from pixelfold.runtime import create_local_frame
from pixelfold.sources import folders
from pixelfold.sources.photos import PhotoTable, read_image_folder
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import read_table, read_tables
from pixelfold.sources.weights import load_backbones, load_network
from pixelfold.streaming.scoring import score_images
from tests import brute_force
from tests.compare import csv_lines, collect_rows, shuffles_content

ORANGE_IMAGE = np.full((24, 40, 3), (250, 120, 10), np.uint8)
NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (64, 48, 3), dtype=np.uint8)


def encode_jpeg(spark, pixels):
    image_io = spark._jvm.javax.imageio.ImageIO
    java_io = spark._jvm.java.io
    png_bytes = brute_force.encode_png(pixels, pixels.shape[2] - 1)
    output = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png_bytes)), "jpg", output
    )
    return bytes(output.toByteArray())


def write_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def camera_files(spark):
    """Map each file name to its bytes and source image (None for unreadable files)."""
    orange, noise, grey = (
        encode_jpeg(spark, pixels)
        for pixels in (ORANGE_IMAGE, NOISE_IMAGE, ORANGE_IMAGE[..., 1:2])
    )
    names = [
        "_DSC0001.JPG",
        ".trash/old.jpg",
        "bed 1+2, 50% (a)/no extension",
        "x=1/wrong.png",
        "_old/" + "long" * 60,
    ]
    return {name: (orange, ORANGE_IMAGE) for name in names} | {
        "grey.jpg.gz": (grey, ORANGE_IMAGE[..., 1:2]),
        "trailer.jpg": (orange + b"camera notes", ORANGE_IMAGE),
        "_DSC0002.png": (
            brute_force.encode_png(NOISE_IMAGE, filters=(4,)),
            NOISE_IMAGE,
        ),
        "a.jpg": (brute_force.encode_png(ORANGE_IMAGE), ORANGE_IMAGE),
        "cut.jpg": (noise[:1200], NOISE_IMAGE),
        "cut at once.jpg": (noise[: noise.index(b"\xff\xda") + 14], NOISE_IMAGE),
        "cut in the header.jpg": (noise[:300], None),
        "no quantisation tables.jpg": (noise.replace(b"\xff\xdb", b"\xff\xfe"), None),
        "empty.png": (b"", None),
        "broken.jpg": (b"not an image", None),
    }


@pytest.mark.parametrize("plain_jpegs", [0, 12])
def test_every_file_in_folder_is_decoded_or_quarantined(
    spark, tmp_path, results, camera_files, plain_jpegs
):
    files = camera_files | {
        f"card/{i}.jpg": camera_files["_DSC0001.JPG"] for i in range(plain_jpegs)
    }
    folder = write_folder(
        tmp_path / "photos [1]", {name: content for name, (content, _) in files.items()}
    )
    rows = {
        row.file_path.removeprefix(f"{folder}/"): row
        for row in tensors.decode_images(folder, results).collect()
    }
    assert set(rows) == set(files) and results.read("pictures").count() == len(files)
    for name, (_, pixels) in files.items():
        if pixels is None:
            assert rows[name][1:] == ("unreadable", None, None, None, None)
        else:
            decoded = np.frombuffer(rows[name].pixels, np.uint8).reshape(
                rows[name].height, rows[name].width, 3
            )
            assert decoded.shape[:2] == pixels.shape[:2]
            assert name.startswith("cut") or np.abs(
                decoded.astype(int) - pixels
            ).max() <= (0 if pixels is NOISE_IMAGE else 3)
    assert results.read("quarantine").count() == 4


def test_files_with_special_names_are_not_copied_and_listing_uses_parquet(
    spark, tmp_path, plans_of_job, monkeypatch
):
    content = encode_jpeg(spark, NOISE_IMAGE)
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(runtime, "shared_folder", lambda spark: scratch_dir)
    files = {
        f"{prefix}{i}.jpg": content
        for prefix in ("", "_", "é ", "12:")
        for i in range(10)
    } | {"é.txt": b"notes"}
    folder = write_folder(tmp_path / "photos", files)
    rows = []
    (tmp_path / "photos" / "nowhere.jpg").symlink_to("gone")
    (plan,) = plans_of_job(
        lambda: rows.extend(
            images.decode_files(read_image_folder(spark, folder)).collect()
        )
    )
    assert sorted(row.status for row in rows) == ["ok"] * 40 + ["unreadable"] * 2
    assert not any(
        content[-200:-170] in file.read_bytes()
        for file in scratch_dir.rglob("*")
        if file.is_file()
    )
    assert (
        "Scan parquet" in plan
        and "LocalTableScan" not in plan
        and not shuffles_content(plan)
    )


def test_read_task_estimate_scales_with_bytes_and_file_count(spark):
    listing = spark.range(10**6).selectExpr("0L AS size")
    assert (
        folders.estimate_read_tasks(listing)
        == 10**6 * folders.OPEN_BYTES // folders.TASK_BYTES
    )
    assert (
        folders.estimate_read_tasks(
            listing.withColumn("size", F.lit(folders.TASK_BYTES))
        )
        >= 10**6
    )


def test_truncated_jpeg_is_loadable_only_with_complete_headers(spark, camera_files):
    content = camera_files["cut at once.jpg"][0]
    prefixes = [(str(length), content[:length]) for length in range(len(content) + 1)]
    files = images.with_status(
        with_wrapped_jpegs(
            create_local_frame(spark, prefixes, "file_path STRING, content BINARY")
        )
    )
    loadable = (
        files.filter("status = 'ok'").withColumns(image_size("content")).drop("content")
    )
    assert loadable.collect() == [(str(len(content)), "ok", 64, 48)]


def test_scores_jpegs_from_stream(spark, odd_dir, tmp_path, results):
    files = create_local_frame(
        spark,
        [("a.jpg", encode_jpeg(spark, ORANGE_IMAGE))],
        "file_path STRING, content BINARY",
    )
    files.write.parquet(f"{tmp_path}/arrivals")
    weights, names = read_tables(spark, odd_dir, "model_weights", "class_names")
    stream_df = with_wrapped_jpegs(
        spark.readStream.schema(files.schema).parquet(f"{tmp_path}/arrivals")
    )
    (row,) = score_images(
        stream_df, load_network(weights, "alder_net", 0), names, results
    ).collect()
    assert np.allclose(
        row.scores,
        brute_force.make_scorer(odd_dir, "alder_net")(ORANGE_IMAGE),
        atol=0.03,
    )


def test_predict_folder_scores_files_in_place(
    spark, odd_dir, tmp_path, results, camera_files
):
    files = camera_files | {"12:30 é.jpg": camera_files["_DSC0001.JPG"]}
    folder = write_folder(
        tmp_path / "photos", {name: content for name, (content, _) in files.items()}
    )
    weights, names = read_tables(spark, odd_dir, "model_weights", "class_names")
    rows = sorted(
        inference.predict_folder(
            folder, load_network(weights, "alder_net", 0), names, results
        ).collect()
    )
    assert [row.file_name for row in rows] == sorted(files)
    for row in rows:
        if (pixels := files[row.file_name][1]) is None:
            assert row[1:] == ("unreadable", *[None] * 5)
        else:
            assert row[1:4] == ("ok", *pixels.shape[:2]) and row.predicted == np.argmax(
                row.scores
            )
            expected = brute_force.make_scorer(odd_dir, "alder_net")(
                np.broadcast_to(pixels, (*pixels.shape[:2], 3))
            )
            assert row.file_name.startswith("cut") or np.allclose(
                row.scores, expected, atol=0.03
            )
    assert (
        len(
            {
                tuple(row.scores)
                for row in rows
                if files[row.file_name][0] == files["_DSC0001.JPG"][0]
            }
        )
        == 1
    )
    assert csv_lines(results.table("class_names").paths()[0]) == [
        row.class_name or "" for row in rows
    ]
    assert results.read("problems").count() == 4


def test_incremental_import_stores_each_file_once_and_is_self_contained(
    spark, tmp_path, camera_files
):
    contents = {name: content for name, (content, _) in camera_files.items()}
    table = PhotoTable(spark, tmp_path / "t")
    for batch in (dict(list(contents.items())[::2]), contents, {}):
        problems = table.import_folder(
            write_folder(tmp_path / "photos", batch), "/set", 3
        )
    assert sorted(problems.collect()) == [
        (f"/set/{name}", "unreadable") for name in sorted(list(contents)[-4:])
    ]
    stored = (
        table.originals()
        .selectExpr("substring(file_path, 6)", "content", "import_no")
        .collect()
    )
    assert sorted(stored) == sorted(
        (name, contents[name], 1 + i % 2) for i, name in enumerate(contents)
    )

    # The copied table must be readable with no catalog entry and with the source files emptied.
    write_folder(tmp_path / "photos", dict.fromkeys(contents, b""))
    copied = PhotoTable(
        spark.newSession(),
        shutil.copytree(tmp_path / "t", tmp_path / "it's 100% {moved}"),
    )
    listing = create_local_frame(
        copied.spark,
        [(f"/set/{name}",) for name in (*contents, "A.JPG")],
        "image_path STRING",
    )
    rows = {
        row.image_path.removeprefix("/set/"): row
        for row in tensors.describe_photos(listing, copied).collect()
    }
    assert rows["A.JPG"].status == "missing"
    for name, (content, pixels) in camera_files.items():
        assert rows[name][1:4] == (
            "unreadable" if pixels is None else "ok",
            len(content),
            zlib.crc32(content),
        )
        assert rows[name][4:6] == ((None, None) if pixels is None else pixels.shape[:2])
        if pixels is not None and not name.startswith("cut"):
            height, width = (math.ceil(side * 7 / 8) for side in pixels.shape[:2])
            crop = pixels[
                (pixels.shape[0] - height) // 2 :, (pixels.shape[1] - width) // 2 :
            ][:height, :width]
            assert np.allclose(
                rows[name].crop_means,
                crop.mean(axis=(0, 1)),
                atol=0 if pixels is NOISE_IMAGE else 3,
            )


def test_chunked_scoring_scans_imported_table_once(
    spark, odd_dir, tmp_path, results, rows_scanned
):
    table = PhotoTable(spark, tmp_path / "table")
    content = encode_jpeg(spark, ORANGE_IMAGE)
    table.import_folder(
        write_folder(tmp_path / "photos", {str(i): content for i in range(9)}), "/", 3
    )
    file_list = spark.range(9).selectExpr(
        "id AS list_row", "'' AS folder", "string(id) AS file_name"
    )
    args = (
        file_list,
        table.read(),
        load_network(read_table(spark, odd_dir, "model_weights"), "alder_net", 0),
        results,
    )
    assert (
        sum(rows_scanned(lambda: inference.predict_in_chunks(*args, "/"), "content"))
        == 9
    )
    scores = [row.scores for row in results.read("scores").collect()]
    assert np.allclose(
        scores,
        [brute_force.make_scorer(odd_dir, "alder_net")(ORANGE_IMAGE)] * 9,
        atol=0.03,
    )


def test_import_ignores_uncommitted_writes_and_reports_changed_files(
    spark, tmp_path, monkeypatch
):
    table = PhotoTable(spark, tmp_path / "table")
    content = brute_force.encode_png(ORANGE_IMAGE)
    (tmp_path / "photos").mkdir()
    assert (
        table.import_folder(tmp_path / "photos", "/").isEmpty()
        and table.read().isEmpty()
    )
    folder = write_folder(tmp_path / "photos", {"a": content})
    table.import_folder(folder, "/")
    table_dir = tmp_path / "table" / "photos"
    shutil.copytree(
        table_dir / "000002-added",
        table_dir / "000003-added",
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )

    write_folder(tmp_path / "photos", {"a": b"other", "b": content})
    with monkeypatch.context() as patch:
        patch.setattr(folders, "MAX_ROW_BYTES", 1)
        assert sorted(table.import_folder(folder, "/").collect()) == [
            ("/a", "changed"),
            ("/b", "not_read"),
        ]
    assert table.import_folder(folder, "/").collect() == [("/a", "changed")]
    assert sorted(table.read().collect()) == [("/a", content), ("/b", content)]
    with pytest.raises(ValueError, match="8 buckets"):
        table.import_folder(folder, buckets=2)


def test_fine_tuning_decodes_each_photo_once_after_all_shuffles(
    spark, odd_dir, plans_of_job
):
    plans = plans_of_job(
        lambda: finetune_pretrained_backbones(spark, odd_dir, options={"epochs": 1})
    )
    (plan,) = (plan for plan in plans if DECODE in plan)
    assert re.search(r"MapInArrow.*\n.*Project.*\n.*SortMergeJoin", plan)


def test_fine_tuning_updates_all_layers_and_best_checkpoint_reproduces_logits(
    spark, odd_dir, results
):
    rows = finetune_pretrained_backbones(spark, odd_dir, results.path).collect()
    photos = brute_force.table(odd_dir, "field_photos")
    labelled = {
        row["photo_id"]: brute_force.decode_png(row["content"])
        for row in photos
        if row["label"] < 5
    }
    images_by_id = {
        photo_id: decoded[0] for photo_id, decoded in labelled.items() if decoded
    }
    assert results.read("quarantine").count() == len(photos) - len(images_by_id)
    assert len({(row.photo_id, row.fold) for row in rows}) == len(images_by_id)
    for pretrained in brute_force.table(odd_dir, "pretrained_backbones"):
        model_rows = [row for row in rows if row.model == pretrained["model"]]
        assert sorted(row.photo_id for row in model_rows) == sorted(
            images_by_id
        ) and brute_force.is_stratified(model_rows)
        for fold in range(5):
            held_out = [row for row in model_rows if row.fold == fold]
            predictions = np.argmax([row.epoch_logits for row in held_out], axis=2).T
            scores = [
                round(brute_force.macro_f1([row.label for row in held_out], preds), 12)
                for preds in predictions
            ]
            (log,) = Path(results.path).glob(
                f"*_{pretrained['model']}_fold{fold}/log_*"
            )
            assert len(scores) == log.read_text().count("\n") == pretrained["epochs"]
            assert log.read_text().count("loss: CE") == pretrained["switch_epoch"]
            for row, predicted in zip(held_out, predictions[np.argmax(scores)]):
                assert (row.best_epoch, row.predicted) == (np.argmax(scores), predicted)
                pretrained_features = brute_force.backbone_features(
                    pretrained, images_by_id[row.photo_id]
                )
                assert np.allclose(row.start_features, pretrained_features, atol=1e-4)
            if max(scores):
                checkpoint, row = (
                    json.loads(max(log.parent.glob("best_score*")).read_text()),
                    held_out[0],
                )
                logits = brute_force.logits(checkpoint, images_by_id[row.photo_id])
                assert np.allclose(row.epoch_logits[row.best_epoch], logits, atol=1e-3)
                for tuned_layer, pretrained_layer in zip(
                    checkpoint["layers"], pretrained["layers"], strict=True
                ):
                    assert not np.allclose(
                        tuned_layer["weights"], pretrained_layer["weights"]
                    )
    assert sorted(
        finetune_pretrained_backbones(spark, odd_dir, results.path).collect()
    ) == sorted(rows)


def test_sample_backbones_reach_minimum_f1_within_four_epochs(spark, small_dir):
    by_model = finetune_pretrained_backbones(
        spark, small_dir, options={"epochs": 4}
    ).groupBy("model")
    predictions = collect_rows(
        by_model.agg(F.collect_list(F.array("label", "predicted")))
    )
    assert (
        len(predictions) == 4
        and min(brute_force.macro_f1(*zip(*pairs)) for _, pairs in predictions) >= 0.5
    )


@pytest.mark.parametrize(
    ("field", "value"),
    [("kernel", 2), ("stride", 0), ("skip", True), ("padding", None)],
)
def test_rejects_malformed_backbones(spark, odd_dir, field, value):
    invalid_layers = F.transform(
        "layers", lambda layer: layer.withField(field, F.lit(value))
    )
    with pytest.raises(ValueError, match="model 'deep'"):
        load_backbones(
            read_table(spark, odd_dir, "pretrained_backbones").withColumn(
                "layers", invalid_layers
            )
        )


def test_cli_fine_tunes_and_predicts_on_jpeg_folder(spark, odd_dir, tmp_path):
    jpegs = [
        encode_jpeg(spark, np.roll(ORANGE_IMAGE, shift, axis=2)) for shift in range(3)
    ]
    write_folder(
        tmp_path / "photos", {f"{'_' * (i < 3)}{i}.jpg": jpegs[i % 3] for i in range(9)}
    )
    manifest = "image_id,label\n" + "".join(
        f"{'_' * (i < 3)}{i}.jpg,{i % 3}\n" for i in range(9)
    )
    names = "label,class_name\n0,a\n1,b\n2,c\n"
    options = '{"folds": 3, "epochs": 2}'
    text_files = {"train.csv": manifest, "names.csv": names, "config.json": options}
    backbones = f"{odd_dir}/pretrained_backbones.parquet"
    write_folder(tmp_path, {name: text.encode() for name, text in text_files.items()})
    for command in (
        f"train --manifest ~/train.csv --config ~/config.json --backbones {backbones} --output ~/model",
        "predict --weights ~/model --model flat --class-names ~/names.csv --output ~/out",
    ):
        main(f"{command} --root ~/photos".replace("~", str(tmp_path)).split())
    assert csv_lines(
        ResultStore(spark, tmp_path / "out").table("class_names").paths()[0]
    ) == list("abc" * 3)
