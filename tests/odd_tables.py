"""Small input tables covering edge cases. All data, including the corrupt files and logs, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelfold.sources.tables import LAYERS, SCHEMAS
from tests.brute_force import encode_png

START_TIME = datetime(2025, 3, 9, 2, 29, 59, 900_000, UTC)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<DOUBLE>": pa.list_(pa.float32()),
    "LAYERS": pa.list_(
        pa.struct(
            dict.fromkeys(("channels", "kernel", "stride", "padding"), pa.int32())
            | {
                "skip": pa.bool_(),
                "weights": pa.list_(pa.float32()),
                "bias": pa.list_(pa.float32()),
            }
        )
    ),
}

INVALID_LOGITS = [
    None,
    [],
    [1, 2, 3, 4],
    [1, 2, 3, 4, 5, 6],
    [1, None, 3, 4, 5],
    [math.nan] * 5,
    [0, 0, 0, 0, -math.inf],
]
TIED_LOGITS = [[0] * 5, [2, 2, 1, 2, 2], [-0.0, 0, -1, -1, 0]]
EXTREME_LOGITS = [
    *TIED_LOGITS,
    [3000, -3000, 0, 2999, -3000],
    [-900, -901, -902, -903, 4000],
]


def make_arrow_table(name, rows):
    columns = [
        column.split()
        for column in SCHEMAS[name].replace(LAYERS, "layers LAYERS").split(",")
    ]
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, tables):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def build():
    rng = random.Random(7)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    return {
        "train_manifest": _make_manifest(rng),
        "test_list": _make_test_list(),
        "csv_lines": with_duplicates(_make_csv_lines()),
        "image_files": _make_image_files(),
        "feature_maps": with_duplicates(_make_feature_maps(rng)),
        "valid_logits": with_duplicates(_make_valid_logits(rng)),
        "view_logits": with_duplicates(_make_view_logits(rng)),
        "batch_losses": with_duplicates(_make_batch_losses(rng)),
        "run_logs": with_duplicates(_make_run_logs(rng)),
        "train_runs": _make_runs(),
        "model_weights": _weights(rng),
        "class_names": [
            (0, " padded "),
            (1, 'comma, "quote"'),
            (3, "畑 é"),
            (4, "back\\slash"),
            (9, "retired"),
        ],
        "field_photos": [
            (3 * i - 5, row[0][1:], i % 6, *row[1:])
            for i, row in enumerate(_make_image_files())
        ],
        "pretrained_backbones": _make_backbones(rng),
    }


def with_five_folds(tables):
    """Return the tables with ``alder_net`` weights for all five folds."""
    extra_weights = [
        ("alder_net", fold, *_weights(random.Random(fold))[0][2:]) for fold in (2, 3, 4)
    ]
    return tables | {"model_weights": tables["model_weights"] + extra_weights}


def _make_manifest(rng):
    rows = [
        (7 * i - 20, f"p{i % 14}.png", rng.choice([3, 3, 3, 0, 1])) for i in range(60)
    ]
    names = [
        None,
        "",
        " p1.png",
        "P1.PNG",
        "/elsewhere/q.png",
        "gone.png",
        "é 畑.png",
        "x" * 3000,
    ]
    names += [
        "cut.png",
        "header_only.png",
        "torn.png",
        "null.png",
        "empty.png",
        "text.png",
    ]
    rows += [(1000 + i, name, 1) for i, name in enumerate(names)]
    rows += [
        (2**40 * i + 2000, "p2.png", label)
        for i, label in enumerate([None, -1, 5, 4, 4])
    ]
    return rng.sample(rows, len(rows))


def _make_test_list():
    entries = [("train_images", f"p{i}.png") for i in range(9)]
    entries += [
        ("train_images/", "p1.png"),
        ("/elsewhere", "q.png"),
        ("ignored", "/elsewhere/q.png"),
        ("", "root.png"),
    ]
    entries += [
        (None, "/elsewhere/q.png"),
        ("train_images", None),
        ("TRAIN_IMAGES", "p1.png"),
        ("train_images", ""),
    ]
    entries += [
        ("train_images", name)
        for name in ("cut.png", "text.png", "null.png", "é 畑.png")
    ]
    return [(3 * i - 6, *entry) for i, entry in enumerate(entries)][::-1]


def _make_image_files():
    rng = np.random.default_rng(3)

    def make_pixels(height, width, channels=3):
        return (
            rng.integers(0, 128, (height, width, channels))
            + rng.integers(0, 128, channels)
        ).astype(np.uint8)

    sizes = [
        (1, 1),
        (1, 31),
        (29, 1),
        (2, 3),
        (7, 8),
        (16, 16),
        (18, 24),
        (24, 18),
        (41, 37),
        (9, 13),
    ]
    valid_pngs = [
        encode_png(make_pixels(*size), filters=(i % 5, 4, 3, 2, 1)[: i % 6 + 1])
        for i, size in enumerate(sizes)
    ]
    valid_pngs += [
        encode_png(make_pixels(10, 12, channels), colour_type, (4, 1, 3))
        for colour_type, channels in ((0, 1), (4, 2), (6, 4))
    ]
    valid_pngs.append(
        encode_png(make_pixels(10, 12, 1) % 7, 3, (2, 0), palette=make_pixels(1, 7))
    )
    files = {f"p{i}.png": content for i, content in enumerate(valid_pngs)}
    files |= {"é 畑.png": valid_pngs[6], "cut.png": valid_pngs[8][:2000]}
    files |= {"header_only.png": valid_pngs[6][:33], "torn.png": valid_pngs[6][:32]}
    files |= {
        "null.png": None,
        "empty.png": b"",
        "text.png": b"<html>made-up error page instead of an image</html>",
    }
    rows = [
        (f"/DATA/train_images/{name}", START_TIME, content)
        for name, content in files.items()
    ]
    return [
        *rows,
        ("/elsewhere/q.png", START_TIME, valid_pngs[7]),
        ("/DATA/root.png", START_TIME, valid_pngs[4]),
    ]


def _make_csv_lines():
    invalid_lines = [",1", "a,5", "a,", "a,\t1", "a,01", "a", "a,1,x"]
    quoted_lines = [
        '1,"a ""b"", c",p1.png\r',
        "",
        None,
        "\r",
        '"3","","x,""y"".png"',
        '1,"open,a',
    ]
    manifests = {
        "plain": [
            "image_id,label",
            "p1.png,0",
            "p1.png,2",
            "new.png, 4 ",
            *invalid_lines,
        ],
        "marked": ['\N{BYTE ORDER MARK}label,"no,te",image_id\r', *quoted_lines],
        "twice": [
            "label,image_id,label",
            "2,p3.png,9",
            "label,image_id,label",
            '0,"",0',
            f'1,"{"long, " * 4000}",1',
        ],
        "Upper": ["image_id,label", "new.png,1", "p4.png,3"],
        "wrong": ["Image_id,label", "p5.png,1"],
        "open": ['"image_id,label', "p5.png,1"],
        "headless": ["", "image_id,label", "p5.png,1"],
    }
    bom_line = "\N{BYTE ORDER MARK}train_images,p1.png\r"
    malformed_lines = ["train_images,", "a,b,c", '"open,b']
    file_lists = {
        "list": [
            bom_line,
            "",
            ",root.png",
            "train_images/,p2.png",
            "x,/elsewhere/q.png",
            None,
            "one",
        ],
        "a: b/list": [
            *malformed_lines,
            '"train_images","é 畑.png"',
            "train_images,text.png",
            " a , b ",
        ],
        "blank": ["", "\r"],
    }
    rows = []
    for kind, files in (("manifest", manifests), ("file_list", file_lists)):
        for name, lines in files.items():
            received_at = START_TIME + timedelta(days=name == "marked")
            rows += [
                (f"/inbox/{name}.csv", line_no, kind, line, received_at)
                for line_no, line in enumerate(lines, start=1)
            ]
    return rows


def _make_feature_maps(rng):
    def sample_values(count):
        return [rng.gauss(1, 1) for _ in range(count)]

    shapes = [(1, 1), (2, 3), (3, 2), (4, 4)]
    rows = [
        (f"p{i}.png", h, w, sample_values(16 * h * w))
        for i, (h, w) in enumerate(shapes * 4)
    ]
    invalid_maps = [
        (None, 1, sample_values(16)),
        (1, 1, None),
        (1, 1, sample_values(15)),
        (-1, -1, sample_values(16)),
    ]
    invalid_maps += [(0, 3, []), (2**30, 2**30, [])]
    invalid_maps += [
        (1, 1, [*sample_values(15), invalid_value])
        for invalid_value in (None, math.nan, math.inf)
    ]
    return [
        (*row, START_TIME)
        for row in rows
        + [(f"broken{i}.png", *fields) for i, fields in enumerate(invalid_maps)]
    ]


def _make_logits(rng):
    selector = rng.random()
    if selector < 0.2:
        return rng.choice(INVALID_LOGITS if selector < 0.1 else EXTREME_LOGITS)
    return [rng.gauss(0, 3) for _ in range(5)]


def _make_valid_logits(rng):
    soft_labels = [
        None,
        None,
        [0.2, 0.2, 0.1, 0.5, 0],
        [0, 0, 0, 0, 1],
        [-0.1, 0.6, 0.5, 0, 0],
        [math.nan] * 5,
        [0.5, 0.5],
    ]
    rows = []
    for run_id, epoch in product([1, 2, 3, 4, 5, 6, 99], [0, 1, 2, 4, 1200]):
        for i in range(rng.choice([1, 12, 45, 90])):
            label = rng.choice([None, -1, 7]) if rng.random() < 0.05 else i % 5
            rows.append(
                (
                    run_id,
                    epoch,
                    i - 20,
                    rng.randrange(30),
                    label,
                    rng.choice(soft_labels),
                    _make_logits(rng),
                    START_TIME,
                )
            )
    # Run 7 has no correct predictions. Run 8 has exactly two batches per epoch, improves five times, then plateaus.
    rows += [
        (7, epoch, 0, 0, 1, None, [5, 0, 0, 0, 0], START_TIME) for epoch in range(2)
    ]
    for epoch, i in product(range(7), range(64)):
        rows.append(
            (
                8,
                epoch,
                i,
                -i,
                0,
                None,
                [float(i <= min(epoch, 4)), 0.5, 0, 0, 0],
                START_TIME,
            )
        )
    return rows


def _make_view_logits(rng):
    rows = []
    models = ["alder_net", "Alder_net", "birch_wide_2", "é"]
    for row_id, model, fold, view in product(
        [-6, -3, 0, 3, 6, 500], models, range(2), range(4)
    ):
        for _ in range(rng.choice([0, 1, 1, 2, 3]) * (row_id != 3 or model != "é")):
            rows.append(
                (
                    row_id,
                    model,
                    fold,
                    view,
                    _make_logits(rng),
                    START_TIME + timedelta(hours=rng.randrange(3)),
                )
            )
    rows += [
        (9, "alder_net", 0, 0, None, START_TIME),
        (12, "alone", 0, 0, [1, 1, 1, 1, 1], START_TIME),
    ]
    return [
        (score_id, *row)
        for score_id, row in zip(rng.sample(range(-500, 500), len(rows)), rows)
    ]


def _make_batch_losses(rng):
    rows = []
    for run_id, epoch, batch_no in product(
        [1, 2, 3, 5, 8, 99], [0, 1, 2, 1200], range(0, 21, 3)
    ):
        failed = rng.random() < 0.2 or (run_id, epoch) == (2, 1)
        loss = rng.choice([None, math.nan, math.inf]) if failed else rng.random()
        logged_at = START_TIME + timedelta(
            minutes=rng.choice([0, 0.002, 9, 31, -3 * 24 * 60])
        )
        batch_size = rng.choice([12, 12, 5, 0])
        lr = rng.random() / 1000
        elapsed = rng.choice([None, 40, 2**31 - 1])
        rows.append((run_id, epoch, batch_no, batch_size, loss, lr, elapsed, logged_at))
    return rows


def format_epoch_line(fold, epoch, f1, total_epochs=10, loss="0.50000", ending=""):
    metrics = f"lr: 0.0003000,tr loss: {loss}, val loss: {loss},val_acc: 0.5000, val_f1: {f1:.4f},time: 999999999"
    return f"Fold {fold}, Epoch {epoch}/{total_epochs}, {metrics}{ending}"


def _make_run_logs(rng):
    logs = {}
    for experiment, model, fold in product(
        ["a_b", "tied", "tied_too"], ["net_fold1", "m"], range(5)
    ):
        path = f"/weights/{experiment}/2025-01-02_03:04:05_{model}_fold{fold}/log_fold{fold}.txt"
        switch_epoch, scores = rng.randrange(1, 4), [0.1, 0.2, 0.3, 0.7, 0.6]
        best_f1 = (
            scores[fold if experiment == "tied" else 4 - fold]
            if model == "m"
            else rng.random()
        )
        if (experiment, model, fold) != ("a_b", "net_fold1", 2):
            endings = [
                ", loss: CE" if epoch < switch_epoch else ", loss: Label\r"
                for epoch in range(4)
            ]
            logs[path] = [
                format_epoch_line(
                    fold, epoch, best_f1 * (epoch == 2), 4, ending=endings[epoch]
                )
                for epoch in range(4)
            ]
    valid_path = "/weights/x/2025-01-02_03:04:05_m_fold0/log_fold0.txt"
    valid_line = format_epoch_line(0, 1, 0.5)
    restarts = [(0, 0.2), (1, 0.9), (1, 0.8), (1, 0.1), (2, 0.2), ("002", 0.3)]
    sparse_epochs = [5, 998, 999, 1000, 40000, 70000, 999999999]
    malformed_lines = [
        valid_line[:-12],
        valid_line + "\n",
        valid_line + " ",
        valid_line + "\r\r",
        valid_line.lower(),
        valid_line.replace("1/", "１/"),
    ]
    endings = ["", ", loss: CE", "", ", loss: ce", ", loss: CE"]
    logs |= {
        "restarted": [format_epoch_line(1, epoch, f1) for epoch, f1 in restarts],
        "zero": [
            format_epoch_line(0, epoch, 0, loss=loss)
            for epoch, loss in enumerate(["nan", "inf"])
        ],
        "long": [
            format_epoch_line(2, epoch, i / 10, 5)
            for i, epoch in enumerate(sparse_epochs)
        ],
        "dip": [
            format_epoch_line(2, epoch, f1, 10**8)
            for epoch, f1 in [(1, 0.8), (40000, 0.3), (70000, 0.5), (70001, 0.9)]
        ],
        "foreign": [None, "", *malformed_lines, "x" * 9000],
        valid_path: [
            format_epoch_line(0, epoch, 0.5, ending=ending)
            for epoch, ending in enumerate(endings)
        ],
        valid_path
        + ".bak": [
            format_epoch_line(0, 0, 0.4, ending=", loss: A"),
            format_epoch_line(0, 1, 0.4, ending=", loss: B"),
        ],
    }
    return [
        (path, line_no, line, START_TIME)
        for path, lines in logs.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_runs():
    run_configs = [
        ("alder_net", True, "CE", "Label", 2, 0.4, "pil", "Adam", "Cosine"),
        ("alder_net", True, "SCE", "BTLL", 1, 0.0, "cv2", "RAdam", "CosWarm"),
        ("Zed/é=1", True, "Label", "junk", None, 1.5, "PIL", "SGD ", None),
        ("birch_wide_2", True, "ce", None, 4, -0.1, None, None, "Plateau"),
        ("", True, None, "CE", 0, 1.0, "pil", "Lookahead", "Lambda"),
        ("cedar_patch", True, "BTLL", "Focal", 1, 0.1, "pil", "AdamW", "Steplr"),
        ("never_right", True, "CE", None, None, 0.1, "pil", "SGD", "WarmupV2"),
        ("trial", False, "CE", "Label", 3, 0.12, "pil", "SGD", "Cosine"),
        ("no_output", True, "CE", None, None, 0.2, "pil", "SGD", "Cosine"),
    ]
    return [
        (
            run_id,
            "eE"[run_id % 2],
            model,
            run_id % 5,
            in_ensemble,
            START_TIME - timedelta(days=4000 * (run_id - 1)),
            10,
            *rest,
        )
        for run_id, (model, in_ensemble, *rest) in enumerate(run_configs, start=1)
    ]


def _weights(rng):
    def sample_weights(count):
        return [rng.gauss(0, 0.4) for _ in range(count)]

    model_specs = [("alder_net", 0, 16), ("alder_net", 1, 16)]
    model_specs += [
        ("birch_wide_2", 0, 32),
        ("cedar_patch", 0, 8),
        ("dogwood-s", 0, 16),
    ]
    networks = [
        (
            *spec,
            sample_weights(192),
            sample_weights(16),
            sample_weights(80),
            sample_weights(5),
        )
        for spec in model_specs
    ]
    return networks + [
        ("probe", fold, 0, [], [], sample_weights(80), sample_weights(5))
        for fold in (3, 1)
    ]


def _make_backbones(rng):
    def make_layer(in_channels, out_channels, kernel, *rest):
        weights = [
            rng.gauss(0, (2 / (in_channels * kernel**2)) ** 0.5)
            for _ in range(out_channels * in_channels * kernel**2)
        ]
        return (
            out_channels,
            kernel,
            *rest,
            weights,
            [rng.random() / 4 for _ in range(out_channels)],
        )

    deep_layers = [
        make_layer(3, 4, 4, 3, 0, False),
        make_layer(4, 5, 3, 2, 1, False),
        make_layer(5, 5, 3, 1, 1, True),
    ]
    deep_layers.append(make_layer(5, 6, 2, 2, 0, False))
    return [
        ("deep", 18, 3, 1, 0.4, deep_layers),
        ("flat", 80, 2, 0, 0.1, [make_layer(3, 7, 5, 4, 2, False)]),
    ]
