"""Test report queries against small synthetic datasets with hand-calculated expected results."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from pixelfold.queries.catalog import QUERIES
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import START_TIME, format_epoch_line, write_tables

LOGIT_THREE_QUARTERS = math.log(3)


def make_log_rows(path, lines):
    return [
        (path, line_number, line, START_TIME)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_log_path(experiment, fold, start_second=0):
    return f"/weights/{experiment}/2025-01-02_03:04:{start_second:02d}_net_a_fold{fold}/log_fold{fold}.txt"


def saved(*epochs, fold=1):
    return [f"best_score_fold{fold}_{epoch}.pth" for epoch in epochs]


def run(run_id, model="m", experiment="e", **overrides):
    defaults = {
        "first": "CE",
        "second": None,
        "switch": None,
        "smoothing": 0.0,
        "backend": "pil",
        "optimizer": "SGD",
    }
    started_at = datetime(2024, 12, 31, 23, 59, 59, 999_000, UTC)
    return (
        run_id,
        experiment,
        model,
        4,
        True,
        started_at,
        3,
        *(defaults | overrides).values(),
        "Cosine",
    )


def outputs(run_id, epoch, samples):
    """Build valid_logits rows from (label, prediction) pairs. A prediction is a logit vector or a class index to one-hot encode."""
    logits = [
        (
            [float(k == prediction) for k in range(5)]
            if isinstance(prediction, int)
            else prediction
        )
        for _, prediction in samples
    ]
    return [
        (run_id, epoch, index, index, label, None, logits[index], START_TIME)
        for index, (label, _) in enumerate(samples)
    ]


def make_loss_switch_log(start_second, loss_names, f1):
    lines = [
        format_epoch_line(0, epoch, f1, ending=f", loss: {name}" if name else "")
        for epoch, name in enumerate(loss_names)
    ]
    return make_log_rows(make_log_path("x", 0, start_second), lines)


# Epoch 1 is logged again with a lower score, epoch 998 ties the best score, and the last line shows two epochs remaining.
RESTARTED_EPOCH_SCORES = [
    (0, 0),
    (1, 0.9),
    (1, 0.2),
    (2, 0.3),
    (998, 0.3),
    (999, 0.4),
    (1000, 0.5),
    (1001, 0.5),
]
LOG_TABLES = {
    "run_logs": 2
    * make_log_rows(
        "a",
        [
            format_epoch_line(1, epoch, f1, 1004 if epoch == 1001 else 5)
            for epoch, f1 in RESTARTED_EPOCH_SCORES
        ],
    )
    + make_log_rows("zero", [format_epoch_line(0, 0, 0, 2)])
    + make_log_rows("done", [format_epoch_line(2, 0, 0.1, 1), "Fold 2, Epoch 1/9"])
}

# Class 0 has recall 1/3, the argmax tie resolves to class 1, class 2 is predicted but has no support, and two rows are invalid.
MIXED_PREDICTIONS = [
    (0, 0),
    (0, 2),
    (0, [0, 3, 3, 0, 0]),
    (1, 1),
    (5, 1),
    (1, [1, 2, 3, 4]),
]
SINGLE_EPOCH_TABLES = {
    "valid_logits": outputs(1, 0, MIXED_PREDICTIONS)
    + outputs(1, 0, MIXED_PREDICTIONS[:1])
}

EXAMPLES = {
    "best_epochs": (
        LOG_TABLES,
        [
            ("a", 0, 0.0, 0.0, False),
            ("a", 1, 0.2, 0.0, True),
            ("a", 2, 0.3, 0.2, True),
            ("a", 998, 0.3, 0.3, False),
            ("a", 999, 0.4, 0.3, True),
            ("a", 1000, 0.5, 0.4, True),
            ("a", 1001, 0.5, 0.5, False),
            ("zero", 0, 0.0, 0.0, False),
            ("done", 0, 0.1, 0.0, True),
        ],
    ),
    "checkpoint_retention": (
        LOG_TABLES,
        [
            ("a", saved("002", "999", "1000"), saved("001"), *saved("1000")),
            ("zero", [], [], None),
            ("done", saved("000", fold=2), [], *saved("000", fold=2)),
        ],
    ),
    "unfinished_runs": (
        LOG_TABLES,
        [("a", 1002, 2, *saved("1000")), ("zero", 1, 1, None)],
    ),
    "experiment_leaderboard": (
        {
            "run_logs": [
                row
                for experiment, scores in {
                    "up": [1, 2, 3, 4, 5],
                    "flat": [3] * 5,
                    "low": [2] * 5,
                    "short": [9] * 4,
                }.items()
                for fold, score in enumerate(scores)
                for row in make_log_rows(
                    make_log_path(experiment, fold),
                    [
                        format_epoch_line(fold, 0, 1),
                        format_epoch_line(fold, 0, score / 10),
                    ],
                )
            ]
            + make_log_rows(make_log_path("low", 0, 1), [format_epoch_line(0, 0, 0.4)])
            + make_log_rows("irregular", [format_epoch_line(0, 0, 1)])
        },
        [
            ("up", "net_a", 5, 0.3, 0.1, 4_999_999_995, 1),
            ("flat", "net_a", 5, 0.3, 0.3, 4_999_999_995, 1),
            ("low", "net_a", 5, 0.24, 0.2, 5_999_999_994, 3),
            ("short", "net_a", 4, 0.9, 0.9, 3_999_999_996, None),
        ],
    ),
    "best_loss_switch_epoch": (
        {
            "run_logs": make_loss_switch_log(0, ["CE", "ce", "Label"], 0.2)
            + make_loss_switch_log(1, ["CE", "Label", "CE"], 0.6)
            + make_loss_switch_log(2, [None, "CE", None, "Label"], 0.4)
            + make_loss_switch_log(3, [None, "CE", "CE"], 0.9)
        },
        [("net_a", 1, 2, 0.4, True), ("net_a", 3, 1, 0.4, False)],
    ),
    "confusion_matrix": (
        SINGLE_EPOCH_TABLES,
        [
            *((1, 0, 0, predicted, 1, 1 / 3) for predicted in range(3)),
            (1, 0, 1, 1, 1, 1.0),
        ],
    ),
    "per_class_f1": (
        SINGLE_EPOCH_TABLES,
        [
            (1, 0, 0, 3, 1, 1, 1.0, 1 / 3, 0.5),
            (1, 0, 1, 1, 2, 1, 0.5, 1.0, 2 / 3),
            (1, 0, 2, 0, 1, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "top_n_class_thresholds": (
        SINGLE_EPOCH_TABLES,
        [(1, 0, 0, 3, 0.0, 3, 1.0), (1, 0, 1, 1, 3.0, 0, 0.0)],
    ),
    # Run 1 scores 1/3 twice and the earlier epoch wins the tie. Run 3 has no correct predictions, so it has no best epoch.
    "cv_summary": (
        {
            "train_runs": [run(1), run(2), run(3), run(4, experiment="E")],
            "valid_logits": outputs(1, 0, [(0, 0), (1, 0)])
            + outputs(1, 1, [(0, 1), (1, 1)])
            + outputs(2, 0, [(0, 0)])
            + outputs(3, 0, [(0, 1)]),
        },
        [("e", 2, 2 / 3, 1 / 3, 1.0, 3, 2 / 3, 0.4)],
    ),
    # Model "B" sorts first. On the first sample its top logit is below that of "a" and ties with "c", which has no other samples.
    "ensemble_subset_metrics": (
        {
            "train_runs": [run(1, "a"), run(2, "B"), run(3, "c")],
            "valid_logits": outputs(1, 0, [(1, [0, 5, 0, 0, 0]), (2, 0)])
            + outputs(2, 0, [(1, 0), (2, [0, 0, 5, 0, 0])])
            + outputs(3, 0, [(1, 1)]),
        },
        [
            ("a", 2, 0.5, 1 / 3),
            ("B", 2, 0.5, 1 / 3),
            ("c", 1, 1.0, 1.0),
            ("B+a", 2, 1.0, 1.0),
            ("B+c", 1, 0.0, 0.0),
            ("a+c", 1, 1.0, 1.0),
            ("B+a+c", 1, 1.0, 1.0),
        ],
    ),
    # For view 0, deduplication keeps attempt 3 (latest valid, ties broken by highest ID). Averaging raw logits would predict class 0.
    "tta_mean": (
        {
            "view_logits": [
                (9, 7, "m", 0, 0, [0, 0, 0, 0, 50], START_TIME - timedelta(1)),
                (2, 7, "m", 0, 0, [0, 0, 0, 50, 0], START_TIME),
                (3, 7, "m", 0, 0, [500, LOGIT_THREE_QUARTERS, 0, 0, 0], START_TIME),
                (4, 7, "m", 0, 0, None, START_TIME + timedelta(1)),
                (5, 7, "m", 0, 2, [-50, LOGIT_THREE_QUARTERS, 0, 0, 0], START_TIME),
                (6, 7, "m", 1, 0, [0, 0, 0, 0, 0], START_TIME),
            ]
        },
        [(7, "m", 0, 2, [0.5, 0.75, 0.5, 0.5, 0.5], 1), (7, "m", 1, 1, [0.5] * 5, 0)],
    ),
    "train_epoch_loss": (
        {
            "batch_losses": [
                *[(1, 0, 0, 12, 1.0, 0.3, 1500, START_TIME)] * 2,
                (1, 0, 4, 4, 3.0, 0.2, None, START_TIME),
                (1, 0, 5, 0, 7.0, 0.2, 250, START_TIME),
                (1, 0, 9, 12, math.nan, 0.1, 250, START_TIME),
                (1, 1, 0, 12, None, 0.1, 10, START_TIME),
            ]
        },
        [(1, 0, 2, 2, 2.0, 1.5, 0.1, 2.0)],
    ),
    "register_runs": (
        {
            "train_runs": [
                run(1, second="junk"),
                run(2, switch=0, smoothing=1.0, backend="PIL", optimizer="SGD "),
            ]
        },
        [
            (1, "2024-12-31_23:59:59_m_fold4", [], True),
            (
                2,
                "2024-12-31_23:59:59_m_fold4",
                ["backend", "second_loss", "optimizer", "smoothing"],
                False,
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, side_by_side, name):
    def check_query(name):
        tables, expected = EXAMPLES[name]
        assert_same_rows(
            collect_rows(QUERIES[name](spark, write_tables(tmp_path / name, tables))),
            expected,
            1e-7,
        )

    side_by_side(check_query)
