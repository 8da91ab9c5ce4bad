"""Helpers for comparing query results with reference SQL or with expected rows computed in plain Python."""

import csv
import math
import re
from pathlib import Path

import duckdb


def close(actual, expected, tolerance=1e-9):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def _sort_key(row):
    exact_values = [repr(value) for value in row if isinstance(value, int | str)]
    timestamps = [value.timestamp() for value in row if hasattr(value, "timestamp")]
    return (
        exact_values,
        timestamps,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def csv_lines(output_dir):
    """Read the values from a directory of single-column CSV part files, in filename order."""
    lines = [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]
    return [field for (field,) in csv.reader(lines)]


def shuffles_content(plan):
    return any(
        "content" in columns for columns in re.findall(r"\) Exchange\nInput .*", plan)
    )


def read_logged_epochs(output_dir, fold):
    """Parse the epoch, training loss and validation loss from each line of a fold's log."""
    (log_path,) = Path(output_dir).glob(f"*/log_fold{fold}.txt")
    matches = re.findall(
        r"Epoch (\d+)/.*tr loss: ([^,]+), val loss: ([^,]+),", log_path.read_text()
    )
    return [
        {"epoch": int(epoch), "tr loss": float(train_loss), "val loss": float(val_loss)}
        for epoch, train_loss, val_loss in matches
    ]
