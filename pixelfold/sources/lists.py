"""Read manifests and file lists from a DataFrame, Parquet or CSV."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from pixelfold.functions.csv import fields, strip_bom_and_cr
from pixelfold.operators.deliveries import MANIFEST_COLUMNS
from pixelfold.operators.ranking import number_rows
from pixelfold.sources.tables import SCHEMAS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``path``, 1-based ``line_no``, ``line`` and ``modified_at``. Large files are read in parallel."""
    lines = spark.read.text(
        str(path), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "value AS line",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    numbered = number_rows(lines, ["block", "place"], ["path"])
    return numbered.selectExpr("path", "seq + 1 AS line_no", "line", "modified_at")


def read_deliveries(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read delivered CSV files of one kind, ``manifest`` or ``file_list``, using the ``csv_lines`` table schema."""
    lines = read_lines(spark, path).withColumn("kind", F.lit(kind))
    return lines.selectExpr(
        "path AS csv_path", "line_no", "kind", "line", "modified_at AS received_at"
    )


def read_manifest_source(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a manifest. For CSV (with a header), ``row_id`` is the row position and non-integer labels become null."""
    if not _is_csv(source):
        return _conform_to_schema(spark, source, "train_manifest")
    first_row = spark.read.text(str(source)).select(strip_bom_and_cr("value")).first()
    header = next(csv.reader(first_row or [""]))
    if missing := [name for name in MANIFEST_COLUMNS if name not in header]:
        raise ValueError(f"{source} lacks the columns {missing}")
    image_id, label = (
        f"if(size(fields) = {len(header)}, fields[{header.index(n)}], NULL)"
        for n in MANIFEST_COLUMNS
    )
    rows = _read_csv_rows(spark, source).filter("line_no > 1")
    return rows.selectExpr(
        "line_no - 2 AS row_id",
        f"{image_id} AS image_id",
        f"try_cast({label} AS INT) AS label",
    )


def read_file_list_source(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a list of files to score. For CSV (no header), rows without exactly two fields get null path columns."""
    if not _is_csv(source):
        return _conform_to_schema(spark, source, "test_list")
    return _read_csv_rows(spark, source).selectExpr(
        "line_no - 1 AS list_row",
        "if(size(fields) = 2, fields[0], NULL) AS folder",
        "if(size(fields) = 2, fields[1], NULL) AS file_name",
    )


def _is_csv(source: DataFrame | str) -> bool:
    return not isinstance(source, DataFrame) and str(source).lower().endswith(
        (".csv", ".csv.gz")
    )


def _read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    if len(spark.read.text(str(path)).inputFiles()) > 1:
        raise ValueError(f"{path} holds several files; read those with read_deliveries")
    lines = (
        read_lines(spark, path)
        .select("line_no", strip_bom_and_cr("line").alias("line"))
        .filter("line != ''")
    )
    return lines.select("line_no", fields("line").alias("fields"))


def _conform_to_schema(
    spark: SparkSession, source: DataFrame | str, table: str
) -> DataFrame:
    """Validate, select and cast the columns in the table's schema. Integer types are interchangeable."""
    frame = source if isinstance(source, DataFrame) else spark.read.parquet(str(source))
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    actual_types = {field.name: field.dataType for field in frame.schema}
    for field in expected_schema:
        allowed_type = (
            IntegralType
            if isinstance(field.dataType, IntegralType)
            else type(field.dataType)
        )
        if not isinstance(actual_types.get(field.name), allowed_type):
            raise ValueError(
                f"{table} needs a column {field.simpleString()}; it has {frame.schema.simpleString()}"
            )
    return frame.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in expected_schema
        )
    )
