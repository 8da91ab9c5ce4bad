"""Input table schemas and readers. Each table is a file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.runtime import get_parallelism
from pixelfold.sources.files import HadoopFolder
from pixelfold.sources.results import StoredTable

LAYERS = (
    "layers ARRAY<STRUCT<channels: INT, kernel: INT, stride: INT, padding: INT, skip: BOOLEAN, weights: ARRAY<FLOAT>,"
    " bias: ARRAY<FLOAT>>>"
)
SCHEMAS = {
    "train_manifest": "row_id BIGINT, image_id STRING, label INT",
    "test_list": "list_row BIGINT, folder STRING, file_name STRING",
    "csv_lines": "csv_path STRING, line_no BIGINT, kind STRING, line STRING, received_at TIMESTAMP",
    "image_files": "file_path STRING, modified_at TIMESTAMP, content BINARY",
    "feature_maps": "image_id STRING, height INT, width INT, activations ARRAY<FLOAT>, extracted_at TIMESTAMP",
    "valid_logits": (
        "run_id BIGINT, epoch INT, row_id BIGINT, sample_no BIGINT, label INT, soft_label ARRAY<FLOAT>,"
        " logits ARRAY<FLOAT>, logged_at TIMESTAMP"
    ),
    "view_logits": (
        "score_id BIGINT, list_row BIGINT, model STRING, fold INT, view_no INT, logits ARRAY<FLOAT>,"
        " scored_at TIMESTAMP"
    ),
    "batch_losses": (
        "run_id BIGINT, epoch INT, batch_no BIGINT, batch_rows INT, loss FLOAT, lr DOUBLE, elapsed_ms INT,"
        " logged_at TIMESTAMP"
    ),
    "run_logs": "log_path STRING, line_no BIGINT, line STRING, logged_at TIMESTAMP",
    "train_runs": (
        "run_id BIGINT, experiment STRING, model STRING, fold INT, in_ensemble BOOLEAN, started_at TIMESTAMP,"
        " epochs INT, first_loss STRING, second_loss STRING, switch_epoch INT, smoothing DOUBLE, backend STRING,"
        " optimizer STRING, scheduler STRING"
    ),
    "model_weights": (
        "model STRING, fold INT, input_size INT, stem ARRAY<DOUBLE>, stem_bias ARRAY<DOUBLE>, head ARRAY<DOUBLE>,"
        " head_bias ARRAY<DOUBLE>"
    ),
    "class_names": "label INT, class_name STRING",
    "field_photos": "photo_id BIGINT, file_name STRING, label INT, modified_at TIMESTAMP, content BINARY",
    "pretrained_backbones": f"model STRING, input_size INT, epochs INT, switch_epoch INT, smoothing DOUBLE, {LAYERS}",
}

# Maximum input bytes per core in each micro-batch when processing a backlog.
STREAM_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from an input folder or a job's output folder."""
    is_input = HadoopFolder(spark, data_dir).exists(f"{name}.parquet")
    stored_paths = [] if is_input else StoredTable(spark, f"{data_dir}/{name}").paths()
    return spark.read.schema(SCHEMAS[name]).parquet(
        *stored_paths or [f"{data_dir}/{name}.parquet"]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader.option("maxBytesPerTrigger", STREAM_BYTES_PER_CORE * get_parallelism(spark))
    # By default, Spark ignores files modified more than a week before the newest file.
    reader.option("maxFileAge", "36500d")
    # A streaming source path must be a folder or a glob; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
