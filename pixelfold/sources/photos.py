"""Read photos as ``file_path`` and ``content`` rows, directly from a folder or from an imported table."""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.headers import MAX_ROW_BYTES, image_size, image_status
from pixelfold.functions.jpeg import with_wrapped_jpegs, wrap_jpeg
from pixelfold.runtime import BUCKETS, LARGE_ROWS, materialise, sql_string_literal
from pixelfold.sources.files import normalise_folder_path
from pixelfold.sources.folders import list_files, read_files, estimate_read_tasks
from pixelfold.sources.results import (
    SUCCESS_MARKER_OPTIONS,
    ResultStore,
    parse_write_number,
)
from pixelfold.sources.tables import SCHEMAS

PHOTO_SCHEMA = (
    f"{SCHEMAS['image_files']}, byte_count BIGINT, status STRING, height INT, width INT"
)
LAYOUT_FILE = "layout.json"

# Target bytes per bucket, used to choose the default bucket count on the first import. One task reads each bucket.
BUCKET_BYTES = 2**29
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def read_listed_photos(listing: DataFrame, folder: str) -> DataFrame:
    """Repartition rows of a materialised ``list_files`` result based on their total size, then add ``content``."""
    return with_wrapped_jpegs(
        read_files(listing.repartition(estimate_read_tasks(listing), "name"), folder)
    )


def read_image_folder(
    spark: SparkSession, folder: str, requested_images: DataFrame | None = None
) -> DataFrame:
    """Read a folder recursively, one row per file of any name or size. PNG and JPEG are detected by content.

    Each file is read in place, without copying, by the task that decodes it. Filters on the result are not pushed
    down, so pass the job's file list as ``requested_images``: only files in its ``image_path`` column are opened.
    """
    folder = normalise_folder_path(spark, folder)
    listing = list_files(spark, folder).withColumn(
        "file_path", F.concat(F.lit(f"{folder}/"), "name")
    )
    if requested_images is not None:
        paths = requested_images.selectExpr("image_path AS file_path").distinct()
        listing = materialise(listing.join(paths, "file_path", "left_semi"))
    return read_listed_photos(listing, folder).select("file_path", "content")


class PhotoTable:
    """A Parquet table of unmodified photo files, with one row per file, bucketed by ``file_path``.

    Joining a file list of any size shuffles only the list, never the photos. Each import appends to the stored
    ``photos`` table and becomes visible only once it is complete. The folder is self-describing: any later session
    can read it, with or without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.results = ResultStore(spark, path)
        self._stored = self.results.table("photos")

    def exists(self) -> bool:
        return self._stored.folder.exists(LAYOUT_FILE) and self._stored.exists()

    def originals(self) -> DataFrame:
        """Return the files as imported, with the ``PHOTO_SCHEMA`` columns and ``import_no``."""
        folder = self._stored.folder
        table_location = self._stored.folder.qualified()
        if not self.exists():
            raise FileNotFoundError(
                f"no photos have been imported into {self.results.path}"
            )
        layout = folder.read_json(LAYOUT_FILE)
        imports = {parse_write_number(path): path for path in self._stored.paths()}
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it deletes no files.
        table_name = f"pixelfold_photos_{hashlib.sha256((layout['id'] + table_location).encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({PHOTO_SCHEMA}, import_no INT) USING parquet
            PARTITIONED BY (import_no) CLUSTERED BY (file_path) INTO {layout["buckets"]:d} BUCKETS
            LOCATION {sql_string_literal(table_location)}"""
        )
        partition_paths = {
            import_no: f"{table_location}/{path.rpartition('/')[2]}"
            for import_no, path in imports.items()
        }
        partition_specs = (
            f"PARTITION (import_no = {import_no}) LOCATION {sql_string_literal(location)}"
            for import_no, location in partition_paths.items()
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        committed = self.spark.table(table_name).filter(
            F.col("import_no").isin(*imports)
        )
        return committed.withMetadata("file_path", {BUCKETS: layout["buckets"]})

    def read(self) -> DataFrame:
        """Return the files in the format expected by the training and scoring jobs."""
        return with_wrapped_jpegs(self.originals().select("file_path", "content"))

    def _buckets(self, listing: DataFrame, requested_buckets: int | None) -> int:
        if not self.exists():
            buckets = requested_buckets or min(
                estimate_read_tasks(listing, BUCKET_BYTES),
                int(self.spark.conf.get(MAX_BUCKETS_SETTING)),
            )
            self._stored.folder.write_text(
                LAYOUT_FILE, json.dumps({"id": uuid.uuid4().hex, "buckets": buckets})
            )
        buckets = self._stored.folder.read_json(LAYOUT_FILE)["buckets"]
        if requested_buckets not in (None, buckets):
            raise ValueError(
                f"{self.results.path} has {buckets} buckets, which no later import can change"
            )
        return buckets

    def _write(self, new_files: DataFrame, folder: str, buckets: int) -> None:
        """Append new files, repartitioning their paths by bucket before reading to avoid shuffling photo content."""
        files = read_files(new_files.repartition(buckets, "file_path"), folder).filter(
            "content IS NOT NULL"
        )
        validated = files.withColumn(
            "header", F.substring(wrap_jpeg(self.spark, "content"), 1, 64)
        )
        validated = validated.withColumn("status", image_status("header"))
        dimensions = (
            F.when(F.expr("status = 'ok'"), dim).alias(name)
            for name, dim in image_size("header").items()
        )
        byte_count = F.length("content").cast("bigint").alias("byte_count")
        rows = validated.select(
            "file_path", "modified_at", "content", byte_count, "status", *dimensions
        )
        table_name = f"pixelfold_import_{uuid.uuid4().hex}"
        table_location = self._stored.folder.qualified()
        writer = rows.write.options(**LARGE_ROWS, **SUCCESS_MARKER_OPTIONS).bucketBy(
            buckets, "file_path"
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{table_location}/{self._stored.next_write('added')}",
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def import_folder(
        self, folder: str, root: str | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Incrementally import a folder, opening only files not yet in the table. Return the ``problems`` report.

        Each file's path is its relative name under ``root``, which defaults to the folder itself. The first import
        fixes ``buckets``, so for a table that will grow, allow about one bucket per gigabyte of expected size.

        ``problems`` lists the ``file_path`` and ``status`` of stored files that are not valid images, files whose size
        has ``changed`` since import, and skipped files: those that are ``too_large`` for a row, and those that were
        ``not_read`` and will be retried by the next import.
        """
        folder = normalise_folder_path(self.spark, folder)
        prefix = f"{folder if root is None else root.rstrip('/')}/"
        new_files = listing = list_files(self.spark, folder).withColumn(
            "file_path", F.concat(F.lit(prefix), "name")
        )
        buckets = self._buckets(listing, buckets)
        if self.exists():
            new_files = materialise(
                listing.join(self.originals(), "file_path", "left_anti")
            )
        if not (self.exists() and new_files.isEmpty()):
            self._write(new_files, folder, buckets)

        joined = self.originals().join(
            listing.select("file_path", "size"), "file_path", "full"
        )
        status_expr = f"""CASE WHEN byte_count != size THEN 'changed' WHEN status IS NOT NULL THEN status
            WHEN size > {MAX_ROW_BYTES} THEN 'too_large' ELSE 'not_read' END AS status"""
        return self.results.report(
            "problems",
            joined.selectExpr("file_path", status_expr).filter("status != 'ok'"),
        )


def read_image_source(
    spark: SparkSession,
    source: DataFrame | str,
    requested_images: DataFrame | None = None,
) -> DataFrame:
    """Read image files from a DataFrame, or from the path of a ``PhotoTable``, a ``.parquet`` table or a folder.

    For a folder, only the files in ``requested_images`` are opened; see ``read_image_folder``.
    """
    if isinstance(source, DataFrame):
        return source
    if (photo_table := PhotoTable(spark, source)).exists():
        return photo_table.read()
    if str(source).rstrip("/").endswith(".parquet"):
        return with_wrapped_jpegs(
            spark.read.schema(SCHEMAS["image_files"]).parquet(str(source))
        )
    return read_image_folder(spark, source, requested_images)
