"""Locate the corruption in a replica of a WARC archive by comparing Merkle trees.

Each copy of the archive is read once, in place, to build a persisted tree:

    level 0    a record's raw bytes, keyed by offset; for non-WARC files, a 64 kB block
    level 1-3  the records that start in an offset range of 64 kB, 2 MB and 64 MB
    level 4    a file
    level 5    one of 4,096 file groups
    level 6    the root

Ranges are defined by offset rather than record count, so a corrupt record changes only its ancestors. An audit reads
only the trees: two rows if the copies match. Nodes are partitioned by level and file group, so below the root the audit
scans only the groups that differ, and within them compares only the children of mismatched nodes.
"""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.batches import map_partitions
from pixelfold.llm.warc import BLOCK_BYTES, BlockCachedFile, Content, Span, scan_records
from pixelfold.operators.joins import broadcast_if_small
from pixelfold.runtime import create_local_frame, materialise
from pixelfold.sources.files import resolve_arrow_filesystem, normalise_folder_path
from pixelfold.sources.folders import list_files, estimate_read_tasks

# Number of low offset bits masked out at levels 1 to 4.
RANGE_BITS = (16, 21, 26, 63)
FILE_LEVEL = len(RANGE_BITS)
ROOT_LEVEL = FILE_LEVEL + 2
FILE_GROUPS = 4096

# Files to split into records. Detected by name, because corruption could alter their magic bytes.
WARC_NAME = re.compile(r"\.(warc|wat|wet)(\.gz)?(\.open)?$", re.IGNORECASE)

# Maximum number of nodes a task buffers before emitting a batch.
BATCH_NODES = 10_000

# Nodes are keyed by level, file and position. Position is an offset, or a group id above file level (empty ``file``).
NODES = (
    "level INT, file STRING, position BIGINT, digest BINARY, length BIGINT, intact BOOLEAN, record_id STRING,"
    " target_uri STRING"
)
FINDINGS = (
    "file STRING, offset BIGINT, status STRING, record_id STRING, target_uri STRING, length BIGINT,"
    " replica_offset BIGINT"
)

# Disable Hadoop's local checksum verification, which would reject the corrupt files that an audit needs to read.
UNCHECKED_READS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _digest(content: Content, start: int, end: int) -> bytes:
    hasher = sha256()
    for offset in range(start, end, BLOCK_BYTES):
        hasher.update(content[offset : min(offset + BLOCK_BYTES, end)])
    return hasher.digest()


def _leaf_spans(name: str, content: Content) -> Iterator[Span]:
    if len(content) and (warc_match := WARC_NAME.search(name)):
        return scan_records(content, compressed=bool(warc_match[2]))
    step = 2 ** RANGE_BITS[0]
    return (
        Span(offset, min(step, len(content) - offset), True)
        for offset in range(0, len(content) or 1, step)
    )


def _file_nodes(name: str, content: Content) -> Iterator[tuple]:
    """Yield the tree nodes of one file. Each parent hashes the positions and digests of its children, in order."""
    level_nodes = []
    for offset, length, *metadata in _leaf_spans(name, content):
        level_nodes.append((offset, _digest(content, offset, offset + length)))
        yield 0, name, *level_nodes[-1], length, *metadata
    for level, bits in enumerate(RANGE_BITS, 1):
        sibling_groups = groupby(
            level_nodes, lambda child, bits=bits: child[0] >> bits << bits
        )
        level_nodes = [
            (
                start,
                sha256(
                    b"".join(
                        position.to_bytes(8) + digest for position, digest in children
                    )
                ).digest(),
            )
            for start, children in sibling_groups
        ]
        yield from (
            (level, name, *node, None, None, None, None) for node in level_nodes
        )


def _group(file: str) -> Column:
    return F.pmod(F.xxhash64(file), F.lit(FILE_GROUPS))


def _parent_key(level: int) -> list[Column]:
    """Return expressions for the parent's file and position, for a node at the given level."""
    if level < FILE_LEVEL:
        return [
            F.col("file"),
            F.shiftleft(F.shiftright("position", RANGE_BITS[level]), RANGE_BITS[level]),
        ]
    return [
        F.lit(""),
        _group("file") if level == FILE_LEVEL else F.lit(0).cast("bigint"),
    ]


def _build_parent_level(children: DataFrame, level: int) -> DataFrame:
    file, position = _parent_key(level)
    entries = children.select(
        position.alias("position"),
        F.concat_ws(" ", "position", F.hex("digest"), "file").alias("entry"),
    )
    hash_input = F.array_join(F.sort_array(F.collect_list("entry")), "\n")
    parents = entries.groupBy("position").agg(
        F.unhex(F.sha2(hash_input, 256)).alias("digest")
    )
    return parents.withColumns(
        {"file": file, "level": F.lit(level + 1), "file_group": F.lit(0)}
    )


def _archive_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Build every file's nodes, up to file level. Files are range-partitioned across tasks by file group."""

    def hash_files(batches):
        filesystem, root = resolve_arrow_filesystem(folder)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with filesystem.open_input_file(f"{root}/{name}") as file:
                for nodes in batched(
                    _file_nodes(name, BlockCachedFile(file)), BATCH_NODES
                ):
                    yield list(zip(*nodes, strict=True))

    listing = list_files(spark, folder)
    partitioned = listing.select("name").repartitionByRange(
        estimate_read_tasks(listing), _group("name"), "name"
    )
    return map_partitions(partitioned, hash_files, NODES).withColumn(
        "file_group", _group("file")
    )


def build_tree(spark: SparkSession, archive: str, tree: str) -> DataFrame:
    """Hash all files under ``archive``, regardless of name or size, and write the tree to the new folder ``tree``.

    Files are identified by their path relative to the archive. Unparseable byte ranges also become leaves, and an
    empty file is a single leaf, so every byte and file name is covered. A file that cannot be opened fails the job.
    An empty archive has no nodes.

    Tasks list the files and read them block by block through Arrow file systems. No archive bytes are shuffled.
    """
    _archive_nodes(spark, normalise_folder_path(spark, archive)).write.partitionBy(
        "level", "file_group"
    ).parquet(tree)
    groups = _build_parent_level(
        read_tree(spark, tree).filter(F.col("level") == FILE_LEVEL), FILE_LEVEL
    )
    top_levels = groups.unionByName(_build_parent_level(groups, FILE_LEVEL + 1))
    top_levels.write.partitionBy("level", "file_group").parquet(tree, mode="append")
    return read_tree(spark, tree)


def read_tree(spark: SparkSession, tree: str) -> DataFrame:
    """Read a persisted tree, for example to compare an archive with an earlier snapshot of itself."""
    return spark.read.schema(f"{NODES}, file_group BIGINT").parquet(tree)


def _diff_level(
    primary: DataFrame, replica: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    """Return the mismatched children of ``parents`` at one level, as ``ours`` (primary) and ``theirs`` (replica)."""

    def select_children(tree, side):
        nodes = tree.filter(F.col("level") == level)
        if parents is not None:
            file, position = _parent_key(level)
            nodes = nodes.join(
                parents,
                (file == F.col("in_file")) & (position == F.col("under")),
                "left_semi",
            )
        metadata = F.struct("digest", "length", "intact", "record_id", "target_uri")
        return nodes.select("file", "position", metadata.alias(side))

    joined = select_children(primary, "ours").join(
        select_children(replica, "theirs"), ["file", "position"], "full"
    )
    return joined.filter("NOT ours.digest <=> theirs.digest")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the records that differ between two trees, with the ``FINDINGS`` schema; empty if the roots match.

    A primary record is ``moved`` if it is intact at another offset in the replica's file (the lowest such offset is
    reported), ``corrupt`` if the replica's bytes at its offset are unreadable, ``altered`` if they hold a record that
    is not in the primary, and ``missing`` otherwise. Unreadable bytes in the primary are ``primary_corrupt``. Data
    found only in the replica is ``extra``, with a null ``offset``.
    """
    parents = None
    for level in range(ROOT_LEVEL, 0, -1):
        mismatches = _diff_level(primary, replica, level, parents).selectExpr(
            "file AS in_file", "position AS under"
        )
        parents = broadcast_if_small(mismatches)
        if parents is None:
            parents = materialise(mismatches)
        elif parents.isEmpty():
            return create_local_frame(primary.sparkSession, [], FINDINGS)
        if level == FILE_LEVEL + 1:
            partition_filter = F.col("file_group").isin(
                [group for _, group in parents.collect()]
            )
            primary = primary.filter(partition_filter)
            replica = replica.filter(partition_filter)
    leaves = materialise(_diff_level(primary, replica, 0, parents))

    def get_min_offsets(side, name):
        present = leaves.filter(F.col(side).isNotNull())
        return present.groupBy("file", F.col(f"{side}.digest")).agg(
            F.min("position").alias(name)
        )

    keys = ["file", "digest"]
    diff = leaves.withColumn("digest", F.col("ours.digest")).join(
        get_min_offsets("theirs", "moved_to"), keys, "left"
    )
    diff = diff.withColumn("digest", F.col("theirs.digest")).join(
        get_min_offsets("ours", "moved_from"), keys, "left"
    )
    diff = diff.withColumn(
        "foreign", F.expr("theirs IS NOT NULL AND moved_from IS NULL")
    )
    primary_findings = diff.filter("ours IS NOT NULL").selectExpr(
        "file",
        "position AS offset",
        """CASE WHEN NOT ours.intact THEN 'primary_corrupt' WHEN moved_to IS NOT NULL THEN 'moved'
            WHEN NOT `foreign` THEN 'missing' WHEN theirs.intact THEN 'altered' ELSE 'corrupt' END AS status""",
        "ours.record_id",
        "ours.target_uri",
        "ours.length",
        "coalesce(moved_to, if(`foreign`, position, NULL)) AS replica_offset",
    )
    extra_findings = diff.filter(
        "`foreign` AND (ours IS NULL OR moved_to IS NOT NULL)"
    ).selectExpr(
        "file",
        "NULL",
        "'extra'",
        "theirs.record_id",
        "theirs.target_uri",
        "theirs.length",
        "position",
    )
    return primary_findings.union(extra_findings)
