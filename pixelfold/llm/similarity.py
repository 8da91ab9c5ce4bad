"""Self-join a corpus on the Jaccard similarity of word shingle sets, using MinHash LSH.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add no further cost.
2. Nodes are shuffled on their band hashes, and those that share a bucket become candidates. Pages that only share a
   template skew the buckets, so oversized buckets are split by an exact prefix filter, which loses no matches.
3. Candidates are grouped into *cells*, co-locating the members of a bucket where possible, and each cell is split
   into *tiles* of bounded size. A node is compared on its full shingle set with the tiles of every cell it shares a
   bucket with. Pairs are only materialised in a task's adjacency matrix; the task emits a match count and one edge
   per node.
4. A group too large for one tile has a *core*: the nodes so close to a pivot member that any two of them must match.
   Their matches are counted without pairwise comparison, so a huge cluster of near-duplicates takes linear time.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.defaults import SEED
from pixelfold.llm.batches import (
    SLICE_BYTES,
    OutputSchema,
    document_id,
    map_slices,
    settle,
    unique_column_name,
    sanitized_text,
)
from pixelfold.llm.components import connected_components
from pixelfold.llm.keysets import KeySet
from pixelfold.llm.shingles import (
    band_hashes,
    choose_lsh_params,
    jaccard_adjacency,
    label_components,
    is_near_pivot,
    shingle_sets,
)
from pixelfold.operators.joins import (
    broadcast_if_small,
    find_hot_values,
    skew_join,
    join_small_table,
)
from pixelfold.runtime import LARGE_ROWS, get_parallelism


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``. A pair
    exactly at the threshold is found with probability at least ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold never match. A tile holds about ``tile_shingles`` shingles and at most about
    ``tile_docs`` documents. A bucket is considered skewed if it has more than ``crowd_docs`` members.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = SEED
    tile_shingles: int = 2**19
    tile_docs: int = 2**10
    crowd_docs: int = 2**7


DEFAULT_SIMILARITY = SimilarityConfig()

# Added to filter bounds so that floating-point rounding cannot drop a match.
ROUNDING_TOLERANCE = 1e-6


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return per doc_id the shingle set's ``digest`` and ``size``, LSH ``buckets``, ``text_hash`` and ``n_rows``."""
    bands, rows = choose_lsh_params(config.threshold, config.recall, config.max_hashes)

    def hash_batch(texts, doc_ids, text_hashes):
        sets = shingle_sets(texts, config.words)
        digests = [
            xxhash.xxh3_128_digest(sets.values[start:end])
            for start, end in pairwise(sets.bounds)
        ]
        return (
            doc_ids,
            text_hashes,
            digests,
            sets.sizes,
            band_hashes(sets, bands, rows, config.seed).to_array(),
        )

    ddl = "doc_id BIGINT, text_hash BIGINT, digest BINARY, size BIGINT, buckets ARRAY<BIGINT>"
    signatures = map_slices(docs, hash_batch, ddl, SLICE_BYTES // 2)
    first = F.min(F.struct(*signatures.columns[1:])).alias("first")
    return (
        signatures.groupBy("doc_id")
        .agg(first, F.count("*").alias("n_rows"))
        .select("doc_id", "first.*", "n_rows")
    )


def _find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the (node, bucket) rows of shared buckets, adding the ``members`` count and the ``first`` (lowest) node.

    Rows are shuffled once, regardless of how many buckets are shared. A hot bucket would overload its task, so its
    rows stay in place and are joined with its aggregates instead.
    """
    aggs = {"members": F.count("*"), "first": F.min("node")}
    hot_buckets = find_hot_values(memberships, "bucket")
    is_hot = F.col("bucket").isin(hot_buckets)
    bucket_window = Window.partitionBy("bucket")
    with_stats = memberships.filter(~is_hot).withColumns(
        {name: agg.over(bucket_window) for name, agg in aggs.items()}
    )
    if hot_buckets:
        hot_rows = memberships.filter(is_hot)
        hot_stats = hot_rows.groupBy("bucket").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        with_stats = with_stats.unionByName(
            join_small_table(hot_rows, hot_stats, ["bucket"])
        )
    return with_stats.filter("members > 1")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.explode("buckets").alias("bucket"))


def _join_candidate_texts(
    docs: DataFrame, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, each with its text and the size of its largest bucket (``most``)."""
    candidates = (
        memberships.groupBy("node")
        .agg(F.max("members").alias("most"))
        .join(nodes.drop("buckets", "digest"), "node")
    )
    broadcast_df = broadcast_if_small(candidates)
    texts = docs.withColumnRenamed("doc_id", "node").join(
        candidates if broadcast_df is None else broadcast_df, ["node", "text_hash"]
    )
    return texts.drop("text_hash").dropDuplicates(["node"])


def _compute_prefixes(skewed_nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's ratio of rare to common shingles (``slack``) and its prefix shingles (``buckets``).

    If a set of n shingles matches another at threshold t, their first shared shingle is among its first
    (1 - t) * n + 1 under any global ordering. Here rare shingles are ordered first, and only those are emitted.
    """

    def to_shingle_sets(texts):
        return shingle_sets(texts, config.words)

    def count_shingles(texts):
        shingles, counts = np.unique(to_shingle_sets(texts).values, return_counts=True)
        return shingles.view(np.int64), counts

    def extract_prefixes(is_common, texts):
        sets = to_shingle_sets(texts)
        rare = sets.keep(~is_common(sets.values))
        positions = np.arange(len(rare.values)) - np.repeat(
            rare.bounds[:-1], rare.sizes
        )
        prefixes = rare.keep(
            positions
            <= np.repeat(
                (1 - config.threshold) * sets.sizes + ROUNDING_TOLERANCE, rare.sizes
            )
        )
        slack = rare.sizes / np.maximum(sets.sizes - rare.sizes, 1)
        return (
            slack,
            prefixes._replace(values=prefixes.values.view(np.int64)).to_array(),
        )

    shingle_counts = (
        map_slices(
            skewed_nodes.select("text"), count_shingles, "key BIGINT, nodes BIGINT"
        )
        .groupBy("key")
        .sum("nodes")
    )
    common_shingles = KeySet(
        settle(
            shingle_counts.filter(F.col("sum(nodes)") > config.crowd_docs // 4).select(
                "key"
            )
        )
    )
    docs = skewed_nodes.selectExpr("node", "node AS doc_id", "text")
    with_prefixes = common_shingles.apply(
        docs,
        [F.col("text")],
        to_shingle_sets,
        extract_prefixes,
        "slack DOUBLE, buckets ARRAY<BIGINT>",
    )
    return settle(with_prefixes.select("node", "slack", "buckets"))


def _split_skewed_buckets(
    memberships: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replace skewed buckets with small prefix buckets, plus the original members that cannot be pruned.

    Matching nodes that share a rare shingle also share a prefix bucket. Nodes that share none can match only if their
    slacks sum to at most (1 - t) / t. A node is therefore pruned from a skewed bucket if its slack plus the bucket's
    minimum slack exceeds that bound.
    """
    skewed_nodes = texts.filter(F.col("most") > config.crowd_docs)
    if skewed_nodes.isEmpty():
        return memberships
    prefixes = _compute_prefixes(skewed_nodes, config)
    is_skewed = F.col("members") > config.crowd_docs
    with_slack = settle(
        memberships.filter(is_skewed)
        .select("node", "bucket")
        .join(prefixes.drop("buckets"), "node")
    )
    with_min_slack = join_small_table(
        with_slack,
        with_slack.groupBy("bucket").agg(F.min("slack").alias("least")),
        ["bucket"],
    )
    retained = with_min_slack.filter(
        F.col("slack") + F.col("least") <= 1 / config.threshold - 1 + ROUNDING_TOLERANCE
    )
    rebucketed = _find_shared_buckets(
        retained.select("node", "bucket").union(_explode_buckets(prefixes))
    )
    return memberships.filter(~is_skewed).unionByName(settle(rebucketed))


def _with_anchors(texts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the remaining candidates, each with an ``anchor``: the lowest node in its largest buckets."""
    aggs = F.expr("collect_set(struct(members, first)) AS own"), F.max("members").alias(
        "most"
    )
    node_buckets = memberships.groupBy("node").agg(*aggs)
    anchors = node_buckets.selectExpr(
        "node",
        "array_min(filter(own, bucket -> 4 * bucket.members >= most).first) AS anchor",
    )
    return texts.join(settle(anchors), "node")


def _assign_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate a ``cell`` (its anchor's core or non-core group) and a tile index within it (``part``)."""
    load = F.least(
        F.lit(1),
        F.greatest(F.col("size") / config.tile_shingles, F.lit(1 / config.tile_docs)),
    )
    oversized_groups = (
        candidates.groupBy("anchor").agg(F.sum(load).alias("load")).filter("load > 1")
    )
    pivots = candidates.selectExpr("node AS anchor", "text AS pivot").join(
        oversized_groups, "anchor", "left_semi"
    )
    output_exprs = (
        "node",
        "copies",
        "struct(anchor, core, parts) AS cell",
        "pmod(xxhash64(node), parts) AS part",
    )
    if oversized_groups.isEmpty():
        return candidates.selectExpr("*", "false AS core", "1L AS parts").selectExpr(
            *output_exprs
        )

    def find_core_nodes(texts, pivot_texts, node_ids):
        sets, pivot_sets = (
            shingle_sets(column, config.words) for column in (texts, pivot_texts)
        )
        return [node_ids.filter(is_near_pivot(sets, pivot_sets, config.threshold))]

    # Texts under half their pivot's length fall back to tile comparison, so pivots at most triple the size of a slice.
    with_pivots = skew_join(candidates, pivots, ["anchor"]).filter(
        "octet_length(pivot) <= 2 * octet_length(text)"
    )
    core_nodes = settle(
        map_slices(
            with_pivots.select("text", "pivot", "node"), find_core_nodes, "node BIGINT"
        )
    )
    flagged = (
        candidates.drop("text")
        .join(core_nodes.withColumn("core", F.lit(True)), "node", "left")
        .fillna({"core": False})
    )
    tile_counts = (
        flagged.groupBy("anchor", "core")
        .agg(F.ceil(F.sum(load)).alias("parts"))
        .filter("parts > 1")
    )
    return (
        join_small_table(flagged, tile_counts, ["anchor", "core"], "left")
        .fillna({"parts": 1})
        .selectExpr(*output_exprs)
    )


def _find_cells_to_compare(
    tile_assignments: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the cells that each node must be compared with (``others``), which may include its own."""
    with_cells = memberships.select("node", "bucket").join(
        tile_assignments.drop("copies"), "node"
    )
    multi_cell_buckets = (
        with_cells.groupBy("bucket")
        .agg(F.collect_set("cell").alias("reach"))
        .filter("size(reach) > 1")
    )
    same_core = "cell.core AND other.core AND cell.anchor = other.anchor"
    target_cells = F.expr(
        f"filter(coalesce(reach, array(cell)), other -> NOT ({same_core}))"
    )
    with_targets = join_small_table(
        with_cells, settle(multi_cell_buckets), ["bucket"], "left"
    ).withColumn("others", target_cells)
    grouped = with_targets.filter("size(others) > 0").groupBy("node", "cell", "part")
    return grouped.agg(F.expr("array_distinct(flatten(collect_set(others))) AS others"))


def _compare_tiles(
    candidates: DataFrame, target_cells: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return per tile pair and node the matching document count (``linked``) and lowest connected node (``root``)."""
    output_schema = OutputSchema("node BIGINT, linked BIGINT, root BIGINT")

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, copies, sides = (
            table[name].to_numpy() for name in ("node", "copies", "side")
        )
        adjacency = jaccard_adjacency(
            shingle_sets(table["text"].combine_chunks(), config.words), config.threshold
        )
        if sides.any():
            adjacency &= sides[:, None] != sides
        counts = np.sum(
            np.broadcast_to(copies, adjacency.shape), axis=1, where=adjacency
        )
        return output_schema.table(
            [
                column[counts > 0]
                for column in (nodes, counts, nodes[label_components(adjacency)])
            ]
        )

    by_cell = candidates.join(target_cells, "node").withColumn(
        "visited", F.explode("others")
    )
    tiles_sql = "transform(sequence(0, visited.parts - 1), number -> struct(visited AS cell, number AS part))"
    replicated = by_cell.selectExpr(
        "*", "struct(cell, part) AS tile", f"explode({tiles_sql}) AS other"
    ).selectExpr(
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
        "CASE WHEN tile < other THEN -1 WHEN tile > other THEN 1 ELSE 0 END AS side",
        "node",
        "copies",
        "text",
    )
    spark = candidates.sparkSession
    # This stage is CPU-heavy per byte, so set the partition count explicitly to stop AQE coalescing small partitions.
    n_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        replicated.repartition(n_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_tile_pair, output_schema.schema)
    )


def _link_within_cores(tile_assignments: DataFrame) -> DataFrame:
    """Derive the ``_compare_tiles`` output for the nodes within each core, without comparing them."""
    core_nodes = tile_assignments.filter("cell.core").select(
        "node", "copies", "cell.anchor"
    )
    totals = core_nodes.groupBy("anchor").agg(
        F.sum("copies").alias("documents"), F.min("node").alias("root")
    )
    return join_small_table(core_nodes, totals, ["anchor"]).selectExpr(
        "node", "documents - copies AS linked", "root"
    )


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicates into one row per ``doc_id`` with ``class_id``, ``n_links``, ``n_copies`` and ``n_rows``.

    ``n_links`` counts the other documents that match it, of which ``n_copies`` have an identical shingle set. A cluster
    is a connected component of the match graph, and ``class_id`` is its lowest doc_id. Words are lower-cased and split
    on ASCII whitespace. A text shorter than one shingle matches only its duplicates; null and blank texts are all
    duplicates of each other.

    The ``n_rows`` rows that share a doc_id count as one document; if their texts differ, the text hash breaks the tie.
    Rows with a null doc_id cannot be referenced by an edge and are dropped. Empty input returns an empty DataFrame.
    """
    docs = (
        docs.select(sanitized_text(), document_id())
        .dropna()
        .withColumn("text_hash", F.xxhash64("text"))
    )
    signatures = settle(_compute_signatures(docs, config))
    first = F.min(
        F.struct(F.col("doc_id").alias("node"), "text_hash", "size", "buckets")
    ).alias("first")
    by_digest = signatures.groupBy("digest").agg(first, F.count("*").alias("copies"))
    nodes = settle(by_digest.select("digest", "first.*", "copies"))

    memberships = settle(_find_shared_buckets(_explode_buckets(nodes)))
    texts = settle(_join_candidate_texts(docs, nodes, memberships), LARGE_ROWS)
    memberships = _split_skewed_buckets(memberships, texts, config)
    tile_assignments = settle(_assign_tiles(_with_anchors(texts, memberships), config))
    matches = settle(
        _compare_tiles(
            texts, _find_cells_to_compare(tile_assignments, memberships), config
        ).unionByName(_link_within_cores(tile_assignments))
    )

    roots = connected_components(matches.filter("root < node"))
    degrees = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    clusters = (
        nodes.join(roots, "node", "left")
        .join(degrees, "node", "left")
        .filter("copies > 1 OR linked > 0")
    )
    clusters = clusters.selectExpr(
        "digest", "coalesce(root, node) AS class_id", "copies - 1 AS n_copies", "linked"
    )
    return join_small_table(signatures, clusters, ["digest"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_copies, 0) + coalesce(linked, 0) AS n_links",
        "coalesce(n_copies, 0) AS n_copies",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unmodified row per ``jaccard_join`` cluster: the lowest doc_id. Rows with a null id are all kept."""
    keep_col = unique_column_name(docs, "stays")
    duplicates = jaccard_join(docs, config).filter("class_id < doc_id OR n_rows > 1")
    duplicates = settle(
        duplicates.select("doc_id", F.expr("class_id = doc_id").alias(keep_col))
    )
    broadcast_df = broadcast_if_small(duplicates)
    flagged = docs.join(
        duplicates if broadcast_df is None else broadcast_df, "doc_id", "left"
    )
    columns = [F.col(f"`{column.replace('`', '``')}`") for column in docs.columns]
    unique_docs = flagged.filter(F.col(keep_col).isNull()).select(columns)
    if duplicates.filter(F.col(keep_col)).isEmpty():
        return unique_docs
    canonical_row = F.min_by(F.struct(columns), F.xxhash64(sanitized_text())).alias(
        keep_col
    )
    return unique_docs.union(
        flagged.filter(F.col(keep_col))
        .groupBy("doc_id")
        .agg(canonical_row)
        .select(f"{keep_col}.*")
    )
