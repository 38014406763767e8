"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one *node*, so duplicates cost no more than one text.
2. Nodes are shuffled on their band hashes, and single-node buckets are dropped.
3. The remaining nodes are partitioned into *blocks* of bounded size, co-locating likely matches.
4. In a *crowd* (a cluster of many blocks), one pass proves the links in a *core* (see ``crowds``).
5. A node's text is replicated to one *tile* per block holding a candidate match outside its core.
   A tile is a pair of blocks, so each candidate pair is verified once, on its full shingle sets.
6. Tiles and cores emit link counts and a spanning forest, from which the classes are derived.

Buckets are not capped and pairs are never materialised as a table. Close variants of one text take
linear time. Each text in a crowd but outside its core is compared with all its candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.llm.arrays import to_list_array
from farecraft.llm.components import connected_components
from farecraft.llm.crowds import compute_consensus_distances, find_core_nodes
from farecraft.llm.minhash import (
    band_hashes,
    choose_banding,
    jaccard_matrix,
    hash_shingles,
)
from farecraft.llm.tables import (
    broadcast_if_small,
    text_digest,
    filter_by_decisions,
    row_key,
    materialize_with_tags,
    with_group_aggregates,
)
from farecraft.llm.texts import with_kernel_columns, sanitize_text
from farecraft.runtime import stored

_NO_CORE = -1


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it rises steeply above.
    A block holds about ``block_texts`` texts or ``block_bytes`` bytes, whichever is less.
    A candidate cluster that spans more than ``crowd_blocks`` blocks is treated as a crowd.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288
    block_texts: int = 128
    block_bytes: int = 2 << 20
    crowd_blocks: int = 8


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replace each row's text with its digest, size in bytes and band hashes."""
    banding = choose_banding(settings.threshold, settings.recall, settings.max_hashes)

    def compute_buckets(batch: pa.Array) -> list[pa.Array]:
        hashes, counts = hash_shingles(batch, settings.shingle_words)
        keys = band_hashes(hashes, counts, banding)
        return [to_list_array((counts > 0) * banding.bands, keys.ravel())]

    signatures_df = with_kernel_columns(
        texts,
        [F.col("text")],
        "buckets array<long>",
        lambda: compute_buckets,
        512 << 10,
    )
    return signatures_df.select(
        "doc_id", "digest", F.octet_length("text").alias("n_bytes"), "buckets"
    )


def _min_id_row() -> Column:
    """Return the ``doc_id`` and ``tag`` of the row with a group's smallest ID, nulls last."""
    return F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "tag")).alias(
        "first"
    )


def _find_shared_buckets(signatures_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``size`` for buckets with at least two nodes."""
    distinct_df = signatures_df.withColumnRenamed("tag", "node").join(
        nodes_df, "node", "left_semi"
    )
    return with_group_aggregates(
        distinct_df.select("node", F.explode("buckets").alias("bucket")),
        ["bucket"],
        F.count("*").alias("size"),
        spread_by="node",
        having=F.col("size") > 1,
    )


def _cluster_candidates(nodes_df: DataFrame, shared_buckets_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, each with its row ``key`` and cluster ``centre``.

    Nodes are clustered by the largest bucket containing them or one of their candidates.
    Clustering quality affects only shuffle volume, not the result.
    """
    bucket_sort_key = F.shiftleft(F.floor(F.log2("size")), 56) + F.shiftrightunsigned(
        "bucket", 8
    )
    largest_bucket = F.max(bucket_sort_key).over(Window.partitionBy("node"))
    centres_df = with_group_aggregates(
        shared_buckets_df.select("node", "bucket", largest_bucket.alias("largest")),
        ["bucket"],
        F.max("largest").alias("centre"),
        spread_by="node",
    )
    key = row_key(F.col("doc_id"), F.col("digest")).alias("key")
    return (
        centres_df.groupBy("node")
        .agg(F.max("centre").alias("centre"))
        .join(nodes_df.select("node", "copies", "n_bytes", key), "node")
        .withColumn("core", F.lit(_NO_CORE).cast("long"))
    )


def _assign_blocks(clusters_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each cluster's core and non-core nodes separately into ``parts`` blocks."""
    n_blocks = F.greatest(
        F.ceil(F.count("*") / settings.block_texts),
        F.ceil(F.sum("n_bytes") / settings.block_bytes),
    )
    return (
        with_group_aggregates(
            clusters_df, ["centre", "core"], n_blocks.alias("parts"), spread_by="node"
        )
        .withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
        .withColumn("block", F.xxhash64("centre", "core", "part"))
    )


def _with_texts(blocks_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node with its ``text``, returning one row per node."""
    return (
        texts.select(row_key(F.col("doc_id"), F.col("digest")).alias("key"), "text")
        .join(broadcast_if_small(blocks_df), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )


def _find_candidate_blocks(
    blocks_df: DataFrame, shared_buckets_df: DataFrame
) -> DataFrame:
    """For each ``node``, list in ``others`` the blocks with a candidate outside its own core.

    Only one ID per candidate block is collected, never the candidate nodes themselves.
    """
    assignments_df = stored(
        shared_buckets_df.join(blocks_df, "node").select(
            "node", "bucket", "core", "block"
        )
    )
    bucket_blocks_df = assignments_df.select("bucket", "core", "block").distinct()
    candidate_blocks_df = (
        bucket_blocks_df.select("bucket", "core")
        .distinct()
        .join(bucket_blocks_df.toDF("bucket", "other_core", "other"), "bucket")
        .filter(f"core = {_NO_CORE} OR core != other_core")
    )
    with_candidates_df = with_group_aggregates(
        assignments_df.unionByName(candidate_blocks_df, allowMissingColumns=True),
        ["bucket", "core"],
        F.collect_set("other").alias("others"),
        spread_by="node",
        having=F.size("others") > 0,
    )
    candidate_block_ids = F.array_distinct(F.flatten(F.collect_list("others"))).alias(
        "others"
    )
    return (
        with_candidates_df.filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(candidate_block_ids)
    )


def _build_tiles(
    texts: DataFrame, blocks_df: DataFrame, shared_buckets_df: DataFrame
) -> DataFrame:
    """Replicate each node's text to every block pair (``low``, ``high``) that needs it."""
    return (
        _with_texts(blocks_df.select("node", "key", "block", "copies"), texts)
        .join(_find_candidate_blocks(blocks_df, shared_buckets_df), "node")
        .withColumn("other", F.explode("others"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "block", "node", "copies", "text")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def _verified(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked ``node``, its matching row count (``links``) and its ``root``, per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node, block, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        shingle_sets = hash_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        # Nodes in the same block are compared only in the tile that pairs the block with itself.
        join_side = node if tile["low"][0] == tile["high"][0] else block
        adjacency = (jaccard_matrix(*shingle_sets) >= settings.threshold) & (
            join_side[:, None] != join_side
        )
        link_counts = adjacency @ copies
        has_links = link_counts > 0
        return pa.table(
            {
                "node": node[has_links],
                "links": link_counts[has_links],
                "root": node[_find_component_roots(adjacency)][has_links],
            }
        )

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _find_links(
    texts: DataFrame,
    nodes_df: DataFrame,
    shared_buckets_df: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Return the union of the tile links from ``_verified`` and the links within crowd cores."""
    clusters_df = stored(_cluster_candidates(nodes_df, shared_buckets_df))
    blocks_df = stored(_assign_blocks(clusters_df, settings))
    crowd_nodes_df = blocks_df.filter(F.col("parts") > settings.crowd_blocks)
    if crowd_nodes_df.isEmpty():
        return _verified(_build_tiles(texts, blocks_df, shared_buckets_df), settings)

    crowd_texts_df = stored(_with_texts(crowd_nodes_df, texts))
    distances_df = stored(
        compute_consensus_distances(crowd_texts_df, settings.shingle_words)
    )
    cores_df = stored(
        find_core_nodes(distances_df, settings.threshold, mutual=count_links)
    )
    with_cores_df = clusters_df.join(cores_df, "node", "left").withColumn(
        "core", F.coalesce("root", "core")
    )
    blocks_df = stored(
        _assign_blocks(with_cores_df.select(*clusters_df.columns), settings)
    )
    return _verified(
        _build_tiles(texts, blocks_df, shared_buckets_df), settings
    ).unionByName(cores_df)


def _assign_classes(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Propagate each node's link count and component to its rows, and assign class IDs."""
    combined_df = members_df.select("node", "doc_id", "digest", "tag", "copies")
    components_df = connected_components(links_df.select("node", "root"))
    for df in links_df.select("node", "links"), components_df:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    assignments_df = with_group_aggregates(
        combined_df,
        ["node"],
        F.coalesce(F.sum("links"), F.lit(0)).alias("other_texts"),
        F.coalesce(F.min("component"), "node").alias("class"),
        spread_by="tag",
    ).filter(F.isnotnull("tag"))
    n_links = (F.col("other_texts") + F.col("copies") - 1).alias("n_links")
    classes_df = with_group_aggregates(
        stored(assignments_df.select("doc_id", "digest", "tag", "class", n_links)),
        ["class"],
        _min_id_row(),
        F.count("*").alias("class_size"),
        spread_by="tag",
    )
    return classes_df.select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (F.col("tag") == F.col("first.tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _join(
    docs: DataFrame,
    settings: JoinSettings,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    """Compute the classes. Without ``count_links``, cores can be larger and ``n_links`` is omitted."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        text_digest(text_column).alias("digest"),
        sanitize_text(text_column).alias("text"),
    )
    signatures_df = materialize_with_tags(_compute_signatures(texts, settings))
    n_copies = F.count("*").alias("copies")
    members_df = with_group_aggregates(
        signatures_df.drop("buckets"),
        ["digest"],
        _min_id_row(),
        n_copies,
        spread_by="tag",
    )
    members_df = stored(members_df.withColumn("node", F.col("first.tag")).drop("first"))
    nodes_df = members_df.filter("tag = node").drop("tag")

    shared_buckets_df = stored(_find_shared_buckets(signatures_df, nodes_df))
    classes_df = _assign_classes(
        members_df,
        stored(_find_links(texts, nodes_df, shared_buckets_df, settings, count_links)),
    )
    return classes_df if count_links else classes_df.drop("n_links")


def jaccard_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a near-duplicate class.

    Returns ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``text_sha256``.

    Two rows are linked if their texts are identical, or if the Jaccard similarity of their word
    n-grams meets the threshold; case and ASCII punctuation are ignored. A text shorter than an
    n-gram counts as a single n-gram, and one without words (including null and empty) is linked
    only to its exact duplicates. ``n_links`` counts a row's linked rows. A class is a connected
    component, identified by its smallest ID (nulls last). Exactly one row with that ID is ``kept``.
    """
    return _join(docs, settings, id_column, text_column, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per class found by ``jaccard_classes``, with all its columns."""
    classes_df = _join(docs, settings, id_column, text_column, count_links=False)
    return filter_by_decisions(docs, classes_df, id_column, text_column)
