"""Infer matches within a cluster of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so two texts are guaranteed to match if their
distances to a reference shingle set sum to at most the maximum allowed distance. The reference is
the cluster's *consensus*: the shingles found in at least half the texts of one of its blocks. A
poor consensus infers fewer matches and leaves more pairs to compare, but yields no false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.llm.arrays import lengths_to_offsets
from farecraft.llm.minhash import hash_shingles
from farecraft.llm.tables import with_group_aggregates
from farecraft.llm.texts import with_kernel_columns

# Maximum number of salt buckets per cluster. The consensus is replicated to each bucket.
_MAX_COPIES = 4096
# Prevents rounding error from matching a pair just below the similarity threshold.
_MARGIN = 1e-9


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = hash_shingles(texts, shingle_words)
    return [
        np.unique(shingles)
        for shingles in np.split(
            hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]
        )
    ]


def compute_consensus_distances(clusters: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``centre``, ``node``, ``copies`` and the ``distance`` to the cluster's consensus.

    ``clusters`` must also have each node's ``text``, block index ``part`` and block count ``parts``.
    """

    def build_consensus(block: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(
            block["text"].combine_chunks(), shingle_words
        )
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        consensus = pa.array(
            [shingles[2 * doc_freqs >= len(shingle_sets)]], pa.list_(pa.int64())
        )
        return block.select(["centre", "parts"])[:1].append_column(
            "consensus", consensus
        )

    def compute_distances(
        texts: pa.Array, consensus_sets: pa.Array
    ) -> list[list[float]]:
        distances = []
        for shingles, consensus in zip(
            _build_shingle_sets(texts, shingle_words), consensus_sets, strict=True
        ):
            overlap = len(
                np.intersect1d(
                    shingles, consensus.values.to_numpy(), assume_unique=True
                )
            )
            distances.append(1 - overlap / (len(shingles) + len(consensus) - overlap))
        return [distances]

    salted_consensus = (
        clusters.filter("part = 0")
        .groupBy("centre")
        .applyInArrow(build_consensus, "centre long, parts long, consensus array<long>")
        .withColumn(
            "copy", F.expr(f"explode(sequence(0, least(parts, {_MAX_COPIES}) - 1))")
        )
        .drop("parts")
    )
    joined = clusters.withColumn("copy", F.col("part") % _MAX_COPIES).join(
        salted_consensus, ["centre", "copy"]
    )
    inputs = [F.col("text"), F.col("consensus")]
    with_distance = with_kernel_columns(
        joined, inputs, "distance double", lambda: compute_distances, 512 << 10
    )
    return with_distance.select("centre", "node", "copies", "distance")


def find_core_nodes(distances: DataFrame, threshold: float, mutual: bool) -> DataFrame:
    """Return the nodes guaranteed to match ``root``, the cluster member closest to the consensus.

    With ``mutual``, return only nodes within half the maximum distance of the consensus. These all
    match each other too, and ``links`` counts the other rows in the core. Otherwise it is null.
    """
    max_distance = 1 - threshold - _MARGIN
    nearest = F.min(F.struct("distance", "node")).alias("nearest")
    is_close = F.col("distance") <= max_distance / 2
    close_rows = F.sum(F.when(is_close, F.col("copies"))).alias("close_rows")
    clusters = with_group_aggregates(
        distances, ["centre"], nearest, close_rows, spread_by="node"
    )
    is_core = (
        is_close if mutual else F.expr("distance + nearest.distance") <= max_distance
    )
    link_count = F.expr("close_rows - copies" if mutual else "bigint(NULL)").alias(
        "links"
    )
    return clusters.filter(is_core).select(
        "node", link_count, F.col("nearest.node").alias("root")
    )
