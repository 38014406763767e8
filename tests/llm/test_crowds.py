"""Large near-duplicate clusters yield the same links as brute force, without comparing all pairs."""

import numpy as np
import pytest

from farecraft.llm import jaccard_join
from farecraft.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from farecraft.runtime import create_small_dataframe

SMALL_BLOCKS = JoinSettings(block_texts=16, crowd_blocks=2)


def variants(seed, count, edit_counts):
    """Generate a synthetic 150-word text followed by copies with random word substitutions."""
    rng = np.random.default_rng(seed)
    rows = np.tile(rng.integers(10**9, size=150), (count, 1))
    for row in rows[1:]:
        positions = rng.choice(len(row), rng.choice(edit_counts), replace=False)
        row[positions] = rng.integers(10**9, size=len(positions))
    return [" ".join(map(str, row)) for row in rows]


def documents(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def brute_force(texts):
    """Return each text's class ID and link count by comparing all pairs."""
    shingle_sets = [
        set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    class_ids = np.linalg.matrix_power(adjacency, len(texts)).argmax(axis=1)
    return list(zip(class_ids, adjacency.sum(axis=1) - 1))


@pytest.fixture
def shipped(monkeypatch):
    """Record how many texts each join sends to tiles for pairwise verification."""
    counts = []
    original_verified = jaccard_join._verified

    def count_and_verify(tiles, settings):
        counts.append(tiles.count())
        return original_verified(tiles, settings)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


def test_links_and_classes_match_brute_force_in_and_around_cluster_cores(spark):
    texts = variants(1, 150, [1, 1, 1, 2, 3, 4, 6]) + variants(2, 70, [1, 2])
    texts += texts[:20] + texts[:3] + variants(3, 3, [1])
    docs = documents(spark, texts)
    expected = brute_force(texts)
    result = (
        jaccard_classes(docs, SMALL_BLOCKS).sort("doc_id").select("class_id", "n_links")
    )
    assert result.collect() == expected
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(docs, SMALL_BLOCKS).collect()
    )
    assert retained_ids == sorted({class_id for class_id, _ in expected})


def test_close_variants_are_counted_without_pairwise_verification(spark, shipped):
    result = jaccard_classes(documents(spark, variants(4, 300, [1])), SMALL_BLOCKS)
    assert set(result.select("class_id", "n_links").collect()) == {(0, 299)}
    assert shipped == [0]


def test_variants_similar_only_to_original_are_dropped_without_pairwise_verification(
    spark, shipped
):
    deduplicated_df = drop_near_duplicates(
        documents(spark, variants(5, 300, [3])), SMALL_BLOCKS
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert shipped == [0]
