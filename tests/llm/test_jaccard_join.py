"""Jaccard join links and classes match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from farecraft.llm import minhash
from farecraft.llm.components import connected_components
from farecraft.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import documents, collect_sorted, words


def shingle_set(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def reference_connected_components(adjacency):
    """Map each node of an undirected graph to the smallest node in its component, using DFS."""
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids


def apply_random_edits(tokens, seed, n_edits):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        edited[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return edited


@pytest.fixture(scope="module")
def texts():
    """Build a large cluster of near and exact duplicates, a long chain, pairs and singletons."""
    cluster = [
        apply_random_edits(words("crowd", 150), seed, seed % 4) for seed in range(240)
    ]
    chain = [words("chain", 600)[start : start + 100] for start in range(0, 480, 8)]
    pairs = [apply_random_edits(words(n // 2, 90), n, n % 3) for n in range(80)]
    corpus = [*cluster, *chain, *pairs, *(words(f"alone {n}", 50) for n in range(40))]
    random.Random(5).shuffle(corpus)
    return [" ".join(tokens) for tokens in corpus]


@pytest.mark.parametrize("sizes", [{}, {"block_texts": 7}, {"block_bytes": 20_000}])
def test_links_and_classes_match_reference_regardless_of_tiling(
    spark, texts, nothing_small, sizes
):
    shingle_sets = list(map(shingle_set, texts))
    adjacency = {
        i: [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    }
    classes = reference_connected_components(adjacency)
    class_ids = list(classes.values())
    result = jaccard_classes(documents(spark, texts), JoinSettings(**sizes))
    assert collect_sorted(result, "class_id", "n_links", "class_size", "kept") == [
        (classes[i], len(adjacency[i]), class_ids.count(classes[i]), classes[i] == i)
        for i in adjacency
    ]


def test_threshold_is_inclusive_and_short_texts_require_full_match(spark):
    words_a = [f"w{n}" for n in range(104)]
    words_b = [f"v{n}" for n in range(104)]
    texts = [
        " ".join(tokens) for tokens in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += ["Ça va, TOI?", "ça va toi", "ça va", None, "", "?!", "!?"]
    assert collect_sorted(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        *(0, 2, 3),
        *(4, 6, 7, 9, 10),
    ]


def test_lsh_banding_achieves_expected_recall():
    banding = minhash.choose_banding(0.8, 0.9, 64)
    assert banding.bands * banding.rows <= 64 and 0.9 <= banding.recall(0.8) < 0.95
    texts = [
        " ".join(f"{n}x{i}" for i in range(size))
        for n in range(3000)
        for size in (54, 44)
    ]
    band_keys = minhash.band_hashes(*minhash.hash_shingles(pa.array(texts), 5), banding)
    observed_recall = (band_keys[::2] == band_keys[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.9999, 8)


def test_jaccard_matrix_is_independent_of_cell_limit(texts, monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 500)
    sample = [*texts[:30], "a b " * 40]
    shingle_sets = list(map(shingle_set, sample))
    expected = [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets]
    assert np.array_equal(
        minhash.jaccard_matrix(*minhash.hash_shingles(pa.array(sample), 5)), expected
    )


def test_connected_components_handles_long_path_and_hub(spark):
    path = random.Random(6).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7000, 7001),
    ] * 2
    adjacency = {}
    for a, b in edges:
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    edges_df = create_small_dataframe(
        spark, [*edges, (9, 9), (None, 3)], "a long, b long"
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(adjacency).items()
        if node != root
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)
