"""FM-index lookups and contaminated spans match a brute-force scan."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farecraft.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from farecraft.llm.fm_index import FMIndex, build_suffix_array
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import documents, collect_sorted, deterministic_settings, words

sequences = st.lists(st.sampled_from([1, 1, 1, 2, 3, 300]), min_size=1, max_size=200)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@deterministic_settings
@given(sequences)
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected


@deterministic_settings
@given(
    sequences, st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 9)
)
def test_fm_index_locates_every_occurrence(symbols, pattern, sample_interval):
    pattern = [symbol if symbol in symbols else 0 for symbol in pattern]
    index = FMIndex(np.array(symbols), sample_interval)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def reference_overlap_scan(text, items, window_words):
    matches = list(re.finditer(r"\S+", text))
    doc_words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(window_words, len(item_words := item_text.split()))
        ngrams = [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 900}, {"max_benchmark_bytes": 60}]
)
def test_hits_match_reference_regardless_of_sharding(spark, sizes):
    texts = [
        " ".join(words(n, n % 70, vocabulary=3)).replace("e", "é😀") for n in range(150)
    ]
    items = [
        (n, " ".join(words(-n, n % 6 + 3, 3)).replace("e", "é😀")) for n in range(1, 13)
    ]
    docs = documents(spark, texts)
    result = find_contamination(docs, benchmark(spark, items), window_words=5, **sizes)
    expected = [reference_overlap_scan(text, items, 5) for text in texts]
    assert collect_sorted(result, "n_words", "n_hit", "item_ids", "spans") == expected


def test_removes_contaminated_rows_or_spans(spark):
    items = benchmark(spark, [(1, "a b c d e f g h i j k"), (2, "Été_chaud")])
    texts = ["so: A-B, c d e f g h i J! And Été chaud", "a b c d e f g h i", "j k"]
    texts += ["été chaud", None]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    assert collect_sorted(drop_contaminated(docs, items), "text") == texts[1:]
    assert collect_sorted(remove_contaminated_spans(docs, items), "text") == [
        "so: ! And ",
        *texts[1:],
    ]
    assert (
        collect_sorted(drop_contaminated(docs, benchmark(spark, [])), "text") == texts
    )
