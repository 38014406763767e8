"""Block-based content IDs are equal if and only if the texts are equal."""

import hashlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from farecraft.llm import exact_dedup
from farecraft.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import documents, collect_sorted

# All short strings over two characters, to cover shared prefixes, swapped blocks and partial blocks.
SHORT_TEXTS = ["".join(chars) for n in range(8) for chars in product("a😀", repeat=n)]


def assert_grouped_by_text(spark, texts, block_chars):
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
        for ids in [ids_by_text[text or ""]]
    ]
    result = find_exact_duplicates(documents(spark, texts), block_chars=block_chars)
    assert (
        collect_sorted(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


@pytest.mark.parametrize(
    ("block_chars", "frequent"), [(1, 1), (2, 3), (3, 0), (64, 100)]
)
def test_grouping_is_independent_of_frequent_block_limit(
    spark, monkeypatch, block_chars, frequent
):
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT", frequent)
    monkeypatch.setattr(exact_dedup, "MIN_FREQUENT_COUNT", 2)
    similar_texts = [None, "a ", " a", "A", "a\n", "\n", "\n\n", "a\x00", "é", "é"]
    assert_grouped_by_text(
        spark, [*SHORT_TEXTS, *similar_texts, *SHORT_TEXTS[::3]], block_chars
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    for name in ("hash", "xxhash64"):
        monkeypatch.setattr(
            F, name, lambda *columns, hash_fn=getattr(F, name): hash_fn(*columns) % 2
        )
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT", 1)
    assert_grouped_by_text(spark, SHORT_TEXTS * 2, block_chars=2)


def test_skewed_duplicate_group_is_spread_across_partitions(spark, nothing_small):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'hot', STRING(id)) AS text"
    )
    content_ids_df = exact_dedup._assign_content_ids(
        exact_dedup._split_into_blocks(docs, "doc_id", "text", 64)
    )
    for df in content_ids_df, find_exact_duplicates(docs):
        partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 1500


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark, nothing_small):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
        (3, "d"),
    ]
    docs = create_small_dataframe(
        spark, [*rows, (4, ""), (5, None)], "id long, body string"
    )
    result = drop_exact_duplicates(docs, "id", "body").sort("body").collect()
    assert result == [(5, None), (1, "a"), (2, "b"), (None, "c"), (3, "d")]
