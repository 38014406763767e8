"""Find identical texts by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer
content ID (the ``name`` column). Adjacent IDs are paired and assigned a new ID in the same way,
level by level, until each text has a single ID. Hashes are only used for partitioning, so
collisions cannot cause false matches: two texts get the same final ID if and only if all their
characters are equal. Text is shuffled once, and all work stays in the JVM.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.llm.tables import (
    text_digest,
    filter_by_decisions,
    row_key,
    materialize_with_tags,
    with_group_aggregates,
)
from farecraft.llm.texts import sanitize_text
from farecraft.runtime import stored

BLOCK_CHARS = 2048
# To avoid partition skew, the most frequent content values at each level get their IDs from a
# broadcast lookup table of at most this many rows.
MAX_FREQUENT = 8192
MIN_FREQUENT_COUNT = 256
# Padding for the last pair when a text has an odd number of IDs. Never assigned as a content ID.
_NOTHING = 0


def _split_into_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_chars: int
) -> DataFrame:
    """Return one row per block, with its text's block count. An empty text has one block."""
    blocks = F.regexp_extract_all(
        sanitize_text(text_column), F.lit(f"(?s).{{1,{block_chars}}}+|^"), 0
    )
    blocks_df = docs.select(
        F.col(id_column).alias("doc_id"),
        text_digest(text_column).alias("digest"),
        blocks.alias("blocks"),
    ).withColumn("width", F.size("blocks"))
    exploded_blocks = F.posexplode_outer("blocks").alias("position", "content")
    return blocks_df.select("doc_id", "digest", "width", exploded_blocks)


def _bucket_rank_id() -> Column:
    """Build a positive ID from a 32-bit bucket and the content's dense rank within that bucket."""
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    return F.shiftleft(rank.cast("long"), 32) + F.col("bucket")


def _assign_content_ids(df: DataFrame) -> DataFrame:
    """Replace ``content`` with an ID in ``name``, one per distinct content value."""
    hashed_df = df.withColumn("route", F.xxhash64("content"))
    hot_keys_df = (
        hashed_df.groupBy("route")
        .count()
        .filter(F.col("count") >= MIN_FREQUENT_COUNT)
        .orderBy(F.desc("count"), "route")
        .limit(MAX_FREQUENT)
    )
    frequent_ids_df = (
        hashed_df.join(F.broadcast(hot_keys_df), "route", "left_semi")
        .select("content", F.hash("content").alias("bucket"))
        .distinct()
        .select("content", (-_bucket_rank_id()).alias("reserved"))
    )
    needs_id = F.col("reserved").isNull()
    salt_bucket = F.hash("doc_id", "digest", "position")
    return (
        df.join(F.broadcast(frequent_ids_df), "content", "left")
        .withColumn(
            "bucket", F.when(needs_id, F.hash("content")).otherwise(salt_bucket)
        )
        .withColumn("content", F.when(needs_id, F.col("content")))
        .withColumn("name", F.coalesce("reserved", _bucket_rank_id()))
        .select("doc_id", "digest", "width", "position", "name")
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair each text's adjacent IDs into the next level's ``content``, halving the positions."""
    parity = F.col("position") % 2
    left = F.max(F.when(parity == 0, F.col("name")))
    right = F.coalesce(F.max(F.when(parity == 1, F.col("name"))), F.lit(_NOTHING))
    return names.groupBy(
        "doc_id",
        "digest",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("content"))


def compute_text_identities(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, a unique ``tag``, ``level`` and ``name`` for each row.

    Together, ``level`` and ``name`` identify the text. The digest is only used here to
    distinguish the blocks of rows that share a document ID.
    """
    if block_chars < 1:
        raise ValueError("block_chars must be at least 1")
    block_ids_df = materialize_with_tags(
        _assign_content_ids(
            _split_into_blocks(docs, id_column, text_column, block_chars)
        )
    )
    max_width = block_ids_df.agg(F.max("width")).first()[0] or 1
    levels = [block_ids_df]
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            stored(
                _assign_content_ids(_pair_adjacent_ids(levels[-1].filter("width > 1")))
            )
        )

    join_key = row_key(F.col("doc_id"), F.col("digest")).alias("key")
    root_id_dfs = (
        level_df.filter("width = 1").select(
            join_key, F.lit(level).alias("level"), F.col("name").alias("top")
        )
        for level, level_df in enumerate(levels)
    )
    multi_block_roots_df = reduce(DataFrame.unionByName, root_id_dfs).filter(
        "level > 0"
    )
    return (
        block_ids_df.filter("position = 0")
        .select("*", join_key)
        .join(multi_block_roots_df, "key", "left")
        .withColumns(
            {"level": F.coalesce("level", F.lit(0)), "name": F.coalesce("top", "name")}
        )
        .select("doc_id", "digest", "tag", "level", "name")
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared without normalization, and null is treated as an empty string. Exactly one
    row per duplicate group is kept: the one with the largest ID, or a single copy if that row is
    repeated. Null IDs sort lowest.
    """
    grouped_df = with_group_aggregates(
        compute_text_identities(docs, id_column, text_column, block_chars),
        ["level", "name"],
        F.max(F.struct("doc_id", "tag")).alias("keeper"),
        F.count("*").alias("group_size"),
        spread_by="tag",
    )
    return grouped_df.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("tag") == F.col("keeper.tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_by_decisions(
        docs,
        find_exact_duplicates(docs, id_column, text_column),
        id_column,
        text_column,
    )
