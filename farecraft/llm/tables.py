"""Shared DataFrame helpers for corpus operators: lineage truncation and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.llm.texts import sanitize_text
from farecraft.runtime import stored

# About 30 MB, assuming each row has a key and a few numeric columns.
MAX_BROADCAST_ROWS = 250_000
# One salt per bit of a long, so a group's salts fit in a single bitmask.
SALTS = 64


def materialize_with_tags(df: DataFrame) -> DataFrame:
    """Add a unique row ID, ``tag``, and materialize the result so IDs are stable across retries."""
    return stored(df.withColumn("tag", F.monotonically_increasing_id()))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to avoid skew.

    Groups are pre-aggregated, and each result is replicated only to the salts its rows use.
    Rows with a null key, or whose group fails ``having``, are dropped. ``df`` is scanned twice.
    The salt is derived from ``spread_by``, which should vary within each group.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    salt_mask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    aggregated_df = salted_df.groupBy(*keys).agg(*aggregates, salt_mask)
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    used_salts = F.expr(
        f"filter(sequence(0, {SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    replicated_df = aggregated_df.withColumn("salt", F.explode(used_salts)).drop(
        "salts"
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def text_digest(text_column: str) -> Column:
    """Return the 32-byte SHA-256 digest of the sanitized text."""
    return F.unhex(F.sha2(sanitize_text(text_column), 256))


def row_key(document_id: Column, digest: Column) -> Column:
    """Build a non-null join key that matches only rows with the same ID and text."""
    return F.concat(
        digest, F.concat_ws(":", F.lit(""), document_id.cast("string")).cast("binary")
    )


def filter_by_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``decisions`` (``doc_id``, ``text_sha256``, ``kept``).

    Rows with the same ID and text but mixed decisions are deduplicated to one row. Only keys with
    a rejection are joined, which avoids shuffling the texts while those keys fit in a broadcast.
    """
    rejected_keys_df = stored(
        decisions.groupBy(row_key(F.col("doc_id"), F.unhex("text_sha256")).alias("key"))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
        .drop("all_stay")
    )
    join_key = row_key(F.col(id_column), text_digest(text_column))
    keyed_df = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    retained_df = keyed_df.join(
        broadcast_if_small(rejected_keys_df), "key", "left_anti"
    )
    duplicate_keys_df = rejected_keys_df.filter("one_stays")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "key", "left_semi"
        )
        retained_df = retained_df.unionByName(duplicates_df.dropDuplicates(["key"]))
    return retained_df.select("row.*")
