"""Deduplicate an incoming delivery against the trips already stored.

Trips have no primary key, so rows are matched by null-safe equality on the required columns.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.operators.lookup import MAX_BROADCAST_ROWS, Lookup
from farecraft.runtime import materialize
from farecraft.sources.tables import BATCH, DAY, day_label
from farecraft.sources.trips import PICKUP, REQUIRED_COLUMNS

# Target and maximum trips per Bloom filter word, giving false positive rates of 1% and 50%.
TRIPS_PER_WORD, MAX_TRIPS_PER_WORD = 4, 32
# Number of duplicates of one incoming trip that a single task may have to look up.
COPIES_PER_SALT = 1_000_000


def _bloom_prefilter(
    stored: DataFrame, incoming: DataFrame, num_trips: int
) -> DataFrame:
    """Return the stored rows that pass a Bloom filter built from ``num_trips`` incoming trips.

    The filter is a table of 64-bit words, in which each trip sets three bits. It grows with the
    delivery up to the broadcast limit, and is skipped if its false positive rate would be too high.
    """
    num_words = min(num_trips // TRIPS_PER_WORD + 1, MAX_BROADCAST_ROWS)
    if num_trips > num_words * MAX_TRIPS_PER_WORD:
        return stored
    row_hash = f"xxhash64({', '.join(REQUIRED_COLUMNS)})"
    word_index = F.expr(f"pmod({row_hash}, {num_words}) AS word")
    bitmask = " | ".join(
        f"(1L << int(({row_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = incoming.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask}) AS marked")
    )
    probed = stored.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return probed.filter(f"(marked | {bitmask}) = marked").select(*stored.columns)


def new_trips(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows that are not already stored, keeping duplicates within the delivery.

    The stored trips are scanned once, and few of them are shuffled for a moderately sized delivery.
    Both sides aggregate their duplicates first, so a heavily duplicated trip causes no skew.
    """
    incoming = materialize(delivery.groupBy(*REQUIRED_COLUMNS).count())
    num_trips, max_duplicates = incoming.agg(F.count("*"), F.max("count")).first()
    candidates = _bloom_prefilter(stored.select(*REQUIRED_COLUMNS), incoming, num_trips)
    already_stored = (
        incoming.selectExpr(*REQUIRED_COLUMNS, "true AS late")
        .unionByName(candidates.selectExpr("*", "false AS late"))
        .groupBy(*REQUIRED_COLUMNS)
        .agg(F.expr("min(late) != max(late) AS in_both"))
        .filter("in_both")
    )
    # This table can be nearly as large as the delivery, so salt it only when there is a hot key.
    num_salts = min(math.ceil((max_duplicates or 1) / COPIES_PER_SALT), Lookup.SALTS)
    return Lookup(already_stored, REQUIRED_COLUMNS, num_salts).unlisted(delivery)


def build_merge_report(
    row_counts: DataFrame, batch_id: int, delivery: DataFrame
) -> DataFrame:
    """Report rows inserted, skipped, and stored before and after a merge, per ``pickup_date``.

    ``row_counts`` comes from the merged table, in which ``batch_id`` is the latest batch.
    """
    sent_counts = delivery.groupBy(day_label(PICKUP).alias(DAY)).agg(
        F.count("*").alias("sent")
    )
    metrics = {
        "rows_before": f"sum(if({BATCH} < {batch_id}, count, 0))",
        "inserted": f"sum(if({BATCH} = {batch_id}, count, 0))",
        "skipped": f"sum(sent) - sum(if({BATCH} = {batch_id}, count, 0))",
        "rows_after": "sum(count)",
    }
    return (
        row_counts.unionByName(sent_counts, allowMissingColumns=True)
        .fillna(0, ["count", "sent"])
        .groupBy(F.col(DAY).alias("pickup_date"))
        .agg(*(F.expr(expression).alias(name) for name, expression in metrics.items()))
    )
