"""Join a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.runtime import materialize

# Up to about 200 MB, given that a lookup row has only a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


class Lookup:
    """A narrow lookup table with one row per join key, materialized once and counted.

    Up to ``MAX_BROADCAST_ROWS`` it is broadcast, so the large side is never shuffled. Above that,
    the join is salted: the table is replicated ``num_salts`` times to distribute a hot key across
    tasks, and adaptive query execution handles any remaining skew. Joins are null-safe.
    """

    SALTS = 16

    def __init__(
        self, table: DataFrame, keys: Sequence[str], num_salts: int = SALTS
    ) -> None:
        self.table = materialize(table)
        self.size = self.table.count()
        self._keys = list(keys)
        self._salts = num_salts

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the table's non-key columns onto ``df``. They are null for unmatched keys."""
        return self._join(df, "left")

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self._join(df, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.size <= MAX_BROADCAST_ROWS:
            join_keys, table = self._keys, F.broadcast(self.table)
        else:
            join_keys = [*self._keys, "_salt"]
            table = self.table.withColumn(
                "_salt", F.explode(F.lit(list(range(self._salts))))
            )
            # Unlike a random salt, this hash is stable across task retries. Including the
            # partition ID distributes even fully identical rows across salts.
            salt_hash = F.hash(F.spark_partition_id(), *df.columns)
            df = df.withColumn("_salt", F.pmod(salt_hash, F.lit(self._salts)))
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        join_condition = " AND ".join(
            f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
        )
        joined = df.join(table.withColumnsRenamed(aliases), F.expr(join_condition), how)
        return joined.drop("_salt", *aliases.values())
