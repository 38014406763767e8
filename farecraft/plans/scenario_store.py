"""Maintain each study's current elasticities from incremental batches of revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.keys import STUDY_SEGMENT
from farecraft.operators.lookup import Lookup
from farecraft.operators.studies import (
    REVISION_SCHEMA,
    current_scenarios,
    revision_rejection_reason,
    filter_valid_revisions,
)
from farecraft.runtime import run_concurrently
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.files import read_json, write_record
from farecraft.sources.tables import AppendTable, KeyedTable


def study_bucket(spark: SparkSession, table_path: str, settings: Settings) -> Column:
    """Return the partition bucket for ``study_id``. A table's bucket count is fixed on first use."""
    metadata_path = f"{table_path}/buckets.json"
    if (num_buckets := read_json(spark, metadata_path)) is None:
        write_record(spark, metadata_path, num_buckets := settings.study_buckets)
    return F.pmod(F.xxhash64("study_id"), F.lit(num_buckets))


class ScenarioStore:
    """Tables for ``current`` scenarios, valid revision ``history`` and a revision ``quarantine``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.history = AppendTable(spark, f"{base_dir}/history", REVISION_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", f"{REVISION_SCHEMA}, fault string"
        )
        self.current = KeyedTable(
            spark,
            f"{base_dir}/current",
            "study_id bigint, zone_seg string, rush_seg int, scenario_id bigint, "
            "eps array<double>, revised_at timestamp_ntz, revisions bigint",
            STUDY_SEGMENT,
            study_bucket(spark, f"{base_dir}/current", settings),
        )

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Merge a batch of revisions and return the stored current scenarios.

        Affected segments are recomputed from their full history, so an older revision never
        overwrites a newer one. The merge is idempotent and safe to retry after an interruption.
        """

        def upsert_current() -> None:
            valid_df = filter_valid_revisions(revisions)
            _append_new_revisions(self.history, valid_df)
            affected_keys_df = valid_df.select(*STUDY_SEGMENT).distinct()
            history_df = self.history.read()
            if self.history.batch_count() > 1:
                history_df = Lookup(affected_keys_df, STUDY_SEGMENT).listed(history_df)
            self.current.upsert(current_scenarios(history_df))

        def quarantine_invalid() -> None:
            validated_df = revisions.withColumn("fault", revision_rejection_reason())
            _append_new_revisions(
                self.quarantine, validated_df.filter("fault IS NOT NULL")
            )

        run_concurrently(revisions.sparkSession, upsert_current, quarantine_invalid)
        return self.current.read()


def _append_new_revisions(table: AppendTable, revisions: DataFrame) -> None:
    """Deduplicate revisions and append those whose ``scenario_id`` is not yet in the table."""
    new_revisions_df = revisions.distinct().join(
        table.read(), "scenario_id", "left_anti"
    )
    table.append(new_revisions_df)
