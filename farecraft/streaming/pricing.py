"""Streaming jobs that apply the pricing policy and demand model to incoming trips and revisions."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.functions.times import format_month
from farecraft.keys import CELL, LEVEL, SEGMENT, STUDY_SEGMENT
from farecraft.models.demand import DemandModel, fit_poisson, predict_demand
from farecraft.models.validation import forecast_errors
from farecraft.operators import features, policy, scenarios
from farecraft.operators.cleaning import filter_period
from farecraft.operators.panel import MEDIAN, build_mean_panel
from farecraft.operators.studies import get_latest_revisions
from farecraft.operators.tiers import assign_zone_tier, get_core_and_mid_zones
from farecraft.plans.late_trips import open_panel_table
from farecraft.plans.scenario_store import study_bucket
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import TIERS
from farecraft.sources.tables import AppendTable, KeyedTable, scan_table, write_table
from farecraft.streaming.job import AggregateJob
from farecraft.streaming.trips import CalibratedJob


class _HoldoutJob(CalibratedJob, AggregateJob):
    """Base class for jobs that evaluate streaming holdout cells against a training baseline."""

    def _training_cells(self, clean_df: DataFrame) -> DataFrame:
        train_df = filter_period(
            clean_df, self.settings.period_start, self.settings.cutoff
        )
        return materialize(
            features.model_cells(
                build_mean_panel(train_df, self.settings), self.settings
            )
        )

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        holdout_df = filter_period(
            source_df, self.settings.cutoff, self.settings.period_end
        )
        return build_mean_panel(self._clean(holdout_df), self.settings)


class AnnouncementStream(_HoldoutJob):
    """Announces each cell's price once, in the micro-batch where it reaches the trip threshold.

    Announcements are never retracted, so the speed filter, which late trips could fail, is skipped.
    """

    @cached_property
    def _log(self) -> AppendTable:
        schema = (
            "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, rush_seg int, "
            "factor_robust double, posted_price double"
        )
        return AppendTable(self.spark, f"{self.folder}/announcements", schema)

    def result(self) -> DataFrame:
        return self._log.read()

    def _learn(self, clean_df: DataFrame) -> None:
        train_df = self._training_cells(clean_df)
        policies_df = scenarios.robust_factor(
            scenarios.scenario_table(self.spark, self.settings)
        )
        rates_df = (
            features.distinct_levels(train_df, [*LEVEL, "rush_hour", "mean_log_price"])
            .transform(
                assign_zone_tier, get_core_and_mid_zones(train_df, self.settings)
            )
            .transform(policy.attach_segment_policy, policies_df)
            .selectExpr(
                *LEVEL,
                *SEGMENT,
                "factor_robust",
                "exp(mean_log_price) * factor_robust AS posted_price",
            )
        )
        write_table(rates_df, f"{self.folder}/rates")

    def _store(self, updates_df: DataFrame) -> None:
        threshold = self.settings.min_recommend_trips
        eligible_df = materialize(updates_df.filter(F.col("trips") >= threshold))
        new_announcements_df = materialize(
            eligible_df.join(scan_table(self.spark, f"{self.folder}/rates"), LEVEL)
            .transform(policy.recommend_flag, threshold)
            .transform(policy.filter_recommended)
            .select(*CELL, *SEGMENT, "factor_robust", "posted_price")
            .join(self._log.read(), CELL, "left_anti")
        )
        if not new_announcements_df.isEmpty():
            self._log.append(new_announcements_df)


class ForecastErrorStream(_HoldoutJob):
    """Maintains forecast error metrics for the saved Poisson baseline, per day and tier.

    A late trip changes its cell's features as well as its count, and may change whether the cell
    passes the speed filter. Cells are therefore persisted, and each affected day is rescored.
    """

    @cached_property
    def _cells(self) -> KeyedTable:
        return open_panel_table(self.spark, f"{self.folder}/cells", without=(MEDIAN,))

    @cached_property
    def _errors(self) -> KeyedTable:
        schema = (
            "pickup_date date, zone_seg string, cells bigint, observed_trips bigint, "
            "predicted_trips double, mae double, rmse double"
        )
        keys = ["pickup_date", "zone_seg"]
        path = f"{self.folder}/daily_errors"
        return KeyedTable(self.spark, path, schema, keys, format_month("pickup_date"))

    def result(self) -> DataFrame:
        return self._errors.read()

    def _learn(self, clean_df: DataFrame) -> None:
        train_df = self._training_cells(clean_df)
        run_concurrently(
            self.spark,
            lambda: fit_poisson(train_df, self.settings).save(f"{self.folder}/model"),
            partial(
                write_table,
                get_core_and_mid_zones(train_df, self.settings),
                f"{self.folder}/tiers",
            ),
        )

    def _store(self, updates_df: DataFrame) -> None:
        updates_df = materialize(updates_df)
        self._cells.upsert(updates_df)

        # Safe to broadcast: at most one row per day in the holdout period.
        affected_days_df = updates_df.selectExpr(
            "date(pickup_hour) AS pickup_date"
        ).distinct()
        cells_df = self._cells.read().withColumn(
            "pickup_date", F.to_date("pickup_hour")
        )
        errors_df = (
            cells_df.join(F.broadcast(affected_days_df), "pickup_date", "left_semi")
            .transform(features.cell_features, self.settings)
            .transform(
                predict_demand, DemandModel.load(self.spark, f"{self.folder}/model")
            )
            .transform(assign_zone_tier, scan_table(self.spark, f"{self.folder}/tiers"))
            .groupBy("pickup_date", "zone_seg")
            .agg(*forecast_errors())
        )
        self._errors.upsert(
            errors_df,
            affected_days_df.withColumn("zone_seg", F.explode(F.lit(list(TIERS)))),
        )


class SegmentPolicyStream(AggregateJob):
    """Maintains each study's segment price factors, using the configured factor grid.

    State holds the latest revision per study and segment, so stale or duplicate revisions have no
    effect.
    """

    @cached_property
    def _policies(self) -> KeyedTable:
        schema = (
            "study_id bigint, zone_seg string, rush_seg int, scenario_id bigint, "
            "factor_robust double, worst_case_multiplier double"
        )
        path = f"{self.folder}/segment_policies"
        bucket = study_bucket(self.spark, path, self.settings)
        return KeyedTable(self.spark, path, schema, STUDY_SEGMENT, bucket)

    def result(self) -> DataFrame:
        return self._policies.read()

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return get_latest_revisions(source_df)

    def _store(self, updates_df: DataFrame) -> None:
        factors_df = scenarios.robust_factor(
            scenarios.with_factor_grid(updates_df, self.settings)
        )
        policies_df = factors_df.select(
            *STUDY_SEGMENT, "scenario_id", "factor_robust", "worst_case_multiplier"
        )
        self._policies.upsert(self._policies.gathered(policies_df))
