"""Input table readers and intermediate results shared across queries."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farecraft.models.demand import DemandModel, baseline_demand, fit_poisson
from farecraft.operators import cleaning, features, policy, studies
from farecraft.operators.panel import build_mean_panel
from farecraft.plans.workspace import PANEL, Workspace
from farecraft.runtime import materialize, make_scratch_path
from farecraft.settings import DEFAULTS
from farecraft.sources.trips import scan_tolerant

log = logging.getLogger(__name__)

TRIP_TABLES = ("raw_trips", "late_trips", "legacy_trips")


class TripAnalysis:
    """Pipeline steps from trips to the cell policy, each built lazily and memoized."""

    def __init__(
        self, trips: DataFrame, known_bounds: cleaning.PriceBounds | None = None
    ) -> None:
        self.trips = trips
        self._known_bounds = known_bounds

    @cached_property
    def valid(self) -> DataFrame:
        """The valid trips, before percentile trimming."""
        return cleaning.valid_trips(self.trips)

    @cached_property
    def bounds(self) -> cleaning.PriceBounds:
        """The price bounds used for percentile trimming."""
        return self._known_bounds or cleaning.compute_price_bounds(self.valid)

    @cached_property
    def clean(self) -> DataFrame:
        """The valid trips, after percentile trimming."""
        return cleaning.trim_percentiles(self.valid, self.bounds)

    @cached_property
    def panel(self) -> DataFrame:
        """The zone-hour panel without median columns."""
        return build_mean_panel(self.clean)

    @cached_property
    def train(self) -> DataFrame:
        """The training cells only. The cutoff filter is pushed down to the scan."""
        train_trips_df = cleaning.filter_period(
            self.clean, DEFAULTS.period_start, DEFAULTS.cutoff
        )
        return features.model_cells(build_mean_panel(train_trips_df))

    @cached_property
    def cells(self) -> DataFrame:
        """The training and holdout cells, materialized for reuse."""
        return materialize(features.model_cells(self.panel))

    @cached_property
    def recommendations(self) -> DataFrame:
        """The cell policy without revenue amounts. Does not require fitting a model."""
        return policy.cell_recommendations(self.cells)

    @cached_property
    def poisson(self) -> DemandModel:
        """The fitted Poisson baseline."""
        return fit_poisson(features.training(self.cells))

    @cached_property
    def policy(self) -> DataFrame:
        """The cell policy with baseline demand and revenue."""
        demand_df = baseline_demand(
            self.recommendations, self.poisson, DEFAULTS.demand_floor
        )
        return policy.policy_granular(demand_df)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory.

    The tables are ``raw_trips``, ``late_trips``, ``legacy_trips``, ``zone_lookup``,
    ``zone_shapes``, ``pricing_studies`` and ``elasticity_scenarios``.
    """
    return f"{data_dir}/{name}.parquet"


def get_trip_paths(data_dir: str) -> list[str]:
    """Return the paths of all trip tables."""
    return [table_path(data_dir, name) for name in TRIP_TABLES]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def trips(
    spark: SparkSession,
    data_dir: str,
    name: str = "raw_trips",
    keep_extras: bool = False,
) -> DataFrame:
    """Read a trip table and conform it to the trip schema."""
    return scan_tolerant(spark, table_path(data_dir, name), keep_extras)


def build_trip_analysis(spark: SparkSession, data_dir: str) -> TripAnalysis:
    """Create a ``TripAnalysis`` over ``raw_trips``."""
    return TripAnalysis(trips(spark, data_dir))


def load_study_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scenario table for all runnable studies."""
    latest_df = studies.get_latest_revisions(
        table(spark, data_dir, "elasticity_scenarios")
    )
    return studies.build_runnable_scenarios(
        table(spark, data_dir, "pricing_studies"), latest_df
    )


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Log and return the output directory, defaulting to a new path in shared scratch space."""
    output_dir = output or make_scratch_path(spark, "output")
    log.info("writing to %s", output_dir)
    return output_dir


def create_workspace(spark: SparkSession, output: str | None) -> Workspace:
    """Create a workspace in the directory returned by ``resolve_output_dir``."""
    return Workspace(spark, resolve_output_dir(spark, output))


def create_workspace_with_panel(
    spark: SparkSession, data_dir: str, output: str | None
) -> Workspace:
    """Create a workspace containing the ``raw_trips`` panel that downstream stages require."""
    workspace = create_workspace(spark, output)
    workspace.store(PANEL, build_trip_analysis(spark, data_dir).panel)
    return workspace
