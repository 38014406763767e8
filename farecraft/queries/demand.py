"""Demand model queries: feature preparation, training and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farecraft.keys import CELL
from farecraft.models import demand, dispersion, elasticity, inference, validation
from farecraft.operators import features
from farecraft.plans import stages
from farecraft.plans.workspace import records
from farecraft.queries import inputs
from farecraft.runtime import materialize

# Maps each Poisson feature to its scaled column name.
SCALED_FEATURES = {
    "log_price_zh": "x_price",
    "log_distance": "x_distance",
    "log_duration": "x_duration",
    "log_speed": "x_speed",
    "rush_hour": "x_rush",
    "is_weekend": "x_weekend",
}
INDEXED_CATEGORIES = {"zone_hour": "level_index", "day_of_week": "weekday_index"}

ROLLING_CUTOFFS = (
    date(2023, 2, 1),
    date(2023, 2, 15),
    date(2023, 3, 1),
    date(2023, 3, 15),
)
ROLLING_HORIZON_DAYS = 14
TUNING_CUTOFF = date(2023, 2, 15)
ALPHA_EXPONENTS = (-4, -3, -2, -1, 0)


def model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout cells with their log features and centred price."""
    cells_df = features.model_cells(inputs.build_trip_analysis(spark, data_dir).panel)
    return features.zone_hour_key(cells_df).select(
        *CELL,
        "split",
        "zone_hour",
        "hour",
        "day_of_week",
        "is_weekend",
        "rush_hour",
        "trips",
        "avg_speed_mph",
        "log_price",
        "log_distance",
        "log_duration",
        "log_speed",
        "log_price_zh",
    )


def reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference price for each zone and hour of day in the training set."""
    cells_df = features.cell_features(inputs.build_trip_analysis(spark, data_dir).panel)
    return features.reference_price(features.training(cells_df))


def unseen_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout cells and trips dropped for a zone or zone-hour level unseen in training."""
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    return features.unseen_cell_count(features.cell_features(panel_df))


def scale_and_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features and index categories for the Poisson model, fitting on the training set."""
    cells_df = features.zone_hour_key(inputs.build_trip_analysis(spark, data_dir).cells)
    train_df = features.training(cells_df)
    return (
        cells_df.transform(features.scale_features, train_df, SCALED_FEATURES)
        .transform(features.encode_categories, train_df, INDEXED_CATEGORIES)
        .select(*CELL, "split", *SCALED_FEATURES.values(), *INDEXED_CATEGORIES.values())
    )


def fit_poisson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the ridge-penalised Poisson baseline and return all coefficients."""
    model = demand.fit_poisson(inputs.build_trip_analysis(spark, data_dir).train)
    inputs.create_workspace(spark, output).report("poisson", model.convergence)
    return model.coefficients()


def fit_negbin(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the unpenalised negative-binomial model and return all coefficients."""
    model = demand.fit_negbin(inputs.build_trip_analysis(spark, data_dir).train)
    fit_summary = {**model.convergence, "redundant_terms": demand.REDUNDANT_TERMS}
    inputs.create_workspace(spark, output).report("negbin", fit_summary)
    return model.coefficients().drop("divisor")


def negbin_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, z-tests and 95% intervals for the negative-binomial coefficients."""
    return inference.NegbinFit(
        inputs.build_trip_analysis(spark, data_dir).train
    ).coefficient_tests()


def negbin_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative-binomial model's deviance, Pearson chi-squared and log-likelihood."""
    return inference.NegbinFit(
        inputs.build_trip_analysis(spark, data_dir).train
    ).fit_statistics()


def estimate_dispersion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate dispersion on the training set and compare it with the assumed value of 1."""
    estimate_df = dispersion.estimate_dispersion(
        inputs.build_trip_analysis(spark, data_dir).train
    )
    inputs.create_workspace(spark, output).report(
        "dispersion", {"estimate": records(estimate_df)}
    )
    return estimate_df.drop("steps", "converged")


def predict_holdout_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the negative-binomial model, then predict demand per holdout cell."""
    cells_df = inputs.build_trip_analysis(spark, data_dir).cells
    model_dir = inputs.create_workspace(spark, output).model_path("negbin")
    demand.fit_negbin(features.training(cells_df)).save(model_dir)
    model = demand.DemandModel.load(spark, model_dir)
    scored_df = demand.predict_demand(
        features.holdout(cells_df), model, zone_fallback=True
    )
    return scored_df.select(*CELL, "trips", "predicted_trips", "fallback_flag")


def diagnose_demand_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the negative-binomial diagnostics job and return the holdout errors and price slope."""
    return stages.run_diagnose(
        inputs.create_workspace_with_panel(spark, data_dir, output)
    )


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models and a mean baseline on the same holdout cells."""
    return validation.compare_models(inputs.build_trip_analysis(spark, data_dir).cells)


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the policy's baseline demand and revenue with actuals, by segment and flag."""
    return validation.baseline_error_by_segment(
        inputs.build_trip_analysis(spark, data_dir).policy
    )


def rolling_origin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Poisson baseline at twice-monthly cutoffs and return its error and price slope."""
    panel_df = materialize(inputs.build_trip_analysis(spark, data_dir).panel)
    return validation.rolling_origin(panel_df, ROLLING_CUTOFFS, ROLLING_HORIZON_DAYS)


def tune_poisson_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five ridge penalties on late February, reserving March as the test set."""
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    return validation.tune_penalty(panel_df, TUNING_CUTOFF, ALPHA_EXPONENTS)


def segment_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's estimated price elasticity and the range assumed by the policy."""
    return elasticity.segment_elasticities(
        materialize(inputs.build_trip_analysis(spark, data_dir).train)
    )


def zone_elasticity_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per zone, shrinking sparse zones toward the pooled estimate."""
    model = elasticity.fit_zone_slopes(
        inputs.build_trip_analysis(spark, data_dir).train
    )
    return elasticity.zone_elasticities(model)
