"""Expected output schema for each query: column names, order and types."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

EXPECTED_SCHEMAS = {
    "union_trip_files": (
        "source string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "clean_trips": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_duration_min double, "
        "pickup_hour timestamp_ntz, hour int, day_of_week int, is_weekend int, rush_hour int, "
        "fare_per_mile double"
    ),
    "quality_funnel": "metric string, value bigint",
    "price_trim_bounds": (
        "valid_trips bigint, p01 double, p99 double, trips_below bigint, trips_above bigint"
    ),
    "quarantine_trips": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, trip_distance double, fare_amount double, total_amount double, "
        "file_month string, reason string"
    ),
    "trim_sensitivity": (
        "basis string, tail_permille int, price_lo double, price_hi double, kept_trips bigint, "
        "avg_fare_per_mile double, cells bigint, cells_of_ten bigint"
    ),
    "describe_trip_columns": (
        "file_month string, column_name string, n_missing bigint, n_present bigint, mean double, "
        "std double, minimum double, q25 double, q50 double, q75 double, maximum double"
    ),
    "unknown_zone_audit": (
        "locationid bigint, in_lookup int, has_outline int, pickups bigint, dropoffs bigint"
    ),
    "repeated_trip_audit": (
        "pulocationid bigint, trips bigint, distinct_trips bigint, max_copies bigint, "
        "cells_lifted_to_10 bigint, cells_lifted_to_20 bigint"
    ),
    "approx_trim_bounds": "valid_trips bigint, p01 double, p99 double, kept_trips bigint",
    "approx_zone_price_quantiles": (
        "pulocationid bigint, period string, trips bigint, p01 double, p50 double, p99 double"
    ),
    "zone_hour_panel": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "median_fare_per_mile double, avg_distance double, avg_duration_min double, hour int, "
        "day_of_week int, is_weekend int, rush_hour int, trips bigint, share_cash double, "
        "share_card double, low_trips_flag int"
    ),
    "panel_without_payment_type": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "median_fare_per_mile double, avg_distance double, avg_duration_min double, hour int, "
        "day_of_week int, is_weekend int, rush_hour int, trips bigint, share_cash double, "
        "share_card double, low_trips_flag int"
    ),
    "approx_median_panel": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "median_fare_per_mile double, avg_distance double, avg_duration_min double, hour int, "
        "day_of_week int, is_weekend int, rush_hour int, trips bigint, share_cash double, "
        "share_card double, low_trips_flag int"
    ),
    "approx_panel_size": "period string, trips bigint, cells bigint, levels bigint, zones bigint",
    "explore_panel": (
        "chart string, slot int, bin_lo double, bin_hi double, pulocationid bigint, value bigint"
    ),
    "panel_summary": (
        "cells bigint, first_hour timestamp_ntz, last_hour timestamp_ntz, total_trips bigint, "
        "mean double, std double, minimum double, q25 double, q50 double, q75 double, "
        "maximum double"
    ),
    "busiest_cells": (
        "cell_rank int, pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, "
        "avg_fare_per_mile double"
    ),
    "quietest_cells": (
        "cell_rank int, pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, "
        "avg_fare_per_mile double, low_trips_flag int"
    ),
    "demand_pivot": (
        "day_of_week int, h0 bigint, h1 bigint, h2 bigint, h3 bigint, h4 bigint, h5 bigint, "
        "h6 bigint, h7 bigint, h8 bigint, h9 bigint, h10 bigint, h11 bigint, h12 bigint, "
        "h13 bigint, h14 bigint, h15 bigint, h16 bigint, h17 bigint, h18 bigint, h19 bigint, "
        "h20 bigint, h21 bigint, h22 bigint, h23 bigint"
    ),
    "model_cells": (
        "pickup_hour timestamp_ntz, pulocationid bigint, split string, zone_hour string, hour int, "
        "day_of_week int, is_weekend int, rush_hour int, trips bigint, avg_speed_mph double, "
        "log_price double, log_distance double, log_duration double, log_speed double, "
        "log_price_zh double"
    ),
    "reference_price": (
        "pulocationid bigint, hour int, train_cells bigint, train_trips bigint, "
        "mean_log_price double, usual_price double"
    ),
    "unseen_cell_count": (
        "match_on string, trained_keys bigint, holdout_cells bigint, dropped_cells bigint, "
        "dropped_trips bigint"
    ),
    "scale_and_encode_features": (
        "pickup_hour timestamp_ntz, pulocationid bigint, split string, x_price double, "
        "x_distance double, x_duration double, x_speed double, x_rush double, x_weekend double, "
        "level_index int, weekday_index int"
    ),
    "fit_poisson": "kind string, term string, divisor double, coef double",
    "fit_negbin": "kind string, term string, coef double",
    "negbin_coefficient_tests": (
        "kind string, term string, coef double, std_err double, z double, p_value double, "
        "ci_lo double, ci_hi double"
    ),
    "negbin_fit_statistics": (
        "train_cells bigint, levels bigint, df_resid bigint, deviance double, pearson_chi2 double, "
        "log_likelihood double"
    ),
    "estimate_dispersion": (
        "train_cells bigint, dispersion double, log_likelihood double, "
        "log_likelihood_at_one double, coef_log_price_zh double"
    ),
    "predict_holdout_demand": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, predicted_trips double, "
        "fallback_flag int"
    ),
    "diagnose_demand_model": (
        "model string, mae double, rmse double, coef_log_price_zh double, train_cells bigint, "
        "scored_cells bigint, dropped_cells bigint, fallback_cells bigint"
    ),
    "compare_demand_models": (
        "model string, cells bigint, observed_trips bigint, predicted_trips double, mae double, "
        "rmse double, coef_log_price_zh double"
    ),
    "holdout_error_by_segment": (
        "zone_seg string, rush_hour int, recommend_flag int, cells bigint, observed_trips bigint, "
        "predicted_trips double, mae double, rmse double, observed_revenue double, "
        "baseline_revenue double"
    ),
    "rolling_origin_validation": (
        "cutoff date, train_cells bigint, scored_cells bigint, mae double, rmse double, "
        "coef_log_price_zh double"
    ),
    "tune_poisson_penalty": (
        "alpha_exponent int, scored_cells bigint, mean_deviance double, mae double, is_best int"
    ),
    "segment_price_elasticity": (
        "zone_seg string, rush_seg int, train_cells bigint, elasticity double, assumed_min double, "
        "assumed_max double"
    ),
    "zone_elasticity_shrinkage": (
        "pulocationid bigint, train_cells bigint, common_elasticity double, elasticity double"
    ),
    "run_all_stages": (
        "rows_original bigint, rows_clean bigint, cells bigint, mae double, rmse double, "
        "coef_log_price_zh double, policy_cells bigint, policy_zones bigint, coverage_pct double, "
        "uplift_total_pct double"
    ),
    "robust_price_policy": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, avg_fare_per_mile double, "
        "avg_distance double, low_trips_flag int, hour int, day_of_week int, rush_hour int, "
        "is_weekend int, zone_seg string, q_base_pred double, baseline_revenue double, "
        "factor_robust double, price_new double, worst_case_revenue_at_factor double, "
        "worst_case_uplift_pct double, recommend_flag int"
    ),
    "zone_tiers": "pulocationid bigint, train_trips bigint, zone_rank int, zone_seg string",
    "zone_tier_stability": (
        "pulocationid bigint, pickup_month string, trips bigint, zone_rank int, zone_seg string, "
        "previous_seg string, policy_seg string"
    ),
    "cell_recommendations": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, avg_fare_per_mile double, "
        "zone_seg string, rush_seg int, factor_robust double, worst_case_multiplier double, "
        "price_new double, worst_case_uplift_pct double, recommend_flag int"
    ),
    "policy_by_zone": (
        "pulocationid bigint, factor_zone_weighted double, avg_worst_uplift_pct double, "
        "total_trips double, zone_seg string, volume_rank int"
    ),
    "factor_distribution": "factor_robust double, cells bigint, share double",
    "executive_summary": (
        "policy_cells bigint, recommended_cells bigint, coverage_pct double, "
        "baseline_revenue double, worst_case_revenue double, uplift_total_pct double, "
        "top_zones array<bigint>"
    ),
    "uplift_bootstrap_interval": "days bigint, uplift_total_pct double, ci_lo double, ci_hi double",
    "reprice_trips": (
        "pickup_datetime timestamp_ntz, pulocationid bigint, trip_distance double, "
        "fare_amount double, recommend_flag int, applied_factor double, fare_new double"
    ),
    "label_zones": (
        "pulocationid bigint, factor_zone_weighted double, avg_worst_uplift_pct double, "
        "total_trips double, zone_seg string, volume_rank int, borough string, zone_name string, "
        "service_zone string, in_lookup int"
    ),
    "zone_map_feed": (
        "shape_id bigint, locationid bigint, outline string, zone_name string, zone_seg string, "
        "factor_zone_weighted double, avg_worst_uplift_pct double, total_trips double"
    ),
    "policy_by_hour": (
        "day_of_week int, hour int, rush_hour int, cells bigint, trips bigint, "
        "factor_weighted double"
    ),
    "borough_policy_rollup": (
        "grain string, borough string, service_zone string, policy_cells bigint, "
        "recommended_cells bigint, zones bigint, trips bigint, factor_weighted double, "
        "uplift_weighted_pct double"
    ),
    "zone_hour_rate_card": (
        "pulocationid bigint, hour int, zone_seg string, factor_robust double, "
        "policy_cells bigint, recommended_cells bigint, usual_price double, current_price double, "
        "recommended_price double"
    ),
    "segment_revenue_curves": (
        "zone_seg string, rush_seg int, eps_position int, factor_position int, eps double, "
        "factor double, revenue_multiplier double, is_chosen int, baseline_revenue double, "
        "revenue double"
    ),
    "current_scenarios": (
        "study_id bigint, zone_seg string, rush_seg int, scenario_id bigint, eps array<double>, "
        "revised_at timestamp_ntz, revisions bigint"
    ),
    "validate_studies": (
        "study_id bigint, factor_lo double, factor_hi double, factor_points int, "
        "core_max_rank int, mid_max_rank int, min_trips int, segments int, status string"
    ),
    "scenario_curves": (
        "study_id bigint, zone_seg string, rush_seg int, eps_position int, factor_position int, "
        "eps double, factor double, revenue_multiplier double"
    ),
    "policy_segments": (
        "study_id bigint, zone_seg string, rush_seg int, eps_list string, factor_robust double, "
        "worst_case_multiplier double"
    ),
    "study_policy_sweep": (
        "study_id bigint, recommended_cells bigint, recommended_trips bigint, coverage_pct double, "
        "baseline_revenue double, worst_case_revenue double, uplift_total_pct double"
    ),
    "policy_stress_test": (
        "study_id bigint, worst_uplift_pct double, best_uplift_pct double, trips_at_risk bigint"
    ),
    "zone_factor_consensus": (
        "pulocationid bigint, rush_seg int, studies_raise bigint, studies_hold bigint, "
        "studies_cut bigint, studies_outer bigint, mean_factor double"
    ),
    "merge_late_trips": (
        "pickup_date string, rows_before bigint, inserted bigint, skipped bigint, "
        "rows_after bigint"
    ),
    "upsert_panel_late_trips": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "median_fare_per_mile double, avg_distance double, avg_duration_min double, hour int, "
        "day_of_week int, is_weekend int, rush_hour int, trips bigint, share_cash double, "
        "share_card double, low_trips_flag int, added_trips bigint, change string"
    ),
    "policy_change_after_late_trips": (
        "pulocationid bigint, seg_before string, seg_after string, factor_before double, "
        "factor_after double, trips_before double, trips_after double, change string"
    ),
    "load_months_incrementally": (
        "file_month string, rows_loaded bigint, rows_clean bigint, cells bigint, p01 double, "
        "p99 double, cells_added bigint, cells_removed bigint, cells_recounted bigint"
    ),
    "stream_clean_trips": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_duration_min double, "
        "pickup_hour timestamp_ntz, hour int, day_of_week int, is_weekend int, rush_hour int, "
        "fare_per_mile double"
    ),
    "stream_zone_hour_panel": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "avg_distance double, avg_duration_min double, hour int, day_of_week int, is_weekend int, "
        "rush_hour int, trips bigint, share_cash double, share_card double, low_trips_flag int"
    ),
    "stream_quality_counts": (
        "file_month string, outcome string, row_count bigint, off_month_rows bigint, "
        "first_pickup timestamp_ntz, last_pickup timestamp_ntz"
    ),
    "stream_recommended_cells": (
        "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, rush_seg int, "
        "factor_robust double, posted_price double"
    ),
    "stream_forecast_error": (
        "pickup_date date, zone_seg string, cells bigint, observed_trips bigint, "
        "predicted_trips double, mae double, rmse double"
    ),
    "stream_policy_segments": (
        "study_id bigint, zone_seg string, rush_seg int, scenario_id bigint, factor_robust double, "
        "worst_case_multiplier double"
    ),
    "scan_tolerant": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "normalize_types": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "union_files": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "write_table": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_duration_min double, "
        "pickup_hour timestamp_ntz, hour int, day_of_week int, is_weekend int, rush_hour int, "
        "fare_per_mile double, pickup_month string"
    ),
    "scan_table": "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint",
    "export_csv": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "avg_distance double, avg_duration_min double, hour int, day_of_week int, is_weekend int, "
        "rush_hour int, trips bigint, share_cash double, share_card double, low_trips_flag int"
    ),
    "filter_period": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "filter_valid_trips": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "filter_min_distance": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, dolocationid bigint, trip_distance double, fare_amount double, "
        "total_amount double, payment_type int, passenger_count double, ratecodeid double, "
        "tip_amount double, tolls_amount double, congestion_surcharge double, airport_fee double"
    ),
    "trip_duration": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "trip_duration_min double"
    ),
    "hour_bucket": "tpep_pickup_datetime timestamp_ntz, pickup_hour timestamp_ntz",
    "calendar_parts": (
        "tpep_pickup_datetime timestamp_ntz, pickup_hour timestamp_ntz, hour int, day_of_week int"
    ),
    "calendar_flags": (
        "tpep_pickup_datetime timestamp_ntz, pickup_hour timestamp_ntz, hour int, day_of_week int, "
        "is_weekend int, rush_hour int"
    ),
    "unit_price": "fare_amount double, trip_distance double, fare_per_mile double",
    "exact_quantiles": "p double, fare_per_mile double",
    "trim_percentiles": (
        "tpep_pickup_datetime timestamp_ntz, pulocationid bigint, fare_per_mile double"
    ),
    "payment_mix": (
        "pickup_hour timestamp_ntz, pulocationid bigint, share_cash double, share_card double"
    ),
    "attach_payment_mix": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "avg_distance double, avg_duration_min double, hour int, day_of_week int, is_weekend int, "
        "rush_hour int, trips bigint, share_cash double, share_card double, low_trips_flag int"
    ),
    "low_volume_flag": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, low_trips_flag int"
    ),
    "panel_extent": (
        "cells bigint, first_hour timestamp_ntz, last_hour timestamp_ntz, total_trips bigint"
    ),
    "describe_column": (
        "column_name string, n_missing bigint, n_present bigint, mean double, std double, "
        "minimum double, q25 double, q50 double, q75 double, maximum double"
    ),
    "histogram": "slot int, bin_lo double, bin_hi double, value bigint",
    "demand_by_weekday_hour": "day_of_week int, hour int, trips bigint",
    "zone_volume": "pulocationid bigint, trips bigint",
    "top_zones": "zone_rank int, pulocationid bigint, trips bigint",
    "weighted_mean": "pulocationid bigint, avg_fare_per_mile double",
    "speed_proxy": "pickup_hour timestamp_ntz, pulocationid bigint, avg_speed_mph double",
    "filter_speed": "pickup_hour timestamp_ntz, pulocationid bigint, avg_speed_mph double",
    "log_features": (
        "pickup_hour timestamp_ntz, pulocationid bigint, log_price double, log_distance double, "
        "log_duration double, log_speed double"
    ),
    "zone_hour_key": "pickup_hour timestamp_ntz, pulocationid bigint, zone_hour string",
    "split_train_holdout": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, split string"
    ),
    "center_price": (
        "pickup_hour timestamp_ntz, pulocationid bigint, log_price double, mean_log_price double, "
        "log_price_zh double"
    ),
    "distinct_levels": "pulocationid bigint, hour int",
    "keep_seen_zones": "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint",
    "keep_seen_levels": "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint",
    "scale_features": (
        "pickup_hour timestamp_ntz, pulocationid bigint, x_price double, x_distance double, "
        "x_duration double, x_speed double, x_rush double, x_weekend double"
    ),
    "encode_categories": (
        "pickup_hour timestamp_ntz, pulocationid bigint, level_index int, weekday_index int"
    ),
    "predict_demand": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, predicted_trips double"
    ),
    "holdout_metrics": (
        "model string, cells bigint, observed_trips bigint, predicted_trips double, mae double, "
        "rmse double, coef_log_price_zh double"
    ),
    "baseline_demand": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "avg_distance double, q_base_pred double"
    ),
    "baseline_revenue": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "avg_distance double, q_base_pred double, baseline_revenue double"
    ),
    "model_summary": (
        "kind string, term string, coef double, std_err double, z double, p_value double, "
        "ci_lo double, ci_hi double, train_cells bigint, levels bigint, df_resid bigint, "
        "deviance double, pearson_chi2 double, log_likelihood double"
    ),
    "scenario_table": (
        "study_id bigint, zone_seg string, rush_seg int, eps array<double>, factor_lo double, "
        "factor_hi double, factor_points int"
    ),
    "factor_grid": "study_id bigint, factor_position int, factor double",
    "robust_factor": (
        "study_id bigint, zone_seg string, rush_seg int, eps array<double>, factor_lo double, "
        "factor_hi double, factor_points int, factor_robust double, worst_case_multiplier double"
    ),
    "rank_zones": "pulocationid bigint, trips bigint, zone_rank int",
    "assign_zone_tier": (
        "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, rush_seg int"
    ),
    "attach_segment_policy": (
        "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, rush_seg int, "
        "factor_robust double, worst_case_multiplier double"
    ),
    "reprice": (
        "pickup_hour timestamp_ntz, pulocationid bigint, avg_fare_per_mile double, "
        "price_new double, worst_case_uplift_pct double"
    ),
    "recommend_flag": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, zone_seg string, "
        "recommend_flag int"
    ),
    "filter_recommended": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, factor_robust double, "
        "price_new double"
    ),
    "policy_granular": (
        "pickup_hour timestamp_ntz, pulocationid bigint, trips bigint, avg_fare_per_mile double, "
        "avg_distance double, low_trips_flag int, hour int, day_of_week int, rush_hour int, "
        "is_weekend int, zone_seg string, q_base_pred double, baseline_revenue double, "
        "factor_robust double, price_new double, worst_case_revenue_at_factor double, "
        "worst_case_uplift_pct double, recommend_flag int"
    ),
    "top_policy_zones": (
        "pulocationid bigint, factor_zone_weighted double, avg_worst_uplift_pct double, "
        "total_trips double, zone_seg string, volume_rank int"
    ),
    "recommendation_coverage": "policy_cells bigint, recommended_cells bigint, coverage_pct double",
    "total_uplift": "baseline_revenue double, worst_case_revenue double, uplift_total_pct double",
    "publish_reports": (
        "file_name string, row_position int, column_name string, text_value string, "
        "number_value double"
    ),
    "plan_next_month_prices": (
        "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, rush_seg int, "
        "usual_price double, q_base_pred double, baseline_revenue double, factor_robust double, "
        "worst_case_multiplier double, price_new double, worst_case_revenue double, "
        "recommend_flag int"
    ),
    "backtest_price_plans": (
        "plan_month string, zone_seg string, rush_seg int, recommend_flag int, "
        "planned_cells bigint, empty_cells bigint, busy_cells bigint, predicted_trips double, "
        "observed_trips bigint, mae double, baseline_revenue double, observed_revenue double, "
        "planned_gain double, replayed_gain double"
    ),
    "capacity_constrained_policy": (
        "pickup_hour timestamp_ntz, pulocationid bigint, zone_seg string, recommend_flag int, "
        "q_base_pred double, capacity bigint, factor_robust double, factor_constrained double, "
        "price_constrained double, served_revenue double, worst_revenue_constrained double, "
        "worst_revenue_robust double"
    ),
    "zone_supply_panel": (
        "clock_hour timestamp_ntz, locationid bigint, pickups bigint, dropoffs bigint, "
        "net_inflow bigint, avg_gap_min double, peak_busy_cabs bigint"
    ),
    "demand_surge_events": (
        "pulocationid bigint, first_hour timestamp_ntz, last_hour timestamp_ntz, cells bigint, "
        "trips bigint, usual_trips double, peak_hour timestamp_ntz, zones_at_peak bigint"
    ),
    "scan_chosen_columns": (
        "source string, file_month string, received_at timestamp_ntz, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "pulocationid bigint, trip_distance double, fare_amount double, total_amount double, "
        "payment_type int, store_and_fwd_flag string, driver_remark string"
    ),
}


def assert_expected_schema(query: Callable, result: pa.Table) -> None:
    """Assert that the result schema exactly matches the query's entry in ``EXPECTED_SCHEMAS``."""
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    actual = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert (
        actual == EXPECTED_SCHEMAS[query.__name__]
    ), f"{query.__name__} returns {actual}"
