"""DuckDB SQL equivalents of the queries in ``steps`` that do not require a fitted model."""

from farecraft.queries.demand_sql import FEATURED_CELLS, SCALE_AND_ENCODE_FEATURES
from farecraft.queries.panel_sql import (
    PANEL_SUMMARY,
    ZONE_HOUR_PANEL,
    build_histogram_sql,
)
from farecraft.queries.pricing_sql import (
    POLICY_BY_ZONE,
    POLICY_CELLS,
    RECOMMENDED_CELLS,
    ZONE_TIERS,
)
from farecraft.queries.studies_sql import (
    RUNNABLE_SCENARIOS,
    SCENARIO_CURVES,
    build_factor_selection_sql,
)
from farecraft.queries.trips_sql import (
    CLEAN_TRIPS,
    CHECKED_TRIPS,
    LATE_TRIPS,
    LEGACY_TRIPS,
    RAW_TRIPS,
    UNION_TRIP_FILES,
    VALID_TRIPS,
)


def _select_per_cell(columns: str, cells_sql: str) -> str:
    return f"SELECT pickup_hour, pulocationid, {columns} FROM ({cells_sql})"


def _select_per_pickup(columns: str) -> str:
    return f"SELECT tpep_pickup_datetime, {columns} FROM ({CHECKED_TRIPS})"


# Reading and writing
SCAN_TOLERANT = LATE_TRIPS
NORMALIZE_TYPES = LEGACY_TRIPS
UNION_FILES = f"SELECT * EXCLUDE (source) FROM ({UNION_TRIP_FILES})"
WRITE_TABLE = (
    f"SELECT *, strftime(pickup_hour, '%Y-%m') AS pickup_month FROM ({CLEAN_TRIPS})"
)
SCAN_TABLE = _select_per_cell("trips", ZONE_HOUR_PANEL)
EXPORT_CSV = f"SELECT * EXCLUDE (median_fare_per_mile) FROM ({ZONE_HOUR_PANEL})"

# Cleaning
FILTER_PERIOD = f"""
    SELECT * FROM ({RAW_TRIPS})
    WHERE tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2023-04-01'"""
FILTER_VALID_TRIPS = f"""
    SELECT * FROM ({RAW_TRIPS})
    WHERE fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND pulocationid IS NOT NULL
      AND tpep_dropoff_datetime - tpep_pickup_datetime
          BETWEEN INTERVAL 1 MINUTE AND INTERVAL 180 MINUTE"""
FILTER_MIN_DISTANCE = f"SELECT * FROM ({RAW_TRIPS}) WHERE trip_distance >= 0.5"
TRIP_DURATION = f"""
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_min FROM ({CHECKED_TRIPS})"""
HOUR_BUCKET = _select_per_pickup("pickup_hour")
CALENDAR_PARTS = _select_per_pickup("pickup_hour, hour, day_of_week")
CALENDAR_FLAGS = _select_per_pickup(
    "pickup_hour, hour, day_of_week, is_weekend, rush_hour"
)
UNIT_PRICE = f"""
    SELECT fare_amount, trip_distance, fare_amount / nullif(trip_distance, 0) AS fare_per_mile
    FROM ({RAW_TRIPS})"""
EXACT_QUANTILES = f"""
    SELECT unnest([0, 0.01, 0.25, 0.5, 0.75, 0.99, 1])::DOUBLE AS p, unnest(found) AS fare_per_mile
    FROM (SELECT quantile_cont(fare_per_mile, [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]) AS found
          FROM ({VALID_TRIPS}))"""
TRIM_PERCENTILES = (
    f"SELECT tpep_pickup_datetime, pulocationid, fare_per_mile FROM ({CLEAN_TRIPS})"
)

# Demand panel
PAYMENT_MIX = _select_per_cell("share_cash, share_card", ZONE_HOUR_PANEL)
ATTACH_PAYMENT_MIX = f"SELECT * EXCLUDE (median_fare_per_mile) FROM ({ZONE_HOUR_PANEL})"
LOW_VOLUME_FLAG = _select_per_cell("trips, low_trips_flag", ZONE_HOUR_PANEL)
PANEL_EXTENT = (
    f"SELECT cells, first_hour, last_hour, total_trips FROM ({PANEL_SUMMARY})"
)
HISTOGRAM = build_histogram_sql("fare_per_mile", CLEAN_TRIPS)
DEMAND_BY_WEEKDAY_HOUR = f"""
    SELECT day_of_week, hour, count(*) AS trips FROM ({CLEAN_TRIPS}) GROUP BY ALL"""
ZONE_VOLUME = (
    f"SELECT pulocationid, count(*) AS trips FROM ({CLEAN_TRIPS}) GROUP BY ALL"
)
TOP_ZONES = f"""
    SELECT (row_number() OVER (ORDER BY trips DESC, pulocationid))::INTEGER AS zone_rank, *
    FROM ({ZONE_VOLUME}) QUALIFY zone_rank <= 15"""
WEIGHTED_MEAN = f"""
    SELECT pulocationid, avg(fare_per_mile) AS avg_fare_per_mile
    FROM ({CLEAN_TRIPS}) GROUP BY ALL"""

# Model inputs
SPEED_PROXY = _select_per_cell(
    "avg_distance / (avg_duration_min / 60) AS avg_speed_mph", ZONE_HOUR_PANEL
)
FILTER_SPEED = (
    f"SELECT * FROM ({SPEED_PROXY}) WHERE avg_speed_mph > 1 AND avg_speed_mph < 60"
)
LOG_FEATURES = _select_per_cell(
    """ln(avg_fare_per_mile) AS log_price, ln(greatest(avg_distance, 0.001)) AS log_distance,
       ln(greatest(avg_duration_min, 0.001)) AS log_duration,
       ln(greatest(avg_distance / (avg_duration_min / 60), 0.001)) AS log_speed""",
    ZONE_HOUR_PANEL,
)
ZONE_HOUR_KEY = _select_per_cell(
    "pulocationid || '_' || hour AS zone_hour", ZONE_HOUR_PANEL
)
SPLIT_TRAIN_HOLDOUT = _select_per_cell("trips, split", FEATURED_CELLS)
CENTER_PRICE = _select_per_cell(
    "log_price, mean_log_price, log_price_zh", FEATURED_CELLS
)
DISTINCT_LEVELS = f"""
    SELECT DISTINCT pulocationid, hour FROM ({FEATURED_CELLS}) WHERE split = 'train'"""
KEEP_SEEN_ZONES = f"""
    {_select_per_cell("trips", FEATURED_CELLS)} SEMI JOIN ({DISTINCT_LEVELS}) USING (pulocationid)
    WHERE split = 'holdout'"""
KEEP_SEEN_LEVELS = f"""
    {_select_per_cell("trips", FEATURED_CELLS)} SEMI JOIN ({DISTINCT_LEVELS}) USING (pulocationid, hour)
    WHERE split = 'holdout'"""
SCALE_FEATURES = _select_per_cell(
    "x_price, x_distance, x_duration, x_speed, x_rush, x_weekend",
    SCALE_AND_ENCODE_FEATURES,
)
ENCODE_CATEGORIES = _select_per_cell(
    "level_index, weekday_index", SCALE_AND_ENCODE_FEATURES
)

# Scenarios and pricing policy
SCENARIO_TABLE = f"""
    SELECT study_id, zone_seg, rush_seg, eps, factor_lo, factor_hi, factor_points
    FROM ({RUNNABLE_SCENARIOS})"""
FACTOR_GRID = (
    f"SELECT DISTINCT study_id, factor_position, factor FROM ({SCENARIO_CURVES})"
)
ROBUST_FACTOR = f"""
    SELECT * FROM ({SCENARIO_TABLE})
    JOIN ({build_factor_selection_sql(SCENARIO_TABLE)}) USING (study_id, zone_seg, rush_seg)"""
RANK_ZONES = f"""
    SELECT pulocationid, train_trips AS trips, zone_rank FROM ({ZONE_TIERS})
    WHERE zone_rank IS NOT NULL"""
ASSIGN_ZONE_TIER = f"""
    SELECT pickup_hour, pulocationid, zone_seg, rush_hour AS rush_seg
    FROM ({FEATURED_CELLS}) JOIN ({ZONE_TIERS}) USING (pulocationid)"""
ATTACH_SEGMENT_POLICY = _select_per_cell(
    "zone_seg, rush_seg, factor_robust, worst_case_multiplier", POLICY_CELLS
)
REPRICE = _select_per_cell(
    "avg_fare_per_mile, price_new, worst_case_uplift_pct", POLICY_CELLS
)
RECOMMEND_FLAG = _select_per_cell("trips, zone_seg, recommend_flag", POLICY_CELLS)
FILTER_RECOMMENDED = _select_per_cell(
    "trips, factor_robust, price_new", RECOMMENDED_CELLS
)
TOP_POLICY_ZONES = f"SELECT * FROM ({POLICY_BY_ZONE}) WHERE volume_rank <= 10"
RECOMMENDATION_COVERAGE = f"""
    SELECT count(*) AS policy_cells, count(*) FILTER (recommend_flag = 1) AS recommended_cells,
           100 * recommended_cells / nullif(policy_cells, 0) AS coverage_pct
    FROM ({POLICY_CELLS})"""
