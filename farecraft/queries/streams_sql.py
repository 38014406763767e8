"""DuckDB SQL for the results of the queries in ``streams`` once all input is processed."""

from farecraft.queries.demand_sql import REFERENCE_PRICE
from farecraft.queries.panel_sql import ZONE_HOUR_PANEL
from farecraft.queries.pricing_sql import DEFAULT_SEGMENTS, ZONE_TIERS
from farecraft.queries.studies_sql import CURRENT_SCENARIOS, build_factor_selection_sql
from farecraft.queries.trips_sql import (
    CHECKED_TRIPS,
    VALID_TRIPS,
    build_trim_bounds_sql,
    build_trimmed_trips_sql,
)

STREAM_CLEAN_TRIPS = build_trimmed_trips_sql(
    VALID_TRIPS,
    build_trim_bounds_sql(f"FROM ({VALID_TRIPS}) WHERE pickup_datetime < '2023-03-01'"),
)

STREAM_ZONE_HOUR_PANEL = (
    f"SELECT * EXCLUDE (median_fare_per_mile) FROM ({ZONE_HOUR_PANEL})"
)

STREAM_QUALITY_COUNTS = f"""
    SELECT file_month, coalesce(broken_rule, 'valid') AS outcome, count(*) AS row_count,
           count(*) FILTER (strftime(pickup_datetime, '%Y-%m') != file_month) AS off_month_rows,
           min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
    FROM ({CHECKED_TRIPS}) GROUP BY 1, 2"""

STREAM_RECOMMENDED_CELLS = f"""
    SELECT pickup_hour, pulocationid, zone_seg, rush_seg, factor_robust,
           usual_price * factor_robust AS posted_price
    FROM (SELECT *, rush_hour AS rush_seg FROM ({ZONE_HOUR_PANEL}))
    JOIN ({REFERENCE_PRICE}) USING (pulocationid, hour)
    JOIN ({ZONE_TIERS}) USING (pulocationid)
    JOIN ({DEFAULT_SEGMENTS}) USING (zone_seg, rush_seg)
    WHERE pickup_hour >= '2023-03-01' AND trips >= 20 AND zone_seg != 'outer'"""

STREAM_POLICY_SEGMENTS = f"""
    WITH scenarios AS (
        SELECT *, 0.8::DOUBLE AS factor_lo, 1.2::DOUBLE AS factor_hi, 21 AS factor_points
        FROM ({CURRENT_SCENARIOS}))
    SELECT study_id, zone_seg, rush_seg, scenario_id, factor_robust, worst_case_multiplier
    FROM scenarios JOIN ({build_factor_selection_sql("FROM scenarios")}) USING (study_id, zone_seg, rush_seg)"""
