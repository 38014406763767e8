"""DuckDB SQL equivalents of the queries in ``pricing`` that do not require a fitted model."""

from farecraft.queries.demand_sql import FEATURED_CELLS, REFERENCE_PRICE
from farecraft.queries.panel_sql import ZONE_HOUR_PANEL
from farecraft.queries.trips_sql import CLEAN_TRIPS

_TIER = "CASE WHEN zone_rank <= 30 THEN 'core' WHEN zone_rank <= 100 THEN 'mid' ELSE 'outer' END"

# Default elasticities and the resulting robust price factor for each segment.
DEFAULT_SEGMENTS = """
    SELECT zone_seg, rush_seg, eps::DOUBLE[] AS eps, factor::DOUBLE AS factor_robust,
           list_min([pow(factor, 1 + e) FOR e IN eps]) AS worst_case_multiplier
    FROM (VALUES ('core', 0, [-0.3, -0.6, -0.9], 1.2), ('core', 1, [-1.2, -1.4, -1.6], 0.8),
                 ('mid', 0, [-0.5, -0.8, -1.1], 1.0), ('mid', 1, [-1.0, -1.2, -1.4], 1.0),
                 ('outer', 0, [-1.3, -1.5, -1.7], 0.8), ('outer', 1, [-1.3, -1.5, -1.7], 0.8))
         AS assumed(zone_seg, rush_seg, eps, factor)"""


def _build_zone_ranks_sql(cells_sql: str) -> str:
    return f"""
    SELECT pulocationid, sum(trips)::BIGINT AS train_trips,
           (row_number() OVER (ORDER BY sum(trips) DESC, pulocationid))::INTEGER AS zone_rank
    FROM ({cells_sql}) WHERE split = 'train' GROUP BY pulocationid"""


def build_recommendations_sql(cells_sql: str) -> str:
    """Build SQL that derives the cell policy from model cells, keeping all input columns."""
    return f"""
    WITH cells AS ({cells_sql}),
    segmented AS (
        SELECT cells.*, {_TIER} AS zone_seg, rush_hour AS rush_seg
        FROM cells JOIN ({_build_zone_ranks_sql("FROM cells")}) USING (pulocationid)
        WHERE split = 'holdout' AND mean_log_price IS NOT NULL)
    SELECT *, avg_fare_per_mile * factor_robust AS price_new,
           (worst_case_multiplier - 1) * 100 AS worst_case_uplift_pct,
           (trips >= 20 AND zone_seg != 'outer')::INTEGER AS recommend_flag
    FROM segmented JOIN ({DEFAULT_SEGMENTS}) USING (zone_seg, rush_seg)"""


def build_zone_policy_sql(recommendations_sql: str) -> str:
    """Build SQL that aggregates recommended cells into a zone-level policy."""
    return f"""
    SELECT pulocationid, weighted_avg(factor_robust, trips) AS factor_zone_weighted,
           weighted_avg(worst_case_uplift_pct, trips) AS avg_worst_uplift_pct,
           sum(trips)::DOUBLE AS total_trips, zone_seg,
           (row_number() OVER (ORDER BY sum(trips) DESC, pulocationid))::INTEGER AS volume_rank
    FROM ({recommendations_sql}) WHERE recommend_flag = 1 GROUP BY pulocationid, zone_seg"""


POLICY_CELLS = build_recommendations_sql(FEATURED_CELLS)
RECOMMENDED_CELLS = f"SELECT * FROM ({POLICY_CELLS}) WHERE recommend_flag = 1"
POLICY_BY_ZONE = build_zone_policy_sql(POLICY_CELLS)

ZONE_TIERS = f"""
    SELECT pulocationid, coalesce(train_trips, 0) AS train_trips, zone_rank, {_TIER} AS zone_seg
    FROM (SELECT DISTINCT pulocationid FROM ({ZONE_HOUR_PANEL}))
    LEFT JOIN ({_build_zone_ranks_sql(FEATURED_CELLS)}) USING (pulocationid)"""

ZONE_TIER_STABILITY = f"""
    WITH ranked AS (
        SELECT pulocationid, strftime(pickup_hour, '%Y-%m') AS pickup_month,
               sum(trips)::BIGINT AS trips,
               (row_number() OVER (PARTITION BY strftime(pickup_hour, '%Y-%m')
                                   ORDER BY sum(trips) DESC, pulocationid))::INTEGER AS zone_rank
        FROM ({ZONE_HOUR_PANEL})
        WHERE trips >= 10 AND avg_distance / (avg_duration_min / 60) > 1
                          AND avg_distance / (avg_duration_min / 60) < 60
        GROUP BY 1, 2),
    zone_months AS (
        SELECT pulocationid, zone_seg AS policy_seg,
               unnest(['2023-01', '2023-02', '2023-03']) AS pickup_month
        FROM ({ZONE_TIERS}))
    SELECT pulocationid, pickup_month, coalesce(trips, 0) AS trips, zone_rank, {_TIER} AS zone_seg,
           lag({_TIER}) OVER (PARTITION BY pulocationid ORDER BY pickup_month) AS previous_seg,
           policy_seg
    FROM zone_months LEFT JOIN ranked USING (pulocationid, pickup_month)"""

CELL_RECOMMENDATIONS = f"""
    SELECT pickup_hour, pulocationid, trips, avg_fare_per_mile, zone_seg, rush_seg, factor_robust,
           worst_case_multiplier, price_new, worst_case_uplift_pct, recommend_flag
    FROM ({POLICY_CELLS})"""

FACTOR_DISTRIBUTION = f"""
    SELECT factor_robust, count(*) AS cells, count(*) / sum(count(*)) OVER () AS share
    FROM ({RECOMMENDED_CELLS}) GROUP BY factor_robust"""

REPRICE_TRIPS = f"""
    SELECT pickup_datetime, pulocationid, trip_distance, fare_amount,
           coalesce(recommend_flag, 0) AS recommend_flag,
           coalesce(factor_robust, 1) AS applied_factor, fare_amount * applied_factor AS fare_new
    FROM ({CLEAN_TRIPS}) LEFT JOIN ({RECOMMENDED_CELLS}) USING (pickup_hour, pulocationid)
    WHERE pickup_datetime >= '2023-03-01'"""

LABEL_ZONES = f"""
    SELECT zones.*, borough, zone_name, service_zone,
           (locationid IS NOT NULL)::INTEGER AS in_lookup
    FROM ({POLICY_BY_ZONE}) AS zones LEFT JOIN zone_lookup ON locationid = pulocationid"""

ZONE_MAP_FEED = f"""
    SELECT shape_id, locationid, outline, zone_name,
           if(locationid IS NULL, NULL, coalesce(tiers.zone_seg, 'outer')) AS zone_seg,
           factor_zone_weighted, avg_worst_uplift_pct, total_trips
    FROM zone_shapes LEFT JOIN zone_lookup USING (locationid)
    LEFT JOIN ({ZONE_TIERS}) AS tiers ON tiers.pulocationid = locationid
    LEFT JOIN ({POLICY_BY_ZONE}) AS zones ON zones.pulocationid = locationid"""

POLICY_BY_HOUR = f"""
    SELECT day_of_week, hour, rush_hour, count(*) AS cells, sum(trips)::BIGINT AS trips,
           weighted_avg(factor_robust, trips) AS factor_weighted
    FROM ({RECOMMENDED_CELLS}) GROUP BY ALL"""

BOROUGH_POLICY_ROLLUP = f"""
    WITH placed AS (
        SELECT *, coalesce(borough, 'Unknown') AS b, coalesce(service_zone, 'Unknown') AS s,
               if(recommend_flag = 1, trips, NULL) AS weight
        FROM ({POLICY_CELLS}) LEFT JOIN zone_lookup ON locationid = pulocationid)
    SELECT CASE WHEN b IS NULL THEN 'city' WHEN s IS NULL THEN 'borough' ELSE 'service_zone' END
               AS grain,
           coalesce(b, 'ALL') AS borough, coalesce(s, 'ALL') AS service_zone,
           count(*) AS policy_cells, count(weight) AS recommended_cells,
           count(DISTINCT pulocationid) FILTER (recommend_flag = 1) AS zones,
           coalesce(sum(weight), 0)::BIGINT AS trips,
           sum(factor_robust * weight) / sum(weight) AS factor_weighted,
           sum(worst_case_uplift_pct * weight) / sum(weight) AS uplift_weighted_pct
    FROM placed GROUP BY ROLLUP (b, s) HAVING count(*) > 0"""

ZONE_HOUR_RATE_CARD = f"""
    SELECT pulocationid, hour, zone_seg, factor_robust, count(*) AS policy_cells,
           sum(recommend_flag)::BIGINT AS recommended_cells, usual_price,
           weighted_avg(avg_fare_per_mile, trips * recommend_flag) AS current_price,
           weighted_avg(price_new, trips * recommend_flag) AS recommended_price
    FROM ({POLICY_CELLS}) JOIN ({REFERENCE_PRICE}) USING (pulocationid, hour)
    GROUP BY pulocationid, hour, zone_seg, factor_robust, usual_price
    HAVING sum(recommend_flag) > 0"""
