"""DuckDB SQL that fully recomputes the results that ``updates`` maintains incrementally."""

from farecraft.queries.demand_sql import build_model_cells_sql
from farecraft.queries.panel_sql import build_panel_sql
from farecraft.queries.pricing_sql import (
    POLICY_BY_ZONE,
    build_recommendations_sql,
    build_zone_policy_sql,
)
from farecraft.queries.trips_sql import (
    CLEAN_TRIPS,
    CHECKED_TRIPS,
    LATE_TRIPS,
    RAW_TRIPS,
    REQUIRED_COLUMNS_SQL,
    TRIM_BOUNDS,
    build_quantile_sql,
    build_trimmed_trips_sql,
    build_valid_trips_sql,
)

NEW_LATE_TRIPS = f"""
    SELECT * EXCLUDE (trip)
    FROM (SELECT *, struct_pack({REQUIRED_COLUMNS_SQL}) AS trip FROM ({LATE_TRIPS})) AS late
    ANTI JOIN (SELECT struct_pack({REQUIRED_COLUMNS_SQL}) AS trip FROM ({RAW_TRIPS})) AS raw
        ON late.trip IS NOT DISTINCT FROM raw.trip"""

MERGED_TRIPS = f"FROM ({RAW_TRIPS}) UNION ALL FROM ({NEW_LATE_TRIPS})"
MERGED_PANEL = build_panel_sql(
    build_trimmed_trips_sql(build_valid_trips_sql(MERGED_TRIPS))
)

MERGE_LATE_TRIPS = f"""
    WITH tagged AS (
        SELECT 'raw' AS origin, * FROM ({RAW_TRIPS})
        UNION ALL SELECT 'late', * FROM ({LATE_TRIPS})
        UNION ALL SELECT 'new', * FROM ({NEW_LATE_TRIPS}))
    SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d'), 'unknown') AS pickup_date,
           count(*) FILTER (origin = 'raw') AS rows_before,
           count(*) FILTER (origin = 'new') AS inserted,
           count(*) FILTER (origin = 'late') - inserted AS skipped,
           rows_before + inserted AS rows_after
    FROM tagged GROUP BY 1"""

UPSERT_PANEL_LATE_TRIPS = f"""
    WITH old AS ({CLEAN_TRIPS}),
    added AS ({build_trimmed_trips_sql(build_valid_trips_sql(NEW_LATE_TRIPS), TRIM_BOUNDS)})
    SELECT panel.*, coalesce(new_trips, 0) AS added_trips,
           CASE WHEN old_trips IS NULL THEN 'inserted'
                WHEN new_trips IS NULL THEN 'unchanged' ELSE 'updated' END AS change
    FROM ({build_panel_sql("FROM old UNION ALL FROM added")}) AS panel
    LEFT JOIN (SELECT pickup_hour, pulocationid, count(*) AS old_trips FROM old GROUP BY ALL)
        USING (pickup_hour, pulocationid)
    LEFT JOIN (SELECT pickup_hour, pulocationid, count(*) AS new_trips FROM added GROUP BY ALL)
        USING (pickup_hour, pulocationid)"""

POLICY_CHANGE_AFTER_LATE_TRIPS = f"""
    SELECT pulocationid, b.zone_seg AS seg_before, a.zone_seg AS seg_after,
           b.factor_zone_weighted AS factor_before, a.factor_zone_weighted AS factor_after,
           b.total_trips AS trips_before, a.total_trips AS trips_after,
           CASE WHEN seg_before IS NULL THEN 'added' WHEN seg_after IS NULL THEN 'removed'
                WHEN seg_before != seg_after THEN 'tier'
                WHEN abs(factor_before - factor_after) > 1e-9 THEN 'factor'
                WHEN trips_before != trips_after THEN 'volume' ELSE 'same' END AS change
    FROM ({POLICY_BY_ZONE}) AS b
    FULL JOIN ({build_zone_policy_sql(build_recommendations_sql(build_model_cells_sql(MERGED_PANEL)))}) AS a
        USING (pulocationid)"""

LOAD_MONTHS_INCREMENTALLY = f"""
    WITH loads AS (
        SELECT file_month, row_number() OVER (ORDER BY file_month) AS step
        FROM raw_trips GROUP BY file_month),
    loaded AS (
        SELECT step, pickup_hour, pulocationid,
               if(broken_rule IS NULL, fare_per_mile, NULL) AS price
        FROM loads JOIN ({CHECKED_TRIPS}) AS trips ON trips.file_month <= loads.file_month),
    bounds AS (
        SELECT step, rows_loaded, {build_quantile_sql("prices", 0.01)} AS p01,
               {build_quantile_sql("prices", 0.99)} AS p99
        FROM (SELECT step, count(*) AS rows_loaded,
                     list(price ORDER BY price) FILTER (price IS NOT NULL) AS prices
              FROM loaded GROUP BY step)),
    panels AS (
        SELECT step, pickup_hour, pulocationid, count(*) AS trips
        FROM loaded JOIN bounds USING (step) WHERE price BETWEEN p01 AND p99 GROUP BY ALL),
    compared AS (
        SELECT step, trips, earlier
        FROM panels
        FULL JOIN (SELECT step + 1 AS step, pickup_hour, pulocationid, trips AS earlier
                   FROM panels) USING (step, pickup_hour, pulocationid))
    SELECT file_month, rows_loaded, coalesce(sum(trips), 0)::BIGINT AS rows_clean,
           count(trips) AS cells, p01, p99, count(trips) FILTER (earlier IS NULL) AS cells_added,
           count(earlier) FILTER (trips IS NULL) AS cells_removed,
           count(*) FILTER (trips != earlier) AS cells_recounted
    FROM loads JOIN bounds USING (step) LEFT JOIN compared USING (step)
    GROUP BY ALL"""
