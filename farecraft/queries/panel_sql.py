"""DuckDB SQL equivalents of the queries in ``panel``, kept simple for small datasets."""

from farecraft.queries.trips_sql import (
    CLEAN_TRIPS,
    LEGACY_TRIPS,
    build_trimmed_trips_sql,
    build_valid_trips_sql,
)


def build_panel_sql(clean_trips_sql: str) -> str:
    """Build SQL that aggregates cleaned trips into the zone-hour demand panel."""
    return f"""
    SELECT pickup_hour, pulocationid,
           avg(fare_per_mile) AS avg_fare_per_mile, median(fare_per_mile) AS median_fare_per_mile,
           avg(trip_distance) AS avg_distance, avg(trip_duration_min) AS avg_duration_min,
           hour, day_of_week, is_weekend, rush_hour, count(*) AS trips,
           count(*) FILTER (payment_type = 2) / count(*) AS share_cash,
           count(*) FILTER (payment_type = 1) / count(*) AS share_card,
           (count(*) < 10)::INTEGER AS low_trips_flag
    FROM ({clean_trips_sql}) GROUP BY ALL"""


def build_histogram_sql(column: str, source_sql: str) -> str:
    """Build SQL for a histogram of ``column`` with 60 equal-width bins."""
    return f"""
    WITH xs AS (SELECT {column}::DOUBLE AS x FROM ({source_sql})),
    ends AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM xs HAVING count(*) > 0),
    hits AS (
        SELECT least(floor(60 * (x - lo) / (hi - lo)), 59) AS slot, count(*) AS n
        FROM xs, ends GROUP BY ALL)
    SELECT slot::INTEGER AS slot, lo + slot * (hi - lo) / 60 AS bin_lo,
           lo + (slot + 1) * (hi - lo) / 60 AS bin_hi, coalesce(n, 0) AS value
    FROM (SELECT *, unnest(range(60)) AS slot FROM ends) LEFT JOIN hits USING (slot)"""


ZONE_HOUR_PANEL = build_panel_sql(CLEAN_TRIPS)

PANEL_WITHOUT_PAYMENT_TYPE = f"""
    SELECT * REPLACE (NULL::DOUBLE AS share_cash, NULL::DOUBLE AS share_card)
    FROM ({build_panel_sql(build_trimmed_trips_sql(build_valid_trips_sql(LEGACY_TRIPS)))})"""

EXPLORE_PANEL = f"""
    WITH panel AS ({ZONE_HOUR_PANEL})
    SELECT chart, slot, bin_lo, bin_hi, pulocationid, value::BIGINT AS value FROM (
        SELECT 'price_histogram' AS chart, *
        FROM ({build_histogram_sql("avg_fare_per_mile", "FROM panel")})
        UNION ALL BY NAME
        SELECT 'trips_histogram' AS chart, * FROM ({build_histogram_sql("trips", "FROM panel")})
        UNION ALL BY NAME
        SELECT 'weekday_hour' AS chart, 24 * day_of_week + hour AS slot, sum(trips) AS value
        FROM panel GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'top_zones' AS chart, pulocationid, sum(trips) AS value,
               (row_number() OVER (ORDER BY sum(trips) DESC, pulocationid))::INTEGER AS slot
        FROM panel GROUP BY pulocationid QUALIFY slot <= 15)"""

PANEL_SUMMARY = f"""
    SELECT count(*) AS cells, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
           coalesce(sum(trips), 0)::BIGINT AS total_trips, avg(trips) AS mean,
           stddev_samp(trips) AS std, min(trips)::DOUBLE AS minimum,
           quantile_cont(trips, 0.25) AS q25, quantile_cont(trips, 0.5) AS q50,
           quantile_cont(trips, 0.75) AS q75, max(trips)::DOUBLE AS maximum
    FROM ({ZONE_HOUR_PANEL})"""

BUSIEST_CELLS = f"""
    SELECT (row_number() OVER (ORDER BY trips DESC, pickup_hour, pulocationid))::INTEGER
               AS cell_rank,
           pickup_hour, pulocationid, trips, avg_fare_per_mile
    FROM ({ZONE_HOUR_PANEL}) QUALIFY cell_rank <= 10"""

QUIETEST_CELLS = f"""
    SELECT (row_number() OVER (ORDER BY trips, pickup_hour, pulocationid))::INTEGER AS cell_rank,
           pickup_hour, pulocationid, trips, avg_fare_per_mile, low_trips_flag
    FROM ({ZONE_HOUR_PANEL}) QUALIFY cell_rank <= 10"""

DEMAND_PIVOT = f"""
    SELECT day_of_week,
           {", ".join(f"(sum(trips) FILTER (hour = {h}))::BIGINT AS h{h}" for h in range(24))}
    FROM ({ZONE_HOUR_PANEL}) GROUP BY day_of_week"""
