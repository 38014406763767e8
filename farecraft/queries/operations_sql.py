"""DuckDB reference SQL for the ``operations`` queries that do not require a fitted model."""

from farecraft.queries.panel_sql import ZONE_HOUR_PANEL
from farecraft.queries.trips_sql import CLEAN_TRIPS

ZONE_SUPPLY_PANEL = f"""
    WITH clean AS MATERIALIZED ({CLEAN_TRIPS}),
    pickups AS (SELECT pulocationid AS locationid, pickup_datetime AS t FROM clean),
    dropoffs AS (
        SELECT dolocationid AS locationid, dropoff_datetime AS t
        FROM clean WHERE dolocationid IS NOT NULL),
    events AS (
        SELECT p.locationid, p.t, 1 AS pickup, date_diff('microsecond', d.t, p.t) / 6e7 AS gap
        FROM pickups p ASOF LEFT JOIN dropoffs d ON p.locationid = d.locationid AND p.t >= d.t
        UNION ALL SELECT locationid, t, 0, NULL FROM dropoffs),
    hours AS (
        SELECT date_trunc('hour', t) AS clock_hour, locationid, sum(pickup)::BIGINT AS pickups,
               sum(1 - pickup)::BIGINT AS dropoffs, avg(gap) AS avg_gap_min
        FROM events GROUP BY ALL),
    moments AS (FROM pickups UNION SELECT locationid, clock_hour FROM hours),
    busy AS (
        SELECT locationid, t, date_trunc('hour', t) AS clock_hour, count(*) AS cabs
        FROM moments JOIN clean
          ON locationid = pulocationid AND pickup_datetime <= t AND t < dropoff_datetime
        GROUP BY ALL)
    SELECT clock_hour, locationid, pickups, dropoffs, dropoffs - pickups AS net_inflow,
           avg_gap_min, coalesce(max(cabs), 0) AS peak_busy_cabs
    FROM hours LEFT JOIN busy USING (locationid, clock_hour) GROUP BY ALL"""

DEMAND_SURGE_EVENTS = f"""
    WITH panel AS MATERIALIZED ({ZONE_HOUR_PANEL}),
    hours AS (
        SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-04-01', INTERVAL 1 HOUR))
            AS pickup_hour),
    filled AS (
        SELECT pulocationid, pickup_hour, coalesce(trips, 0) AS n
        FROM (SELECT DISTINCT pulocationid FROM panel) CROSS JOIN hours
        LEFT JOIN panel USING (pulocationid, pickup_hour)),
    surging AS (
        SELECT *, median(n) OVER (
            PARTITION BY pulocationid, hour(pickup_hour), isodow(pickup_hour)) AS usual
        FROM filled QUALIFY n >= 10 AND n >= 2 * usual),
    marked AS (
        SELECT *, count(*) OVER (PARTITION BY pickup_hour) AS zones,
               lag(pickup_hour) OVER (PARTITION BY pulocationid ORDER BY pickup_hour)
                   IS DISTINCT FROM pickup_hour - INTERVAL 1 HOUR AS opens
        FROM surging),
    runs AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY pulocationid ORDER BY pickup_hour) AS run
        FROM marked)
    SELECT pulocationid, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
           count(*) AS cells, sum(n)::BIGINT AS trips, sum(usual) AS usual_trips,
           first(pickup_hour ORDER BY n - usual DESC, pickup_hour) AS peak_hour,
           first(zones ORDER BY n - usual DESC, pickup_hour) AS zones_at_peak
    FROM runs GROUP BY pulocationid, run"""
