"""DuckDB reference SQL for the ``demand`` queries that do not require a fitted model."""

from datetime import date

from farecraft.queries.panel_sql import ZONE_HOUR_PANEL


def build_model_cells_sql(panel_sql: str, cutoff: date = date(2023, 3, 1)) -> str:
    """Build SQL for the training and holdout cells, with all panel columns and model features."""
    return f"""
    WITH featured AS (
        SELECT *, avg_distance / (avg_duration_min / 60) AS avg_speed_mph,
               CASE WHEN pickup_hour >= '{cutoff}' THEN 'holdout'
                    WHEN trips >= 10 THEN 'train' END AS split,
               pulocationid || '_' || hour AS zone_hour,
               ln(avg_fare_per_mile) AS log_price,
               ln(greatest(avg_distance, 0.001)) AS log_distance,
               ln(greatest(avg_duration_min, 0.001)) AS log_duration,
               ln(greatest(avg_speed_mph, 0.001)) AS log_speed
        FROM ({panel_sql})
        WHERE avg_speed_mph > 1 AND avg_speed_mph < 60 AND split IS NOT NULL),
    usual AS (
        SELECT zone_hour, avg(log_price) AS mean_log_price
        FROM featured WHERE split = 'train' GROUP BY ALL)
    SELECT *, coalesce(log_price - mean_log_price, 0) AS log_price_zh
    FROM featured LEFT JOIN usual USING (zone_hour)"""


def _scale_feature_sql(feature_col: str) -> str:
    stddev_sql = f"stddev_pop({feature_col}) FILTER (split = 'train') OVER ()"
    return f"{feature_col} / if({stddev_sql} >= 1e-12, {stddev_sql}, 1)"


def _build_vocabulary_sql(category_col: str, index_col: str) -> str:
    return f"""
    SELECT {category_col}, (row_number() OVER (ORDER BY {category_col}) - 1)::INTEGER AS {index_col}
    FROM cells WHERE split = 'train' GROUP BY {category_col}"""


FEATURED_CELLS = build_model_cells_sql(ZONE_HOUR_PANEL)

MODEL_CELLS = f"""
    SELECT pickup_hour, pulocationid, split, zone_hour, hour, day_of_week, is_weekend, rush_hour,
           trips, avg_speed_mph, log_price, log_distance, log_duration, log_speed, log_price_zh
    FROM ({FEATURED_CELLS})"""

REFERENCE_PRICE = f"""
    SELECT pulocationid, hour, count(*) AS train_cells, sum(trips)::BIGINT AS train_trips,
           avg(log_price) AS mean_log_price, exp(avg(log_price)) AS usual_price
    FROM ({FEATURED_CELLS}) WHERE split = 'train' GROUP BY ALL"""

UNSEEN_CELL_COUNT = f"""
    WITH cells AS (
        SELECT *, bool_or(split = 'train') OVER (PARTITION BY pulocationid) AS zone_trained
        FROM ({FEATURED_CELLS}))
    SELECT 'zone' AS match_on,
           count(DISTINCT pulocationid) FILTER (split = 'train') AS trained_keys,
           count(*) FILTER (split = 'holdout') AS holdout_cells,
           count(*) FILTER (NOT zone_trained) AS dropped_cells,
           coalesce(sum(trips) FILTER (NOT zone_trained), 0)::BIGINT AS dropped_trips
    FROM cells
    UNION ALL
    SELECT 'level', count(DISTINCT zone_hour) FILTER (split = 'train'),
           count(*) FILTER (split = 'holdout'), count(*) FILTER (mean_log_price IS NULL),
           coalesce(sum(trips) FILTER (mean_log_price IS NULL), 0)::BIGINT
    FROM cells"""

SCALE_AND_ENCODE_FEATURES = f"""
    WITH cells AS ({FEATURED_CELLS})
    SELECT pickup_hour, pulocationid, split,
           {_scale_feature_sql("log_price_zh")} AS x_price, {_scale_feature_sql("log_distance")} AS x_distance,
           {_scale_feature_sql("log_duration")} AS x_duration, {_scale_feature_sql("log_speed")} AS x_speed,
           {_scale_feature_sql("rush_hour")} AS x_rush, {_scale_feature_sql("is_weekend")} AS x_weekend,
           level_index, weekday_index
    FROM cells
    LEFT JOIN ({_build_vocabulary_sql("zone_hour", "level_index")}) USING (zone_hour)
    LEFT JOIN ({_build_vocabulary_sql("day_of_week", "weekday_index")}) USING (day_of_week)"""
