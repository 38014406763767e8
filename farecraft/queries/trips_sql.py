"""DuckDB SQL for the queries in ``trips``, kept simple and intended for small datasets."""

REQUIRED_COLUMNS_SQL = """tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, trip_distance,
    fare_amount, total_amount"""


def _finite_or_null_sql(*columns: str) -> str:
    return ", ".join(
        f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in columns
    )


def _build_normalized_trips_sql(table: str) -> str:
    return f"""
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           {_finite_or_null_sql("trip_distance", "fare_amount", "total_amount")},
           try_cast(payment_type AS INTEGER) AS payment_type,
           {_finite_or_null_sql("passenger_count", "ratecodeid", "tip_amount", "tolls_amount")},
           {_finite_or_null_sql("congestion_surcharge", "airport_fee")}
    FROM {table}"""


def _parse_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime(trim({column}, ' '), '%Y-%m-%d %H:%M:%S')"
    round_trip_check = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = trim({column}, ' ')"
    return f"if({round_trip_check} AND year({parsed}) > 0, {parsed}, NULL) AS {column}"


def build_quantile_sql(values: str, p: float | str) -> str:
    """Build a SQL expression for the linearly interpolated quantile of a sorted list."""
    position = f"(({p})::DOUBLE * (len({values}) - 1))"
    lower, upper = (
        f"{values}[{func}({position})::BIGINT + 1]" for func in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def build_checked_trips_sql(trips_sql: str) -> str:
    """Build SQL that adds derived columns and the first failed validation rule to each trip."""
    return f"""
    SELECT *,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60
               AS trip_duration_min,
           date_trunc('hour', pickup_datetime) AS pickup_hour,
           hour(pickup_datetime)::INTEGER AS hour,
           (isodow(pickup_datetime) - 1)::INTEGER AS day_of_week,
           (day_of_week >= 5)::INTEGER AS is_weekend,
           (hour IN (7, 8, 9, 16, 17, 18))::INTEGER AS rush_hour,
           fare_amount / trip_distance AS fare_per_mile,
           CASE WHEN (pickup_datetime >= '2023-01-01' AND pickup_datetime < '2023-04-01')
                     IS NOT TRUE THEN 'period'
                WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare'
                WHEN (total_amount > 0) IS NOT TRUE THEN 'total'
                WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
                WHEN (trip_duration_min BETWEEN 1 AND 180) IS NOT TRUE THEN 'duration'
                WHEN pulocationid IS NULL THEN 'zone'
                WHEN trip_distance < 0.5 THEN 'min_distance' END AS broken_rule
    FROM ({trips_sql})"""


def build_valid_trips_sql(trips_sql: str) -> str:
    """Build SQL that selects the trips passing all validation rules."""
    return f"""
    SELECT * EXCLUDE (broken_rule) FROM ({build_checked_trips_sql(trips_sql)}) WHERE broken_rule IS NULL"""


def build_trim_bounds_sql(valid_sql: str) -> str:
    """Build SQL that returns a single row with the trim bounds ``p01`` and ``p99``."""
    return f"""
    SELECT {build_quantile_sql("prices", 0.01)} AS p01, {build_quantile_sql("prices", 0.99)} AS p99
    FROM (SELECT list(fare_per_mile ORDER BY fare_per_mile) AS prices FROM ({valid_sql}))"""


def build_trimmed_trips_sql(valid_sql: str, bounds_sql: str | None = None) -> str:
    """Build SQL that filters valid trips to the given bounds, by default their own p01 and p99."""
    return f"""
    WITH valid AS ({valid_sql}), bounds AS ({bounds_sql or build_trim_bounds_sql("FROM valid")})
    SELECT * FROM valid
    WHERE fare_per_mile BETWEEN (SELECT p01 FROM bounds) AND (SELECT p99 FROM bounds)"""


RAW_TRIPS = _build_normalized_trips_sql("raw_trips")
RAW_TRIPS_BY_FILE = RAW_TRIPS.replace("SELECT", "SELECT file_month,")
LATE_TRIPS = _build_normalized_trips_sql(
    "(SELECT *, NULL AS airport_fee FROM late_trips)"
)
LEGACY_TRIPS = _build_normalized_trips_sql(f"""(
    SELECT * REPLACE ({_parse_timestamp_sql("tpep_pickup_datetime")}, {_parse_timestamp_sql("tpep_dropoff_datetime")}),
           NULL AS payment_type, NULL AS ratecodeid, NULL AS tip_amount,
           NULL AS congestion_surcharge, NULL AS airport_fee
    FROM legacy_trips)""")

CHECKED_TRIPS = build_checked_trips_sql(RAW_TRIPS_BY_FILE)
VALID_TRIPS = build_valid_trips_sql(RAW_TRIPS)
TRIM_BOUNDS = build_trim_bounds_sql(VALID_TRIPS)
CLEAN_TRIPS = build_trimmed_trips_sql(VALID_TRIPS)

UNION_TRIP_FILES = f"""
    SELECT 'raw_trips' AS source, * FROM ({RAW_TRIPS})
    UNION ALL SELECT 'late_trips', * FROM ({LATE_TRIPS})
    UNION ALL SELECT 'legacy_trips', * FROM ({LEGACY_TRIPS})"""

QUALITY_FUNNEL = f"""
    WITH checked AS ({CHECKED_TRIPS})
    SELECT 'rows_original' AS metric, count(*) AS value FROM checked
    UNION ALL SELECT 'rows_after_base_rules', count(*) FROM checked
              WHERE broken_rule IS NULL OR broken_rule = 'min_distance'
    UNION ALL SELECT 'rows_after_min_dist', count(*) FROM checked WHERE broken_rule IS NULL
    UNION ALL SELECT 'rows_after_fpmile_clip', count(*) FROM ({CLEAN_TRIPS})"""

PRICE_TRIM_BOUNDS = f"""
    WITH valid AS ({VALID_TRIPS})
    SELECT (SELECT count(*) FROM valid) AS valid_trips, p01, p99,
           (SELECT count(*) FROM valid WHERE fare_per_mile < p01) AS trips_below,
           (SELECT count(*) FROM valid WHERE fare_per_mile > p99) AS trips_above
    FROM ({TRIM_BOUNDS})"""

QUARANTINE_TRIPS = f"""
    WITH bounds AS ({TRIM_BOUNDS}),
    checked AS (
        SELECT {REQUIRED_COLUMNS_SQL}, file_month,
               CASE WHEN broken_rule IS NOT NULL THEN broken_rule
                    WHEN fare_per_mile < (SELECT p01 FROM bounds) THEN 'price_low'
                    WHEN fare_per_mile > (SELECT p99 FROM bounds) THEN 'price_high' END AS reason
        FROM ({CHECKED_TRIPS}))
    SELECT * FROM checked WHERE reason IS NOT NULL"""

TRIM_SENSITIVITY = f"""
    WITH valid AS ({VALID_TRIPS}),
    bases AS (
        SELECT 'all' AS basis, list(fare_per_mile ORDER BY fare_per_mile) AS prices FROM valid
        UNION ALL
        SELECT 'before_march', list(fare_per_mile ORDER BY fare_per_mile) FROM valid
        WHERE pickup_datetime < '2023-03-01'),
    variants AS (
        SELECT basis, tail_permille,
               {build_quantile_sql("prices", "tail_permille / 1000")} AS price_lo,
               {build_quantile_sql("prices", "(1000 - tail_permille) / 1000")} AS price_hi
        FROM (SELECT *, unnest([0, 5, 10, 25, 50]) AS tail_permille FROM bases)),
    cells AS (
        SELECT variants.*, count(fare_per_mile) AS trips, sum(fare_per_mile) AS price_sum
        FROM variants LEFT JOIN valid ON fare_per_mile BETWEEN price_lo AND price_hi
        GROUP BY basis, tail_permille, price_lo, price_hi, pickup_hour, pulocationid)
    SELECT basis, tail_permille, price_lo, price_hi, sum(trips)::BIGINT AS kept_trips,
           sum(price_sum) / sum(trips) AS avg_fare_per_mile,
           count(*) FILTER (trips > 0) AS cells, count(*) FILTER (trips >= 10) AS cells_of_ten
    FROM cells GROUP BY ALL"""

DESCRIBE_TRIP_COLUMNS = f"""
    SELECT file_month, column_name, count(*) - count(x) AS n_missing, count(x) AS n_present,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS maximum
    FROM ({RAW_TRIPS_BY_FILE}) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        trip_distance, fare_amount, total_amount, passenger_count, tip_amount, tolls_amount,
        congestion_surcharge, airport_fee))
    GROUP BY ALL"""

UNKNOWN_ZONE_AUDIT = """
    WITH ends AS (
        SELECT pulocationid AS locationid, true AS pickup FROM raw_trips
        UNION ALL SELECT dolocationid, false FROM raw_trips),
    used AS (
        SELECT locationid, count(*) FILTER (pickup) AS pickups,
               count(*) FILTER (NOT pickup) AS dropoffs
        FROM ends WHERE locationid IS NOT NULL GROUP BY ALL),
    flagged AS (
        SELECT locationid,
               (EXISTS (FROM zone_lookup z WHERE z.locationid = used.locationid))::INTEGER
                   AS in_lookup,
               (EXISTS (FROM zone_shapes s WHERE s.locationid = used.locationid
                                             AND outline IS NOT NULL))::INTEGER AS has_outline,
               pickups, dropoffs
        FROM used)
    SELECT * FROM flagged WHERE in_lookup = 0 OR has_outline = 0"""

REPEATED_TRIP_AUDIT = f"""
    WITH trips AS (SELECT *, count(*) AS copies FROM ({CLEAN_TRIPS}) GROUP BY ALL),
    cells AS (
        SELECT pickup_hour, pulocationid, sum(copies) AS n, count(*) AS d, max(copies) AS most
        FROM trips GROUP BY ALL)
    SELECT pulocationid, sum(n)::BIGINT AS trips, sum(d)::BIGINT AS distinct_trips,
           max(most) AS max_copies,
           count(*) FILTER (n >= 10 AND d < 10) AS cells_lifted_to_10,
           count(*) FILTER (n >= 20 AND d < 20) AS cells_lifted_to_20
    FROM cells GROUP BY ALL"""

_AMOUNT_COLUMNS_SQL = _finite_or_null_sql(
    "trip_distance", "fare_amount", "total_amount"
)
_METER_COLUMNS_SQL = f"""tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, {_AMOUNT_COLUMNS_SQL},
    try_cast(payment_type AS INTEGER) AS payment_type"""

SCAN_CHOSEN_COLUMNS = f"""
    SELECT source, file_month, received_at, {REQUIRED_COLUMNS_SQL}, payment_type, store_and_fwd_flag,
           driver_remark
    FROM (
        SELECT 'raw_trips' AS source, {_METER_COLUMNS_SQL}, file_month, store_and_fwd_flag FROM raw_trips
        UNION ALL BY NAME
        SELECT 'late_trips' AS source, {_METER_COLUMNS_SQL}, received_at FROM late_trips
        UNION ALL BY NAME
        SELECT 'legacy_trips' AS source, {_parse_timestamp_sql("tpep_pickup_datetime")},
               {_parse_timestamp_sql("tpep_dropoff_datetime")}, pulocationid, {_AMOUNT_COLUMNS_SQL}, driver_remark
        FROM legacy_trips)"""
