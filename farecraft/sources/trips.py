"""Read trip files with differing schemas and normalize them to a common schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType, TimestampType

from farecraft.sources.layouts import Scan, scan_by_schema

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trip record columns and their target data types.
TRIP_TYPES = {
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "payment_type": "int",
    "passenger_count": "double",
    "ratecodeid": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIP_COLUMNS = list(TRIP_TYPES)
TRIP_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TRIP_TYPES.items())
REQUIRED_COLUMNS = [
    PICKUP,
    DROPOFF,
    "pulocationid",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

# Column holding the raw source row as JSON, including values that normalization sets to null.
SOURCE_RECORD = "source_record"

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Column metadata that distinguishes a payment type missing from every source from a null value.
# It is persisted in Parquet, so the panel job can read it from the cleaned trips table.
_NOT_RECORDED = {"recorded": False}


class MissingColumnError(ValueError):
    """Raised when a trip source is missing a required column."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cast_timestamp_sql(column: str, source_type: DataType) -> str:
    if isinstance(source_type, StringType):
        trimmed = f"trim({column})"
        is_valid = f"{trimmed} RLIKE r'{_TIMESTAMP_PATTERN}' AND NOT startswith({trimmed}, '0000')"
        return f"if({is_valid}, try_cast({trimmed} AS timestamp_ntz), NULL)"
    if isinstance(source_type, TimestampType):
        # Convert using UTC; a plain cast would apply the session time zone.
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    return f"CAST({column} AS timestamp_ntz)"


def _cast_numeric_sql(column: str, source_type: DataType, target_type: str) -> str:
    cast_expr = f"try_cast({column} AS {target_type})"
    if target_type == "double":
        return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    if isinstance(source_type, FractionalType):
        return (
            f"if({cast_expr} = {column} AND {column} < pow(2, 63), {cast_expr}, NULL)"
        )
    return cast_expr


def _build_cast_expressions(
    df: DataFrame, source: str, columns: Sequence[str]
) -> dict[str, str]:
    """Build a SQL cast for each requested trip column. Raise if a required one is missing."""
    fields = {field.name.lower(): field for field in df.schema}
    missing = [
        name for name in REQUIRED_COLUMNS if name in columns and name not in fields
    ]
    if missing:
        raise MissingColumnError(f"{source} lacks required column {', '.join(missing)}")

    def build_cast(name: str, target_type: str) -> str:
        if name not in fields:
            return f"CAST(NULL AS {target_type})"
        column = _quote_identifier(fields[name].name)
        source_type = fields[name].dataType
        if target_type == "timestamp_ntz":
            return _cast_timestamp_sql(column, source_type)
        return _cast_numeric_sql(column, source_type, target_type)

    return {name: f"{build_cast(name, TRIP_TYPES[name])} AS {name}" for name in columns}


def normalize_types(
    df: DataFrame, source: str = "input", keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a batch or streaming DataFrame to the trip schema and append the ``keep`` columns.

    Columns are matched by name, case-insensitively. Missing optional columns, non-finite numbers,
    numbers that do not fit an integer column and timestamp strings that do not match
    ``yyyy-MM-dd HH:mm:ss`` all become null.
    """
    cast_exprs = _build_cast_expressions(df, source, TRIP_COLUMNS)
    timestamp_exprs = [cast_exprs.pop(PICKUP), cast_exprs.pop(DROPOFF)]
    if any(
        name.lower() in (PICKUP, DROPOFF) and dtype == "string"
        for name, dtype in df.dtypes
    ):
        # Wrap in a generator so strings are parsed once rather than in every timestamp filter.
        timestamp_exprs = [f"inline(array(struct({', '.join(timestamp_exprs)})))"]
    trips = df.selectExpr(
        *timestamp_exprs, *cast_exprs.values(), *map(_quote_identifier, keep)
    )
    return (
        trips
        if has_payment_type(df)
        else trips.withMetadata("payment_type", _NOT_RECORDED)
    )


def has_payment_type(trips: DataFrame) -> bool:
    """Return whether the schema indicates that any source provides ``payment_type``."""
    return any(
        field.name.lower() == "payment_type" and field.metadata != _NOT_RECORDED
        for field in trips.schema
    )


def union_trips(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union normalized trips by name, keeping duplicates and filling missing columns with null."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    any_has_payment_type = any(map(has_payment_type, dfs))
    return union_df.withMetadata(
        "payment_type", {} if any_has_payment_type else _NOT_RECORDED
    )


def _with_source_record(df: DataFrame) -> DataFrame:
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return df.withColumn(SOURCE_RECORD, F.to_json(F.struct("*"), options))


def _normalize_scan(
    scan: Scan, extra_cols: Sequence[str], keep_record: bool
) -> DataFrame:
    """Normalize one scan and append any ``extra_cols`` it contains, matched case-insensitively."""
    available = {
        name.lower(): name
        for name in scan.rows.columns
        if name.lower() not in TRIP_TYPES
    }
    renames = {
        available[name.lower()]: name
        for name in extra_cols
        if name.lower() in available
    }
    df = _with_source_record(scan.rows) if keep_record else scan.rows
    keep = [*renames, SOURCE_RECORD] if keep_record else list(renames)
    return normalize_types(df, scan.source, keep).withColumnsRenamed(renames)


def scan_tolerant(
    spark: SparkSession, path: str, keep_extras: bool = False
) -> DataFrame:
    """Read trips from a Parquet file, directory or glob, validating each file's columns first.

    With ``keep_extras``, append all non-trip columns from any file, plus ``SOURCE_RECORD``.
    """
    return union_trips(
        [
            _normalize_scan(
                scan, scan.rows.columns if keep_extras else (), keep_record=keep_extras
            )
            for scan in scan_by_schema(spark, [path])
        ]
    )


def union_files(
    spark: SparkSession,
    paths: Sequence[str],
    keep: Sequence[str] = (),
    keep_record: bool = False,
) -> DataFrame:
    """Read trip files, directories and globs into a single DataFrame.

    The ``keep`` columns are appended (null for files without them), plus ``SOURCE_RECORD`` if
    ``keep_record`` is set. Every file is checked for required columns before any data is read.
    Files with the same schema share a scan, so plan size scales with the number of distinct
    schemas rather than the number of files.
    """
    if not paths:
        raise ValueError("no trip files given")
    trips = union_trips(
        [
            _normalize_scan(scan, keep, keep_record)
            for scan in scan_by_schema(spark, paths)
        ]
    )
    if missing := [name for name in keep if name not in trips.columns]:
        raise MissingColumnError(f"no file has the column {', '.join(missing)}")
    column_order = dict.fromkeys([*TRIP_COLUMNS, *keep, *trips.columns])
    return trips.select(*map(_quote_identifier, column_order))


def scan_columns(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read only ``columns`` from trip files, directories and globs, in order, with lowercase names.

    Trip columns are normalized; other columns pass through unchanged. A column missing from a file
    is null for that file's rows. A missing required column raises before any data is read.
    """
    if not paths or not columns:
        raise ValueError("give at least one trip file and one column")
    names = list(dict.fromkeys(name.lower() for name in columns))

    def select_columns(scan: Scan) -> DataFrame:
        cast_exprs = _build_cast_expressions(
            scan.rows, scan.source, [name for name in names if name in TRIP_TYPES]
        )
        source_cols = {
            name.lower(): _quote_identifier(name) for name in scan.rows.columns
        }
        return scan.rows.selectExpr(
            *(
                cast_exprs.get(
                    name,
                    f"{source_cols.get(name, 'NULL')} AS {_quote_identifier(name)}",
                )
                for name in names
            )
        )

    return reduce(DataFrame.union, map(select_columns, scan_by_schema(spark, paths)))
