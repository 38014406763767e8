"""Write CSV exports for spreadsheets and dashboards, and read them back unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farecraft.sources.files import publish_single_part_file, staging_folder

# RFC 4180 quoting with a header. By default Spark escapes with backslashes and trims whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``, preserving any sort order across part files."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def export_csv_file(
    df: DataFrame, directory: str, name: str, order_by: Sequence[str] = ()
) -> None:
    """Overwrite the CSV file ``directory/name``. One task writes it, so ``df`` must stay small."""
    coalesced_df = df.coalesce(1)
    with staging_folder(df.sparkSession, directory) as staging_dir:
        export_csv(
            coalesced_df.sortWithinPartitions(*order_by) if order_by else coalesced_df,
            staging_dir,
        )
        publish_single_part_file(df.sparkSession, staging_dir, f"{directory}/{name}")


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read a CSV export with the given schema, failing on a mismatched header or malformed row.

    Set ``line_breaks`` if fields may contain newlines; each part file is then read by one task.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=line_breaks,
        # Unquoted empty fields map to this sentinel and become null; "" stays an empty string.
        nullValue="\N{SYMBOL FOR NULL}",
    )
