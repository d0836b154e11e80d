"""Read and write transactions and results as CSV, Parquet, ORC or JSON Lines."""

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyrun import schemas
from tallyrun.sources import files

# Use a header, double embedded quotes and preserve whitespace so that strings round-trip exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Columns required to build the revenue report.
REQUIRED_COLUMNS = ("price", "quantity", "discount", "category", "region")


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for a file format."""
    return CSV_OPTIONS if file_format == "csv" else {}


def read_files(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "csv",
) -> DataFrame:
    """Read files or directories with an explicit schema."""
    return spark.read.load(path, file_format, schema, **get_format_options(file_format))


def read_transactions(
    spark: SparkSession, path: str, file_format: str = "csv", infer_schema: bool = False
) -> DataFrame:
    """Read transactions from files. CSV values that cannot be parsed as their type become null.

    CSV columns are matched by header name, ignoring case and order. Unknown columns are dropped,
    and only ``REQUIRED_COLUMNS`` must be present. All files under a path must have the same header,
    with no duplicate names. With ``infer_schema``, all column names and types are inferred from
    the files, at the cost of an extra scan.
    """
    options = get_format_options(file_format)
    if infer_schema:
        return spark.read.load(path, file_format, inferSchema=True, **options)
    if file_format != "csv":
        return read_files(spark, path, schemas.TRANSACTION_SCHEMA, file_format)
    header = [name.lower() for name in _read_header(spark, path)]
    if missing_columns := [name for name in REQUIRED_COLUMNS if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_columns)}.")
    if len(set(header)) < len(header):
        raise ValueError(f"The header of {path} has a name twice.")
    types = {field.name: field.dataType for field in schemas.TRANSACTION_SCHEMA}
    schema = StructType(
        [StructField(name, types.get(name, schemas.STRING)) for name in header]
    )
    raw_df = spark.read.load(path, file_format, schema, enforceSchema=False, **options)
    return raw_df.select(*(name for name in types if name in header))


def write_files(
    df: DataFrame, output_dir: str, name: str, file_format: str = "csv"
) -> str:
    """Write ``df`` to ``output_dir/name``, overwriting existing output, and return the path."""
    path = f"{output_dir}/{name}"
    df.write.save(path, file_format, "overwrite", **get_format_options(file_format))
    return path


def write_once(
    spark: SparkSession, output_dir: str, writer_factory: Callable[[], DataFrameWriter]
) -> str:
    """Write Parquet under ``output_dir`` unless a previous write completed, and return its path.

    Each attempt uses its own subdirectory, so partial output is neither read nor deleted.
    """
    marker_path = f"{output_dir}/_complete"
    if not files.exists(spark, marker_path):
        attempt = f"attempt-{len(files.list_names(spark, output_dir))}"
        writer_factory().parquet(f"{output_dir}/{attempt}")
        files.write_text(spark, marker_path, attempt)
    return f"{output_dir}/{files.read_text(spark, marker_path)}"


def to_single_sorted_partition(
    summary_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Repartition and sort a summary so that it is written as a single sorted file.

    Avoids ``coalesce(1)``, which would also reduce the upstream stage to a single task.
    """
    return summary_df.repartition(1).sortWithinPartitions(*order_by)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Parse the first non-empty line found under ``path`` as a CSV header."""
    return next(csv.reader(spark.read.text(path).filter("value <> ''").first() or [""]))
