"""Data quality checks for uploaded files: row count reconciliation and column type inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions import csv_fields
from tallyrun.schemas import TRANSACTION_COLUMNS
from tallyrun.uploads.lines import is_data_line, with_raw_fields

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
COLUMN_TYPES = ("int", "bigint", "double", "string")


def count_loaded_rows(lines: DataFrame) -> DataFrame:
    """Count data lines as ``loaded_rows`` for each upload with at least one line."""
    return lines.groupBy("upload_id").agg(
        F.count_if(is_data_line()).alias("loaded_rows")
    )


def check_row_counts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare declared and loaded row counts per upload to detect truncation or duplicates."""
    loaded_rows = F.coalesce("loaded_rows", F.lit(0))
    missing_rows = F.col("declared_rows") - loaded_rows
    status = (
        F.when(F.col("target_path").isNull(), "unlisted")
        .when(missing_rows.isNull(), "undeclared")
        .when(missing_rows > 0, "short")
        .when(missing_rows < 0, "long")
        .otherwise("ok")
    )
    return uploads.join(count_loaded_rows(lines), "upload_id", "full").select(
        "upload_id",
        "target_path",
        "declared_rows",
        loaded_rows.alias("loaded_rows"),
        missing_rows.alias("missing_rows"),
        status.alias("status"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each upload from its well-formed lines."""
    column_stats = []
    for name in TRANSACTION_COLUMNS:
        text = F.col("texts")[name]
        widest_index = F.coalesce(
            F.max(_narrowest_type_index(text)), F.lit(COLUMN_TYPES.index("string"))
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(list(COLUMN_TYPES))[widest_index].alias("inferred_type"),
                F.count(text).alias("filled_fields"),
            )
        )
    return (
        with_raw_fields(lines)
        .filter(F.col("texts").isNotNull())
        .groupBy("upload_id")
        .agg(F.array(*column_stats).alias("columns"))
        .select("upload_id", F.inline("columns"))
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the ``COLUMN_TYPES`` index of the narrowest type for ``text``; null for null input."""
    int_type, bigint_type, double_type, string_type = range(len(COLUMN_TYPES))
    fits_int = text.try_cast("long").between(-(2**31), 2**31 - 1)
    type_if_integer = (
        F.when(fits_int, int_type).when(~fits_int, bigint_type).otherwise(double_type)
    )
    return (
        F.when(csv_fields.is_integer(text), type_if_integer)
        .when(csv_fields.is_plain_number(text), double_type)
        .when(text.isNotNull(), string_type)
    )
