"""Parse raw lines of uploaded files into typed transactions, in batch or streaming queries.

Lines are parsed independently, so a file of any size is processed in parallel across all the
partitions that hold its lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrun.functions import csv_fields
from tallyrun.functions.money import compute_exact_revenue
from tallyrun.functions.plumbing import evaluate_once
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.schemas import (
    LONG,
    STRING,
    TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
    make_struct_type,
)

LINE_KEY = ("upload_id", "line_no")
PARSED_LINE_SCHEMA = StructType(
    [
        *make_struct_type(
            upload_id=LONG, line_no=LONG, line_text=STRING, status=STRING
        ),
        *TRANSACTION_SCHEMA,
    ]
)

OK = "ok"
BAD_FIELDS = "bad_fields"
BAD_NUMBER = "bad_number"


def is_data_line() -> Column:
    """Return whether a line is a non-empty line after the header, valid or not."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Return data lines with ``texts``, a struct of their eight fields, or null if malformed."""
    raw_fields = F.col("texts")
    unquoted_fields = F.struct(
        *(
            csv_fields.unquote_field(raw_fields[i]).alias(name)
            for i, name in enumerate(TRANSACTION_COLUMNS)
        )
    )
    return (
        ensure_parallelism(lines.filter(is_data_line()))
        .withColumn(
            "texts", evaluate_once(csv_fields.split_raw_fields(F.col("line_text")))
        )
        .withColumn(
            "texts",
            evaluate_once(
                F.when(F.size(raw_fields) == len(TRANSACTION_COLUMNS), unquoted_fields)
            ),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines, adding ``status`` and the transaction columns (null unless ``ok``).

    The status is ``bad_fields`` unless the line has exactly eight correctly quoted fields, and
    ``bad_number`` if a non-empty numeric field is not a plain number of its type. Empty fields
    are valid and parse as null.
    """
    return _parse_with_raw_fields(lines).drop("texts")


def parse_priced_lines(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, adding ``written``, the exact revenue of each complete line."""
    exact_revenue = compute_exact_revenue(F.col("texts.price"), F.col("texts.discount"))
    return (
        _parse_with_raw_fields(lines).withColumn("written", exact_revenue).drop("texts")
    )


def rejected_text() -> Column:
    """Return the raw text of a malformed line, or null for a valid one."""
    return F.when(F.col("status") != OK, F.col("line_text"))


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text and error status."""
    return parsed.filter(F.col("status") != OK).select(*LINE_KEY, "status", "line_text")


def _parse_with_raw_fields(lines: DataFrame) -> DataFrame:
    raw_fields = F.col("texts")
    values = F.col("values")
    numeric_types = {
        f.name: f.dataType for f in TRANSACTION_SCHEMA if f.dataType != STRING
    }
    typed_fields = [
        (
            csv_fields.parse_plain_number(raw_fields[name], numeric_types[name])
            if name in numeric_types
            else raw_fields[name]
        )
        for name in TRANSACTION_COLUMNS
    ]
    has_bad_number = reduce(
        or_,
        (
            raw_fields[name].isNotNull() & values[name].isNull()
            for name in numeric_types
        ),
    )
    status = (
        F.when(raw_fields.isNull(), BAD_FIELDS)
        .when(has_bad_number, BAD_NUMBER)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    return (
        with_raw_fields(lines)
        .withColumn(
            "values", evaluate_once(F.struct(*typed_fields).cast(TRANSACTION_SCHEMA))
        )
        .withColumn("status", evaluate_once(status))
        .select(
            *lines.columns,
            "status",
            *(F.when(is_ok, values[name]).alias(name) for name in TRANSACTION_COLUMNS),
            "texts",
        )
    )
