"""Input tables, each stored as a ``NAME.parquet`` file or directory in a data directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyrun import schemas
from tallyrun.functions.plumbing import nested_literal

MAX_CONFIG_ROWS = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a literal DataFrame that the optimizer knows is small, unlike ``createDataFrame``."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(nested_literal(records, ArrayType(schema)))
    )


def collect_config_rows(
    config_df: DataFrame, description: str, limit: int = MAX_CONFIG_ROWS
) -> list[Row]:
    """Collect a job config table, such as its variants. Raise if it exceeds ``limit`` rows."""
    rows = config_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows
