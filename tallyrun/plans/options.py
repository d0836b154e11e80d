"""Execution options for the report job. They affect performance, never results."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import nested_literal
from tallyrun.session import MIB
from tallyrun.sources.tables import collect_config_rows, read_table

BROADCAST_LIMIT_BYTES = 20 * MIB


def to_cli_flag(option_name: str) -> str:
    """Convert an option name to its CLI flag."""
    return f"--{option_name.replace('_', '-')}"


def _option_field(default: bool | int, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class ExecutionOptions:
    """Execution options for a single report run. All are disabled by default."""

    cache: bool = _option_field(False, "hold the filtered rows for the later steps")
    cache_prefilter: bool = _option_field(
        False, "hold the rows before the filter, which are more"
    )
    broadcast: bool = _option_field(
        False, "send the category table to every executor if it is small"
    )
    repartition: int = _option_field(
        0, "spread the filtered rows evenly over N partitions"
    )
    coalesce: int = _option_field(
        0, "merge them into at most N partitions, unless repartition is on"
    )
    aqe: bool = _option_field(
        False, "let adaptive execution resize shuffles while the run goes on"
    )

    def check(self) -> None:
        """Raise ``ValueError`` if the options conflict."""
        if self.repartition > 0 and self.aqe:
            raise ValueError(
                "repartition and aqe both set the partition count; choose one."
            )

    def active(self) -> dict[str, bool | int]:
        """Return the enabled options and their values."""
        return {name: value for name, value in asdict(self).items() if value > 0}

    def flags(self) -> str:
        """Format the enabled options as CLI flags."""
        return " ".join(
            to_cli_flag(name) if value is True else f"{to_cli_flag(name)} {value}"
            for name, value in self.active().items()
        )

    def session_settings(self) -> dict[str, str]:
        """Return Spark configs that disable AQE and automatic broadcast joins unless requested."""
        aqe_enabled = str(self.aqe).lower()
        return {
            "spark.sql.adaptive.enabled": aqe_enabled,
            "spark.sql.adaptive.coalescePartitions.enabled": aqe_enabled,
            "spark.sql.autoBroadcastJoinThreshold": str(
                BROADCAST_LIMIT_BYTES if self.broadcast else -1
            ),
        }

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition or coalesce ``df`` as configured."""
        if self.repartition > 0:
            return df.repartition(self.repartition)
        return df.coalesce(self.coalesce) if self.coalesce > 0 else df


class Variant(NamedTuple):
    """A named set of execution options with its position in the run and display order."""

    name: str
    order: int
    options: ExecutionOptions


BASELINE = "baseline"

# The twelve standard variants, in run order.
_STANDARD_OPTIONS = {
    BASELINE: ExecutionOptions(),
    "cache": ExecutionOptions(cache=True),
    "cache_prefilter": ExecutionOptions(cache_prefilter=True),
    "broadcast": ExecutionOptions(broadcast=True),
    "repartition": ExecutionOptions(repartition=8),
    "coalesce": ExecutionOptions(coalesce=4),
    "aqe": ExecutionOptions(aqe=True),
    "cache_broadcast": ExecutionOptions(cache=True, broadcast=True),
    "cache_coalesce": ExecutionOptions(cache=True, coalesce=4),
    "all_repart": ExecutionOptions(cache=True, broadcast=True, repartition=8),
    "all_coalesce": ExecutionOptions(cache=True, broadcast=True, coalesce=4),
    "all_aqe": ExecutionOptions(cache=True, broadcast=True, aqe=True),
}
STANDARD_VARIANTS = tuple(
    Variant(name, order, options)
    for order, (name, options) in enumerate(_STANDARD_OPTIONS.items())
)


def read_variants(spark: SparkSession, data_dir: str) -> list[Variant]:
    """Read the variants from the ``run_variants`` table in ``data_dir``, in run order."""
    rows = collect_config_rows(read_table(spark, data_dir, "run_variants"), "variants")
    return [
        Variant(
            row.variant_name, row.variant_ord, ExecutionOptions(**row.opts.asDict())
        )
        for row in sorted(rows, key=lambda row: row.variant_ord)
    ]


def variant_names(variants: Sequence[Variant]) -> list[str]:
    """Return the variant names, preserving order."""
    return [variant.name for variant in variants]


def variant_order(variants: Sequence[Variant]) -> Column:
    """Map the ``variant`` column to its run order, or null for an unplanned variant."""
    order_map = nested_literal(
        {variant.name: variant.order for variant in variants}, "map<string,int>"
    )
    return order_map[F.col("variant")]
