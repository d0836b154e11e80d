"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``timestampdiff`` and ``date_trunc`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. Interval arithmetic avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def add_micros(timestamp: Column, micros: Column) -> Column:
    """Add a number of microseconds to ``timestamp``."""
    return timestamp + F.expr(_MICROSECOND) * micros


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    epoch_micros = micros_between(F.expr(_EPOCH), timestamp)
    period_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the tumbling window of length ``seconds`` containing ``timestamp``."""
    return add_micros(
        F.expr(_EPOCH),
        period_number(timestamp, seconds) * (seconds * MICROS_PER_SECOND),
    )
