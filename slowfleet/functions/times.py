"""Conversions for UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LAST_SECOND_OF_9999 = 253_402_300_799


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp. Return null for values after the year 9999."""
    return F.when(
        seconds <= _LAST_SECOND_OF_9999,
        F.expr(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND"),
    )
