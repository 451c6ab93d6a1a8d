"""Time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.values import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|\+00:00)?$"


def floor_to(seconds: ColumnOrName, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`, as a bigint."""
    seconds = as_column(seconds).cast("long")
    return seconds - F.pmod(seconds, F.lit(step))


def ceil_to(seconds: ColumnOrName, step: int) -> Column:
    """Round `seconds` up to a multiple of `step`, as a bigint."""
    return floor_to(as_column(seconds).cast("long") + (step - 1), step)


def hour_partition_columns(epoch_seconds: ColumnOrName) -> dict[str, Column]:
    """Derive the `year`, `month`, `day` and `hour` partition columns from epoch seconds, for `withColumns`."""
    seconds = as_column(epoch_seconds)
    date = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour,
    }


def format_iso(timestamp: ColumnOrName) -> Column:
    """A timestamp as text like 2025-01-02T04:00:03.050000, without the fraction when that is zero."""
    micros = F.unix_micros(timestamp)
    utc_text = F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.translate(F.substring_index(utc_text, ".", 1), " ", "T"),
        F.when(fraction == 0, "").otherwise(F.format_string(".%06d", fraction)),
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC timestamp with optional fractional seconds. Return null for any other input."""
    return F.concat(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
