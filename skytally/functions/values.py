"""Parse the feed's string fields: missing-value markers, numbers and the on-ground flag.

None of these expressions raise on invalid input, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sentinel strings that the source uses for missing values. Matching is exact: "n/a" and " " are real values.
MISSING_MARKERS = ("N/A", "NaN", "")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so it is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return F.explode(F.array(expr))


def is_present(text: ColumnOrName) -> Column:
    """Return true unless the string is null or a missing-value marker. On stored columns, this pushes down to Parquet."""
    return ~as_column(text).isin(*MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    return F.when(is_present(text), as_column(text))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    # Infinity times zero is NaN. Unlike a `when`, this form lets Spark evaluate `number` just once.
    return F.nanvl(number + number * 0.0, F.lit(None))


def to_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, allowing NaN and infinity. Unlike a cast, reject Java's 12f and 0x1p3."""
    return F.when(
        ~as_column(text).rlike("[dDfFxX]"), as_column(text).try_cast("double")
    )


def to_finite_double(text: ColumnOrName) -> Column:
    """Parse a string as a double, or return null if it is not a finite decimal number."""
    return finite_or_null(to_double(text))


def to_integer(text: ColumnOrName) -> Column:
    """Parse a string as an int, or return null if it is not a 32-bit integer."""
    return as_column(text).try_cast("int")


def is_airborne(on_ground: ColumnOrName = "on_ground") -> Column:
    """Return true if the on-ground flag parses as 0, false for any other integer, and null if it cannot be parsed."""
    return to_integer(on_ground) == 0
