"""Comparison and formatting of floating-point results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so results within this tolerance are treated as equal.
TIE_DECIMALS = 6
TOLERANCE = 1e-6

# Durations are recorded in seconds to this many decimals.
DURATION_DECIMALS = 3

# Digits with an optional minus sign and an optional fractional part.
PLAIN_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

# Bins per factor of e. Each is about 1.5 percent wide, and 91,000 bins cover the full range of doubles.
_BINS_PER_LOG_UNIT = 64

# Enough decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def round_for_ranking(value: Column | str) -> Column:
    """Round ``value`` so floating-point error doesn't affect rank order."""
    return F.round(value, TIE_DECIMALS)


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def format_plain_decimal(value: Column) -> Column:
    """Format a finite double at full precision, with no exponent, trailing zeros or trailing decimal point."""
    text = value.cast("string")
    return (
        F.when(
            text.contains("E"),
            F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT)),
        )
        .when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .otherwise(text)
    )


def log_bin(value: Column) -> Column:
    """Return the log-scale histogram bin of any number. Bins increase with the value and need no data scan."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
