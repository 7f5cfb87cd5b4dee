"""Column expressions that normalise operator-typed values.

Everything here builds a native Spark ``Column``: no Python UDF, so each
expression stays inside whole-stage code generation and runs on the
executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsieve.functions.cols import as_col

# A plain decimal once spaces/tabs are trimmed and commas became points:
# optional sign, digits, optional fraction, optional exponent. Anchored with
# \z, the very end of the text: "$" would also accept a trailing newline.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Texts that mean "no value" once trimmed, compared in lower case.
BLANK_WORDS = ("", "nan", "none", "nat")

# Only spaces and tabs are trimmed, never other white space.
_EDGE_SPACE = " \t"


def trim_spaces(col) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(as_col(col), F.lit(_EDGE_SPACE))


def number(col) -> Column:
    """Parse typed text into a double, accepting a decimal comma.

    ``'17,45'`` gives 17.45, ``' 7 '`` gives 7 and ``'1e3'`` gives 1000.
    Anything that is not a plain decimal (``'abc'``, ``'nan'``, ``'1d'``,
    ``'18.2kg'``, ``'1,234.5'``) gives null, and so does an overflow: NaN
    and infinity never come out.
    """
    text = F.translate(trim_spaces(col), ",", ".")
    # The whole text if it is a plain decimal, else '' (which casts to null):
    # one regex pass and no branch, so the text is scanned once per row.
    parsed = F.regexp_extract(text, PLAIN_DECIMAL, 0).try_cast("double")
    # (x - x) + x is NaN exactly when x overflowed to an infinity.
    return F.nanvl((parsed - parsed) + parsed, F.lit(None).cast("double"))


def is_blank(col) -> Column:
    """True when a cell is missing: null, empty after trimming spaces and
    tabs, or one of the null words in any case. Never null itself."""
    c = as_col(col)
    return c.isNull() | F.lower(trim_spaces(c)).isin(*BLANK_WORDS)


def not_blank(col) -> Column:
    return ~is_blank(col)


def double_missing(col) -> Column:
    """True for a null or NaN double."""
    c = as_col(col)
    return c.isNull() | F.isnan(c)


def nan_to_null(col) -> Column:
    c = as_col(col)
    return F.when(~F.isnan(c), c)


def day_of(col) -> Column:
    """Calendar day of a naive timestamp, with no time-zone shift."""
    return F.to_date(as_col(col))


def two_digit_year_date(col) -> Column:
    """Read the first six characters as ``yyMMdd``.

    Years 69-99 are 1969-1999 and 00-68 are 2000-2068. Anything that is not
    a real date (or too short, or null) gives null.
    """
    head = F.substring(as_col(col), 1, 6)
    century = F.when(F.substring(head, 1, 2) >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    return F.when(head.rlike(r"^[0-9]{6}\z"), F.try_to_date(F.concat(century, head), "yyyyMMdd"))


def last_chars(col, n: int) -> Column:
    """Last ``n`` characters as stored (trailing spaces kept); the whole
    text when shorter."""
    c = as_col(col)
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))


def round_half_even(col, digits: int) -> Column:
    """Round to ``digits`` places by scaling, rounding to the nearest integer
    with ties to even and scaling back (``rint(x * 10^d) / 10^d``)."""
    scale = float(10**digits)
    return F.rint(as_col(col) * F.lit(scale)) / F.lit(scale)


def ratio_pct(numerator, denominator, digits: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded per row; null when either
    side is null or NaN, or the divisor is zero."""
    num, den = as_col(numerator), as_col(denominator)
    ok = ~double_missing(num) & ~double_missing(den) & (den != 0)
    return F.when(ok, round_half_even(num / den * F.lit(100.0), digits))


OPERATOR_PATTERN = r"operator\.[0-9]+"


def operator_name(col) -> Column:
    """First case-sensitive ``operator.<digits>`` inside a user name, else null."""
    found = F.regexp_extract(as_col(col), OPERATOR_PATTERN, 0)
    return F.when(found != F.lit(""), found)


def operator_label(col) -> Column:
    """``'Op '`` plus the digits of :func:`operator_name`, else null."""
    name = operator_name(col)
    return F.when(name.isNotNull(), F.concat(F.lit("Op "), F.substring_index(name, ".", -1)))


def exact_decimal(col, scale: int = 6, precision: int = 28) -> Column:
    """A double rounded to ``scale`` places as an exact decimal, so that sums
    and comparisons do not depend on the order rows are added in. A value
    too large for the decimal gives null rather than failing the job."""
    return as_col(col).try_cast(f"decimal({precision},{scale})")


def beyond_decimal(col) -> Column:
    """Sum of the values that are too large for :func:`exact_decimal`, null if
    there are none. Add it to the exact sum, so that no value is lost."""
    value = as_col(col)
    return F.sum(F.when(exact_decimal(value).isNull() & ~F.isnan(value), value))


def two_decimals(col) -> Column:
    """A number as text with two decimals, for messages."""
    return F.format_string("%.2f", as_col(col).cast("double"))


def differ(exact, beyond, declared, tolerance: str) -> Column:
    """Whether a total (its exact part and what lies beyond decimals) and a
    declared double differ by more than ``tolerance``: in exact arithmetic
    where both fit in it, else as doubles. Null if nothing is declared."""
    exact, beyond, declared = as_col(exact), as_col(beyond), as_col(declared)
    fits = beyond.isNull() & exact_decimal(declared).isNotNull()
    total = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(beyond, F.lit(0.0))
    exactly = F.abs(exact - exact_decimal(declared)) > F.lit(tolerance).cast("decimal(10,6)")
    return F.when(fits, exactly).when(~F.isnan(declared), F.abs(total - declared) > float(tolerance))
