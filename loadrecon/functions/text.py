"""Column expressions for cleaning and displaying values.

Every helper returns a built-in Spark expression, so it runs inside
whole-stage codegen on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadrecon.schema import QTY_TYPE

# The characters that Python's str.strip removes: all Unicode white space plus
# the separator controls U+001C..U+001F (none lies above U+3000).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Decimal number: optional sign, digits with at most one dot, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; plain trim() only removes spaces."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def clean_code(c: Column | str) -> Column:
    """Make an item code comparable across the two exports.

    Strips white space; null, empty, 'nan' and 'none' in any case become '';
    digits followed by a dot and only zeros lose that suffix ('67284.0' ->
    '67284'). Anything else is kept as stripped. Never null; idempotent.
    """
    s = strip_ws(c)
    return (
        F.when(s.isNull() | (s == "") | F.lower(s).isin("nan", "none"), F.lit(""))
        .when(s.contains("."), F.regexp_replace(s, r"(?U)^(\d+)\.0+$", "$1"))
        .otherwise(s)
    )


def strip_leading_zeros(c: Column | str) -> Column:
    """Drop leading zeros of an all-digit code, keeping at least one digit."""
    c = col_of(c)
    return F.when(c.rlike(r"(?U)^\d+$"), F.regexp_replace(c, r"^0+(?=.)", "")).otherwise(c)


def is_number_text(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number (no locale, no inf/NaN)."""
    return F.coalesce(strip_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_quantity(c: Column | str) -> Column:
    """Read a quantity as DECIMAL(28,6); unreadable or missing text counts as 0."""
    s = strip_ws(c)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast(QTY_TYPE))
    return F.coalesce(value, F.lit(0).cast(QTY_TYPE))


def format_quantity(c: Column | str) -> Column:
    """Display a quantity: comma thousands, at most two decimals, no trailing zeros.

    Rounds the exact binary value of the double (2.675 shows '2.67').
    """
    return _fmt(col_of(c).cast("double"), "#,##0.##")


def _fmt(c: Column, pattern: str) -> Column:
    # F.format_number only takes a digit count; the pattern form is SQL-only.
    return F.call_function("format_number", c, F.lit(pattern))


def format_integer(c: Column | str) -> Column:
    """Integer with comma thousands separators ('1,200', '-2', '0')."""
    return _fmt(col_of(c), "#,##0")


def format_signed(c: Column | str) -> Column:
    """Integer with thousands separators and '+' before positive values only."""
    c = col_of(c)
    return F.when(c > 0, F.concat(F.lit("+"), format_integer(c))).otherwise(format_integer(c))


def format_percent(ratio: Column | str) -> Column:
    """ratio x 100 with one decimal and comma thousands separators, no '%'."""
    return _fmt(col_of(ratio).cast("double") * F.lit(100.0), "#,##0.0")


def html_escape(c: Column | str) -> Column:
    """Escape text for HTML: '&' first, then '<', '>', '"' and "'"."""
    c = col_of(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def csv_field(c: Column | str) -> Column:
    """Quote a text field for comma-separated output when it holds a comma, quote or line break."""
    c = F.coalesce(col_of(c).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)
