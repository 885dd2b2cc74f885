"""Built-in column expressions: code cleaning, number parsing, display texts, UTC times."""

from loadrecon.functions.text import (
    clean_code,
    csv_field,
    format_integer,
    format_percent,
    format_quantity,
    format_signed,
    html_escape,
    is_number_text,
    parse_quantity,
    strip_leading_zeros,
    strip_ws,
)
from loadrecon.functions.timefmt import utc_date, utc_iso, utc_stamp, whole_units_between

__all__ = [
    "clean_code",
    "csv_field",
    "format_integer",
    "format_percent",
    "format_quantity",
    "format_signed",
    "html_escape",
    "is_number_text",
    "parse_quantity",
    "strip_leading_zeros",
    "strip_ws",
    "utc_date",
    "utc_iso",
    "utc_stamp",
    "whole_units_between",
]
