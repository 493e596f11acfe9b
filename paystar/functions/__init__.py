"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from paystar.functions.dates import month_start, months_between_months, year_range, in_year
from paystar.functions.raw import (
    cast_code, cast_id, has_id, parse_amount, parse_date, raw_field_errors, typed_payment_columns,
)
from paystar.functions.text import normalize_name, normalize_tax_id, unmasked_tax_id

__all__ = [
    "month_start", "months_between_months", "year_range", "in_year",
    "cast_code", "cast_id", "has_id", "parse_amount", "parse_date", "raw_field_errors",
    "typed_payment_columns", "normalize_name", "normalize_tax_id", "unmasked_tax_id",
]
