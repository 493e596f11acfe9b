"""Typing and validating raw text fields of a payment file.

The rules follow the load: dates are year-month-day with optional zero
padding, codes and ids are plain digits (leading zeros ignored, spaces not
trimmed), amounts use a decimal comma and round half away from zero to two
places.  ``raw_field_errors`` reports the same rules that ``typed_payment_columns``
enforces by failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.schema import MONEY

DATE_PATTERN = "yyyy-M-d"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

INT_MAX = 2_147_483_647
LONG_MAX_TEXT = "9223372036854775807"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_id(col: str | Column = "beneficiary_id") -> Column:
    """A raw row is kept as a payment when its beneficiary id is not NULL or empty."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def _digits_ok(c: Column, max_text: str) -> Column:
    stripped = F.regexp_replace(c, r"^0+(?=.)", "")
    fits = (F.length(stripped) < len(max_text)) | (
        (F.length(stripped) == len(max_text)) & (stripped <= F.lit(max_text)))
    return c.rlike(DIGITS) & fits


def code_ok(col: str | Column) -> Column:
    return _digits_ok(_c(col), str(INT_MAX))


def id_ok(col: str | Column) -> Column:
    return _digits_ok(_c(col), LONG_MAX_TEXT)


def date_ok(col: str | Column) -> Column:
    c = _c(col)
    return c.rlike(DATE_SHAPE) & F.try_to_date(c, DATE_PATTERN).isNotNull()


def _amount_text(col: str | Column) -> Column:
    return F.replace(_c(col), F.lit(","), F.lit("."))


def amount_ok(col: str | Column) -> Column:
    text = _amount_text(col)
    return text.rlike(PLAIN_DECIMAL) & text.try_cast(MONEY).isNotNull()


def _or_fail(ok: Column, value: Column, message: str) -> Column:
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))


def cast_code(col: str | Column, strict: bool = False) -> Column:
    """Municipality code text to INT; ``strict`` fails the job on bad text."""
    c = _c(col)
    if strict:
        return _or_fail(code_ok(c), c.cast("int"), "municipality_id does not parse")
    return c.try_cast("int")


def cast_id(col: str | Column, strict: bool = False) -> Column:
    """Beneficiary id text to BIGINT; ``strict`` fails the job on bad text."""
    c = _c(col)
    if strict:
        return _or_fail(id_ok(c), c.cast("bigint"), "beneficiary_id does not parse")
    return c.try_cast("bigint")


def parse_date(col: str | Column, strict: bool = False) -> Column:
    c = _c(col)
    if strict:
        return _or_fail(date_ok(c), F.to_date(c, DATE_PATTERN), "date does not parse")
    return F.try_to_date(c, DATE_PATTERN)


def parse_amount(col: str | Column, strict: bool = False) -> Column:
    """Decimal-comma text to DECIMAL(10,2), rounding half away from zero."""
    text = _amount_text(col)
    if strict:
        return _or_fail(amount_ok(col), text.cast(MONEY), "amount does not parse")
    return text.try_cast(MONEY)


def typed_payment_columns(strict: bool = True) -> list[Column]:
    """The five typed payment columns of a kept raw row."""
    return [
        parse_date("posting_month", strict).alias("posting_month"),
        parse_date("reference_month", strict).alias("reference_month"),
        cast_code("municipality_id", strict).alias("municipality_id"),
        cast_id("beneficiary_id", strict).alias("beneficiary_id"),
        parse_amount("amount", strict).alias("amount"),
    ]


def raw_field_errors() -> list[tuple[str, Column]]:
    """(column name, predicate that is true when the field would fail the load)."""
    def too_long(name: str, limit: int) -> Column:
        return F.char_length(F.col(name)) > limit

    return [
        ("posting_month", ~F.coalesce(date_ok("posting_month"), F.lit(False))),
        ("reference_month", ~F.coalesce(date_ok("reference_month"), F.lit(False))),
        ("municipality_id", ~F.coalesce(code_ok("municipality_id"), F.lit(False))),
        ("beneficiary_id", ~F.coalesce(id_ok("beneficiary_id"), F.lit(False))),
        ("amount", ~F.coalesce(amount_ok("amount"), F.lit(False))),
        ("beneficiary_name", F.col("beneficiary_name").isNull() | too_long("beneficiary_name", 150)),
        ("municipality_name", F.col("municipality_name").isNull() | too_long("municipality_name", 100)),
        ("state", F.col("state").isNull() | too_long("state", 2)),
        ("tax_id", F.coalesce(too_long("tax_id", 14), F.lit(False))),
    ]
