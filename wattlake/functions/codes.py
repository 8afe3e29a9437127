"""Column expressions that type the text codes found in energy statistics.

All of them are built-in Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z` is the end of the text; `$` would also match before a final line break.
# A whole number written as text: optional sign, digits, optionally a point
# followed only by zeros ("4", "004", "4.0").
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?\z"
# A four-digit year.
FOUR_DIGITS = r"^[0-9]{4}\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Digits only, as in numeric transaction codes.
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_int(c: Column | str, trim: bool = True) -> Column:
    """Integer of a text that is a whole number, else null.

    '4', '004', '4.0' and ' 4' all give 4; '4.5', 'N.5' and '' give null.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(
        text.rlike(WHOLE_NUMBER),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def is_whole_number(c: Column | str, trim: bool = True) -> Column:
    return whole_number_int(c, trim).isNotNull()


def four_digit_year(c: Column | str) -> Column:
    """Integer year of a text made of exactly four digits, else null."""
    text = _col(c)
    return F.when(text.rlike(FOUR_DIGITS), text.cast("int"))


def decimal_double(c: Column | str) -> Column:
    """Double of a text that is a decimal number (JSON number or numeric string)."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def area_code_text(c: Column | str) -> Column:
    """An integer area code written as three digits with leading zeros ('4' -> '004')."""
    return F.lpad(_col(c).cast("string"), 3, "0")


def nan_safe_null_count(df, cols: list[str]) -> Column:
    """Number of missing values among `cols`: null, or NaN in a floating column of `df`."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    terms = [
        F.when(F.col(c).isNull() | (F.isnan(F.col(c)) if c in floating else F.lit(False)), 1).otherwise(0)
        for c in cols
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))
