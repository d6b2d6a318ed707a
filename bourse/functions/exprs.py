"""Scalar column expressions: safe arithmetic, text cleaning, dates, tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker is exactly four ASCII digits; nothing is trimmed first.
TICKER_PATTERN = r"^[0-9]{4}$"

# Placeholders that mean "no value" in exchange numeric text.
NUMERIC_PLACEHOLDERS = ["", "-", "--"]

# A decimal number with an optional sign, as left after cleaning.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Offset between Minguo (Republic of China) years and Gregorian years.
ROC_YEAR_OFFSET = 1911


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when either side is null or ``den`` is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def nonzero(c: str | Column) -> Column:
    """``c`` when it is neither null nor zero, else null ("usable")."""
    c = col(c)
    return F.when(c != 0, c)


def valid_ticker(c: str | Column) -> Column:
    """True when the text is exactly four ASCII digits (a trailing newline fails).

    ``$`` in Java regexes also matches before a final line break, so the
    length is checked as well.
    """
    c = col(c)
    return c.rlike(TICKER_PATTERN) & (F.length(c) == 4)


def clean_number_text(c: str | Column) -> Column:
    """Trimmed text with thousands commas removed (the form parsed as a number)."""
    return F.regexp_replace(F.trim(F.regexp_replace(col(c), r"^\s+|\s+$", "")), ",", "")


def is_placeholder(cleaned: Column) -> Column:
    return cleaned.isin(*NUMERIC_PLACEHOLDERS)


def numeric_text_value(c: str | Column) -> Column:
    """Parse exchange numeric text: null for placeholders and for junk."""
    cleaned = clean_number_text(c)
    return F.when(~is_placeholder(cleaned) & cleaned.rlike(DECIMAL_TEXT), cleaned.try_cast("double"))


def numeric_text_bad(c: str | Column) -> Column:
    """True when numeric text is neither a placeholder nor a decimal number."""
    cleaned = clean_number_text(c)
    return (
        col(c).isNotNull()
        & ~is_placeholder(cleaned)
        & ~cleaned.rlike(DECIMAL_TEXT)
    )


def roc_date(c: str | Column) -> Column:
    """Minguo date text ``Y/MM/DD`` (year of any width) to a calendar date.

    Null when the text is not three slash-separated ASCII digit groups or does
    not name a real day.
    """
    text = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    parts = F.split(text, "/")
    ok = text.rlike(r"^[0-9]+/[0-9]+/[0-9]+$")
    year = F.try_add(parts.getItem(0).try_cast("int"), F.lit(ROC_YEAR_OFFSET))
    month = parts.getItem(1).try_cast("int")
    day = parts.getItem(2).try_cast("int")
    return F.when(ok, _try_make_date(year, month, day))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    built = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(
        year.between(1, 9999) & month.between(1, 12) & day.between(1, 31),
        F.try_to_date(built, "yyyy-MM-dd"),
    )


def iso_date(c: str | Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date, null when it does not parse."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def thousands_text_to_units(c: str | Column) -> Column:
    """Exchange numeric text times 1000, rounded half to even to a bigint.

    The decimal point is moved in the text, so any number of digits counts.
    Null for placeholders, junk and results beyond a bigint.
    """
    text = clean_number_text(c)
    digits = F.regexp_replace(text, "^[+-]", "")
    fraction = F.concat(F.regexp_extract(digits, r"\.([0-9]*)$", 1), F.lit("000"))
    whole = F.regexp_replace(F.concat(F.substring_index(digits, ".", 1), F.substring(fraction, 1, 3)), "^0+(?=[0-9])", "")
    rest = F.regexp_replace(F.substring(fraction, 4, 2**31 - 1), "0+$", "")
    up = (rest > "5") | ((rest == "5") & whole.rlike("[13579]$"))
    units = F.try_add(whole.try_cast("long"), up.cast("long"))
    signed = F.when(text.startswith("-"), -units).otherwise(units)
    return F.when(~is_placeholder(text) & text.rlike(DECIMAL_TEXT), signed)
