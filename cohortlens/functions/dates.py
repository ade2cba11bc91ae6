"""Date functions: day-first parsing, export dates, weeks, windows and ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions.text import ColumnOrName, _col, trim_ws

# Day, separator, month, separator, year of four or two digits; after the year
# only the end of the text or a space (and whatever follows it).
DMY_PATTERN = r"(?s)^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})(?: .*)?$"

# Two-digit years from this value up are 19xx, below it 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


def parse_dmy(c: ColumnOrName) -> Column:
    """Day-first date text (`5.1.2020`, `05.01.2020 10:00`, `05.01.70`) as a date; null if invalid."""
    t = trim_ws(_col(c))
    day = F.regexp_extract(t, DMY_PATTERN, 1)
    month = F.regexp_extract(t, DMY_PATTERN, 2)
    year = F.regexp_extract(t, DMY_PATTERN, 3)
    year4 = (
        F.when(F.length(year) == 4, year)
        .when(year.cast("int") >= TWO_DIGIT_YEAR_PIVOT, F.concat(F.lit("19"), year))
        .otherwise(F.concat(F.lit("20"), year))
    )
    iso = F.concat_ws("-", year4, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def export_date_from_name(name: ColumnOrName) -> Column:
    """First run of ASCII digits in an export name read as yyyyMMdd; null if not a calendar date."""
    digits = F.regexp_extract(_col(name), r"[0-9]+", 0)
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))


def week_floor(d: ColumnOrName) -> Column:
    """The Sunday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def milestone_anchor(tx_date: ColumnOrName, months: ColumnOrName) -> Column:
    """Transplant date plus whole calendar months, clamped to the end of a shorter month."""
    return F.add_months(_col(tx_date), _col(months))


def window_bounds(tx_date: ColumnOrName, months: ColumnOrName, tolerance_days: int = config.TOLERANCE_DAYS):
    """(start, end) of a milestone window: the anchor minus and plus the tolerance, ends included."""
    anchor = milestone_anchor(tx_date, months)
    return F.date_sub(anchor, tolerance_days), F.date_add(anchor, tolerance_days)


def as_date(value: str | dt.date) -> dt.date:
    """A report date given as ISO text or date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def percent_half_even(numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2) -> Column:
    """100 * numerator / denominator of two integer columns, rounded half to even, exactly.

    The rounding works on integers (quotient and remainder), so no binary
    floating-point error can move a value across a rounding tie. Null when the
    denominator is 0 or null.
    """
    scale = 10 ** (digits + 2)
    num = _col(numerator).cast("long") * F.lit(scale)
    raw_den = _col(denominator).cast("long")
    den = F.when(raw_den != 0, raw_den)
    r = F.pmod(num, den)
    # num - r is a multiple of den, so this quotient is exact for counts below 2**53 / scale.
    q = ((num - r) / den).cast("long")
    twice = r * 2
    rounded = F.when(twice > den, q + 1).when(twice < den, q).otherwise(q + F.pmod(q, F.lit(2)))
    return rounded.cast("double") / F.lit(float(10**digits))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator as an unrounded double; null when the denominator is 0."""
    raw_den = _col(denominator).cast("double")
    den = F.when(raw_den != 0, raw_den)
    return F.lit(100.0) * _col(numerator).cast("double") / den
