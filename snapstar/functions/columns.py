"""Column expressions shared by the jobs.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapstar.config import NA_TOKENS, UNKNOWN

# Shapes that a date field may take: day, day and minutes, day and seconds,
# with hours, minutes and seconds in range.
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"
_DAY_IN_TEXT = r"(\d{4}-\d{2}-\d{2})"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_na(c: str | Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Null where the text equals one of the missing-value tokens exactly."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def fill_unknown(c: str | Column, na_tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Missing-value tokens and nulls become the unknown member's name."""
    return F.coalesce(null_if_na(c, na_tokens), F.lit(UNKNOWN))


def match_key(c: str | Column) -> Column:
    """Key under which labels are compared: lower case, trailing spaces removed."""
    return F.rtrim(F.lower(col_of(c)))


def parse_timestamp_ntz(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` text to a zone-less timestamp.

    The whole text must have one of the three shapes and name a real calendar
    time; anything else is null. Once the shape is checked every part is
    digits, so the parts are cast directly and assembled without a time zone.
    """
    c = col_of(c)

    def part(pos: int, width: int) -> Column:
        return F.substring(c, pos, width).cast("int")

    def clock(pos: int) -> Column:
        return F.when(F.length(c) > pos, part(pos, 2)).otherwise(F.lit(0))

    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), clock(12), clock(15), clock(18))
    return F.when(c.rlike(_TIMESTAMP_SHAPE), stamp).cast("timestamp_ntz")


def day_from_text(c: str | Column) -> Column:
    """First ``YYYY-MM-DD`` found in a text, as a date; null if none or invalid."""
    found = F.regexp_extract(col_of(c), _DAY_IN_TEXT, 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def date_key(d: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date; null stays null."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_zero(d: str | Column) -> Column:
    """Calendar key of a date, the unknown day 0 when the date is null."""
    return F.coalesce(date_key(d), F.lit(0)).cast("int")


def key_to_date(k: str | Column) -> Column:
    """Date of a ``yyyyMMdd`` key; key 0 and other non-dates give null."""
    k = col_of(k)
    return F.when(k > 0, F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd"))


def key_to_calendar_date(k: str | Column) -> Column:
    """Calendar date of a key, where the unknown key 0 is the 1900-01-01 member."""
    return F.coalesce(key_to_date(k), F.lit("1900-01-01").cast("date"))


def safe_divide(a: str | Column, b: str | Column, default: float = 0.0) -> Column:
    """``a / b`` as a double, ``default`` when ``b`` is zero or null."""
    return F.coalesce(
        F.try_divide(col_of(a).cast("double"), col_of(b).cast("double")),
        F.lit(default).cast("double"),
    )


def one_decimal_text(x: str | Column) -> Column:
    """A number rounded half away from zero to one decimal, printed with '.'."""
    return F.round(col_of(x), 1).cast("decimal(38,1)").cast("string")


def resolution_days(submitted_key: str | Column, updated_key: str | Column) -> Column:
    """Days from submission to last update, 0 counted as 1.

    Defined only when both day keys are known and the update is not earlier;
    null otherwise.
    """
    s, u = key_to_date(submitted_key), key_to_date(updated_key)
    diff = F.datediff(u, s)
    return F.when(s.isNotNull() & u.isNotNull() & (diff >= 0), F.greatest(diff, F.lit(1)))


def raw_day_difference(submitted_key: str | Column, updated_key: str | Column) -> Column:
    """Plain day difference, updated minus submitted; null when a day is unknown."""
    return F.datediff(key_to_date(updated_key), key_to_date(submitted_key))


def count_where(p: Column) -> Column:
    """Number of rows where a predicate holds (0 over no matching rows)."""
    return F.count_if(F.coalesce(p, F.lit(False)))


def distinct_where(value: str | Column, p: Column) -> Column:
    """Distinct count of a value over the rows where a predicate holds."""
    return F.count_distinct(F.when(p, col_of(value)))
