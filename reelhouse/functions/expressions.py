"""Lenient conversions, tag-set text, link prefixes and date parts as Column expressions.

Landed JSON is dirty: numbers arrive as ``12``, ``12.0`` or text, dates as ``2025-02-30``
or ``2025/03/04``. Every conversion here turns a bad value into NULL instead of failing,
and stays a built-in expression so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Largest exact decimal used to test whether a number is whole.
_WHOLE_TEST_TYPE = "decimal(38,9)"
# A date is accepted only in this exact shape.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName) -> Column:
    """Text or number to BIGINT when it is a whole number (``12.0`` gives 12), else NULL."""
    text = _col(c).cast("string")
    exact = text.try_cast(_WHOLE_TEST_TYPE)
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def lenient_double(c: ColumnOrName) -> Column:
    """Number or decimal text to DOUBLE; anything else (also ``NaN`` or ``7.5d``) gives NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def strict_date(c: ColumnOrName) -> Column:
    """A real ``yyyy-MM-dd`` calendar date, else NULL (empty, ``2025-02-30``, ``2025/03/04``)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def join_names(genres: ColumnOrName) -> Column:
    """Genre names joined with ``', '`` in order; NULL for a missing or empty list."""
    g = _col(genres)
    return F.when(F.size(g) > 0, F.array_join(F.transform(g, lambda x: x.getField("name")), ", "))


def add_tags(stored: ColumnOrName, tags: ColumnOrName) -> Column:
    """Add tags to a comma-separated tag set: split (no trimming), union, sort, rejoin.

    NULL text is the empty set; an empty piece (from ``''``) stays a piece, so ``''`` plus
    ``favorites`` gives ``',favorites'``. Sorting is by code point.
    """
    pieces = F.coalesce(F.split(_col(stored), ",", -1), F.array().cast("array<string>"))
    return F.array_join(F.array_sort(F.array_union(pieces, _col(tags))), ",")


def normalize_tags(stored: ColumnOrName) -> Column:
    """Canonical tag text: trimmed pieces, empties dropped, de-duplicated, sorted, ``,``-joined.

    NULL, empty text or only empty pieces give NULL.
    """
    pieces = F.transform(F.split(_col(stored), ",", -1), lambda x: F.trim(x))
    kept = F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != "")))
    return F.when(F.size(kept) > 0, F.array_join(kept, ","))


def earliest_date(stored: ColumnOrName, new: ColumnOrName) -> Column:
    """The earlier of a stored and a new date; a stored NULL stays NULL."""
    s = _col(stored)
    return F.when(s.isNotNull(), F.least(s, _col(new)))


def prefixed(prefix: str, c: ColumnOrName) -> Column:
    """``prefix || c``; NULL stays NULL and empty text gives the bare prefix."""
    return F.concat(F.lit(prefix), _col(c))


def prefixed_if_present(prefix: str, c: ColumnOrName) -> Column:
    """``prefix || c``; NULL or empty text gives NULL."""
    return F.concat(F.lit(prefix), F.nullif(_col(c), F.lit("")))


def profit(revenue: ColumnOrName, budget: ColumnOrName) -> Column:
    """Revenue minus budget; NULL in either gives NULL, overflow gives NULL."""
    return F.try_subtract(_col(revenue), _col(budget))


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(_col(d), "month")


def wall_clock(ts: ColumnOrName) -> Column:
    """A timestamp as zone-free wall-clock time (UTC session), e.g. for date-stamped files."""
    return _col(ts).cast("timestamp_ntz")
