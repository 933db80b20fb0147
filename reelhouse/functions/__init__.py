"""Column expressions shared by the catalogue jobs (all JVM-side, no Python UDFs)."""

from reelhouse.functions.expressions import (  # re-exported for callers
    add_tags,
    earliest_date,
    join_names,
    lenient_double,
    month_start,
    normalize_tags,
    prefixed,
    prefixed_if_present,
    profit,
    strict_date,
    utc_day,
    wall_clock,
    whole_number,
)

__all__ = [
    "add_tags",
    "earliest_date",
    "join_names",
    "lenient_double",
    "month_start",
    "normalize_tags",
    "prefixed",
    "prefixed_if_present",
    "profit",
    "strict_date",
    "utc_day",
    "wall_clock",
    "whole_number",
]
