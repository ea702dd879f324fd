"""Column-level functions: strict casts, dates, codes and hash keys."""

from clinrisk.functions.casts import strict_cast_sql
from clinrisk.functions.codes import decode
from clinrisk.functions.dates import (
    CALENDAR_START,
    calendar_columns,
    calendar_days,
    calendar_end,
    date_key,
    instant,
    month_diff,
    reference_date,
)
from clinrisk.functions.keys import NULL_MARKER, surrogate_key, version_id

__all__ = [
    "CALENDAR_START",
    "NULL_MARKER",
    "calendar_columns",
    "calendar_days",
    "calendar_end",
    "date_key",
    "decode",
    "instant",
    "month_diff",
    "reference_date",
    "strict_cast_sql",
    "surrogate_key",
    "version_id",
]
