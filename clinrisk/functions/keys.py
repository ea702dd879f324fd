"""Hash keys: star-schema surrogate keys and history version ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, so NULL parts still hash.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
# Text form of timestamps inside version ids.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def surrogate_key(*cols: Column) -> Column:
    """MD5 (32 lower-case hex digits) of the parts as text joined by '-'.

    Each NULL part is replaced by a marker first; ``concat_ws`` alone would skip it
    and give two different rows the same key.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def version_id(key: Column, valid_from: Column) -> Column:
    """Opaque id of a history version: MD5 of the key and its start time, NULLs as ''."""
    when = F.date_format(valid_from, TIMESTAMP_TEXT)
    return F.md5(F.concat_ws("|", F.coalesce(key.cast("string"), F.lit("")), F.coalesce(when, F.lit(""))))
