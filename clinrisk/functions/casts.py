"""Strict type conversions used when raw extracts are typed.

Every conversion here fails the query on a value that does not fit its target
type instead of turning it into NULL, whatever the session's ANSI setting is.
A silent NULL would later look like a missing measurement and change scores.
"""

from __future__ import annotations

def strict_cast_sql(col_sql: str, target: str, label: str) -> str:
    """SQL text that casts a column expression and fails on a non-NULL value that does not fit.

    Doubles reach decimals through their shortest decimal text and round half away from zero,
    so 139.5 becomes 140 and 34.995 becomes 35.00.
    """
    message = f"value does not fit {target} in {label}: ".replace("'", "")
    return (f"CASE WHEN ({col_sql}) IS NOT NULL AND try_cast(({col_sql}) AS {target}) IS NULL "
            f"THEN raise_error(concat('{message}', CAST(({col_sql}) AS STRING))) "
            f"ELSE try_cast(({col_sql}) AS {target}) END")
