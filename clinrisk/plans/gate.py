"""A gate before the stored histories: damaged deliveries are refused whole, with the reason.

Every extract of a raw table is compared with the last accepted one, oldest first. It is refused
if it has too few rows, or if a column is filled much less often. Only accepted extracts reach the
histories. The report is kept in the store, so later deliveries go on from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clinrisk.functions.dates import instant
from clinrisk.plans.warehouse import keep_histories
from clinrisk.sources.catalog import EXTRACT_TIME
from clinrisk.sources.store import TableStore

REPORT = ("gate", "extracts")
SCHEMA = (f"source string, {EXTRACT_TIME} timestamp_ntz, column_name string, compared_with timestamp_ntz, rows_before long, "
          "rows_now long, filled_before double, filled_now double, accepted boolean")
ROWS = "_rows"  # the count of all rows, among the counts of filled values by column


def filled_counts(raw: DataFrame) -> dict[dt.datetime, dict[str, int]]:
    """Per extract, its rows and how many hold a value, neither NULL nor NaN, in each column. Brings one row per extract."""
    def value(field) -> Column:
        column = F.col(field.name)
        return F.when(~F.isnan(column), column) if isinstance(field.dataType, DoubleType | FloatType) else column

    fields = [f for f in raw.schema if f.name != EXTRACT_TIME]
    counts = raw.where(F.col(EXTRACT_TIME).isNotNull()).groupBy(EXTRACT_TIME).agg(
        F.count(F.lit(1)).alias(ROWS), *[F.count(value(f)).alias(f.name) for f in fields])
    return {r[0]: {c: n for c, n in r.asDict().items() if c != EXTRACT_TIME} for r in counts.collect()}


def damaged(now: Mapping[str, int], before: Mapping[str, int], least_rows: float, greatest_fall: float) -> bool:
    """Whether an extract has too few rows or a column with too few values; shares are compared exactly."""
    if now[ROWS] < Fraction(str(least_rows)) * before[ROWS]:
        return True
    return any(Fraction(before[c], before[ROWS]) - Fraction(now[c], now[ROWS]) > Fraction(str(greatest_fall))
               for c in now if c != ROWS)


def apply_accepted(store: TableStore, raw: Mapping[str, DataFrame], least_rows: float = 0.8, greatest_fall: float = 0.1) -> DataFrame:
    """Judge the extracts of some raw tables and apply the accepted ones to the stored histories; a row per extract and column.

    ``least_rows`` is the smallest share of the earlier row count, ``greatest_fall`` the most that
    a column's filled share may fall. The first extract of a table is accepted. A refused extract
    can be delivered again until a later one is accepted; other verdicts stand.
    """
    held = store.read(*REPORT)
    report = [] if held is None else [tuple(r) for r in held.collect()]  # a row per extract and column
    accepted: dict[str, dict[dt.datetime, dict[str, int]]] = {t: {} for t in raw}
    for table, at, name, _, _, rows, _, filled, good in report:
        if good and table in accepted:
            accepted[table].setdefault(at, {ROWS: rows})[name] = round(filled * rows)
    for table, df in raw.items():
        good = accepted[table]
        counts = filled_counts(df if not good else df.where(F.col(EXTRACT_TIME) > instant(max(good))))
        report = [r for r in report if r[0] != table or r[1] not in counts]
        for at, now in sorted(counts.items()):
            last = max(good, default=None)
            before = good.get(last)
            fit = before is None or not damaged(now, before, least_rows, greatest_fall)
            report += [(table, at, c, last, before and before[ROWS], now[ROWS], before and before[c] / before[ROWS], now[c] / now[ROWS], fit)
                       for c in now if c != ROWS]
            if fit:
                good[at] = now
    keep_histories(store, {t: df.where(F.col(EXTRACT_TIME).isin([instant(x) for x in accepted[t]])) for t, df in raw.items() if accepted[t]})
    store.commit([(*REPORT, None, store.write(store.spark.createDataFrame(report, SCHEMA).coalesce(1), *REPORT))])
    return store.read(*REPORT)
