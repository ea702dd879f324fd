"""The clinical model over one set of raw extracts, computed lazily on demand.

:class:`ClinicalModel` wires the layers together without storing anything:
staging over all extracts, histories replayed over every extract, the patient
dimension from the open versions, and the fact and marts scored from the
latest extract's vitals, labs and medications. Each property builds a lazy
DataFrame; the only driver-side work is listing the extract times of each raw
table (one value per extract).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinrisk.plans import gold
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOTS, replay_snapshot
from clinrisk.plans.staging import Staged, read_raw, stage
from clinrisk.sources.reader import extract_times_by_table, latest_extract


def next_day(ts: dt.datetime) -> dt.date:
    """The day after an extract time: the run date of the build that follows it."""
    return (ts + dt.timedelta(days=1)).date()


class ClinicalModel:
    """Lazy relations of the clinical model over the raw tables in ``raw``.

    ``as_of`` is the run date used for scoring and the calendar; when omitted
    it is the day after the latest extract of any raw table.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.date | None = None):
        self.spark = spark
        self.raw = raw
        self._as_of = as_of
        self._latest: dict[str, Staged] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, as_of: dt.date | None = None) -> "ClinicalModel":
        return cls(spark, read_raw(spark, root), as_of)

    # ---------------------------------------------------------------- extracts

    @cached_property
    def times(self) -> dict[str, list[dt.datetime]]:
        """Extract times of each raw table, oldest first (one small job for all six)."""
        return extract_times_by_table(self.raw)

    @property
    def as_of(self) -> dt.date:
        if self._as_of is not None:
            return self._as_of
        latest = [ts[-1] for ts in self.times.values() if ts]
        if not latest:
            raise ValueError("no extracts found and no run date given")
        return next_day(max(latest))

    @cached_property
    def staged(self) -> Staged:
        return stage(self.raw)

    def latest(self, table: str) -> Staged:
        """Staging relations over the latest extract of ``table`` (filter applied on the raw scan)."""
        if table not in self._latest:
            self._latest[table] = stage({table: latest_extract(self.raw[table], self.times[table])})
        return self._latest[table]

    # ---------------------------------------------------------------- histories

    def history(self, name: str, with_run_columns: bool = False) -> DataFrame:
        return replay_snapshot(self.staged, name, self.times[SNAPSHOT_RAW_TABLE[name]], with_run_columns)

    @cached_property
    def histories(self) -> dict[str, DataFrame]:
        return {name: self.history(name) for name in SNAPSHOTS}

    # ---------------------------------------------------------------- gold

    @cached_property
    def calendar(self) -> DataFrame:
        return gold.dim_date(self.spark, self.as_of)

    @cached_property
    def dim_patient(self) -> DataFrame:
        h = self.histories
        return gold.dim_patient(h["patients_snapshot"], h["patient_conditions_snapshot"],
                                h["patient_oncology_snapshot"], h["patient_last_visit_snapshot"])

    @cached_property
    def profile(self) -> DataFrame:
        return gold.clinical_profile(
            self.dim_patient,
            self.latest("raw_examination").vitals,
            self.latest("raw_labs").labs,
            self.latest("raw_medications").medications,
            self.as_of,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_patient_clinical(self.profile, self.calendar, self.as_of)

    @cached_property
    def history_with_risk(self) -> DataFrame:
        return gold.mart_patient_history_with_risk(self.fact, self.dim_patient, self.calendar)

    @cached_property
    def priority_list(self) -> DataFrame:
        return gold.mart_patient_risk_main_condition(self.fact, self.dim_patient, self.calendar)
