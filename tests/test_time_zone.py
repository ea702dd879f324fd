"""Results do not depend on the session's time zone, nor does a stored run."""

import datetime as dt
import tempfile

import pytest

from clinrisk import jobs
from clinrisk.plans import stored_histories, warehouse
from clinrisk.plans.model import ClinicalModel
from clinrisk.sources.store import TableStore


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", [jobs.agg_medications, jobs.fn_month_diff, jobs.patient_as_of, jobs.drug_usage_summary])
def test_same_rows_in_another_zone(spark, small_root, zone, job):
    expected = _rows(job(spark, small_root))
    zone("America/New_York")
    assert expected and _rows(job(spark, small_root)) == expected


def test_third_run_in_another_zone(spark, small_root, zone):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-zone-test-"))
    warehouse.captured(spark, small_root, store, until=dt.datetime(2025, 7, 15, 2))
    expected = _rows(ClinicalModel.from_root(spark, small_root).history("patient_last_visit_snapshot"))
    zone("America/New_York")
    warehouse.captured(spark, small_root, store)
    assert _rows(stored_histories.stored_history(store, "patient_last_visit_snapshot")) == expected
    listed = warehouse.refresh(spark, small_root, store)[2]["mart_patient_risk_main_condition"]
    zone("UTC")
    assert _rows(listed) == _rows(ClinicalModel.from_root(spark, small_root).priority_list)
