"""Jobs compared with their reference SQL run by DuckDB over the same raw tables."""

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from clinrisk import jobs
from clinrisk.plans.reference import reference_names, reference_sql
from clinrisk.sources.catalog import RAW_TABLES
from samples import data_dir

SCALES = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", [n for n in reference_names() if n != "approx_patients_per_drug"])
def test_job_equals_reference(spark, scale, name):
    root, con = scale
    df = getattr(jobs, name)(spark, root)
    rel = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in rel.description]
    expected = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    assert df.columns == expected_cols
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected


def test_patients_per_drug_within_five_percent(spark, scale):
    root, con = scale
    exact = dict(con.execute(reference_sql("approx_patients_per_drug")).fetchall())
    est = {r[0]: r[1] for r in jobs.approx_patients_per_drug(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
