"""What the stored pipeline sends between tasks and keeps on disk: no more than the step needs."""

import datetime as dt
import glob
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinrisk import jobs
from clinrisk.functions.keys import version_id
from clinrisk.operators import scd2
from clinrisk.operators.joins import KeySet
from clinrisk.operators.quality import Check, run_checks
from clinrisk.plans import identities, stored_histories, warehouse
from clinrisk.sources.store import TableStore

RUN = dt.datetime(2025, 7, 15, 2)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_patients_are_counted_without_the_sums(spark, capsys):
    raw = spark.createDataFrame([(1, 2.0, RUN), (1, 3.0, RUN), (None, 2.0, RUN), (None, 2.0, RUN + dt.timedelta(1))], "seqn long, x double, extracted_at timestamp_ntz")
    counts = warehouse.load_counts({"raw_labs": raw})
    assert sorted((r.rows_read, r.rows_null_key, r.patients) for r in counts.collect()) == [(1, 1, 0), (3, 1, 1)]
    by_patient = re.findall(r"Exchange\nInput \[(\d+)\]: .*\nArguments: hashpartitioning\([^)]*seqn", _plan(counts, capsys))
    assert by_patient and set(by_patient) == {"2"}


def test_stored_tables_are_compressed_with_zstd(spark):
    path = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-codec-test-")).write(spark.range(9), "gold", "numbers")
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in glob.glob(f"{path}/*.parquet")} == {"ZSTD"}


def test_rows_set_aside_are_found_by_counting_keys(spark, capsys):
    path = tempfile.mkdtemp(prefix="clinrisk-aside-test-") + "/rows"
    spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 2), ("c", 1), (None, 1), (None, 1)], "patient_id string, x int").write.parquet(path)
    found = stored_histories.rows_set_aside(spark.read.parquet(path), "patient_id", RUN)
    assert sorted(((r.patient_id, r.x, r.reason) for r in found.collect()), key=str) == [
        ("b", 1, "repeated_key"), ("b", 2, "repeated_key"), (None, 1, "null_key"), (None, 1, "null_key")]
    assert "ReadSchema: struct<patient_id:string>" in _plan(found, capsys)


def test_version_ids_of_any_origin_survive_a_run(spark):
    spec = scd2.HistorySpec(key="k", check_cols=("x",))
    source = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, x int")
    first = scd2.apply_run(scd2.empty_history(spark, source.schema), source, spec, RUN)
    own = F.when(F.col("k") == "a", "an id from elsewhere").when(F.col("k") == "b", F.lit(None)).otherwise(F.col(scd2.SCD_ID))
    before = first.withColumn(scd2.SCD_ID, own)
    after = scd2.apply_run(before, source, spec, RUN + dt.timedelta(30))
    assert {r.k: r[scd2.SCD_ID] for r in after.collect()} == {r.k: r[scd2.SCD_ID] for r in before.collect()}


def test_version_ids_that_follow_from_the_row_are_not_stored(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-ids-test-"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored_histories._schema(store, "patient_oncology_snapshot").fields[:2])
    times = [RUN, RUN + dt.timedelta(microseconds=1200), None, RUN, RUN, RUN]
    ids = [None, None, None, "=", "=an id from elsewhere", "an id from elsewhere"]
    rows = [(str(i), None, own, t, t) for i, (t, own) in enumerate(zip(times, ids, strict=True))]
    versions = spark.createDataFrame(rows, f"{columns}, dbt_scd_id string, dbt_updated_at timestamp_ntz, dbt_valid_from timestamp_ntz")
    versions = versions.withColumn("dbt_scd_id", F.when(F.col("patient_id") < "3", version_id(F.col("patient_id"), F.col("dbt_valid_from"))).otherwise(F.col("dbt_scd_id")))
    expected = {r.patient_id: r.dbt_scd_id for r in versions.collect()}
    versions = versions.withColumn("dbt_valid_to", F.lit(None).cast("timestamp_ntz"))
    stored_histories.import_history(store, "patient_oncology_snapshot", versions, RUN)
    assert {r.patient_id: r.dbt_scd_id for r in stored_histories.stored_history(store, "patient_oncology_snapshot").collect()} == expected
    path = store.entries("history")[0].path
    assert max(len(r.dbt_scd_id) for r in spark.read.parquet(path).where("patient_id < '3'").collect()) == 1
    warehouse.publish(store)
    view = spark.table(f"{warehouse.namespace(store, 'snapshots')}.patient_oncology_snapshot")
    assert {r.patient_id: r.dbt_scd_id for r in view.collect()} == expected


def test_marts_shuffle_no_key_that_follows_from_other_columns(spark, small_root, capsys):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    held = {k: spark.conf.get(k) for k in conf}
    tables = warehouse.refresh(spark, small_root)[2]
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        for name in warehouse.MART_VIEWS:
            shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(tables[name], capsys))
            patients = [c for c in shuffled if "patient_id_natural" in c and "_date" not in c and "date_sk" not in c]
            assert patients and not [c for c in patients if "patient_sk" in c]
            assert not [c for c in shuffled if "fact_patient_clinical_sk" in c]
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)


def test_rows_of_single_keys_are_not_shuffled_to_set_others_aside(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-aside-test-"))
    source = spark.range(2_000).select(F.greatest("id", F.lit(1)).cast("string").alias("patient_id"), "id")
    joined = []
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, df, *a, **k: joined.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(self, df, *a, **k))
    path = stored_histories._write_set_aside(store, "patients_snapshot", source, RUN)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1]
    assert "InMemoryRelation" in joined[0]


def test_a_parent_whose_uniqueness_is_checked_is_shuffled_once(spark, capsys):
    path = tempfile.mkdtemp(prefix="clinrisk-checks-test-") + "/rows"
    spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string").write.parquet(path)
    relations = {"parent": spark.read.parquet(path), "child": spark.createDataFrame([("a",), ("c",), (None,)], "k string")}
    held = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = run_checks(spark, relations, [Check("parent", "k", "unique"), Check("child", "k", "relationships", ("parent", "k"))])
        assert [r.failures for r in report.collect()] == [1, 1]
        assert "ReusedExchange" in _plan(report, capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", held)


def test_other_patients_rows_stay_spread_when_numbers_are_merged(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    held = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(2_000).select(F.col("id").cast("string").alias("patient_id"), F.lit(RUN).alias("extracted_at"))
        pairs = spark.createDataFrame([("1", "2")], identities.PAIRS)
        sizes = [r["count"] for r in identities.unite(rows, pairs, "raw_labs").groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 1_999 and max(sizes) < 1_000
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)


def test_predictions_do_not_score_the_extracts_again(spark, small_root):
    assert not [f for f in jobs.emergency_risk_model(spark, small_root).inputFiles() if "raw_labs" in f]


@pytest.mark.parametrize("spec", [scd2.HistorySpec(key="k", check_cols=("x",)),
                                  scd2.HistorySpec(key="k", strategy="timestamp", updated_at="t", close_deleted=True)])
def test_a_replayed_history_sorts_its_versions_once(spark, capsys, spec):
    source = spark.createDataFrame([("a", 1, RUN, RUN)], "k string, x int, t timestamp_ntz, run timestamp_ntz")
    after_shuffle = _plan(scd2.replay(source, spec, "run", [RUN, RUN + dt.timedelta(30)]), capsys).split("Exchange")[0]
    assert len(re.findall(r"\bSort\b", after_shuffle)) == 1


def test_a_rule_change_is_scored_on_the_stored_patients(spark, small_root):
    read = jobs.rule_change_impact(spark, small_root).inputFiles()
    assert read and not [f for f in read if small_root in f]


def test_rows_of_other_keys_stay_where_they_are(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    held = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(2_000, numPartitions=4).select(F.when(F.col("id") < 5, "gone").when(F.col("id") > 9, "kept").alias("k"), "id")
        gone = KeySet(spark.createDataFrame([("gone",), ("unknown",)], "k string"), "k")
        kept = gone.without(rows)
        assert sorted(r.id for r in kept.collect()) == list(range(5, 2_000))
        assert sorted(r.id for r in gone.within(rows).collect()) == list(range(5))
        assert max(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()) <= 500
        gone.forget()
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
