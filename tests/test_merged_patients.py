"""Two numbers of one person: a store that merges them equals one that never knew the retired number."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clinrisk.plans import stored_histories, warehouse
from clinrisk.plans.identities import PairError, settle
from clinrisk.plans.staging import untyped
from clinrisk.sources.catalog import RAW_TABLES
from clinrisk.sources.reader import extract_times, read_source
from clinrisk.sources.store import TableStore

AS_OF = dt.date(2025, 8, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-merge-test-"))


def _renamed(raw, table, pairs):
    """Raw rows as the survivors' own, worked out row by row."""
    keys = [tuple(r) for r in raw.select("seqn", "extracted_at").distinct().collect()]
    people = {}
    for number, at in keys:
        if number is not None:
            person = pairs.get(int(number), int(number))
            people.setdefault((person, at), []).append(int(number))
    kept = {(n, at): person for (person, at), own in people.items()
            for n in (own if table == "raw_medications" else [person if person in own else max(own)])}
    names = raw.sparkSession.createDataFrame([(n, at, p) for (n, at), p in kept.items()], "n long, at timestamp_ntz, person long")
    joined = raw.join(names, (F.col("seqn") == F.col("n")) & (F.col("extracted_at") == F.col("at")), "left").where("seqn is null or person is not null")
    return joined.withColumn("seqn", F.col("person").cast(raw.schema["seqn"].dataType)).select(raw.columns)


def _state(store):
    tables = {n: _rows(df) for n, df in stored_histories.stored_histories(store).items()}
    tables |= {n: _rows(df) for n, df in warehouse.build_gold(store, warehouse.Stored(store), AS_OF).items() if n != "dim_date"}
    return tables | {"set aside": _rows(stored_histories.set_aside(store))}


def test_merged_store_equals_one_fed_with_survivors(spark, odd_root, monkeypatch):
    raw = {t: read_source(spark, odd_root, t) for t in RAW_TABLES}
    numbers = [int(r[0]) for r in raw["raw_demographic"].where("seqn is not null").select("seqn").distinct().orderBy("seqn").collect()]
    pairs = dict(zip(numbers[::9], numbers[4::9], strict=False)) | dict(zip(numbers[1::9], numbers[4::9], strict=False))
    asked = spark.createDataFrame([(str(a), str(b)) for a, b in pairs.items()] + [(None, "1")], "retired string, survivor string")
    store, clean = _new_store(spark), _new_store(spark)
    last = max(extract_times(raw["raw_demographic"]))
    warehouse.keep_histories(store, {t: df.where(F.col("extracted_at") < F.lit(last)) for t, df in raw.items()})

    def stop(self, entries):
        raise KeyboardInterrupt

    before = len(store.log())
    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            warehouse.merge(store, asked, AS_OF)
    store = TableStore(spark, store.root)
    assert len(store.log()) == before
    assert warehouse.merge(store, asked, AS_OF)
    warehouse.keep_histories(store, raw)  # the last extract still brings retired numbers
    warehouse.keep_histories(clean, {t: _renamed(df, t, pairs) for t, df in raw.items()})
    merged, expected = _state(store), _state(clean)
    for name, rows in expected.items():
        assert merged[name] == rows, name
    commits = len(store.log())
    assert not warehouse.merge(store, asked, AS_OF) and len(store.log()) == commits


def test_pairs_follow_earlier_ones_and_must_agree(spark):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "retired string, survivor string")

    with pytest.raises(PairError):  # 1 is 2 by now, so 2 would survive and retire at once
        settle(frame(("2", "3"), ("4", "1")), frame(("1", "2")))
    new, every = settle(frame(("2", "3"), ("2", "3"), ("5", "5")), frame(("1", "2")))
    assert _rows(new) == [("2", "3")] and _rows(every) == [("1", "3"), ("2", "3")]
    assert _rows(settle(frame(("1", "2")), every)[0]) == []
    for wrong in (frame(("7", "8"), ("7", "9")), frame(("7", "8"), ("8", "9")), frame(("1", "9"))):
        with pytest.raises(PairError):
            settle(wrong, every)


def test_erasing_a_person_forgets_their_numbers(spark):
    # Made-up patients: 1 and 2 are one person, 3 and 4 another.
    rows = [(n, 1.0, 40.0, 3.0, 1.0, None, 1.0, dt.datetime(2025, 1, 1, 2)) for n in (1, 2, 3, 4)]
    store = _new_store(spark)
    warehouse.keep_histories(store, {"raw_demographic": spark.createDataFrame(rows, untyped(spark, "raw_demographic").schema)})
    assert warehouse.merge(store, spark.createDataFrame([("1", "2"), ("3", "4")], "retired string, survivor string"), AS_OF)
    warehouse.erase(store, spark.createDataFrame([("2",)], "patient_id string"))
    assert _rows(store.read(*warehouse.MERGES)) == [("3", "4")]
    assert [r.patient_id for r in stored_histories.stored_history(store, "patients_snapshot").collect()] == ["4"]
