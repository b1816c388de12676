"""Stored tables: versioned replace, keyed upsert, append-only loads."""

import datetime as dt
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from freshlake.sources import tables

SCHEMA = "k string, v int"


@pytest.fixture
def root(scratch_dir):
    return f"{scratch_dir}/tables-{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or ""))


def test_missing_table_reads_as_none(spark, root):
    assert tables.read_table(spark, f"{root}/nothing") is None


def test_upsert_insert_replace_keep_and_rerun(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), t, "k")
    source = spark.createDataFrame([("b", 20), ("c", 30)], SCHEMA)
    assert tables.upsert_by_key(source, t, "k") == 3
    assert rows(tables.read_table(spark, t)) == [("a", 1), ("b", 20), ("c", 30)]
    tables.upsert_by_key(source, t, "k")
    assert rows(tables.read_table(spark, t)) == [("a", 1), ("b", 20), ("c", 30)]


def test_upsert_null_key_matches_null_key(spark, root):
    t = f"{root}/t"
    batch = spark.createDataFrame([(None, 1), ("a", 2)], SCHEMA)
    tables.upsert_by_key(batch, t, "k")
    tables.upsert_by_key(spark.createDataFrame([(None, 5)], SCHEMA), t, "k")
    assert rows(tables.read_table(spark, t)) == [("a", 2), (None, 5)]


def test_case_and_space_variants_are_different_keys(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.createDataFrame([("a", 1)], SCHEMA), t, "k")
    tables.upsert_by_key(spark.createDataFrame([("a ", 2), ("A", 3)], SCHEMA), t, "k")
    assert len(rows(tables.read_table(spark, t))) == 3


def test_readers_keep_their_version(spark, root):
    t = f"{root}/t"
    tables.write_version(spark.createDataFrame([("a", 1)], SCHEMA), t)
    old = tables.read_table(spark, t)
    tables.write_version(spark.createDataFrame([("b", 2)], SCHEMA), t)
    assert rows(old) == [("a", 1)]
    assert rows(tables.read_table(spark, t)) == [("b", 2)]


def test_uncommitted_version_is_invisible(spark, root):
    t = f"{root}/t"
    tables.write_version(spark.createDataFrame([("a", 1)], SCHEMA), t)

    def stop(*_):
        raise RuntimeError("stopped before the commit")
    with pytest.raises(RuntimeError):
        tables.write_version(spark.createDataFrame([("b", 2)], SCHEMA), t, hook=stop)
    assert rows(tables.read_table(spark, t)) == [("a", 1)]


def test_tagged_versions(spark, root):
    t = f"{root}/t"
    tables.write_version(spark.createDataFrame([("a", 1)], SCHEMA), t, tag=0)
    tables.write_version(spark.createDataFrame([("a", 2)], SCHEMA), t, tag=1)
    tables.write_version(spark.createDataFrame([("a", 3)], SCHEMA), t, tag=1)  # replayed batch
    assert rows(tables.read_table(spark, t, before_tag=1)) == [("a", 1)]
    assert rows(tables.read_table(spark, t)) == [("a", 3)]


def test_append_partitions_commit_each_date(spark, root):
    t = f"{root}/bronze"
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    df = spark.createDataFrame([("x", "f1", d1), ("y", "f2", d2), ("z", "f2", d2)],
                               "k string, _source_file string, _ingested_date date")
    assert tables.append_partitions(df, t, [d1, d2], "run1") == 3
    assert tables.is_loaded(spark, t, d1, "run1") and tables.is_loaded(spark, t, d2, "run1")
    from pyspark.sql import types as T
    back = tables.read_partitioned(spark, t, T.StructType([T.StructField("k", T.StringType())]))
    assert sorted(tuple(r) for r in back.collect()) == [("x", d1, "f1"), ("y", d2, "f2"), ("z", d2, "f2")]
    with pytest.raises(FileExistsError):
        tables.append_partition(df.where("k = 'x'"), t, d1, "run1")


def test_upsert_writes_only_its_rows_and_compaction_keeps_them(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.range(1000).selectExpr("string(id) AS k", "int(id) AS v"), t, "k")
    changes = tables.append_changes(spark.createDataFrame([("7", None), (None, 1)], SCHEMA), t, "k")
    assert rows(changes.after) == [("7", None), (None, 1)] and rows(changes.before) == [("7", 7)]
    assert tables.row_count(spark, t) == 1001
    before = rows(tables.read_table(spark, t))
    assert len(before) == 1001 and ("7", None) in before
    tables.compact(spark, t)
    assert len(tables.current_version(spark, t).folders) == 1
    assert rows(tables.read_table(spark, t)) == before


def test_repeated_work_replaces_its_first_attempt(spark, root):
    t = f"{root}/t"
    tables.append_changes(spark.createDataFrame([("a", 1)], SCHEMA), t, "k", tag=0)
    tables.append_changes(spark.createDataFrame([("a", 2), ("b", 2)], SCHEMA), t, "k", tag=1)
    tables.append_changes(spark.createDataFrame([("a", 3)], SCHEMA), t, "k", tag=1)
    assert rows(tables.read_table(spark, t)) == [("a", 3)]
    assert rows(tables.read_table(spark, t, before_tag=1)) == [("a", 1)]


def test_reads_leave_unchanged_rows_in_place_and_push_filters(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.range(1000).selectExpr("string(id) AS k", "int(id) AS v"), t, "k")
    for n in range(3):
        tables.append_changes(spark.createDataFrame([("7", n), ("8", 5)], SCHEMA), t, "k")
    found = tables.read_table(spark, t).where("v = 5")
    assert rows(found) == [("5", 5), ("8", 5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    base = tables.current_version(spark, t).folders[0]
    scan = next(line for line in plan.splitlines() if "FileScan" in line and base in line)
    assert "EqualTo(v,5)" in scan
    # The only join is a broadcast of the changed keys: no exchange lies over the base scan.
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_deleted_keys_are_gone_until_they_come_back(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA), t, "k")
    gone = tables.delete_keys(spark.createDataFrame([("a",), (None,), ("x",)], "k string"), t, "k")
    assert rows(gone.before) == [("a", 1), (None, 3)] and rows(gone.after) == []
    assert rows(tables.read_table(spark, t)) == [("b", 2)] and tables.row_count(spark, t) == 1
    tables.append_changes(spark.createDataFrame([("a", 9)], SCHEMA), t, "k")
    assert rows(tables.read_table(spark, t)) == [("a", 9), ("b", 2)] and tables.row_count(spark, t) == 2
    tables.compact(spark, t)
    assert rows(tables.read_table(spark, t)) == [("a", 9), ("b", 2)]


@pytest.mark.parametrize("size", [4, 1000])
def test_many_small_upserts_are_folded(spark, root, size):
    t = f"{root}/t"
    tables.upsert_by_key(spark.range(size).selectExpr("string(id) AS k", "int(id) AS v"), t, "k")
    for n in range(5):
        tables.append_changes(spark.createDataFrame([("1", n), ("new", n)], SCHEMA), t, "k", tag=n)
        tables.delete_keys(spark.createDataFrame([("2",)], "k string"), t, "k")
        before = rows(tables.read_table(spark, t))
        tables.tidy(spark, t, most=2)
        assert rows(tables.read_table(spark, t)) == before
        assert len(tables.current_version(spark, t).folders) <= 3
    assert tables.row_count(spark, t) == len(before) == size


def test_an_upsert_of_all_keys_needs_no_older_version(spark, root):
    t = f"{root}/t"
    for n in range(3):
        tables.upsert_by_key(spark.createDataFrame([("a", n), *[(str(i), i) for i in range(n)]], SCHEMA), t, "k")
    assert len(tables.current_version(spark, t).folders) == 1 and len(tables.unneeded_folders(spark, t)) == 2
    assert tables.remove_unneeded(spark, t) == [] == tables.unneeded_folders(spark, t)
    assert rows(tables.read_table(spark, t)) == [("0", 0), ("1", 1), ("a", 2)]


def test_new_columns_are_null_in_older_rows(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), t, "k")
    tables.append_changes(spark.createDataFrame([("b", 3, "x")], SCHEMA + ", extra string"), t, "k")
    tables.append_changes(spark.createDataFrame([("c", 4, "y")], SCHEMA + ", extra string"), t, "k")
    assert rows(tables.read_table(spark, t)) == [("a", 1, None), ("b", 3, "x"), ("c", 4, "y")]


def test_merging_small_files_keeps_every_row(spark, scratch_dir):
    root = f"{scratch_dir}/merge-{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField("k", T.StringType())])
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    for load in range(3):
        rows = [(f"K{i % 5}", day, f"f{load}") for i in range(20) for day in days[:load + 1]] + [(None, days[0], "f")]
        tables.append_partitions(spark.createDataFrame(rows, "k string, _ingested_date date, _source_file string"),
                                 root, days[:load + 1], f"load{load}")
    fs = tables.FileSystem(spark, root)

    def state():
        return sorted(map(str, tables.read_partitioned(spark, root, schema).collect())), fs.file_sizes(f"{root}/_ingested*/*/part-*")

    rows, files = state()

    def stop(event, table, name):
        raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        tables.merge_small_files(spark, root, schema, hook=stop)
    tables.finish_merging(spark, root)
    assert state() == (rows, files)

    assert tables.merge_small_files(spark, root, schema) == []
    merged, fewer = state()
    assert merged == rows and len(fewer) == 3 < len(files)
    assert tables.is_loaded(spark, root, days[0], "load0")
    assert tables.merge_small_files(spark, root, schema) == [] and state() == (merged, fewer)
    # Files above the limit are left alone.
    size = min(fewer.values())
    tables.append_partitions(spark.createDataFrame([("K9", days[0], "f")], "k string, _ingested_date date, _source_file string"),
                             root, days[:1], "late")
    tables.merge_small_files(spark, root, schema, small=size // 2)
    assert len(state()[1]) == 4 and len(state()[0]) == len(rows) + 1


def test_large_tables_are_searched_by_key_first(spark, root, monkeypatch):
    t = f"{root}/t"
    tables.upsert_by_key(spark.range(1000).selectExpr("string(id) AS k", "int(id) AS v"), t, "k")
    tables.append_changes(spark.createDataFrame([("7", 70), ("new", 1), (None, 2)], SCHEMA), t, "k")
    monkeypatch.setattr(tables, "MANY_ROWS", 100)
    changes = tables.append_changes(spark.createDataFrame([("7", 71), ("8", 81), ("newer", 3), (None, 4)], SCHEMA), t, "k")
    assert rows(changes.before) == [("7", 70), ("8", 8), (None, 2)]
    assert tables.row_count(spark, t) == 1003 == tables.read_table(spark, t).count()


def test_new_rows_cost_readers_no_comparison(spark, root):
    t = f"{root}/t"
    tables.upsert_by_key(spark.range(10).selectExpr("string(id) AS k", "int(id) AS v"), t, "k")
    for n in range(3):
        tables.append_changes(spark.createDataFrame([(f"new{n}", n)], SCHEMA), t, "k")
    found = tables.read_table(spark, t)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 13


def test_stored_tables_are_compressed_well(spark, root):
    tables.write_version(spark.createDataFrame([("a", 1)], "k string, n long").coalesce(1), root, key="k")
    file = tables.read_table(spark, root).inputFiles()[0].removeprefix("file://")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_append_finds_its_dates_and_commits_each_once(spark, root):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "k string, _source_file string, _ingested_date date"
    tables.append_partitions(spark.createDataFrame([("a", "f", first)], schema), root, None, "x")
    again = spark.createDataFrame([("a", "f", first), ("b", "f", second), ("c", "f", None)], schema)
    tables.append_partitions(again, root, None, "x")  # as after a stop between two dates
    stored = tables.read_partitioned(spark, root, T.StructType([T.StructField("k", T.StringType())]))
    assert rows(stored.select("k", "_ingested_date")) == [("a", first), ("b", second)]
