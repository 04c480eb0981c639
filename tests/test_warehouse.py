"""Tests for warehouse tables: atomic writes, storage layout and maintenance."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.plans.load import upkeep
from stallbook.session import create_local_dataframe
from stallbook.sources import layout
from stallbook.sources.tables import SchemaMismatchError, Table
from stallbook.sources.versions import ConcurrentWriteError, VersionStore
from stallbook.sources.warehouse import TableNotFoundError, Warehouse
from tests.comparing import assert_same_rows, get_executed_plan

NOTES = Table(
    "notes", {"id": "bigint", "note": "string"}, widths={"note": 4}, primary_key="id"
)
BUCKETED = Table("bucketed", NOTES.columns, bucket_by="id", sort_by=("note",))


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_dataframe(spark, rows, NOTES.ddl)


def make_notes(spark, count: int):
    return spark.range(count).select(
        "id", F.md5(F.col("id").cast("string")).alias("note")
    )


def test_replace_truncates_strings_and_preserves_reader_snapshots(warehouse, notes):
    snapshot_df = warehouse.replace(NOTES, notes((1, "abcdef")))
    warehouse.replace(NOTES, notes((2, None)))
    assert_same_rows(snapshot_df.collect(), [(1, "abcd")])
    assert_same_rows(warehouse.read(NOTES).collect(), [(2, None)])


def test_failed_write_is_rolled_back(spark, warehouse, notes, tmp_path):
    warehouse.replace(NOTES, notes((1, "kept")), {"step": 1})
    paths_before = sorted(tmp_path.rglob("*"))
    failing_df = spark.range(50, numPartitions=2).select(
        "id", F.when(F.col("id") == 49, F.raise_error("disk on fire"))
    )
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.append(
            NOTES,
            failing_df.toDF("id", "note")
            .withColumn("note", F.col("note").cast("string"))
            .coalesce(1),
        )
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert warehouse.progress(NOTES) == {"step": 1}


def test_uncommitted_files_are_never_read(warehouse, notes, tmp_path):
    warehouse.replace(NOTES, notes((1, "a")))
    notes((9, "half")).write.parquet(str(tmp_path / "notes" / "load=000000002"))
    assert_same_rows(warehouse.read(NOTES).collect(), [(1, "a")])
    warehouse.append(NOTES, notes((2, "b")))
    assert_same_rows(warehouse.read(NOTES).collect(), [(1, "a"), (2, "b")])


def test_concurrent_write_does_not_overwrite_committed_version(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    with versions.draft() as first_draft, versions.draft() as second_draft:
        versions.publish(first_draft, {"by": "quick"})
        with pytest.raises(ConcurrentWriteError):
            versions.publish(second_draft, {"by": "slow"})
    assert (versions.receipt(), list(versions.numbers())) == (
        {"by": "quick"},
        [first_draft.number],
    )


@pytest.mark.parametrize(
    "columns", ["id bigint", "id int, note string", "id bigint, note string, more int"]
)
def test_schema_mismatch_is_rejected(spark, warehouse, columns):
    with pytest.raises(SchemaMismatchError):
        warehouse.replace(NOTES, create_local_dataframe(spark, [], columns))
    assert not warehouse.exists(NOTES)


def test_dropped_table_is_not_found_until_recreated(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    warehouse.drop(NOTES)
    assert warehouse.table_names() == []
    with pytest.raises(TableNotFoundError):
        warehouse.read(NOTES)
    warehouse.create(NOTES)
    assert warehouse.read(NOTES).collect() == []


def test_small_upserts_avoid_rewrites_and_large_upserts_trigger_compaction(
    spark, warehouse, notes
):
    warehouse.replace(NOTES, make_notes(spark, 20_000))
    warehouse.upsert(NOTES, notes((0, "old"), (-1, "new"), (None, "a")), {"step": 1})
    warehouse.upsert(NOTES, notes((0, None), (None, "b")), {"step": 2})
    upserted_rows = [(0, None), (-1, "new"), (None, "b")]
    assert warehouse.superseded_folders() == []
    assert_same_rows(
        warehouse.read(NOTES).filter("coalesce(id, 0) <= 0").collect(), upserted_rows
    )

    warehouse.upsert(NOTES, make_notes(spark, 15_000).filter("id > 0"))
    assert len(warehouse.superseded_folders()) == 4
    assert_same_rows(
        warehouse.read(NOTES).filter("coalesce(id, 0) <= 0").collect(), upserted_rows
    )
    assert (warehouse.read(NOTES).count(), warehouse.progress(NOTES)) == (
        20_002,
        {"step": 2},
    )


def test_appended_rows_are_not_bucketed_until_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    tables_before = spark.catalog.listTables()
    warehouse.replace(BUCKETED, make_notes(spark, 300), rebalance=True)
    warehouse.append(BUCKETED, make_notes(spark, 100).coalesce(1))
    assert len(warehouse.read_last_load(BUCKETED).inputFiles()) == 1
    assert (
        warehouse.read_bucketed(BUCKETED)
        .groupBy("id")
        .count()
        .filter("count = 2")
        .count()
        == 100
    )

    warehouse.compact(BUCKETED)
    warehouse.reclaim()
    notes_per_file = [
        pq.ParquetFile(path).read()["note"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(notes_per_file) == 8 and all(
        values == sorted(values) for values in notes_per_file
    )
    counts = warehouse.read_bucketed(BUCKETED).groupBy("id").count()
    assert "Exchange" not in get_executed_plan(counts)
    assert spark.catalog.listTables() == tables_before
    assert_same_rows(
        counts.collect(),
        [(note_id, 2 if note_id < 100 else 1) for note_id in range(300)],
    )


def test_skewed_bucket_disables_bucketed_scan(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layout, "HOT_BUCKET_BYTES", 1)
    uniform_df = make_notes(spark, 30_000)
    skewed_df = uniform_df.withColumn("id", F.when(F.col("id") % 3 > 0, F.col("id")))
    for df, expect_bucketed in ((uniform_df, True), (skewed_df, False)):
        warehouse.replace(BUCKETED, df, rebalance=True)
        assert (
            "Bucketed: true"
            in get_executed_plan(
                warehouse.read_bucketed(BUCKETED).groupBy("id").count()
            )
        ) == expect_bucketed


def test_replace_in_order_leaves_later_tables_unchanged_on_failure(
    warehouse, notes, tmp_path
):
    first, second, third = (
        Table(name, NOTES.columns) for name in ("first", "second", "third")
    )
    warehouse.replace_in_order(dict.fromkeys((first, second, third), notes((1, "old"))))
    with pytest.raises(SchemaMismatchError):
        warehouse.replace_in_order(
            {
                first: notes((1, "new")),
                second: notes().drop("id"),
                third: notes((1, "new")),
            }
        )
    assert [warehouse.read(table).first().note for table in (first, second, third)] == [
        "new",
        "old",
        "old",
    ]
    assert len(list(tmp_path.glob("*/load=*"))) == 4


def test_views_are_snapshots_as_of_publish_time(spark, warehouse, notes):
    partitioned_table = Table("by_note", NOTES.columns, partition_by="note")
    warehouse.create(BUCKETED)
    warehouse.replace(partitioned_table, notes((1, "a"), (2, "b")))
    warehouse.replace(NOTES, make_notes(spark, 20_000))
    upkeep.publish_views(spark, warehouse.location, "shop")
    warehouse.upsert(NOTES, notes((-1, "new")))
    warehouse.append(BUCKETED, notes((3, "c")))
    assert [spark.table(f"shop.{name}").count() for name in ("notes", "bucketed")] == [
        20_000,
        0,
    ]

    published = upkeep.publish_views(spark, warehouse.location, "shop").collect()
    assert len(published) == 3
    for name, view in published:
        assert_same_rows(
            spark.table(view).collect(),
            upkeep.read_table(spark, warehouse.location, name).collect(),
        )


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, warehouse, notes):
    for note_id in range(3):
        warehouse.append(NOTES, notes((note_id, "a")))
    assert_same_rows(
        upkeep.compact_table(spark, warehouse.location, "notes").collect(),
        [(n, "a") for n in range(3)],
    )
    superseded = [
        Path(row.folder).name
        for row in upkeep.superseded_folders(spark, warehouse.location).collect()
    ]
    assert superseded == ["load=000000001", "load=000000002", "load=000000003"]


def test_replace_in_order_commits_incrementally_and_cancels_writes_on_failure(
    spark, warehouse, notes, tmp_path
):
    first_table, failing_table, long_running_table = (
        Table(name, NOTES.columns) for name in ("first", "held", "endless")
    )
    signal_path = str(tmp_path / "_go_on")

    def fail_on_signal(batches):
        while not os.path.exists(signal_path):
            time.sleep(0.05)
        raise RuntimeError("made to fail")

    dfs_by_table = {
        first_table: notes((1, "new")),
        failing_table: spark.range(1, numPartitions=1).mapInArrow(
            fail_on_signal, NOTES.ddl
        ),
        long_running_table: spark.range(10**15, numPartitions=1)
        .filter("xxhash64(id) = 0")
        .withColumn("note", F.lit("")),
    }
    with ThreadPoolExecutor() as pool:
        future = pool.submit(warehouse.replace_in_order, dfs_by_table)
        deadline = time.monotonic() + 60
        while not warehouse.exists(first_table) and time.monotonic() < deadline:
            time.sleep(0.05)
        tables_before_failure = warehouse.table_names()
        Path(signal_path).touch()
        assert "made to fail" in str(future.exception(timeout=60))
    assert tables_before_failure == warehouse.table_names() == ["first"]


def test_reclaim_deletes_only_replaced_and_dropped_loads_from_current_run(
    spark, warehouse, notes, tmp_path
):
    partitioned_table = Table("by_note", NOTES.columns, partition_by="note")
    notes((9, "half")).write.parquet(str(tmp_path / "notes" / "load=000000001"))
    for note in ("old", "new"):
        warehouse.replace(NOTES, notes((1, note)))
    warehouse.replace(partitioned_table, notes((1, "a"), (2, "b")))
    warehouse.drop(partitioned_table)
    (tmp_path / "notes" / "load=mine").mkdir()

    def run_reclaim() -> list[tuple]:
        report = (
            upkeep.reclaim_space(spark, warehouse.location)
            .filter("bytes > 0")
            .collect()
        )
        return [(row.table_name, row.folder[-1], row.is_freed) for row in report]

    assert run_reclaim() == [
        ("by_note", "1", True),
        ("notes", "1", False),
        ("notes", "2", True),
    ]
    assert run_reclaim() == [("notes", "1", False)]
    assert sorted(path.name[-1] for path in tmp_path.glob("notes/*")) == ["1", "3", "e"]
    assert not list(tmp_path.glob("by_note/**/*.parquet")) and not warehouse.exists(
        partitioned_table
    )
    assert warehouse.read(NOTES).collect() == [(1, "new")]


def test_child_table_is_invalidated_when_parent_is_replaced_or_dropped(
    warehouse, notes
):
    child_table = Table("remarks", NOTES.columns, belongs_to=NOTES.name)
    for reset_parent in (
        lambda: warehouse.replace(NOTES, notes()),
        lambda: warehouse.drop(NOTES),
    ):
        warehouse.append(NOTES, notes((1, "a")))
        warehouse.append(child_table, notes((1, "seen")), {"step": 1})
        warehouse.compact(NOTES)
        assert warehouse.read(child_table).collect() == [(1, "seen")]
        reset_parent()
        assert (
            not warehouse.exists(child_table) and warehouse.progress(child_table) == {}
        )


@pytest.mark.parametrize(
    "wanted",
    [[], [None, 7, 55_555, -1], range(0, 90_000, 300)],
    ids=["none", "few", "many"],
)
def test_lookup_returns_matching_rows_and_pushes_down_small_key_sets(
    spark, warehouse, wanted
):
    lookup_table = Table("keyed", NOTES.columns, lookup_by="id")
    warehouse.replace(
        lookup_table,
        make_notes(spark, 100_000)
        .orderBy("note")
        .withColumn("id", F.nullif("id", F.lit(1))),
    )
    matched_df = warehouse.lookup(
        lookup_table,
        create_local_dataframe(spark, [(key,) for key in wanted], "id bigint"),
    ).select("id")
    assert_same_rows(matched_df.collect(), [(key,) for key in wanted if key != -1])
    assert (
        "EqualNullSafe(id," in get_executed_plan(matched_df)
        or "EqualTo(id," in get_executed_plan(matched_df)
    ) == (7 in wanted)
