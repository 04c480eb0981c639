"""Tests that streaming results are independent of arrival order, micro-batch size and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.load.refresh import fact_order_items
from stallbook.sources.feeds import Feeds, MissingFeeds
from stallbook.sources.tables import FACT_ORDER_ITEMS
from stallbook.streaming import (
    csv_ingest,
    daily_kpis,
    fact_load,
    order_status,
    weekly_reviews,
)
from stallbook.streaming.lookups import ITEM_TOTALS_LOOKUP
from stallbook.streaming.runner import Pace
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.faults import stop_at_write
from tests.made_up import IncrementalExport, make_sales_tables, write_table


@pytest.mark.parametrize(
    ("job", "streamed", "table"),
    [
        (
            fact_load.stream_fact_load,
            ["raw_orders", "raw_order_items"],
            FACT_ORDER_ITEMS,
        ),
        (daily_kpis.stream_daily_kpis, ["raw_orders"], daily_kpis.DAILY_KPIS),
        (order_status.stream_order_status, ["raw_orders"], order_status.ORDER_STATES),
        (
            weekly_reviews.stream_review_by_timeliness,
            ["raw_reviews"],
            weekly_reviews.WEEKLY_REVIEWS,
        ),
    ],
)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, warehouse, tmp_path_factory, job, streamed, table
):
    export = IncrementalExport(
        tmp_path_factory.mktemp("export"), streamed, in_order=False
    )
    run_stream = partial(
        job, spark, export.folder, warehouse.location, Pace(batch_files=1)
    )
    with stop_at_write(table, committed=True):
        run_stream()
    export.grow()
    with stop_at_write(table, committed=False):
        run_stream()
    export.grow()
    assert_matches_sql(run_stream(), export.folder, build_standalone_sql(job.__name__))
    assert warehouse.progress(table) == {"batch": 2}


def test_lines_are_routed_exactly_once_to_feed_or_quarantine(
    spark, warehouse, tmp_path_factory
):
    export = IncrementalExport(
        tmp_path_factory.mktemp("export"), ["feed_lines"], in_order=False
    )
    csv_ingest.stream_csv_ingest(spark, export.folder, warehouse.location)
    export.grow()
    export.grow()
    counts = csv_ingest.stream_csv_ingest(
        spark, export.folder, warehouse.location, Pace(batch_files=1)
    )
    assert_matches_sql(counts, export.folder, build_standalone_sql("stream_csv_ingest"))

    invalid_ids_sql = f"SELECT line_id FROM ({build_standalone_sql('load_errors')})"
    accepted_sql = f"FROM ({build_standalone_sql('csv_orders_ingest')}) WHERE line_id NOT IN ({invalid_ids_sql})"
    assert_matches_sql(
        csv_ingest.read_accepted_records(warehouse, "orders"),
        export.folder,
        accepted_sql,
    )
    rejected_sql = f"FROM feed_lines WHERE line_id IN ({invalid_ids_sql}) OR file_id NOT IN (SELECT file_id FROM feed_files)"
    quarantined_df = csv_ingest.read_quarantined_lines(warehouse).filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(
        quarantined_df.select("line_id", "file_id", "raw_line").collect(),
        fetch_sql_rows(export.folder, rejected_sql),
    )


def test_running_stream_picks_up_files_delivered_after_start(spark, warehouse, export):
    folder = export()

    def deliver_file(file_id: int, feed: str) -> None:
        file_metadata = {"file_id": file_id, "feed": feed, "header_line": "price"}
        for table, row in (
            ("feed_files", file_metadata),
            ("feed_lines", {"file_id": file_id, "raw_line": "1.50"}),
        ):
            write_table(Path(folder, "incoming"), table, [row])
            Path(folder, "incoming").rename(
                Path(folder, f"{table}.parquet", f"{file_id}.parquet")
            )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            csv_ingest.stream_csv_ingest,
            spark,
            folder,
            warehouse.location,
            Pace("0.2 seconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for file_id, feed in enumerate(["order_items", ""]):
                    query.processAllAvailable()
                    deliver_file(file_id, feed)
                    while (
                        warehouse.read_or_empty(csv_ingest.ROUTED_LINES).count()
                        <= file_id
                        and query.isActive
                    ):
                        time.sleep(0.1)
            finally:
                query.stop()
    assert_same_rows(
        future.result().collect(), [(0, "order_items", 1, 0), (1, "", 1, 0)]
    )


def test_stream_rejects_fact_table_replaced_by_batch_load(spark, warehouse, export):
    folder = export(**make_sales_tables(("ann", "o1", None, "5.00")))
    fact_load.stream_fact_load(spark, folder, warehouse.location)
    fact_order_items(spark, folder, warehouse.location)
    with pytest.raises(ValueError, match="double its rows"):
        fact_load.stream_fact_load(spark, folder, warehouse.location)
    assert warehouse.read(FACT_ORDER_ITEMS).count() == 1


def test_lookup_is_rebuilt_only_when_its_feed_changes(spark, warehouse, export):
    folder = export(raw_order_items=[{"order_id": "o1"}])
    keys_df = spark.sql("SELECT 'o2' AS order_id")

    def count_matches_and_rebuilds() -> tuple[int, int]:
        matched_df = ITEM_TOTALS_LOOKUP.rows_for(
            keys_df, Feeds(spark, folder), warehouse
        )
        return matched_df.count(), len(warehouse.superseded_folders())

    assert count_matches_and_rebuilds() == count_matches_and_rebuilds() == (0, 0)
    write_table(
        Path(folder, "raw_order_items.parquet", "more.parquet"),
        "raw_order_items",
        [{"order_id": "o2"}],
    )
    assert count_matches_and_rebuilds() == (1, 1)


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, warehouse, awkward_dir):
    warehouse.append(
        csv_ingest.ROUTED_LINES,
        warehouse.read_or_empty(csv_ingest.ROUTED_LINES),
        {"batch": 7},
    )
    with pytest.raises(Exception, match="checkpoint is lost"):
        csv_ingest.stream_csv_ingest(spark, awkward_dir, warehouse.location)


def test_missing_feed_raises_instead_of_blocking(spark, tmp_path):
    with pytest.raises(MissingFeeds, match="raw_orders"):
        order_status.stream_order_status(spark, str(tmp_path))
