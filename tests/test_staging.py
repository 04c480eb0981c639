"""Tests for exporting and loading staging files. The bad records used here are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.load.diagnosis import failed_load_errors
from stallbook.plans.load.staged import (
    export_table,
    load_staged,
    load_staging_files,
    stage_table,
    star_staging_export,
)
from stallbook.session import create_local_dataframe
from stallbook.sources.records import BadRecordsError
from stallbook.sources.staging import read_staged, get_staged_folder
from stallbook.sources.tables import STAR_TABLES, Table
from tests.comparing import assert_matches_sql, assert_same_rows

SAMPLE = Table(
    "sample", {"text": "string", "amount": "decimal(10,2)", "time": "timestamp_ntz"}
)


def test_staged_file_matches_bulk_load_format(spark, tmp_path):
    rows = [
        ('a|"b"', Decimal("-12.50"), datetime(2023, 1, 2)),
        ("", Decimal(0), None),
        (" c\\ ", None, None),
    ]
    folder = Path(
        stage_table(
            create_local_dataframe(spark, rows, SAMPLE.ddl).coalesce(1),
            SAMPLE,
            str(tmp_path),
        )
    )
    (part_file,) = folder.glob("part-*")
    assert folder.parent == tmp_path / "sample"
    assert (
        part_file.read_text()
        == '"a|""b"""|-12.50|2023-01-02 00:00:00\n|0.00|NULL\n c\\ |NULL|NULL\n'
    )


def test_edge_case_strings_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "|",
        "\\",
        '\\"',
        "\n",
        "\r",
        "a\r\nb",
        "#a",
        "\t",
        "\x00a",
        "﻿a",
        "é" * 9999,
    ]
    rows = [(text, None, None) for text in texts]
    folder = stage_table(
        create_local_dataframe(spark, rows, SAMPLE.ddl).repartition(len(rows), "text"),
        SAMPLE,
        str(tmp_path),
    )
    assert_same_rows(read_staged(spark, SAMPLE, folder).collect(), rows)


def test_repeated_export_replaces_previous_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_staged_folder(spark, SAMPLE, str(tmp_path))
    previous_folder = Path(
        stage_table(
            create_local_dataframe(spark, [("earlier", None, None)], SAMPLE.ddl),
            SAMPLE,
            str(tmp_path),
        )
    )
    user_files = [
        tmp_path / "notes.txt",
        previous_folder.parent / "part-mine",
        previous_folder / "notes.txt",
    ]
    for path in user_files:
        path.write_text("")
    stage_table(
        create_local_dataframe(spark, [("later", None, None)], SAMPLE.ddl),
        SAMPLE,
        str(tmp_path),
    )
    assert (
        "".join(path.read_text() for path in tmp_path.rglob("part-*"))
        == "later|NULL|NULL\n"
    )
    assert all(path.exists() for path in user_files)


def test_export_from_another_run_is_superseded_but_not_removed(spark, tmp_path, caplog):
    other_run_file = tmp_path / "sample" / "load=000000001" / "part-0.txt"
    other_run_file.parent.mkdir(parents=True)
    other_run_file.write_text("earlier|NULL|NULL\n")
    stage_table(
        create_local_dataframe(spark, [("later", None, None)], SAMPLE.ddl),
        SAMPLE,
        str(tmp_path),
    )
    staged_df = read_staged(
        spark, SAMPLE, get_staged_folder(spark, SAMPLE, str(tmp_path))
    )
    assert_same_rows(staged_df.collect(), [("later", None, None)])
    assert other_run_file.exists() and "load=000000001 is superseded" in caplog.text


def test_stored_table_export_matches_export_from_feeds(
    spark, loaded_warehouse, awkward_dir, tmp_path
):
    records = export_table(
        spark, loaded_warehouse.location, "fact_order_items", str(tmp_path)
    )
    assert_matches_sql(
        records, awkward_dir, build_standalone_sql("fact_staging_export")
    )


def test_exported_star_schema_loads_into_another_warehouse(
    spark, warehouse, data_dir, tmp_path_factory
):
    source_dir = data_dir("sf0.001")
    staging_dir = str(tmp_path_factory.mktemp("staging"))
    star_staging_export(spark, source_dir, staging_dir)
    for table in STAR_TABLES:
        warehouse.create(table)
        loaded_df = load_staging_files(
            spark,
            warehouse.location,
            table.name,
            get_staged_folder(spark, table, staging_dir),
        )
        assert_matches_sql(loaded_df, source_dir, build_standalone_sql(table.name))


def test_bad_records_fail_the_load_and_are_all_stored(spark, warehouse, tmp_path):
    warehouse.replace(
        SAMPLE, create_local_dataframe(spark, [("kept", None, None)], SAMPLE.ddl)
    )
    malformed = ["a|1.00", "a|1.00", "a|1|NULL|x", "lone", '"a"b|1|NULL']
    input_records = [
        '"good|\nstill"|1.00|NULL',
        *malformed,
        '"a\nb"|1,5|soon',
        "a|100000000|NULL",
    ]
    (tmp_path / "first.txt").write_text("from|an|earlier|load\n")
    (tmp_path / "sent.txt").write_text("\n".join(input_records))
    for name in ("first.txt", "sent.txt"):
        with pytest.raises(BadRecordsError, match=f"cannot load .*{name}: "):
            load_staged(warehouse, SAMPLE, str(tmp_path / name))
    assert_same_rows(warehouse.read(SAMPLE).collect(), [("kept", None, None)])

    errors = failed_load_errors(spark, warehouse.location)
    assert_same_rows(
        errors.select(
            "raw_line",
            "field_position",
            "err_reason",
            "raw_field_value",
            "colname",
            "col_type",
        ).collect(),
        [
            *[(record, 0, "malformed line", None, None, None) for record in malformed],
            (input_records[-2], 2, "invalid number", "1,5", "amount", "decimal(10,2)"),
            (input_records[-2], 3, "invalid value", "soon", "time", "timestamp_ntz"),
            (input_records[-1], 2, "overflow", "100000000", "amount", "decimal(10,2)"),
        ],
    )
    assert {(row.table_name, Path(row.file_path).name) for row in errors.collect()} == {
        ("sample", "sent.txt")
    }
