"""Tests for reading exports. All CSV files, including the corrupt ones, are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.plans.load.refresh import dim_sellers
from stallbook.sources.exports import read_csv_export
from stallbook.sources.feeds import Feeds, MissingFeeds
from stallbook.sources.records import BadRecordsError
from stallbook.sources.tables import SchemaMismatchError, Table
from tests.comparing import assert_same_rows


def read_notes(spark, csv_dir: Path, numbered: bool = True):
    columns = {"name": "string", "note": "string"} | (
        {"line_no": "bigint"} if numbered else {}
    )
    return read_csv_export(spark, str(csv_dir), Table("notes", columns))


def write_csv(
    path: Path, header: list[str], records: list[list[str]], line_end: str = "\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *records])


def test_normalizes_headers_null_markers_and_integral_floats(spark, tmp_path):
    header = [
        " Payment Value ",
        "remark",
        "ORDER_ID",
        "Payment Type",
        "payment_installments",
    ]
    records = [["1.5", "x", "o1", 'a,"b"\\', "2.0"], ["NaN", "", "N/A", " NA", ""]]
    write_csv(tmp_path / "raw_payments.csv", header, records)
    payments_df = Feeds(spark, str(tmp_path))["payments"]
    assert [dtype for _, dtype in payments_df.dtypes] == [
        "string",
        "string",
        "smallint",
        "decimal(10,2)",
    ]
    assert_same_rows(
        payments_df.collect(),
        [("o1", 'a,"b"\\', 2, Decimal("1.50")), (None, " NA", None, None)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("marks", ['ab," é', 'ab," \n\r'])
def test_splits_large_files_and_preserves_record_order(
    cluster_like, tmp_path, marks, line_end
):
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    cluster_like.conf.set("spark.sql.shuffle.partitions", "4")
    rng = random.Random(1)
    records = [
        [str(i), "".join(rng.choices(marks, k=rng.randint(1, 30)))] for i in range(600)
    ]
    write_csv(tmp_path / "1.csv", ["name", "note"], records[:250], line_end)
    write_csv(tmp_path / "2.csv", ["name", "note"], records[250:], line_end)
    numbered_rows = read_notes(cluster_like, tmp_path).orderBy("line_no").collect()
    assert [[row.name, row.note] for row in numbered_rows] == records
    assert len({row.line_no for row in numbered_rows}) == len(records)
    unnumbered_df = read_notes(cluster_like, tmp_path, numbered=False)
    assert (
        unnumbered_df.rdd.getNumPartitions() > 2 or len(unnumbered_df.inputFiles()) > 2
    )
    assert_same_rows(unnumbered_df.collect(), records)


def test_reads_records_spanning_buffer_boundaries(spark, tmp_path):
    rng = random.Random(2)
    records = [
        [str(i), "".join(rng.choices('ab,"\né', k=rng.randint(1, 900)))]
        for i in range(6000)
    ]
    write_csv(tmp_path / "a.csv", ["name", "note"], records)
    assert_same_rows(read_notes(spark, tmp_path, numbered=False).collect(), records)


def test_unescaped_quotes_and_blank_lines_do_not_merge_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,note\n5" disk,x\n\n"two\n\nlines",y\n8" disk,z'
    )
    (tmp_path / "b c.csv").write_text('name,note\n1,disk 5"\n\n2,disk 8"\n')
    expected = [('5" disk', "x", 2), ("two\n\nlines", "y", 3), ('8" disk', "z", 4)]
    assert_same_rows(
        read_notes(spark, tmp_path).collect(),
        [*expected, ("1", 'disk 5"', 6), ("2", 'disk 8"', 7)],
    )


@pytest.mark.parametrize("name", ["one line", "two\nlines"])
def test_skips_blank_lines_before_header(spark, tmp_path, name):
    (tmp_path / "a b.csv").write_bytes(f'\n \n\r\nname,note\n"{name}",x\n\r\n'.encode())
    assert_same_rows(read_notes(spark, tmp_path).collect(), [(name, "x", 2)])


@pytest.mark.parametrize(
    "text",
    [
        'x,"open\n' + "a,b\n" * 998 + 'y,"open\nlast,z\n',
        'x,"open\n' + "a,b\n" * 20,
        'x,"open\na,b\nc,"closed"\n',
        'a,b\nx,"open',
        'a,b\n"open,x\n',
        'x,"closed" too early\n',
    ],
    ids=[
        "two",
        "one",
        "before a good one",
        "at the very end",
        "in the first field",
        "text after it",
    ],
)
def test_malformed_quoting_raises_error_with_file_name(spark, tmp_path, text):
    (tmp_path / "good.csv").write_text("name,note\na,b\n")
    (tmp_path / "spoilt.csv").write_text(f"name,note\n{text}")
    with pytest.raises(BadRecordsError, match="spoilt.csv: malformed line"):
        read_notes(spark, tmp_path, numbered=False)


def test_assigns_line_numbers_in_compressed_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'name,note\n"two\nlines",x\nlast,y\n')
    )
    assert_same_rows(
        read_notes(spark, tmp_path).collect(),
        [("two\nlines", "x", 2), ("last", "y", 3)],
    )


def test_preserves_existing_line_number_column(spark, tmp_path):
    header = ["Line No", "product_category_name", "product_category_name_english"]
    write_csv(tmp_path / "names.csv", header, [["70", "a", "b"]])
    feeds = Feeds(spark, str(tmp_path), {"category_translation": "names.csv"})
    assert_same_rows(feeds["category_translation"].collect(), [(70, "a", "b")])


@pytest.mark.parametrize("numbered", [False, True])
@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (["name,note\n1,2\n", "note,name\n2,1\n"], "header"),
        (["name,note\n1,2,3\n"], "malformed line"),
        (["name,note\n1\n"], "malformed line"),
        (['name,note\n"a\nb",c\n"1,2"\n'], "malformed line"),
    ],
)
def test_rejects_mismatched_headers_and_field_counts(
    spark, tmp_path, texts, complaint, numbered
):
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_notes(spark, tmp_path, numbered)


def test_invalid_number_raises_instead_of_casting_to_null(spark, tmp_path):
    header = ["order_id", "payment_type", "payment_installments", "payment_value"]
    write_csv(tmp_path / "raw_payments.csv", header, [["o1", "wallet", "1", "1,5"]])
    with pytest.raises(BadRecordsError, match="invalid number in payment_value: 1,5"):
        Feeds(spark, str(tmp_path))["payments"].collect()


def test_schema_mismatch_reports_missing_column(spark, tmp_path):
    write_csv(
        tmp_path / "raw_sellers.csv", ["seller_id", "seller_city", "seller_state"], []
    )
    with pytest.raises(SchemaMismatchError, match="seller_zip_code_prefix"):
        Feeds(spark, str(tmp_path))["sellers"]


def test_reports_all_missing_feeds(spark, empty_dir):
    with pytest.raises(MissingFeeds) as exc_info:
        Feeds(
            spark, empty_dir, {"orders": "gone.csv", "sellers": "gone.parquet"}
        ).verified()
    assert exc_info.value.feeds == ["orders", "sellers"]


def test_job_normalizes_parquet_column_names_and_resolves_manifest_files(
    spark, warehouse, export
):
    export_dir = export()
    raw_data = {
        "SELLER STATE": ["AA"],
        " Seller Id": ["s"],
        "seller_city": ["x"],
        "Seller Zip Code Prefix": ["01234"],
    }
    pq.write_table(
        pa.table(raw_data).drop_columns("seller_city"),
        Path(export_dir, "shops.parquet"),
    )
    Path(export_dir, "feeds.json").write_text('{"sellers": "shops.parquet"}')
    with pytest.raises(SchemaMismatchError, match="seller_city"):
        dim_sellers(spark, export_dir, warehouse.location)
    assert warehouse.table_names() == []
    pq.write_table(pa.table(raw_data), Path(export_dir, "shops.parquet"))
    assert_same_rows(
        dim_sellers(spark, export_dir, warehouse.location).collect(),
        [("s", 1234, "x", "AA")],
    )
