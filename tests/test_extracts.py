"""Tests for CSV extract ingestion. The input lines are synthetic, and many are deliberately malformed."""

import gzip
import re
from datetime import datetime

import pytest

from starloom.errors import WarehouseError
from starloom.schemas import LOCATIONS, PRODUCTS
from starloom.sources.extracts import ingest_csv, read_extract
from tests.helpers import to_multiset, get_physical_plan, write_text

VALID_PRODUCT_LINES = {
    '1,"q", a ,+007,R ,2024-02-29,': (
        1,
        '"q"',
        " a ",
        7,
        "R ",
        datetime(2024, 2, 29),
        None,
    ),
    ",,,,,,": (None,) * 7,
    "-9223372036854775808,#,a\rb,-0, ,0001-01-01,9999-12-31 23:59:59": (
        *(-(2**63), "#", "a\rb", 0, " "),
        *(datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)),
    ),
    f"2,\\N,{'😀' * 50},,null,,": (2, "\\N", "😀" * 50, None, "null", None, None),
}

INVALID_PRODUCT_LINES = {
    " ": (1, "field_count", None),
    '1,k,"a,b",1,R,,': (8, "field_count", None),
    "id,key,name,cost,line,start,end": (7, "bad_integer", "prd_id"),
    " 1,k,n,1,R,,": (7, "bad_integer", "prd_id"),
    "9223372036854775808,k,n,1,R,,": (7, "bad_integer", "prd_id"),
    "1,k,n,2147483648,R,,": (7, "bad_integer", "prd_cost"),
    "1,k,n,1.0,R,,": (7, "bad_integer", "prd_cost"),
    "1,k,n,٣,R,,": (7, "bad_integer", "prd_cost"),
    f"1,k,{'n' * 51},x,R,,": (7, "too_long", "prd_nm"),
    "1,k,n,1,R,2023-02-29,": (7, "bad_date", "prd_start_dt"),
    "1,k,n,1,R,2023-2-1,": (7, "bad_date", "prd_start_dt"),
    "1,k,n,1,R,0000-01-01,": (7, "bad_date", "prd_start_dt"),
    "1,k,n,1,R,,2023-02-01T10:00:00": (7, "bad_date", "prd_end_dt"),
    "1,k,n,1,R,,2023-02-01 24:00:00": (7, "bad_date", "prd_end_dt"),
    "1,k,n,1,R,,2023-02-01\r": (7, "bad_date", "prd_end_dt"),
}


def test_preserves_valid_fields_and_rejects_invalid_lines_with_reason(spark, tmp_path):
    write_text(
        tmp_path / "crm_prd_info.csv",
        "\r\n".join(["header", *INVALID_PRODUCT_LINES, "", *VALID_PRODUCT_LINES]),
    )
    rejected_df = read_extract(spark, str(tmp_path), PRODUCTS).lines.filter(
        "reason IS NOT NULL"
    )
    assert to_multiset(ingest_csv(spark, str(tmp_path), PRODUCTS)) == to_multiset(
        VALID_PRODUCT_LINES.values()
    )
    assert to_multiset(
        rejected_df.select("line_text", "field_count", "reason", "column_name")
    ) == to_multiset((line, *error) for line, error in INVALID_PRODUCT_LINES.items())


@pytest.mark.parametrize("split_bytes", ["200", "1m"])
def test_skips_only_first_line_of_each_file(spark, settings, tmp_path, split_bytes):
    lines = [f"K{number},DE" for number in range(100)]
    write_text(
        tmp_path / "erp_loc_a101_1.csv", "\n".join(["cid,cntry", "cid,cntry", *lines])
    )
    write_text(tmp_path / "erp_loc_a101_2.csv", "\nafter,empty header\n")
    write_text(tmp_path / "erp_loc_a101_3.csv", "only,header")
    write_text(tmp_path / "erp_loc_a101_4.csv", "")
    (tmp_path / "erp_loc_a101_5.csv.gz").write_bytes(
        gzip.compress(b"cid,cntry\nfrom,gzip\n")
    )
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with settings(partition_conf):
        rows = to_multiset(ingest_csv(spark, str(tmp_path), LOCATIONS))
    assert rows == to_multiset(
        line.split(",")
        for line in [*lines, "cid,cntry", "after,empty header", "from,gzip"]
    )


def test_discovers_files_by_table_name_or_source_system_directory(spark, tmp_path):
    expected = [
        "ERP_LOC_A101.csv",
        "erp_loc_a101/2025/a.csv",
        "from_erp/Loc_A101_x.csv",
    ]
    for name in [*expected, "erp_cust_az12.csv", "from_crm/loc_a101.csv"]:
        write_text(tmp_path / name, f"header\n{name},DE\n")
    assert to_multiset(ingest_csv(spark, str(tmp_path), LOCATIONS)) == to_multiset(
        (name, "DE") for name in expected
    )


def test_backup_and_temp_files_are_logged_and_ignored(spark, tmp_path, caplog):
    for suffix in ("csv", "csv.bak", "csv.tmp"):
        write_text(tmp_path / f"erp_loc_a101.{suffix}", "header\nK1,DE\n")
    df = ingest_csv(spark, str(tmp_path), LOCATIONS)
    assert df.collect() == [("K1", "DE")] and df.sparkSession is spark
    assert (
        "erp_loc_a101.csv.bak" in caplog.text and "erp_loc_a101.csv.tmp" in caplog.text
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(df))


def test_reads_all_files_in_large_directory(spark, tmp_path):
    for number in range(150):
        write_text(
            tmp_path / "[new]" / f"erp_loc_a101_{number}.csv", f"header\nK{number},DE\n"
        )
    assert to_multiset(
        ingest_csv(spark, str(tmp_path / "[new]"), LOCATIONS)
    ) == to_multiset((f"K{n}", "DE") for n in range(150))


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "erp_loc_a101.csv").write_bytes(b"header\nK1,Per\xfa\r\nK2,DE\n")
    assert to_multiset(ingest_csv(spark, str(tmp_path), LOCATIONS)) == to_multiset(
        [("K1", "Per�"), ("K2", "DE")]
    )


def test_missing_extract_raises_and_empty_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(WarehouseError, match="no extract"):
        ingest_csv(spark, str(tmp_path), LOCATIONS)
    (tmp_path / LOCATIONS).mkdir()
    assert ingest_csv(spark, str(tmp_path), LOCATIONS).collect() == []
