"""End-to-end tests for the warehouse CLI."""

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from tests.helpers import to_multiset, local_path, get_expected_rows


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command on the warehouse and returns (exit code, stdout + stderr)."""

    def run_command(name, *args):
        exit_code = main([name, str(warehouse.root), *args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_load_check_report_and_export(run, awkward_snapshot, tmp_path):
    assert run("adopt", awkward_snapshot)[0] == 0
    exit_code, output = run(
        "load", "--layers", "silver", "gold", "--as-of", "2025-01-01"
    )
    assert exit_code == 0 and "fact_sales" in output

    exit_code, output = run("check", "gold", "--fail-on-findings")
    assert (
        exit_code == 1 and "check_orphan_facts" in output and "CHECKS_FAILED" in output
    )

    assert run("reports")[0] == 0
    assert (
        run(
            "sql",
            "SELECT * FROM gold.report_products",
            "--output",
            str(tmp_path / "out"),
        )[0]
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == len(
        get_expected_rows(awkward_snapshot, "report_products")
    )
    assert "too_old" in run("query", "check_birthdate_range")[1]

    first_export = run("export", "sorted")[1]
    assert list(local_path(first_export.strip()).glob("*.parquet"))
    assert (
        run("merge", "crm_sales_feed", f"{awkward_snapshot}/crm_sales_feed.parquet")[0]
        == 0
    )
    assert run("export", "sorted")[1] != first_export
    assert first_export in run("unused")[1]


def test_keys_and_stream_commands_write_expected_tables(
    run, warehouse, awkward_snapshot
):
    run("adopt", awkward_snapshot)
    run("load", "--layers", "silver")
    run("keys")
    run("keys", f"{awkward_snapshot}/crm_cust_feed.parquet")
    run("stream", "quality", awkward_snapshot)
    queries = {
        "silver.customer_keys": "stable_customer_keys",
        "quality.sales_extract_faults": "stream_quality_monitor",
    }
    for table, query_name in queries.items():
        assert to_multiset(warehouse.table(table)) == to_multiset(
            get_expected_rows(awkward_snapshot, query_name)
        )


def test_failure_prints_error_code_and_exits_non_zero(run, tmp_path):
    exit_code, output = run("load", "--source", str(tmp_path / "nowhere"))
    assert exit_code == 1 and "MISSING_EXTRACT" in output
    assert "skipped" in run("log")[1]


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "for cross-selling" in capsys.readouterr().out
