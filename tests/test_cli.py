"""Tests for the CLI, run in the shared test SparkSession."""

from unittest.mock import Mock

import pytest

from martwright import cli
from martwright.definitions import get_job_sql
from martwright.jobs import JOBS
from martwright.plans import order_book
from martwright.plans.fact import FACT_TABLE
from martwright.sources.catalog import drop_scratch_namespaces
from martwright.sources.tables import resolve_namespace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.extracts import EDGE_CASE_PERIODS, make_release, write_extract, write_table


@pytest.fixture
def run(spark, target):
    return lambda *args: cli.execute(
        spark, cli.parse_args([*map(str, args), "--target", target.namespace])
    )


@pytest.fixture
def lasting_catalog(monkeypatch):
    """Bypass the persistent catalog check, since all commands in a test share one session."""
    monkeypatch.setattr(cli, "_catalog_forgets", lambda spark, namespace: False)


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(JOBS) + len(cli.STREAMS)
    assert all(line.endswith(".") for line in lines)


def test_report_accepts_parameters_and_writes_table_of_same_name(tmp_path, target, run):
    source_dir = write_extract(
        tmp_path,
        sales_release=[make_release("1", due="2024-01-01")],
        sales_po_line=[("1", None, None)],
    )
    run(
        "run", "backlog_aging", "--source", source_dir, "--set", "report_day=2024-02-01"
    )
    assert_same_rows(
        target.read("backlog_aging").collect(), [(None, "31-60", 1, 10.0, 0.0)]
    )


def test_jobs_sharing_order_book_match_reference_sql(awkward, target, run, monkeypatch):
    materialize_spy = Mock(wraps=order_book.materialize)
    monkeypatch.setattr(order_book, "materialize", materialize_spy)
    jobs = [
        "register_source_views",
        "backlog_aging",
        "order_mix_cube",
        "freight_allocation",
        "part_price_spread",
    ]
    assert run(
        "run", *jobs, "--source", awkward, "--set", "report_day=2025-01-01"
    ).count() == len(jobs)
    for job in jobs:
        assert_matches_sql(target.read(job), awkward, get_job_sql(job))
    labels = [call.args[1] for call in materialize_spy.call_args_list]
    assert sorted(labels) == [
        "current-lines",
        "current-orders",
        "current-prices",
        "current-releases",
    ]


def test_dropping_scratch_namespaces_preserves_extract_files(spark, tmp_path):
    namespace = resolve_namespace(spark, write_extract(tmp_path))
    files = sorted(tmp_path.iterdir())
    drop_scratch_namespaces(spark)
    assert not spark.catalog.databaseExists(namespace)
    assert sorted(tmp_path.iterdir()) == files


def test_rejects_unknown_parameter(awkward, run):
    with pytest.raises(SystemExit, match="no parameter colour"):
        run("run", "backlog_aging", "--source", awkward, "--set", "colour=red")


def test_maintenance_command_rejects_non_persistent_catalog(awkward, run):
    with pytest.raises(SystemExit, match="earlier runs"):
        run("backfill", "2024-06", "--source", awkward)


@pytest.mark.usefixtures("lasting_catalog")
def test_fact_table_refresh_backfill_diff_delete_and_compact(tmp_path, target, run):
    static_tables = {
        "sales_po_line": [("1", None, None)],
        "fiscal_period": EDGE_CASE_PERIODS,
    }
    old_release = make_release("1", ship="2024-06-10")
    new_release = make_release("2", ship="2024-07-10")
    before_dir = write_extract(
        tmp_path / "before", sales_release=[old_release], **static_tables
    )
    after_dir = write_extract(
        tmp_path / "after", sales_release=[old_release, new_release], **static_tables
    )
    increment_dir = write_extract(tmp_path / "increment", sales_release=[new_release])

    run("load", "--by-period", "--source", before_dir)
    target.replace("yesterday", target.read(FACT_TABLE))
    assert (
        run("refresh", "--source", after_dir, "--increment", increment_dir).count() == 2
    )
    assert [
        row.row_count
        for row in run("backfill", "2024-07", "--source", after_dir).collect()
    ] == [1]
    diff_df = run("diff", target.name("yesterday"), target.name(FACT_TABLE))
    assert_same_rows(diff_df.collect(), [("2024-06", 1, 0, 0), ("2024-07", 0, 1, 0)])
    run("delete", "--source", before_dir, "--keys", increment_dir)
    assert run("compact-fact").collect() == [("2024-06", 1, 1, 0.0, 1, 1)]


@pytest.mark.usefixtures("lasting_catalog")
def test_landed_files_are_upserted_and_streamed(tmp_path, run):
    versions = [
        make_release("1", due="2024-05-01"),
        make_release("1", due="2024-05-04", saved="2024-02-01"),
    ]
    write_table(tmp_path / "sales_release" / "first.parquet", "sales_release", versions)
    assert [
        row.due_date.day for row in run("upsert", tmp_path / "sales_release").collect()
    ] == [4]
    assert [
        row.days_moved
        for row in run("stream", "track_reschedules", "--landing", tmp_path).collect()
    ] == [3]
