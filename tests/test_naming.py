"""Tests for site-specific source and target name mappings."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright import cli
from martwright.definitions import get_job_sql
from martwright.sources import Naming, Target
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import resolve_namespace
from martwright.streaming import Feed
from martwright.streaming.activity import track_daily_activity
from tests.comparison import assert_matches_sql

EXAMPLE_CONFIG_PATH = (
    Path(__file__).resolve().parents[1] / "conf" / "names.example.toml"
)
NAMING = Naming.from_file(EXAMPLE_CONFIG_PATH)


@pytest.fixture(scope="module")
def renamed(awkward, tmp_path_factory) -> str:
    """Copy the edge-case extract using the example config's names, and also write its releases as landing files."""
    source_dir = tmp_path_factory.mktemp("renamed")
    for table in SOURCE_SCHEMAS:
        arrow_table = pq.read_table(f"{awkward}/{table}.parquet").rename_columns(
            dict(NAMING.columns.get(table, {}))
        )
        pq.write_table(arrow_table, source_dir / f"{NAMING.stored_name(table)}.parquet")
    pq.write_to_dataset(
        pq.read_table(source_dir / "sales_release.parquet"),
        source_dir / "sales_release",
    )
    return str(source_dir)


@pytest.fixture
def run(spark, target):
    return lambda *args: cli.execute(
        spark,
        cli.parse_args(
            [*args, "--names", str(EXAMPLE_CONFIG_PATH), "--target", target.namespace]
        ),
    )


def test_load_uses_configured_source_and_target_names(awkward, renamed, target, run):
    run("load", "--source", renamed, "--strict")
    assert (
        assert_matches_sql(target.read("dim_order"), awkward, get_job_sql("dim_po")) > 0
    )
    assert (
        assert_matches_sql(
            target.read("fact_sales"), awkward, get_job_sql("fact_sales_release")
        )
        > 0
    )
    assert not target.exists("dim_po")


def test_jobs_resolve_renamed_tables_in_namespace(spark, awkward, renamed, target, run):
    run(
        "run",
        "source_status",
        "inside_sales_ranking",
        "--source",
        resolve_namespace(spark, renamed, NAMING),
    )
    assert {row.status for row in target.read("source_status").collect()} == {
        "registered"
    }
    assert (
        assert_matches_sql(
            target.read("inside_sales_ranking"),
            awkward,
            get_job_sql("inside_sales_ranking"),
        )
        > 0
    )


def test_stream_reads_renamed_columns(spark, awkward, renamed, target):
    activity_df = track_daily_activity(Feed(spark, renamed, naming=NAMING), target)
    assert (
        assert_matches_sql(activity_df, awkward, get_job_sql("daily_release_activity"))
        > 0
    )


def test_column_mapping_swaps_names_and_drops_conflicting_column(frame):
    column_mapping = {
        "user_no": "STAFF_NO",
        "first_name": "last_name",
        "last_name": "first_name",
    }
    df = frame(
        [(9, 1, "b", "a")],
        "User_No int, Staff_No int, first_name string, last_name string",
    )
    standardized_df = Naming(columns={"erp_user": column_mapping}).standardized(
        "erp_user", df
    )
    assert standardized_df.first().asDict() == {
        "user_no": 1,
        "first_name": "a",
        "last_name": "b",
    }


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        ({"sources": {"orders": "x"}}, "not source tables"),
        ({"sources": {"sales_po": "Sales_Price"}}, "several source tables"),
        ({"columns": {"erp_user": {"age": "x"}}}, "not columns of erp_user"),
        (
            {"columns": {"erp_user": {"first_name": "last_name"}}},
            "several columns of erp_user",
        ),
        ({"targets": {"dim_po": "t", "dim_part": "T"}}, "several target tables"),
    ],
)
def test_rejects_unknown_and_duplicate_names(names, complaint):
    with pytest.raises(ValueError, match=complaint):
        Naming(**names)


def test_rejects_write_to_name_mapped_to_another_table(spark):
    target = Target.of(spark, None, Naming(targets={"dim_po": "dim_part"}))
    with pytest.raises(ValueError, match="dim_part"):
        target.replace("dim_part", spark.range(1))


def test_cli_reports_unknown_source_table(renamed, run):
    with pytest.raises(SystemExit, match=r"not source tables: \['orders'\]"):
        run("load", "--source", renamed, "--table", "orders=x")
