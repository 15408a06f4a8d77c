"""Test that streams converge to the batch SQL result regardless of arrival order or where a run is interrupted."""

import random
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from martwright.definitions import get_job_sql
from martwright.plans.dimensions import load_dimensions
from martwright.sources import Sources
from martwright.streaming import Feed
from martwright.streaming.activity import track_daily_activity
from martwright.streaming.fact_feed import STATIC_DIMENSIONS, append_fact
from martwright.streaming.feed import LostCheckpointError
from martwright.streaming.history_feed import track_release_history
from martwright.streaming.open_quantity import OPEN_RELEASES_TABLE, track_open_quantity
from martwright.streaming.reschedules import track_reschedules
from martwright.streaming.shipment_match import match_shipments
from martwright.workspace import CHECKPOINT_DIR_SETTING, setting
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.extracts import (
    make_edge_case_tables,
    make_release,
    write_extract,
    write_table,
)
from tests.faults import losing_partitions_in_a_swap

# Streaming jobs, keyed by the name of the SQL query that defines their expected final result.
STREAMS = {
    "fact_sales_release": append_fact,
    "dim_release_history": lambda feed, sources, target: track_release_history(
        feed, target
    ),
    "open_quantity_by_part": track_open_quantity,
    "daily_release_activity": lambda feed, sources, target: track_daily_activity(
        feed, target
    ),
    "reschedule_alerts": lambda feed, sources, target: track_reschedules(feed, target),
    "shipment_confirmations": lambda feed, sources, target: match_shipments(
        feed, target
    ),
}


class CrashingFeed(Feed):
    """Feed that fails between writing a batch and committing the checkpoint, so Spark replays the batch."""

    def catch_up(self, stream, write, *args, **kwargs):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise OSError("made-up crash")

        super().catch_up(stream, write_and_crash, *args, **kwargs)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    for table in ("sales_release", "sales_shipper_line"):
        (tmp_path / table).mkdir()
    return Feed(spark, str(tmp_path))


def write_to_feed(feed: Feed, **tables: list[tuple]) -> Feed:
    for table, rows in tables.items():
        write_table(Path(feed.landing, table, f"{uuid4().hex}.parquet"), table, rows)
    return feed


@pytest.mark.parametrize("result", STREAMS)
def test_exactly_once_results_despite_out_of_order_data_and_crash(
    spark, awkward, feed, target, result
):
    job = STREAMS[result]
    sources = Sources.of(spark, awkward)
    tables = make_edge_case_tables()
    if job is append_fact:
        load_dimensions(sources, target, STATIC_DIMENSIONS)
    releases = tables["sales_release"]
    lines = tables["sales_shipper_line"]
    random.Random(1).shuffle(releases)

    job(
        write_to_feed(
            feed, sales_release=releases[0::3], sales_shipper_line=lines[0::3]
        ),
        sources,
        target,
    )
    write_to_feed(feed, sales_release=releases[1::3], sales_shipper_line=lines[1::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(CrashingFeed(spark, feed.landing), sources, target)
    stored_df = job(
        write_to_feed(
            feed, sales_release=releases[2::3], sales_shipper_line=lines[2::3]
        ),
        sources,
        target,
    )
    assert assert_matches_sql(stored_df, awkward, get_job_sql(result)) > 0


@pytest.mark.parametrize("result", STREAMS)
def test_empty_landing_directory_produces_empty_table(
    spark, awkward, feed, target, result
):
    job = STREAMS[result]
    sources = Sources.of(spark, awkward)
    if job is append_fact:
        load_dimensions(sources, target, STATIC_DIMENSIONS)
    assert job(feed, sources, target).isEmpty()


def test_stream_resumes_after_shared_dir_changes_and_raises_on_lost_checkpoint(
    spark, feed, target, tmp_path
):
    for key in "12":
        match_shipments(
            write_to_feed(
                feed,
                sales_release=[make_release(key, shipped="5")],
                sales_shipper_line=[("9", key)],
            ),
            target,
        )
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, CHECKPOINT_DIR_SETTING, str(tmp_path / "next-application")),
    ):
        assert sorted(
            row.release_key for row in match_shipments(feed, target).collect()
        ) == ["1", "2"]
    with pytest.raises(LostCheckpointError):
        match_shipments(Feed(spark, feed.landing, str(tmp_path / "lost")), target)


@pytest.mark.parametrize("job", [track_reschedules, track_release_history])
def test_replay_recovers_partition_lost_during_swap(feed, target, job):
    def make_versions(key: str, *months: int) -> list[tuple]:
        return [
            make_release(key, due=f"2024-05-0{month}", saved=f"2024-0{month}-01")
            for month in months
        ]

    before = job(
        write_to_feed(
            feed, sales_release=make_versions("1", 1, 3) + make_versions("2", 1, 3)
        ),
        target,
    ).collect()
    with losing_partitions_in_a_swap(), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        job(write_to_feed(feed, sales_release=make_versions("1", 2)), target)
    after = job(feed, target).collect()
    assert len(after) == len(before) + 1
    assert {row for row in before if row.release_key == "2"} <= set(after)


def test_single_row_batch_rewrites_only_one_open_releases_file(
    spark, feed, target, tmp_path
):
    keys = list(map(str, range(10)))
    sources = Sources.of(
        spark,
        write_extract(
            tmp_path / "lines", sales_po_line=[(key, None, key) for key in keys]
        ),
    )
    track_open_quantity(
        write_to_feed(feed, sales_release=[make_release(key, key) for key in keys]),
        sources,
        target,
    )
    files = set(target.read(OPEN_RELEASES_TABLE).inputFiles())
    track_open_quantity(
        write_to_feed(
            feed, sales_release=[make_release("3", "3", "7", saved="2024-02-01")]
        ),
        sources,
        target,
    )
    assert (
        len(files) == 10
        and len(files - set(target.read(OPEN_RELEASES_TABLE).inputFiles())) == 1
    )


def test_file_backlog_is_processed_in_bounded_batches(spark, feed, target):
    for key in "123":
        write_to_feed(feed, sales_release=[make_release(key)])
    batch_sizes = []
    limited_feed = Feed(spark, feed.landing, max_batch_bytes=1)
    limited_feed.catch_up(
        limited_feed.read("sales_release"),
        lambda df, _: batch_sizes.append(df.count()),
        target,
        "sizes",
    )
    assert batch_sizes == [1, 1, 1]


def test_newer_version_moves_open_quantity_to_another_part(
    spark, feed, target, tmp_path
):
    sources = Sources.of(
        spark,
        write_extract(
            tmp_path / "lines", sales_po_line=[("1", None, "11"), ("2", None, "22")]
        ),
    )
    initial_df = track_open_quantity(
        write_to_feed(feed, sales_release=[make_release("1", "1", "10", "0")]),
        sources,
        target,
    )
    assert_same_rows(initial_df.collect(), [(11, 1, 10.0, None)])
    newer = make_release("1", "2", "10", "4", saved="2024-03-01")
    older = make_release("1", "1", "99", saved="2023-01-01")
    updated_df = track_open_quantity(
        write_to_feed(feed, sales_release=[newer, older]), sources, target
    )
    assert_same_rows(updated_df.collect(), [(22, 1, 6.0, None)])


def test_late_arriving_version_retracts_alert(feed, target):
    versions = [
        make_release("1", due="2024-05-10", saved="2024-01-01"),
        make_release("1", due="2024-05-03", saved="2024-03-01"),
    ]
    reschedule = (date(2024, 5, 10), date(2024, 5, 3), -7)
    alerts_df = track_reschedules(write_to_feed(feed, sales_release=versions), target)
    assert_same_rows(alerts_df.collect(), [("1", datetime(2024, 3, 1), *reschedule)])
    late_version = make_release("1", due="2024-05-03T09:00", saved="2024-02-01")
    alerts_df = track_reschedules(
        write_to_feed(feed, sales_release=[late_version]), target
    )
    assert_same_rows(alerts_df.collect(), [("1", datetime(2024, 2, 1), *reschedule)])


def test_late_arriving_version_splits_history_interval(feed, target):
    unchanged_versions = [
        make_release("1", quantity="12", saved="2024-01-01"),
        make_release("1", quantity="12.000", saved="2024-03-01"),
    ]
    assert (
        track_release_history(
            write_to_feed(feed, sales_release=unchanged_versions), target
        ).count()
        == 1
    )
    history_df = track_release_history(
        write_to_feed(
            feed, sales_release=[make_release("1", quantity="5", saved="2024-02-01")]
        ),
        target,
    )
    assert_same_rows(
        history_df.select("version_no", "quantity_ordered", "valid_to").collect(),
        [
            (1, 12.0, datetime(2024, 2, 1)),
            (2, 5.0, datetime(2024, 3, 1)),
            (3, 12.0, None),
        ],
    )
