"""Tests for shuffles, writes and per-task data volume in large-table plans. All test data is synthetic."""

import re
from collections import Counter
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from martwright.definitions import get_job_sql
from martwright.operators import joins
from martwright.operators.copies import count_duplicate_rows
from martwright.operators.joins import filter_by_keys_null_safe
from martwright.plans.dimensions import build_shippers, load_dimensions
from martwright.plans.fact import FACT_TABLE, build_fact, fact_sales_release
from martwright.plans.fact_files import compact_fact
from martwright.plans.incremental import (
    compare_loads,
    refresh_fact,
    store_fact_by_period,
)
from martwright.plans.load import sales_mart_full_load
from martwright.quality.fan_out import fact_reconciliation
from martwright.quality.keys import key_cast_audit, orphan_reference_audit
from martwright.sources import Sources
from martwright.streaming import Feed
from martwright.streaming.fact_feed import STATIC_DIMENSIONS, append_fact
from martwright.streaming.journal import append_and_read_history
from martwright.workspace import materialize, setting
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.extracts import make_order, make_release, write_extract, write_table

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

pytestmark = pytest.mark.usefixtures("as_if_large")


@dataclass(frozen=True)
class WritePlan:
    columns: list[str]
    shuffles: list[set[str]]
    split_bytes: int
    scans: list[str]


def shuffles(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_scanned_tables(df: DataFrame) -> list[str]:
    """Return the extract tables that the physical plan reads, with one entry per scan."""
    return re.findall(
        r"Location: .*/(\w+)\.parquet\]", get_physical_plan(df, "formatted")
    )


def count_shuffles(writes: list[WritePlan], column: str) -> int:
    return sum(
        column in shuffled_columns
        for write in writes
        for shuffled_columns in write.shuffles
    )


@pytest.fixture
def writes(monkeypatch) -> list[WritePlan]:
    """Capture a WritePlan for each DataFrame write, in call order."""
    captured = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, df: DataFrame) -> None:
        split_bytes = int(df.sparkSession.conf.get(SPLIT_SETTING).rstrip("b"))
        captured.append(
            WritePlan(df.columns, shuffles(df), split_bytes, get_scanned_tables(df))
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return captured


@pytest.fixture
def stored(frame):
    """Return a factory that builds a file-backed DataFrame from literal rows."""
    return lambda rows, schema: materialize(frame(rows, schema), "rows")


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize(
    ("kind", "wanted", "others"),
    [
        (
            "string",
            ["7", "63", "-1", "08", "N/A", None, str(2**63 - 1)],
            ["07", " 7", "8", "71", "-65", "", "0"],
        ),
        ("int", [0, 63, -64, 2**31 - 1], [None, 1, 31, 64, -1, -(2**31)]),
    ],
)
def test_key_filter_matches_exactly_without_shuffle(stored, how, kind, wanted, others):
    df = stored([(key,) for key in (wanted + others) * 2], f"key {kind}")
    filtered_df = filter_by_keys_null_safe(
        df, stored([(key,) for key in wanted * 3], f"key {kind}"), "key", how
    )
    assert Counter(row.key for row in filtered_df.collect()) == Counter(
        (wanted if how == "semi" else others) * 2
    )
    assert shuffles(filtered_df) == []


@pytest.mark.parametrize(
    ("how", "expected"), [("semi", ["7", "7"]), ("anti", ["07", "8", "N/A", "", None])]
)
def test_canonical_key_set_uses_one_join_and_matches_no_noncanonical_keys(
    stored, how, expected
):
    df = stored(
        [(key,) for key in ["7", "7", "07", "8", "N/A", "", None]], "key string"
    )
    filtered_df = filter_by_keys_null_safe(
        df, stored([("7",), ("900",)], "key string"), "key", how
    )
    assert get_physical_plan(filtered_df).count("BroadcastHashJoin") == 1
    assert Counter(row.key for row in filtered_df.collect()) == Counter(expected)


def test_key_set_over_size_limit_is_not_broadcast(stored, monkeypatch):
    monkeypatch.setattr(joins, "KEY_SET_BYTES", 16)
    filtered_df = filter_by_keys_null_safe(
        stored([(1,), (2,), (None,)], "key int"),
        stored([(1,), (99,), (None,)], "key int"),
        "key",
    )
    assert_same_rows(filtered_df.collect(), [(1,), (None,)])
    assert "Broadcast" not in get_physical_plan(filtered_df)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, target):
    def write_and_get_codecs() -> set[str]:
        target.replace("t", spark.range(3, numPartitions=1))
        target.append("t", spark.range(3, numPartitions=1))
        paths = (
            target.read("t").inputFiles()
            + materialize(spark.range(3, numPartitions=1), "rows").inputFiles()
        )
        return {
            pq.read_metadata(urlparse(path).path).row_group(0).column(0).compression
            for path in paths
        }

    assert write_and_get_codecs() == {"ZSTD"}
    with setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        assert write_and_get_codecs() == {"SNAPPY"}


def test_key_cast_audit_counts_exactly_and_uses_small_input_splits(
    spark, tmp_path, writes
):
    keys = [
        "0",
        "31",
        "32",
        "63",
        "64",
        "-1",
        "-64",
        "2147483647",
        "-2147483648",
        "063",
        "2147483648",
        "x",
        None,
    ]
    audit_df = key_cast_audit(
        spark, write_extract(tmp_path, sales_shipper=[(key, 1.0) for key in keys * 2])
    )
    assert audit_df.filter("table_name = 'sales_shipper'").first()[2:] == (
        2,
        18,
        2,
        2,
        2,
        9,
    )
    assert [write.split_bytes for write in writes] == [16 << 20]


@pytest.fixture
def partners(monkeypatch) -> list[list[dict]]:
    """Capture the right-side rows of each shuffle join."""
    captured, original_join = [], joins._salted_join

    def capture_join(
        left_df: DataFrame, right_df: DataFrame, *args, **kwargs
    ) -> DataFrame:
        captured.append([row.asDict() for row in right_df.collect()])
        return original_join(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(joins, "_salted_join", capture_join)
    return captured


@pytest.fixture
def three_orders(spark, tmp_path) -> Sources:
    """Return sources with three orders, each with one line, one release and one shipment."""
    tables = {
        "sales_po": [make_order(key) for key in "123"],
        "sales_po_line": [(key, key, None) for key in "123"],
        "sales_price": [(key, 2.0, None) for key in "123"],
        "sales_release": [make_release(key, key) for key in "123"],
        "sales_shipper": [(key, 1.0) for key in "123"],
        "sales_shipper_line": [(key, key) for key in "123"],
    }
    return Sources.of(spark, write_extract(tmp_path / "extract", **tables))


def test_refresh_backfills_late_order_without_joining_other_orders_or_shipments(
    three_orders, target, partners
):
    orders_df = three_orders["sales_po"]
    store_fact_by_period(
        three_orders.replacing(sales_po=orders_df.filter("po_key != '2'")), target
    )
    partners.clear()
    fact_df = refresh_fact(
        three_orders, target, {"sales_po": orders_df.filter("po_key = '2'")}
    )
    assert_same_rows(
        fact_df.select("release_key", "po_key", "shipper_key").collect(),
        [(key,) * 3 for key in "123"],
    )
    assert max(map(len, partners)) == 1


def test_refresh_materializes_each_key_set_once_and_handles_noncanonical_keys(
    spark, tmp_path, target, writes
):
    keys = ["1", "1", "01", "N/A", "", None]
    extract_dir = write_extract(
        tmp_path,
        sales_release=[
            make_release(key, line) for key in keys for line in ("1", "2", None)
        ]
        + [make_release("3", "2")],
        sales_po_line=[(key, None, None) for key in ("1", "2", "2", None)],
        sales_price=[("01", 2.0, None), (None, 3.0, None)],
    )
    sources = Sources.of(spark, extract_dir)
    store_fact_by_period(
        sources.replacing(sales_price=sources["sales_price"].limit(0)), target
    )
    writes.clear()
    fact_df = refresh_fact(sources, target, {"sales_price": sources["sales_price"]})
    assert_matches_sql(fact_df, extract_dir, get_job_sql("fact_sales_release"))
    # Key sets: priced lines, releases (string and numeric), their lines, orders and shippers, and the stored keys.
    assert sum("_bits" in write.columns for write in writes) == 7


def test_delete_rewrites_partition_sorted_without_reshuffling(stored, target, writes):
    schema = "key int, day int, part string"
    target.replace(
        "t",
        stored([(1, 5, "a"), (2, 4, "a"), (3, 3, "a"), (4, 1, "b")], schema),
        "part",
    )
    target.replace_keys(
        "t", stored([(2,)], "key int"), stored([], schema), "key", "part", order=["day"]
    )
    assert writes[-1].shuffles == []
    assert target.read("t").filter("part = 'a'").collect() == [(3, 3, "a"), (1, 5, "a")]
    assert target.read("t").count() == 3


def test_delete_writes_retained_rows_once_and_replay_is_noop(stored, target, writes):
    target.replace(
        "t",
        stored([(key,) for key in ("1", "1", "01", "2", "2", "", None)], "key string"),
    )
    keys_df = stored([("1",), ("9",), (None,)], "key string")
    empty_df = stored([], "key string")
    writes.clear()
    for _ in range(2):
        target.replace_keys("t", keys_df, empty_df, "key")
        assert sorted(row.key for row in target.read("t").collect()) == [
            "",
            "01",
            "2",
            "2",
        ]
    assert len([write for write in writes if write.columns == ["key"]]) == 1


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_counts_are_exact_despite_hash_collisions(
    stored, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(F, "hash", lambda *columns: F.lit("same"))
    rows = [
        ("1", 0.0, None),
        ("1", -0.0, None),
        ("1", None, 0.0),
        ("01", 0.0, None),
        ("2", 1.0, 1.0),
    ]
    rows += [(None, 2.0, None)] * 3
    counts_df = count_duplicate_rows(
        stored(rows, "key string, a double, b double"), "key"
    )
    assert_same_rows(
        counts_df.collect(), [(*row, count) for row, count in Counter(rows).items()]
    )


def test_compaction_finds_duplicate_candidates_by_key_first(stored, target, writes):
    rows = [
        ("1", 2.0, None, "a"),
        ("1", 2.0, None, "a"),
        ("1", 3.0, None, "a"),
        ("2", 2.0, None, "a"),
    ]
    schema = "release_key string, amount double, ship_date timestamp_ntz, Period string"
    target.replace(FACT_TABLE, stored(rows, schema), "Period")
    assert compact_fact(target).first()[:4] == ("a", 4, 3, 9.0)
    [duplicate_keys_write] = [
        write for write in writes if write.columns == ["release_key"]
    ]
    assert count_shuffles([duplicate_keys_write], "amount") == 0


def test_fact_sort_does_not_shuffle_derived_measures(
    spark, three_orders, target, writes
):
    fact_df = fact_sales_release(spark, three_orders, target)
    assert (
        fact_df.select("Quantity_Remaining", "amount").collect() == [(10.0, 20.0)] * 3
    )
    assert count_shuffles(writes, "Price") > 0
    assert (
        count_shuffles(writes, "amount")
        == count_shuffles(writes, "Quantity_Remaining")
        == 0
    )


def test_canonical_keys_are_shuffled_as_integers_and_all_key_strings_round_trip(
    spark, tmp_path, monkeypatch
):
    keys = ["7", "-7", "07", " 7", "N/A", "", None]
    shuffled_keys = []
    original_join = joins._salted_join

    def capture_join(left_df: DataFrame, *args, **kwargs) -> DataFrame:
        shuffled_keys.extend(row.shipper_key for row in left_df.collect())
        return original_join(left_df, *args, **kwargs)

    monkeypatch.setattr(joins, "_salted_join", capture_join)
    shippers_df = build_shippers(
        Sources.of(
            spark, write_extract(tmp_path, sales_shipper=[(key, 1.0) for key in keys])
        )
    )
    assert Counter(row.shipper_key for row in shippers_df.collect()) == Counter(keys)
    assert Counter(shuffled_keys) == Counter([None, None, *keys[2:]])


def test_batch_reads_key_history_without_shuffling_entire_journal(
    stored, target, writes
):
    schema = "key string, state int, key_block int"
    append_and_read_history(
        target,
        "seen",
        stored([("1", 1, 0), ("2", 1, 0), (None, 1, 0)], schema),
        0,
        "key",
    )
    batch_df = stored([("1", 1, 0), ("1", 2, 0), ("1", 2, 0), (None, 2, 0)], schema)
    writes.clear()
    history_df = append_and_read_history(target, "seen", batch_df, 1, "key")
    assert_same_rows(history_df.collect(), [("1", 1, 0, False), ("1", 2, 0, True)])
    assert count_shuffles(writes, "state") == 2


def test_compare_loads_detects_difference_in_derived_measure_only(three_orders):
    old_df = materialize(build_fact(three_orders), "old")
    new_df = old_df.withColumn(
        "amount",
        F.expr("CASE release_key WHEN '1' THEN amount WHEN '2' THEN amount + 1 END"),
    )
    assert compare_loads(old_df, new_df).collect() == [(None, 1, 2, 2)]
    assert compare_loads(new_df, new_df).collect() == [(None, 3, 0, 0)]
    assert re.search(
        r"amount#\d+ <=> \(Quantity_Ordered",
        get_physical_plan(compare_loads(old_df, old_df), "formatted"),
    )


def test_reconciliation_does_not_shuffle_date_columns(
    spark, three_orders, stored, target, writes
):
    target.replace(FACT_TABLE, stored([("1",), ("2",), ("2",)], "release_key string"))
    findings = fact_reconciliation(spark, three_orders, target).collect()
    assert_same_rows(
        findings, [("agrees", 1, 1, 1), ("differs", 1, 1, 2), ("missing", 1, 1, 0)]
    )
    assert (
        count_shuffles(writes, "ship_date")
        == count_shuffles(writes, "update_date")
        == 0
    )


def test_micro_batch_joins_only_matching_lines_and_shipments(
    spark, three_orders, target, tmp_path, partners
):
    load_dimensions(three_orders, target, STATIC_DIMENSIONS)
    write_table(
        tmp_path / "landing/sales_release/first.parquet",
        "sales_release",
        [make_release("02", " 2")],
    )
    fact_df = append_fact(Feed(spark, str(tmp_path / "landing")), three_orders, target)
    assert fact_df.select("release_key", "po_key", "shipper_key").collect() == [
        ("02", "2", "2")
    ]
    assert [len(rows) for rows in partners[-2:]] == [1, 1]


def test_orphan_audit_uses_small_input_splits_and_preserves_session_config(
    spark, awkward, writes
):
    original_split_size = spark.conf.get(SPLIT_SETTING)
    assert_matches_sql(
        orphan_reference_audit(spark, awkward),
        awkward,
        get_job_sql("orphan_reference_audit"),
    )
    assert [write.split_bytes for write in writes] == [16 << 20]
    assert spark.conf.get(SPLIT_SETTING) == original_split_size
