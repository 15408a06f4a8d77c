"""Update the mart incrementally, without a full reload.

These jobs partition the fact by period, if the load did not, so that a change reads and rewrites only the
affected partitions. ``sources`` always holds the current state of the source tables.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import is_among, key_number, total
from martwright.operators.joins import (
    KeySet,
    filter_by_keys_null_safe,
    build_key_set,
    filter_by_keys,
)
from martwright.operators.sizing import is_broadcastable, materialize_if_large
from martwright.operators.stacking import union_all
from martwright.plans.calendar import join_periods, with_periods
from martwright.plans.dimensions import DIMENSIONS
from martwright.plans.fact import (
    FACT_COLUMNS,
    FACT_TABLE,
    build_fact,
    derived_measures,
    fact_storage,
)
from martwright.sources import Sources, Target
from martwright.sources.schemas import SOURCE_COLUMNS
from martwright.workspace import materialize

# The ordered steps that propagate a change to the releases: (upstream table, join key, downstream table).
_PROPAGATION_PATHS = (
    ("customer_address", "customer_address_no", "sales_po"),
    ("sales_po", "po_key", "sales_po_line"),
    ("part_master", "part_key", "sales_po_line"),
    ("sales_shipper", "shipper_key", "sales_shipper_line"),
    ("sales_po_line", "po_line_key", "sales_release"),
    ("sales_price", "po_line_key", "sales_release"),
    ("sales_shipper_line", "release_key", "sales_release"),
)

# So many releases share these tables' rows that pruning them for a subset of releases would gain little.
_MASTER_TABLES = ("customer_address", "part_master")

# The tables that support incremental refresh. A calendar change requires a backfill instead.
REFRESHED_TABLES = (*(table for table, _, _ in _PROPAGATION_PATHS), "sales_release")


def store_fact_by_period(sources: Sources, target: Target) -> DataFrame:
    """Overwrite the fact directly from the sources, partitioned by period."""
    storage = fact_storage(target, sources["sales_release"], by_period=True)
    return target.replace(FACT_TABLE, build_fact(sources), *storage)


def partition_fact_by_period(target: Target) -> None:
    """Rewrite the stored fact partitioned by period, unless it already is."""
    if target.partition_column(FACT_TABLE) != "Period":
        fact = target.read(FACT_TABLE)
        target.replace(
            FACT_TABLE,
            fact,
            *fact_storage(target, fact, by_period=True, as_stored=True),
        )


def refresh_fact(
    sources: Sources, target: Target, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Update the fact and any stored dimensions for rows added to or removed from ``sources``.

    The fact has no primary key, so changes are applied per release: all fact rows of each affected release
    are rebuilt and replaced. This also removes the unpriced rows of a line that gets its first price
    and links releases to late-arriving orders or shipments. Replaying the same changes
    writes nothing. For an updated row, ``changes`` must contain both the old and the new version.
    """
    if unsupported_tables := changes.keys() - set(REFRESHED_TABLES):
        raise ValueError(
            f"a refresh cannot follow changes in {sorted(unsupported_tables)}, only in {REFRESHED_TABLES}"
        )
    if changes:
        partition_fact_by_period(target)
        affected_df = materialize(
            _find_affected_releases(sources, changes).select(
                "release_key", "ship_date"
            ),
            "reached",
        )
        affected_keys = KeySet(affected_df, "release_key")
        releases = materialize(
            filter_by_keys_null_safe(
                sources["sales_release"], affected_keys, "release_key"
            ),
            "releases",
        )
        # The stored rows of these releases are in the partitions of their current or previous ship dates.
        ship_dates = affected_df.unionByName(releases.select(*affected_df.columns))
        release_periods = join_periods(
            ship_dates, sources["fiscal_period"], "ship_date"
        ).select("release_key", "Period")
        rebuilt_df = materialize(_build_fact_for_releases(sources, releases), "rebuilt")
        target.replace_keys(
            FACT_TABLE,
            release_periods,
            rebuilt_df,
            "release_key",
            "Period",
            order=["ship_date"],
            key_set=affected_keys,
        )
        _refresh_dimensions(sources.replacing(sales_release=releases), target, changes)
    return target.read(FACT_TABLE)


def apply_deletions(
    sources: Sources, target: Target, deleted_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Propagate deletions to the loaded mart and return its :func:`mart_totals`. A replay writes nothing.

    ``deleted_keys`` maps each table to the keys of the rows removed from ``sources``: the table's first
    column, or both columns for shipper lines. Orphaned rows are kept, unlinked, as after a full load.
    """
    changes = dict(deleted_keys)
    if "sales_release" in changes:
        # The release dimension is updated last, so it still has the deleted releases' ship dates on a retry.
        deleted_releases = filter_by_keys_null_safe(
            target.read("dim_release"), changes["sales_release"], "release_key"
        )
        changes["sales_release"] = materialize(
            deleted_releases.select("release_key", "ship_date"), "deleted"
        )
    refresh_fact(sources, target, changes)
    return mart_totals(target)


def mart_totals(target: Target) -> DataFrame:
    """Return each stored dimension's ``row_count``, and the fact's ``row_count`` and ``amount`` per ``period``."""
    fact_by_period = target.read(FACT_TABLE).groupBy(
        F.lit(FACT_TABLE).alias("table_name"), F.col("Period").alias("period")
    )
    row_count = F.count("*").alias("row_count")
    dimension_counts = union_all(
        target.read(table).select(F.lit(table).alias("table_name"), row_count)
        for table in DIMENSIONS
    )
    return fact_by_period.agg(row_count, total("amount").alias("amount")).unionByName(
        dimension_counts, allowMissingColumns=True
    )


def backfill_periods(
    sources: Sources, target: Target, periods: Collection[str]
) -> DataFrame:
    """Restate the given periods from the sources, and return totals for every period of the resulting table.

    Files in other periods are left untouched. A requested period that no longer has rows is emptied.
    """
    partition_fact_by_period(target)
    calendar = sources["fiscal_period"].filter(
        F.col("period_display").isin(list(periods))
    )
    releases = sources["sales_release"]
    releases_in_periods = with_periods(releases, calendar, "ship_date").filter(
        F.col("period_count") > 0
    )
    releases = materialize(releases_in_periods.select(*releases.columns), "releases")
    restated_df = _build_fact_for_releases(
        sources.replacing(fiscal_period=calendar), releases
    )
    target.replace_partitions(
        FACT_TABLE, restated_df, "Period", periods, _cluster_by_period
    )
    return (
        target.read(FACT_TABLE)
        .groupBy(F.col("Period").alias("period"))
        .agg(
            F.count("*").alias("row_count"),
            total("Quantity_Shipped").alias("quantity_shipped"),
            total("amount").alias("amount"),
        )
        .select(
            "period",
            is_among("period", periods).alias("restated"),
            "row_count",
            "quantity_shipped",
            "amount",
        )
    )


def compare_loads(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the fact rows kept, added and removed between two loads, per period.

    Rows are compared on all columns and duplicates are counted: three identical rows before and five after
    are reported as three kept and two added.
    """
    old_df = old_df.select(*FACT_COLUMNS)
    new_df = new_df.select(*FACT_COLUMNS)
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    # Measures that match their formula are redundant here. Wrap the others in an array so that nulls stay distinct.
    deviations = {
        name: F.when(~F.col(name).eqNullSafe(expected), F.array(name))
        for name, expected in derived_measures().items()
    }
    combined_df = combined_df.withColumns(deviations)
    occurrence_counts = combined_df.groupBy(*FACT_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    kept_count = F.least("before", "after")
    return occurrence_counts.groupBy(F.col("Period").alias("period")).agg(
        F.sum(kept_count).alias("rows_kept"),
        F.sum(F.col("after") - kept_count).alias("rows_added"),
        F.sum(F.col("before") - kept_count).alias("rows_removed"),
    )


def _cluster_by_period(fact: DataFrame) -> DataFrame:
    return fact.hint("rebalance", "Period").sortWithinPartitions("Period", "ship_date")


def _refresh_dimensions(
    sources: Sources, target: Target, changes: Mapping[str, DataFrame]
) -> None:
    """Rebuild the members of each stored dimension whose source rows have changed."""
    for table, dimension in DIMENSIONS.items():
        source, key = dimension.source, SOURCE_COLUMNS[dimension.source][0]
        changed_dfs = [changes[source]] if source in changes else []
        if source == "sales_shipper" and "sales_shipper_line" in changes:
            changed_dfs.append(
                _filter_by_numeric_key(
                    sources[source],
                    key,
                    _select_numeric_keys(changes["sales_shipper_line"], key),
                )
            )
        if changed_dfs and target.exists(table):
            changed_keys = materialize(
                union_all(df.select(key) for df in changed_dfs).distinct(), "members"
            )
            filtered_sources = sources.replacing(
                **{source: filter_by_keys_null_safe(sources[source], changed_keys, key)}
            )
            rebuilt_df = dimension.build(
                _prune_shipper_lines(filtered_sources)
                if source == "sales_shipper"
                else filtered_sources
            )
            natural_key = dimension.natural_key
            target.replace_keys(
                table,
                changed_keys.toDF(natural_key),
                materialize(rebuilt_df, "rebuilt"),
                natural_key,
            )


def _prune_shipper_lines(sources: Sources) -> Sources:
    """Drop shipper lines with no matching shipper, so that the join does not sample and shuffle both full tables."""
    shippers = materialize_if_large(sources["sales_shipper"], "sales_shipper")
    lines = _filter_by_numeric_key(
        sources["sales_shipper_line"],
        "shipper_key",
        _select_numeric_keys(shippers, "shipper_key"),
    )
    return sources.replacing(
        sales_shipper=shippers,
        sales_shipper_line=materialize_if_large(lines, "sales_shipper_line"),
    )


def _find_affected_releases(
    sources: Sources, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the release rows that are in ``changes`` or whose fact rows depend on a changed row."""
    affected = dict(changes)
    for downstream, paths in groupby(_PROPAGATION_PATHS, lambda path: path[-1]):
        values_by_key = defaultdict(list)
        for table, key, _ in paths:
            if table in affected:
                values_by_key[key].append(_select_numeric_keys(affected[table], key))
        if values_by_key:
            matched_df = _filter_by_any_numeric_key(
                sources[downstream],
                {key: union_all(dfs) for key, dfs in values_by_key.items()},
            )
            affected[downstream] = (
                matched_df.unionByName(affected[downstream], allowMissingColumns=True)
                if downstream in affected
                else matched_df
            )
    return affected["sales_release"]


def _build_fact_for_releases(sources: Sources, releases: DataFrame) -> DataFrame:
    """Build fact rows for materialized ``releases``, pruning lines, orders and shipments to them before joining."""
    sources = sources.replacing(sales_release=releases)
    key_sets = {}
    for table, key, downstream in reversed(_PROPAGATION_PATHS):
        if table not in _MASTER_TABLES and not is_broadcastable(sources[table]):
            if (downstream, key) not in key_sets:
                key_sets[downstream, key] = build_key_set(
                    _select_numeric_keys(sources[downstream], key), "_number"
                )
            pruned_df = _filter_by_numeric_key(
                sources[table], key, key_sets[downstream, key]
            )
            sources = sources.replacing(**{table: materialize(pruned_df, table)})
    return build_fact(sources)


def _select_numeric_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(_numeric_key(key))


def _filter_by_numeric_key(
    df: DataFrame, key: str, key_values: DataFrame | KeySet
) -> DataFrame:
    return filter_by_keys(
        df.select("*", _numeric_key(key)), key_values, "_number"
    ).drop("_number")


def _filter_by_any_numeric_key(
    df: DataFrame, values_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter ``df`` by ``values_by_key`` in a single scan, returning each row once per matching key column."""
    if len(values_by_key) == 1:
        [(key, key_values)] = values_by_key.items()
        return _filter_by_numeric_key(df, key, key_values)
    # Numeric keys are 32-bit, so these offsets prevent collisions between key columns.
    offsets = {
        key: F.lit(position * 2**32).cast("bigint")
        for position, key in enumerate(values_by_key)
    }
    key_values = union_all(
        values_by_key[key].withColumn("_number", F.col("_number") + offsets[key])
        for key in values_by_key
    )
    exploded_keys = F.explode(
        F.array(*[key_number(key) + offsets[key] for key in values_by_key])
    )
    return filter_by_keys(
        df.withColumn("_number", exploded_keys), key_values, "_number"
    ).drop("_number")


def _numeric_key(key: str) -> Column:
    return (key_number(key) if key.endswith("_key") else F.col(key)).alias("_number")
