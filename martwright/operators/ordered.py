"""Window functions, such as running sums, lag and lead, over groups that may be too large for one task.

A window function sorts a whole group in one task. Hot groups are therefore range-partitioned into
ordered slices. Each slice is evaluated independently, and the values carried over from the other
slices of its group come from a small summary. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.operators.sizing import detect_hot_keys, materialize_if_large
from martwright.workspace import materialize

_SLICE = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within_slice`` is the function itself. ``summarize`` aggregates a slice, given each row's sort key.
    ``inherit`` computes a carry-over from the group's summaries, and ``combine`` merges it into the local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum from the group's first row through the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summarize=lambda sort_key: F.sum(value),
        inherit=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(_START, -1)
        ),
        combine=_add_carry,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the whole group. ``value`` must not be null, and should be an integer or a decimal."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summarize=lambda sort_key: F.sum(value),
        inherit=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(_START, _END)
        ),
        combine=lambda local, group_total: F.coalesce(group_total, local),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.last(value, True).over(
            window.rowsBetween(_START, 0)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        inherit=lambda summary, summary_window: F.last(summary, True).over(
            summary_window.rowsBetween(_START, -1)
        ),
        combine=F.coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value. ``value`` must not be null; wrap nullable values in a struct."""
    return replace(
        last_non_null(value), within_slice=lambda window: F.lag(value).over(window)
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. ``value`` must not be null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.lead(value).over(window),
        summarize=lambda sort_key: F.min_by(value, sort_key),
        inherit=lambda summary, summary_window: F.lead(summary).over(summary_window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order, nulls first. The sort key must be unique within each group."""

    _rows: DataFrame
    _group: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group and order ``df``. Without ``group_cols``, all rows form one group, which is always sliced.

        ``like`` is a cheaper DataFrame with similar group sizes; if given, it is sampled for hot groups instead.
        """
        if not group_cols:
            return cls(_assign_slices(df, order_cols), (), tuple(order_cols))
        if like is None:
            df = materialize_if_large(df, "groups")
        if (hot_keys := detect_hot_keys(df, group_cols, like)) is not None:
            materialized = df if like is None else materialize(df, "groups")
            hot_keys = F.broadcast(
                hot_keys.select(
                    *[F.col(name).alias(f"_of_{name}") for name in group_cols]
                )
            )
            hot_rows, other_rows = (
                materialized.join(hot_keys, _null_safe_join_condition(group_cols), how)
                for how in ("semi", "anti")
            )
            df = _assign_slices(hot_rows, [*group_cols, *order_cols]).unionByName(
                other_rows, allowMissingColumns=True
            )
        return cls(df, tuple(group_cols), tuple(order_cols))

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by :meth:`scan`."""
        return self._rows.drop(_SLICE)

    def filter(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for subsequent scans, keeping the existing slices."""
        return replace(self, _rows=self._rows.filter(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword argument."""
        if _SLICE not in self._rows.columns:
            window = Window.partitionBy(*self._group).orderBy(*self._order)
            window_cols = {
                name: func.within_slice(window) for name, func in window_funcs.items()
            }
            return replace(self, _rows=self._rows.withColumns(window_cols))

        partition_cols = (_SLICE, *self._group)
        carry_over = self._inherited(window_funcs)
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = (
            self._rows.withColumns(
                {name: func.within_slice(window) for name, func in window_funcs.items()}
            )
            .join(
                F.broadcast(carry_over),
                _null_safe_join_condition(partition_cols),
                "left",
            )
            .withColumns(
                {
                    name: func.combine(F.col(name), F.col(f"_of_{name}"))
                    for name, func in window_funcs.items()
                }
            )
            .drop(*carry_over.columns)
        )
        return replace(self, _rows=df)

    def _inherited(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values that each slice of a hot group carries over from the group's other slices.

        The row count is at most the number of slices plus the number of hot groups, and both are
        bounded by the number of shuffle partitions.
        """
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.filter(F.col(_SLICE).isNotNull())
            .groupBy(_SLICE, *self._group)
            .agg(
                *[
                    func.summarize(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self._group).orderBy(_SLICE)
        return summaries.select(
            *[F.col(name).alias(f"_of_{name}") for name in (_SLICE, *self._group)],
            *[
                func.inherit(F.col(name), summary_window).alias(f"_of_{name}")
                for name, func in window_funcs.items()
            ],
        )


def _assign_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add slice IDs. The bounds are sampled, so materialize to keep them stable."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(_SLICE, F.spark_partition_id()),
        "slices",
    )


def _null_safe_join_condition(join_cols: Sequence[str]) -> Column:
    return reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in join_cols]
    )


def _add_carry(local: Column, inherited: Column) -> Column:
    return F.coalesce(local + inherited, local)
