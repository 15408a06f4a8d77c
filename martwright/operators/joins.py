"""Equi-joins that broadcast a table only after checking its size and otherwise salt hot keys.

A shuffle join sends all rows of a key to one task. Adaptive query execution can split such a task only
on the preserved side of an outer join, and only if neither side reuses an earlier partitioning. These
joins do not depend on that: the rows of a hot key are spread over several salts and the matching rows on
the other side are replicated to each. A row's salt comes from its values and its input partition, never
from row order, so a retried task assigns the same salts.

The two sides must share no column names besides the join keys. The result has the key columns of ``rows``.
A key that is a string on one side and numeric on the other is parsed, matched and returned as a 64-bit
integer; strings such as ``N/A`` or ``7.0`` match nothing. Keys of the same type are compared unchanged.
"""

import re
from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from martwright.functions import key_number, known
from martwright.operators.sizing import (
    SKEW_FACTOR_COLUMN,
    fits_in_bytes,
    detect_hot_keys,
    is_broadcastable,
)
from martwright.workspace import materialize

CODE_LIST_BYTES = 10 * 1024 * 1024
KEY_SET_BYTES = 64 * 1024 * 1024

_ROW_SALT = "_row_salt"
_TABLE_SALT = "_table_salt"
# Salts are hash-partitioned, so each must hold less than a task's share of rows for the load to balance.
_SALTS_PER_SKEW_UNIT = 4
_WORD_BYTES, _SPELLING_BYTES = 16, 64


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``like`` is a cheaper DataFrame with a key distribution
    similar to that of ``rows``, such as the raw source; if given, it is sampled for hot keys instead.
    """
    rows, table = _align_key_types(rows, table, on)
    if is_broadcastable(table):
        return _join(rows, F.broadcast(table), _as_key_list(on), how, condition)
    return shuffle_lookup_join(rows, table, on, how, condition=condition, like=like)


def shuffle_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but never broadcast ``table``, which may be far larger than its source files."""
    rows, table = _align_key_types(rows, table, on)
    return _salted_join(
        rows,
        table,
        _as_key_list(on),
        detect_hot_keys(rows, _as_key_list(on), like),
        how,
        condition,
    )


def filter_by_keys_null_safe(
    rows: DataFrame, keys: "DataFrame | KeySet", key: str, how: str = "semi"
) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``keys`` (``semi``) or not in ``keys`` (``anti``). Null matches null."""
    return (keys if isinstance(keys, KeySet) else KeySet(keys, key)).filter(rows, how)


def filter_by_keys(
    rows: DataFrame, keys: "DataFrame | KeySet", key: str, how: str = "semi"
) -> DataFrame:
    """Like :func:`filter_by_keys_null_safe`, but with join semantics: nulls never match, strings can match numbers."""
    if not isinstance(keys, KeySet):
        rows, keys = _align_key_types(rows, keys, key)
        keys = build_key_set(keys, key)
    return filter_by_keys_null_safe(rows, keys, key, how)


def build_key_set(keys: DataFrame, key: str) -> "KeySet":
    """Build the right side of :func:`filter_by_keys` once, for reuse across tables with the same key type."""
    return KeySet(keys.filter(known(key)), key)


class KeySet:
    """The right side of :func:`filter_by_keys_null_safe`, built once and reusable across tables.

    In a large set, integer keys in canonical form are stored in a bitmap of 64-bit words, and other keys
    are stored unchanged. This encoding is exact and usually fits in ``KEY_SET_BYTES``, so it is broadcast
    and the filtered table is not shuffled. A set that exceeds the limit falls back to a shuffle join.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._keys = keys.select(key)
        self._key = key
        self._marks = None
        self._has_spellings = False
        self._kind = self._keys.dtypes[0][1]
        if self._kind in ("string", "int", "bigint") and not is_broadcastable(keys):
            grouped_keys = self._placed(self._keys).groupBy("_word", "_spelling")
            bitmap = materialize(
                grouped_keys.agg(F.bit_or("_bit").alias("_bits")), "key-set"
            )
            row_bytes = F.coalesce(
                F.octet_length(F.col("_spelling").cast("string")) + _SPELLING_BYTES,
                F.lit(_WORD_BYTES),
            )
            total_bytes, raw_key_count = bitmap.agg(
                F.sum(row_bytes), F.count("_spelling")
            ).first()
            if (total_bytes or 0) <= KEY_SET_BYTES:
                self._marks = bitmap
                self._has_spellings = raw_key_count > 0

    def filter(self, rows: DataFrame, how: str = "semi") -> DataFrame:
        if self._marks is None or rows.select(self._key).dtypes[0][1] != self._kind:
            boxed_key = F.array(self._key).alias("_boxed")
            return lookup_join(
                rows.select("*", boxed_key),
                self._keys.select(boxed_key).distinct(),
                "_boxed",
                how,
            ).drop("_boxed")
        bitmap = self._marks.filter(known("_word")).select("_word", "_bits")
        joined = _join(self._placed(rows), F.broadcast(bitmap), ["_word"], "left")
        in_raw_keys = F.lit(False)
        if self._has_spellings:
            raw_keys = self._marks.filter(known("_spelling")).select(
                "_spelling", F.lit(True).alias("_listed")
            )
            joined = _join(joined, F.broadcast(raw_keys), ["_spelling"], "left")
            in_raw_keys = known("_listed")
        is_match = F.coalesce(
            F.col("_bits").bitwiseAND(F.col("_bit")) != 0, in_raw_keys
        )
        return joined.filter(~is_match if how == "anti" else is_match).drop(
            "_word", "_bit", "_spelling", "_bits", "_listed"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the bitmap ``_word`` index and ``_bit`` mask for canonical integers; put other keys in ``_spelling``."""
        numeric_key = F.col("_plain")
        rows = rows.withColumn("_plain", key_number(self._key, "bigint"))
        if self._kind == "string":
            rows = rows.withColumn(
                "_plain",
                F.when(numeric_key.cast("string") == F.col(self._key), numeric_key),
            )
        bitmap_cols = {
            "_word": F.shiftright(numeric_key, 6),
            "_bit": F.expr("shiftleft(1L, CAST(_plain & 63 AS INT))"),
            "_spelling": F.when(numeric_key.isNull(), F.array(self._key)),
        }
        return rows.withColumns(bitmap_cols).drop("_plain")


def join_code_table(
    rows: DataFrame,
    codes: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, for reference data that does not grow with sales: statuses, types, staff, the calendar.

    ``codes`` is broadcast if it fits in ``CODE_LIST_BYTES``, even if automatic broadcast joins are disabled.
    """
    rows, codes = _align_key_types(rows, codes, on)
    if fits_in_bytes(codes, CODE_LIST_BYTES):
        return _join(rows, F.broadcast(codes), _as_key_list(on), how, condition)
    return lookup_join(rows, codes, on, how, condition=condition)


def many_to_many_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``left`` or ``inner`` join that handles hot keys on either or both sides."""
    rows, table = _align_key_types(rows, table, on)
    return FanOutTable(table, on).join(rows, how, like=like)


class FanOutTable:
    """The right side of :func:`many_to_many_join`, sized and sampled once and reusable across joins.

    ``table`` should be a stored table or a selection from one.
    """

    def __init__(self, table: DataFrame, on: str):
        self._table = table.filter(known(on))
        self._keys = [on]
        self._hot = detect_hot_keys(self._table, self._keys)
        if self.has_hot_keys:
            # Round-robin salting spreads even duplicates from one file; it depends on row order, so materialize it.
            salted = _salt_rows(
                self._table,
                self._keys,
                self._hot,
                _TABLE_SALT,
                F.monotonically_increasing_id(),
            )
            self._table = materialize(
                salted.withColumn("_matched", F.lit(True)), "dealt"
            )

    @property
    def has_hot_keys(self) -> bool:
        """Whether the table has hot keys, whose fan-out could dominate the result of a join."""
        return self._hot is not None

    def narrowed_to(self, keys: DataFrame) -> "FanOutTable":
        """Prefilter a large table to ``keys``, so that joining a batch does not shuffle rows it cannot match."""
        if is_broadcastable(self._table):
            return self
        filtered = copy(self)
        filtered._table = filter_by_keys(self._table, keys, *self._keys)
        return filtered

    def join(
        self, rows: DataFrame, how: str = "left", *, like: DataFrame | None = None
    ) -> DataFrame:
        if not self.has_hot_keys:
            return lookup_join(rows, self._table, self._keys, how, like=like)
        hot_in_rows = detect_hot_keys(rows, self._keys, like)
        rows = _replicate_across_salts(rows, self._keys, self._hot, _TABLE_SALT)
        rows = rows.withColumn("_is_copy", F.col(SKEW_FACTOR_COLUMN).isNotNull()).drop(
            SKEW_FACTOR_COLUMN
        )
        joined = _salted_join(
            rows, self._table, self._keys, hot_in_rows, how, salts=[_TABLE_SALT]
        )
        # A key that is hot in the table always matches under some salt, so unmatched replicas can be dropped.
        return joined.filter(F.col("_matched") | ~F.col("_is_copy")).drop(
            "_matched", "_is_copy"
        )


def row_salt_seed(rows: DataFrame, keys: Sequence[str] = ()) -> Column:
    """Return a salt seed that combines a hash of the row's non-key values with its input partition ID.

    Floating-point sums and collected lists can change when a task is retried, so such column types are excluded
    if other non-key columns exist. They always do when an aggregation produces several rows per key.
    """
    non_key_types = {
        name: dtype
        for name, dtype in rows.dtypes
        if name not in keys and "map<" not in dtype
    }
    stable_cols = [
        name
        for name, dtype in non_key_types.items()
        if not re.search("double|float|array<", dtype)
    ]
    hash_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in stable_cols or non_key_types
    ]
    return F.hash(F.lit(0), *hash_cols).cast("bigint") + F.spark_partition_id()


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _align_key_types(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> list[DataFrame]:
    sides = [rows, table]
    for key in _as_key_list(on):
        key_types = [
            {field.name.lower(): field.dataType for field in side.schema}.get(
                key.lower()
            )
            for side in sides
        ]
        for string_side, numeric_side in ((0, 1), (1, 0)):
            if isinstance(key_types[string_side], StringType) and isinstance(
                key_types[numeric_side], NumericType
            ):
                sides[string_side] = sides[string_side].withColumn(
                    key, key_number(key, "bigint")
                )
    return sides


def _with_skew_factor(side: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``SKEW_FACTOR_COLUMN`` for hot keys, deduplicating sampled string keys that parse to the same number."""
    side, aligned_hot = _align_key_types(side, hot, keys)
    if aligned_hot is not hot:
        aligned_hot = aligned_hot.groupBy(*keys).agg(
            F.max(SKEW_FACTOR_COLUMN).alias(SKEW_FACTOR_COLUMN)
        )
    return _join(side, F.broadcast(aligned_hot), keys, "left")


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    right_keys = {key: f"_partner_{key}" for key in keys}
    clauses = [F.col(key) == F.col(right_key) for key, right_key in right_keys.items()]
    if condition is not None:
        clauses.append(condition)
    return rows.join(
        table.withColumnsRenamed(right_keys), reduce(and_, clauses), how
    ).drop(*right_keys.values())


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    hot_in_rows: DataFrame | None,
    how: str,
    condition: Column | None = None,
    salts: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys`` and the existing ``salts`` columns, adding another salt if ``rows`` has hot keys.

    The hint forces a sort-merge join, which can spill to disk. Without it, Spark would broadcast any side
    whose files are small, regardless of its row count.
    """
    if hot_in_rows is not None:
        rows = _salt_rows(rows, keys, hot_in_rows, _ROW_SALT, row_salt_seed(rows, keys))
        table = _replicate_across_salts(table, keys, hot_in_rows, _ROW_SALT).drop(
            SKEW_FACTOR_COLUMN
        )
        salts = [*salts, _ROW_SALT]
    return _join(rows, table.hint("merge"), [*keys, *salts], how, condition).drop(
        *salts
    )


def _salt_rows(
    side: DataFrame, keys: list[str], hot: DataFrame, salt_col: str, seed: Column
) -> DataFrame:
    """Salt the rows of each hot key using ``seed``. Null keys never match, so they can take any salt."""
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    num_salts = F.when(has_null_key, 2**20).otherwise(
        F.col(SKEW_FACTOR_COLUMN) * _SALTS_PER_SKEW_UNIT
    )
    salt = F.when(num_salts.isNull(), 0).otherwise(F.pmod(seed, num_salts).cast("int"))
    return (
        _with_skew_factor(side, hot, keys)
        .withColumn(salt_col, salt)
        .drop(SKEW_FACTOR_COLUMN)
    )


def _replicate_across_salts(
    side: DataFrame, keys: list[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate the rows of each hot key once per salt."""
    salts = F.sequence(
        F.lit(0),
        F.coalesce(F.col(SKEW_FACTOR_COLUMN) * _SALTS_PER_SKEW_UNIT, F.lit(1)) - 1,
    )
    return _with_skew_factor(side, hot, keys).withColumn(salt_col, F.explode(salts))
