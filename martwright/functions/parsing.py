"""Lenient parsing of numbers stored as strings in the source extracts.

Strings are validated before casting. ``try_cast`` creates an exception for every row that fails, which
makes a column of placeholders such as ``N/A`` many times slower to parse than a clean one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace and control characters allowed around a number.
_PADDING = r"[\x00-\x20\x7f]*+"
_INTEGER = rf"\A{_PADDING}[+-]?+[0-9]++{_PADDING}\z"
_DECIMAL = rf"\A{_PADDING}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING}\z"
_AFTER_DIGITS = chr(ord("9") + 1)

_KEY_BLOCK_BITS = 20


def is_integer_text(column: Column | str) -> Column:
    """Check whether the value is an ASCII digit string of any length, with optional sign and padding."""
    return F.regexp_like(column, F.lit(_INTEGER))


def key_number(column: Column | str, width: str = "int") -> Column:
    """Parse a key as an integer of type ``width``. Malformed keys become null, so they never match in a join.

    ``' 7'``, ``'+7'`` and ``'007'`` all parse to 7. Empty strings, ``'K-7'`` and out-of-range numbers are
    malformed. So is ``'7.0'``, although an implicit cast would accept it with ANSI mode off.
    Numeric columns are cast directly, which truncates any fractional part.
    """
    value = _to_column(column)
    key_str = value.cast("string")
    # Fast path: nearly all keys start with a digit and have no dot. Skip the regex, which costs more than the cast.
    is_simple_key = key_str.between("0", _AFTER_DIGITS) & ~key_str.contains(".")
    return F.when(
        _is_numeric(value) | is_simple_key | is_integer_text(key_str),
        value.try_cast(width),
    )


def key_block(number: Column | str) -> Column:
    """Map an integer key to one of 4,096 contiguous key blocks; null keys go to block 0.

    Keys are assigned in ascending order, so a batch of recent changes touches few blocks.
    """
    return F.coalesce(F.shiftright(number, _KEY_BLOCK_BITS), F.lit(0))


def quantity(column: Column | str) -> Column:
    """Parse decimal or scientific notation as a double; invalid values like ``'TBC'`` or ``'12,50'`` become null."""
    value = _to_column(column)
    # The cast trims all padding characters except DEL (0x7f).
    number = F.replace(value, F.lit("\x7f")).try_cast("double")
    return F.when(_is_numeric(value), value.try_cast("double")).when(
        F.regexp_like(value, F.lit(_DECIMAL)), number
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _is_numeric(value: Column) -> Column:
    """Check for a non-string type, assumed numeric. The optimizer constant-folds this, so it has no per-row cost."""
    return ~F.typeof(value).startswith("string")
