"""Column expressions shared by all jobs. They use only built-in Spark functions and never raise on bad data."""

from martwright.functions.labels import (
    fiscal_year,
    full_name,
    item_number,
    quarter_label,
)
from martwright.functions.measures import total
from martwright.functions.parsing import (
    is_integer_text,
    key_block,
    key_number,
    quantity,
)
from martwright.functions.predicates import is_among, known

__all__ = [
    "fiscal_year",
    "full_name",
    "is_among",
    "is_integer_text",
    "item_number",
    "key_block",
    "key_number",
    "known",
    "quantity",
    "quarter_label",
    "total",
]
