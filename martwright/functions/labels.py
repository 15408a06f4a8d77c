"""Display labels. Each is null if any input is null, so a partial label is never mistaken for a complete one."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_number(part_no: Column | str, revision: Column | str) -> Column:
    """Join the drawing number and revision with a hyphen, e.g. ``PN-001344-B``."""
    return F.concat(part_no, F.lit("-"), revision)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space."""
    return F.concat(first_name, F.lit(" "), last_name)


def quarter_label(quarter: Column | str) -> Column:
    """Format a quarter number as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), quarter)


def fiscal_year(period: Column | str) -> Column:
    """Extract the fiscal year from a period label such as ``2023-07``."""
    return F.substring(period, 1, 4)
