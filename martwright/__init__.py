"""A Spark sales data mart built from raw order-management extracts, with incremental updates, audits and reports."""

__version__ = "0.1.0"
