"""Data sources and sinks: source tables, their session views and the target namespace."""

from martwright.sources.naming import STANDARD_NAMES, Naming
from martwright.sources.tables import Source, Sources
from martwright.sources.target import Target

__all__ = ["STANDARD_NAMES", "Naming", "Source", "Sources", "Target"]
