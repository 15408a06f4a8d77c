"""Site-specific name mappings for source tables, source columns and mart tables.

Jobs use only the standard names. Mappings are applied on read and on write, so an existing
warehouse and its downstream reports can keep their names.
"""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from martwright.sources.schemas import SOURCE_COLUMNS, SOURCE_SCHEMAS, SOURCE_VIEWS


@dataclass(frozen=True)
class Naming:
    """Mappings from standard names to site-specific names. Unmapped names are unchanged."""

    sources: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    targets: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_known_names(
            "source tables", [*self.sources, *self.columns], SOURCE_COLUMNS
        )
        _validate_unique_names("source tables", map(self.stored_name, SOURCE_COLUMNS))
        _validate_unique_names("target tables", self.targets.values())
        for table, mapping in self.columns.items():
            _validate_known_names(f"columns of {table}", mapping, SOURCE_COLUMNS[table])
            _validate_unique_names(
                f"columns of {table}",
                [mapping.get(name, name) for name in SOURCE_COLUMNS[table]],
            )

    @classmethod
    def from_file(cls, path: str | Path) -> "Naming":
        """Read a TOML file with the sections ``sources``, ``columns.<table>`` and ``targets``."""
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _validate_known_names(
            "sections", sections, [section.name for section in fields(cls)]
        )
        return cls(**sections)

    @property
    def views(self) -> dict[str, str]:
        """The allow-list for view registration, mapping stored table names to view names."""
        return {self.stored_name(table): view for table, view in SOURCE_VIEWS.items()}

    def stored_name(self, table: str) -> str:
        return self.sources.get(table, table)

    def target_name(self, table: str) -> str:
        """Return the stored name of a target table, raising if it collides with another table's mapped name."""
        if table not in self.targets:
            _validate_unique_names("target tables", [table, *self.targets.values()])
        return self.targets.get(table, table)

    def stored_schema(self, table: str) -> StructType:
        """Return a source table's declared schema with the column names used in its files."""
        mapping = self.columns.get(table, {})
        schema = StructType.fromDDL(SOURCE_SCHEMAS[table])
        return StructType(
            [
                StructField(mapping.get(column.name, column.name), column.dataType)
                for column in schema
            ]
        )

    def standardized(self, table: str, df: DataFrame) -> DataFrame:
        """Rename source columns to their standard names, dropping unmapped columns whose names would collide."""
        stored_to_standard = {
            stored.lower(): name for name, stored in self.columns.get(table, {}).items()
        }
        if not stored_to_standard:
            return df
        df = df.drop(
            *[
                name
                for name in stored_to_standard.values()
                if name not in stored_to_standard
            ]
        )
        return df.toDF(
            *[stored_to_standard.get(name.lower(), name) for name in df.columns]
        )


def _validate_known_names(
    kind: str, names: Iterable[str], allowed: Iterable[str]
) -> None:
    if unknown := set(names) - set(allowed):
        raise ValueError(f"not {kind}: {sorted(unknown)}")


def _validate_unique_names(kind: str, names: Iterable[str]) -> None:
    lowercase_names = [name.lower() for name in names]
    if duplicates := {
        name for name in lowercase_names if lowercase_names.count(name) > 1
    }:
        raise ValueError(f"several {kind} would have one name: {sorted(duplicates)}")


STANDARD_NAMES = Naming()
