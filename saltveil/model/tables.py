"""Table specifications. Parquet does not enforce constraints, so jobs must validate them."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table.

    Attributes:
        name: The table's name in a zone.
        columns: Spark SQL type of each column, in schema order.
        key: The primary key columns.
        nullable: Columns that may be null. All others are required.
        parents: Maps each foreign key column to its parent table, which has a key column of the same name.
        added_later: Columns missing from older extracts, where they are read as null.
        extract: The table's name in the extract directory, if it differs from ``name``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    added_later: tuple[str, ...] = ()
    extract: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.nullable]

    @property
    def extract_name(self) -> str:
        return self.extract or self.name

    def missing_from(self, columns: list[str]) -> list[str]:
        """Return the schema columns missing from ``columns``, excluding those in ``added_later``."""
        present = {column.lower() for column in columns}
        return [
            c
            for c in self.columns
            if c.lower() not in present and c not in self.added_later
        ]
