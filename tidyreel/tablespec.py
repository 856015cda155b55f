"""Table specifications: schema, constraints and write-time rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum
from functools import cached_property

from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType


class ReferentialAction(Enum):
    """The action applied to child rows when the parent key is updated or the parent is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the ID column of the ``parent`` table."""

    column: str
    parent: str
    on_update: ReferentialAction = ReferentialAction.CASCADE
    on_delete: ReferentialAction = ReferentialAction.RESTRICT

    def __post_init__(self):
        if (
            self.on_update is ReferentialAction.SET_NULL
            or self.on_delete is ReferentialAction.CASCADE
        ):
            raise ValueError(
                "updates cascade or restrict; deletes restrict or set null"
            )


class ClockDefault(Enum):
    """A column default that depends on when the job runs."""

    RUN_TIME = "run time"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. Parquet does not enforce constraints, so jobs validate them in bulk.

    Attributes:
        name: The table name.
        columns: Schema DDL. The first column is the row ID; ``varchar(n)`` declares a length limit.
        composite_key: The primary key, if it is not just the ID column.
        unique: Additional unique keys. Rows with a null in a key are exempt from that constraint.
        checks: A SQL check constraint per column. A condition that evaluates to null passes.
        foreign_keys: The columns that reference other tables.
        defaults: Default values for columns omitted on write.
        generated: A SQL expression per generated column, always computed from the other columns.
    """

    name: str
    columns: str
    composite_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length, in characters, of each char or varchar column."""
        return {
            column.name: column.dataType.length
            for column in self._declared
            if isinstance(column.dataType, (CharType, VarcharType))
        }

    @cached_property
    def schema(self) -> StructType:
        """The storage schema, with char and varchar columns mapped to string."""
        return StructType(
            [
                (
                    StructField(column.name, StringType(), column.nullable)
                    if column.name in self.max_lengths
                    else column
                )
                for column in self._declared
            ]
        )

    @property
    def names(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        """The column that identifies a row in reports and is referenced by foreign keys."""
        return self.names[0]

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The primary key columns: the composite key if set, otherwise the ID column."""
        return self.composite_key or (self.id_column,)

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.schema if not column.nullable]


def build_catalogue(*specs: TableSpec) -> dict[str, TableSpec]:
    """Return the table specs keyed by table name."""
    return {spec.name: spec for spec in specs}
