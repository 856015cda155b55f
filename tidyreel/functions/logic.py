"""Conditional expressions over multiple columns or rules."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, map(F.isnotnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition is true."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]
