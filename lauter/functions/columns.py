"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, however often ``body`` references it.

    Spark does not reuse subexpressions across conditional branches, but it evaluates a lambda argument only once.
    """
    return transform(array(value), body)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )


def weighted_mode(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    value = to_column(value)
    sort_key = struct((-to_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
