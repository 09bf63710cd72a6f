"""General-purpose helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def compute_once(value: Column) -> Column:
    """Wrap a top-level column so that downstream filters and projections do not recompute it.

    Catalyst inlines a regular column's expression into every filter on it, which would parse the
    same JSON or split the same text several times. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))


def length_or_zero(items: ColumnOrName) -> Column:
    """Return the array length as a bigint, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def zero_if_null(name: str) -> Column:
    """Replace nulls in the named column with 0, e.g. for counts after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def join_with_commas(ids: ColumnOrName) -> Column:
    """Join an array of ids into a comma-separated string, which is empty for a null array."""
    return F.concat_ws(",", as_column(ids).cast("array<string>"))


def collect_in_order(
    position: ColumnOrName, item: Column, where: Column | None = None
) -> Column:
    """Collect a small group's items into an array sorted by ``position``, optionally filtered by ``where``."""
    entry = F.struct(as_column(position).alias("position"), item.alias("item"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["item"]
