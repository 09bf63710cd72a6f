"""Shared column expressions and helpers for adding operator results to a DataFrame with an arbitrary schema."""

import pickle
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, as_column
from askloom.llm.buffers import iter_slices
from askloom.memory import release_memory


def as_text(text: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def count_smaller(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value`` by binary search. Null counts zero."""

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(sorted_array) + 1)), F.lit(0)),
        F.lit(0),
        search_step,
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null string or binary values a few megabytes at a time."""

    def apply_to_slices(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(batch) for batch in iter_slices(values)])
        release_memory()
        return results

    return F.arrow_udf(apply_to_slices, return_type)


class _PickleByValue:
    """Serializes the wrapped object by value, including its classes, and unpickles as that object.

    A plain broadcast would require this package to be installed on the executors.
    """

    def __init__(self, content: object):
        self.pickled = cloudpickle.dumps(content)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def model_udf(
    spark: SparkSession, method: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a ``sliced_udf`` from a method of a bounded-size model, broadcast so each worker loads it only once."""
    broadcast_method = spark.sparkContext.broadcast(_PickleByValue(method))
    return sliced_udf(lambda values: broadcast_method.value(values), return_type)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, no matter how often downstream steps reference its fields.
    """
    inlined_fields = F.inline(F.array(struct_col))
    return df.select(
        *columns_except(df, df.select(inlined_fields).columns), inlined_fields
    )


def filter_by_operator(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``operator`` to ``text`` and return the original rows for which its output satisfies ``condition``."""
    return (
        operator(df.select(F.struct("*").alias("whole_row"), "text"))
        .filter(condition)
        .select("whole_row.*")
    )
