"""Vector arithmetic in double precision."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, is_true, length_or_zero

SCORE_DECIMALS = 6


def dot_constant(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product with the constant vector ``weights``, skipping its zero entries."""
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    products = F.zip_with(
        F.lit(nonzero_indices).cast("array<int>"),
        F.lit([weights[index] for index in nonzero_indices]).cast("array<double>"),
        lambda index, weight: F.get(vector, index) * weight,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector: ColumnOrName) -> Column:
    """Compute the squared L2 norm of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def is_usable(vector: ColumnOrName) -> Column:
    """Check whether a vector is non-null, non-zero and contains only finite values."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and an element is null.
    is_finite = (max_value < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )
    return is_true(is_finite & ((min_value != 0) | (max_value != 0)))


def vector_space_key(model_id: ColumnOrName, vector: ColumnOrName) -> Column:
    """Build a key from the model id and dimension. Vectors are comparable only if their keys match."""
    return F.concat_ws("/", model_id, length_or_zero(vector))
