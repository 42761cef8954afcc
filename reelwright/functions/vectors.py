"""Arithmetic on dense vectors stored as ``array<double>``. Arguments are column names or SQL expressions."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def _norm(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))"


def dot(left: str, right: str) -> Column:
    return F.expr(_dot(left, right))


def norm(vector: str) -> Column:
    return F.expr(_norm(vector))


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is all zeros."""
    return F.expr(
        f"coalesce(try_divide({_dot(left, right)}, {_norm(left)} * {_norm(right)}), 0D)"
    )


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(f"zip_with({left}, {right}, (a, b) -> a - b)")


def argmax(vector: str) -> Column:
    """Return the zero-based index of the largest element; ties resolve to the first."""
    return F.expr(f"int(array_position({vector}, array_max({vector})) - 1)")


def mean_vector(vector: str, size: int | None = None) -> Column:
    """Compute a group's element-wise mean. Uses map-side aggregation, so groups can be of any size.

    Pass ``size`` if it is known: plain sums use hash aggregation, which is twice as fast with many groups.
    """
    if size is None:
        return vector_to_array(Summarizer.mean(array_to_vector(F.col(vector))))
    return F.expr(
        f"array({', '.join(f'sum({vector}[{i}]) / count(*)' for i in range(size))})"
    )


def vector_sum(vector: str) -> Column:
    """Compute a group's element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector))))
