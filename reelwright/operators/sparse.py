"""Sparse vectors represented as the plain columns ``n_dims``, ``indices`` (ascending) and ``vals``.

They can be joined, combined and written without leaving the JVM, and any Parquet reader can load them.
A vector never has more entries than dimensions, which bounds the size of every group collected here.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelwright.operators.frames import repartition_by_keys
from reelwright.sources.scratch import materialize

VECTOR_COLUMNS = ("n_dims", "indices", "vals")
_ENTRIES_PER_CHUNK = 64


def count_dimensions(df: DataFrame, idx: str = "idx") -> int:
    """Return the vector size needed to hold every index in ``df``."""
    return df.selectExpr(f"coalesce(max({idx}), 0) + 1").first()[0]


def to_sparse(
    df: DataFrame, keys: Sequence[str], n_dims: int, idx: str = "idx", val: str = "val"
) -> DataFrame:
    """Aggregate long-format features into one vector per key. Zeros are dropped; all-zero keys get an empty vector."""
    entries = F.expr(
        f"sort_array(collect_list(if({val} != 0, struct({idx} AS i, {val} AS v), NULL))) AS entries"
    )
    aggregated = df.groupBy(*keys).agg(entries)
    return aggregated.selectExpr(
        *keys, f"{n_dims} AS n_dims", "entries.i AS indices", "entries.v AS vals"
    )


def build_pair_vectors(
    pairs: DataFrame, left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Concatenate each pair's left vector, right vector and the square root of their element-wise product.

    Pairs missing either vector are dropped. Mismatched vector sizes fail the job.
    """

    def prefix_vector_columns(vectors: DataFrame, key: str, prefix: str) -> DataFrame:
        return vectors.selectExpr(
            key, *(f"{column} AS {prefix}_{column}" for column in VECTOR_COLUMNS)
        )

    def value_expr(prefix: str) -> str:
        return f"element_at({prefix}_vals, int(array_position({prefix}_indices, i)))"

    joined = pairs.join(prefix_vector_columns(right, right_key, "r"), right_key).join(
        prefix_vector_columns(left, left_key, "l"), left_key
    )
    size_error = (
        "raise_error(concat('vectors differ in size: ', l_n_dims, ' and ', r_n_dims))"
    )
    validated = joined.selectExpr(
        "*",
        f"if(l_n_dims = r_n_dims, l_n_dims, {size_error}) AS n",
        "array_intersect(l_indices, r_indices) AS shared",
    )
    return validated.selectExpr(
        *pairs.columns,
        "3 * n AS n_dims",
        "concat(l_indices, transform(r_indices, i -> n + i), transform(shared, i -> 2 * n + i)) AS indices",
        f"concat(l_vals, r_vals, transform(shared, i -> sqrt({value_expr('l')} * {value_expr('r')}))) AS vals",
    )


def select_dimensions(vectors: DataFrame, dimensions: Sequence[int]) -> DataFrame:
    """Project vectors onto ``dimensions``, reindexed from 0 in ascending order."""
    selected_indices = f"array({', '.join(map(str, sorted(dimensions)))})"
    entries = f"zip_with(indices, vals, (i, v) -> struct(int(array_position({selected_indices}, i)) - 1 AS i, v AS v))"
    passthrough_cols = [
        column for column in vectors.columns if column not in VECTOR_COLUMNS
    ]
    return vectors.selectExpr(
        *passthrough_cols, f"filter({entries}, entry -> entry.i >= 0) AS entries"
    ).selectExpr(
        *passthrough_cols,
        f"{len(dimensions)} AS n_dims",
        "entries.i AS indices",
        "entries.v AS vals",
    )


def expand_quadratic_terms(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the degree-2 polynomial expansion of each vector in long format (``new_idx``, ``val``).

    Product terms are indexed along the upper triangle, after the ``n_dims`` linear terms. Long vectors are
    split into chunks and repartitioned first, so that their products are computed across many tasks.
    """
    chunk_starts = (
        f"explode(sequence(0, size(indices) - 1, {_ENTRIES_PER_CHUNK})) AS start"
    )
    chunks = repartition_by_keys(
        vectors.filter("size(indices) > 0").selectExpr("*", chunk_starts),
        *keys,
        "start",
    )
    return (
        chunks.selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_ENTRIES_PER_CHUNK}, size(indices)) - 1)) AS a",
        )
        .selectExpr(
            "*",
            "bigint(indices[a]) AS i",
            "explode(sequence(a - 1, size(indices) - 1)) AS b",
        )
        .selectExpr(
            *keys,
            "if(b < a, i, (i + 1) * n_dims + indices[b] - i * (i + 1) div 2) AS new_idx",
            "if(b < a, vals[a], vals[a] * vals[b]) AS val",
        )
    )


def with_ml_features(vectors: DataFrame) -> DataFrame:
    """Materialize the vectors and read them back as a ``features`` column for ``pyspark.ml``.

    Writing them in the ``VectorUDT`` storage layout avoids a Python call per row. Materializing also
    truncates the lineage for the training passes that follow.
    """
    passthrough_cols = [
        column for column in vectors.columns if column not in VECTOR_COLUMNS
    ]
    features_df = vectors.selectExpr(
        *passthrough_cols,
        "named_struct('type', 0Y, 'size', n_dims, 'indices', indices, 'values', vals) AS features",
    )
    return materialize(
        features_df,
        StructType(
            [*features_df.schema.fields[:-1], StructField("features", VectorUDT())]
        ),
    )
