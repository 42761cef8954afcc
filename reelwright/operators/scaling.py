"""Per-dimension scaling of features in long format, with one row per entity and dimension.

Statistics are computed with map-side partial aggregation and joined back. Windows partitioned by dimension are
avoided because one dimension may be set for nearly every entity. Inputs are read twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.ranking import number_rows
from reelwright.sources.scratch import materialize


def scale_by_max_and_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str, min_stddev: float
) -> DataFrame:
    """Add ``max_scaled`` and the z-score ``z_scaled``, which keeps the raw value in near-constant dimensions."""
    stats = df.groupBy(*keys).agg(
        F.max(value_col).alias("_max"),
        F.avg(value_col).alias("_mean"),
        F.stddev_samp(value_col).alias("_deviation"),
    )
    return df.join(materialize(stats), list(keys)).selectExpr(
        *df.columns,
        f"round(if(_max > 0, {value_col} / _max, {value_col}), 9) AS max_scaled",
        f"round(if(round(_deviation, 9) >= {min_stddev}D, ({value_col} - _mean) / _deviation, {value_col}), 9) AS z_scaled",
    )


def scale_by_idf(
    df: DataFrame, entity_col: str, dimension_col: str, value_col: str, threshold: float
) -> DataFrame:
    """Add the IDF-weighted ``idf_val`` and its min-max normalisation ``val``.

    ``idf_val`` is the value times ln(entities / entities whose value exceeds ``threshold``), or the raw value
    if none exceeds it. The IDF is never negative, so one pass computes both it and the scaled bounds.
    """
    entity_count = df.agg(F.count_distinct(entity_col)).scalar()
    stats = (
        df.groupBy(dimension_col)
        .agg(
            F.expr(f"count_if({value_col} - {threshold}D > 1e-12) AS _strong"),
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
        )
        .withColumn("_owners", entity_count)
        .selectExpr("*", "if(_strong = 0, 1D, ln(_owners / _strong)) AS _rarity")
        .selectExpr(
            dimension_col,
            "_rarity",
            "_min * _rarity AS _low",
            "_max * _rarity - _min * _rarity AS _range",
        )
    )
    return df.join(materialize(stats), dimension_col).selectExpr(
        *df.columns,
        f"{value_col} * _rarity AS idf_val",
        f"if(_range < 1e-9, 0D, round(({value_col} * _rarity - _low) / _range, 9)) AS val",
    )


def trim_and_scale(
    df: DataFrame,
    entity_col: str,
    dimension_col: str,
    value_col: str,
    low: float,
    high: float,
) -> DataFrame:
    """Keep rows whose exact percent rank per dimension is between ``low`` and ``high``; add min-max scaled ``val``.

    Tied values share their lowest rank. A value therefore fails the lower bound if any of its rows is positioned
    before ``low``, and passes the upper bound if any is positioned at or before ``high``.
    """
    ranked = number_rows(
        df, [dimension_col], [value_col, entity_col], "_rank", "_count"
    )
    relative_position = "(_rank - 1) / greatest(_count - 1, 1)"
    bounds = ranked.groupBy(dimension_col).agg(
        F.expr(
            f"max({value_col}) FILTER (WHERE {relative_position} < {low}D) AS _too_small"
        ),
        F.expr(
            f"max({value_col}) FILTER (WHERE {relative_position} <= {high}D) AS _max"
        ),
    )
    trimmed = ranked.join(materialize(bounds), dimension_col).filter(
        f"(_too_small IS NULL OR {value_col} > _too_small) AND {value_col} <= _max"
    )
    min_values = materialize(
        trimmed.groupBy(dimension_col).agg(F.min(value_col).alias("_min"))
    )
    return trimmed.join(min_values, dimension_col).selectExpr(
        *df.columns, f"if(_max = _min, 0D, ({value_col} - _min) / (_max - _min)) AS val"
    )
