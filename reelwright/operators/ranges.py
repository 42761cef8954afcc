"""Key ranges with equal row counts, for parallel reads of a table with a skewed key distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.ranking import number_rows

# Maps an upper bound on a table's row count to its number of ranges.
RANGE_COUNT_BY_ROWS = {
    100_000: 10,
    500_000: 20,
    1_000_000: 50,
    5_000_000: 100,
    10_000_000: 200,
    100_000_000: 500,
}
MAX_RANGES = 1000


def compute_equal_count_ranges(df: DataFrame, key: str) -> DataFrame:
    """Split a unique key into ranges (``range_no``, ``low``, ``high``, ``n_rows``), plus one for any remainder."""
    when_clauses = " ".join(
        f"WHEN total <= {max_rows} THEN {num_ranges}"
        for max_rows, num_ranges in RANGE_COUNT_BY_ROWS.items()
    )
    return (
        number_rows(df.select(key), [], [key], total="total")
        .selectExpr("*", f"CASE {when_clauses} ELSE {MAX_RANGES} END AS ranges")
        .selectExpr(
            key,
            "int(if(total < ranges, 0, least((rank - 1) div (total div ranges), ranges)) + 1) AS range_no",
        )
        .groupBy("range_no")
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.expr("count(*) AS n_rows"),
        )
    )
