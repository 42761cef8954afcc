import base64
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwright.functions.arrays import interleave
from reelwright.functions.dates import month_end
from reelwright.functions.draws import sample_positions, shuffle_array, uniform
from reelwright.functions.vectors import cosine, distance, argmax, mean_vector
from tests.support import make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_interleave_inserts_filler_after_every_fourth_item_until_exhausted(spark):
    cases = [
        ("abc", "XY"),
        ("abcd", "XY"),
        ("abcdefghi", "XYZ"),
        ("abcdefghi", "X"),
        ("abcde", ""),
        ("", "X"),
    ]
    rows = [(list(items), list(fillers)) for items, fillers in cases]
    interleaved = evaluate(
        spark,
        "a array<string>, b array<string>",
        rows,
        F.array_join(interleave("a", "b", 4), ""),
    )
    assert interleaved == ["abc", "abcdX", "abcdXefghYi", "abcdXefghi", "abcde", ""]


def test_shuffle_array_is_uniform_over_permutations(spark):
    permutations = (
        spark.range(6000)
        .select(F.array_join(shuffle_array(F.lit(["a", "b", "c"]), 1, "id"), ""))
        .collect()
    )
    counts = Counter(row[0] for row in permutations)
    assert len(counts) == 6
    assert all(880 < count < 1120 for count in counts.values())


def test_uniform_samples_with_different_seeds_are_independent(spark):
    samples_df = spark.range(20_000).select(
        uniform(1, "id").alias("a"), uniform(2, "id").alias("b")
    )
    low, high, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 < low < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


@pytest.mark.parametrize("count", [1, 4, 30, 500, 10**12])
def test_sampled_positions_are_distinct_and_uniform(spark, count):
    samples_df = (
        spark.range(2000)
        .withColumn("n", F.lit(count).cast("long"))
        .select(sample_positions("n", 5, 0, "id"))
    )
    samples = [row[0] for row in samples_df.collect()]
    assert all(
        len(set(positions)) == len(positions) == min(count, 5) for positions in samples
    )
    all_positions = [position for positions in samples for position in positions]
    assert 1 <= min(all_positions) <= max(all_positions) <= count
    assert sum(all_positions) / len(all_positions) == pytest.approx(
        (count + 1) / 2, rel=0.03
    )


def test_vector_arithmetic(spark):
    pairs_df = make_df(
        spark,
        "a array<double>, b array<double>",
        [([3, 4], [6, 8]), ([0, 0], [1, 0]), ([1, 1], [-1, -1])],
    )
    rows = pairs_df.select(cosine("a", "b"), distance("a", "b"), argmax("a")).collect()
    assert [value for row in rows for value in row] == pytest.approx(
        [1, 5, 1, 0, 1, 0, -1, 8**0.5, 0]
    )
    assert pairs_df.agg(mean_vector("a")).first()[0] == pytest.approx([4 / 3, 5 / 3])


def test_month_end():
    days = [date(2024, 2, 1), date(2023, 2, 28), date(2023, 12, 31)]
    assert [month_end(day) for day in days] == [
        date(2024, 2, 29),
        date(2023, 2, 28),
        date(2023, 12, 31),
    ]
