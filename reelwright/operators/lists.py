"""Blending, sampling and reweighting of short ranked lists.

A *list* is a single row with key columns, an ``items`` array (best first, no duplicates) and optional parallel
arrays such as ``scores``. Blending and sampling operate on these arrays, which shuffles one row per key instead
of hundreds of per-item rows. ``explode_lists`` produces one row per item for joins on the item, and ``fold``
collects such rows back into lists.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import lookup, collect_sorted_list
from reelwright.functions.draws import Seed, random_sort_key, transform_with_uniforms
from reelwright.operators.frames import union_all
from reelwright.operators.ranking import top_n


def fold(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    output_col: str = "items",
    order_by: str = "rank",
) -> DataFrame:
    """Collect each key's items into the array ``output_col``, sorted by ``order_by``."""
    return df.groupBy(*keys).agg(collect_sorted_list(item, order_by).alias(output_col))


def collapse_runs(df: DataFrame, key: str, item: str) -> DataFrame:
    """Collapse each run of consecutive rows with the same ``key`` into one row with an ``items`` array.

    A key may produce several rows, in any order. This neither sorts nor shuffles, so lists stored as one row per
    item can be compacted before a shuffle.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            yield pa.record_batch(
                {
                    key: runs.values,
                    "items": pa.ListArray.from_arrays(offsets, batch.column(1)),
                }
            )

    dtypes = dict(df.dtypes)
    return df.select(key, item).mapInArrow(
        collapse_batches, f"{key} {dtypes[key]}, items array<{dtypes[item]}>"
    )


def explode_lists(
    lists: DataFrame,
    item: str = "item",
    first: int | None = None,
    **parallel_arrays: str,
) -> DataFrame:
    """Explode lists into one row per item, with the non-array columns, ``rank``, the item and ``parallel_arrays``.

    ``first`` limits the number of items per list. ``parallel_arrays`` maps output columns to arrays: for example,
    ``score="scores"`` adds the column ``score`` from the array ``scores``.
    """
    non_array_cols = [
        column for column, dtype in lists.dtypes if not dtype.startswith("array")
    ]
    entries = f"arrays_zip({', '.join(['items', *parallel_arrays.values()])})"
    selected = entries if first is None else f"slice({entries}, 1, {first})"
    return lists.selectExpr(
        *non_array_cols, f"posexplode({selected}) AS (_place, _entry)"
    ).selectExpr(
        *non_array_cols,
        "_place + 1 AS rank",
        f"_entry.items AS {item}",
        *(f"_entry.{array} AS {name}" for name, array in parallel_arrays.items()),
    )


def join_modules(keys: Sequence[str], *modules: DataFrame) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned = union_all(modules)
    aggregations = [
        F.expr(f"first({name}, true) AS {name}")
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*aggregations)


def join_source_lists(
    keys: Sequence[str], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per key with an item array named after each source, empty if that source has no list."""
    joined = join_modules(
        keys,
        *(
            lists.selectExpr(*keys, f"items AS {name}")
            for name, lists in sources.items()
        ),
    )
    return joined.selectExpr(
        *keys, *(f"coalesce({name}, array()) AS {name}" for name in sources)
    )


def concat_lists(
    df: DataFrame, sources: Sequence[str], size: int | None = None
) -> DataFrame:
    """Concatenate the source arrays into a deduplicated ``items`` array, recording each item's origin in ``sources``."""
    parts = [
        f"array_except({name}, concat({', '.join(['array()', *sources[:i]])}))"
        for i, name in enumerate(sources)
    ]
    deduplicated = df.selectExpr(
        "*", *(f"{part} AS _{name}" for part, name in zip(parts, sources, strict=True))
    )
    concat_args = {
        "items": ", ".join(f"_{name}" for name in sources),
        "sources": ", ".join(
            f"array_repeat('{name}', size(_{name}))" for name in sources
        ),
    }
    template = "concat({})" if size is None else f"slice(concat({{}}), 1, {size})"
    concat_exprs = [
        f"{template.format(args)} AS {name}" for name, args in concat_args.items()
    ]
    return deduplicated.selectExpr(*df.columns, *concat_exprs)


def interleave_lists(df: DataFrame, weights: Mapping[str, int], size: int) -> DataFrame:
    """Like ``concat_lists``, but in weighted round-robin order, taking ``weights[name]`` items per source per round.

    Each source is converted to a map from item to interleaved position. Merging the maps by minimum position keeps
    each item's first occurrence, and the position modulo the cycle length identifies its source.
    """
    cycle = [name for name, count in weights.items() for _ in range(count)]

    def build_position_map(name: str) -> str:
        position_expr = f"i div {weights[name]} * {len(cycle)} + {cycle.index(name)} + i % {weights[name]}"
        return (
            f"map_from_arrays({name}, transform({name}, (item, i) -> {position_expr}))"
        )

    merged = reduce(
        lambda a, b: f"map_zip_with({a}, {b}, (item, x, y) -> least(x, y))",
        map(build_position_map, weights),
    )
    entries = f"slice(sort_array(arrays_zip(map_values(_firsts), map_keys(_firsts))), 1, {size})"
    interleaved = df.selectExpr("*", f"{merged} AS _firsts").selectExpr(
        "*", f"{entries} AS _dealt"
    )
    sources = F.transform(
        F.expr("_dealt['0']"),
        lambda position: F.get(F.lit(cycle), position % len(cycle)),
    )
    return interleaved.select(
        *df.columns, F.expr("_dealt['1'] AS items"), sources.alias("sources")
    )


def exclude_items(lists: DataFrame, excluded: DataFrame, size: int) -> DataFrame:
    """Remove ``excluded`` (key, item) pairs from ``items`` and ``sources``, then truncate both arrays to ``size``.

    Exclusions are aggregated per key and joined to the list's row, which avoids exploding the list.
    """
    key, item = excluded.columns
    joined = lists.join(
        excluded.groupBy(key).agg(F.collect_set(item).alias("_barred")), key, "left"
    )
    allowed = "filter(arrays_zip(items, sources), entry -> NOT array_contains(_barred, entry.items))"
    sliced = joined.withColumn(
        "_kept",
        F.expr(
            f"slice(nvl2(_barred, {allowed}, arrays_zip(items, sources)), 1, {size})"
        ),
    )
    return sliced.withColumns(
        {"items": F.col("_kept.items"), "sources": F.col("_kept.sources")}
    ).select(*lists.columns)


def _take_first_by(
    lists: DataFrame, sort_keys: Column, size: Column | int
) -> DataFrame:
    """Sort ``items`` and ``scores`` by the parallel array ``sort_keys`` and keep the first ``size`` entries."""
    entries = F.sort_array(F.arrays_zip(sort_keys.alias("order"), "items", "scores"))
    ordered = lists.withColumn("_best", F.slice(entries, 1, size))
    return ordered.withColumns(
        {"items": F.col("_best.items"), "scores": F.col("_best.scores")}
    ).drop("_best")


def sample_by_score(
    lists: DataFrame, keys: Sequence[str], size: int, seed: Seed
) -> DataFrame:
    """Sample ``size`` entries per list without replacement, weighted by score. Only positive scores are eligible.

    Sorting by exponential keys gives the same distribution as sequential sampling (Efraimidis and Spirakis, 2006).
    """
    sort_keys = transform_with_uniforms(
        "scores",
        lambda x, u: F.when(x > 0, -F.log(u) / x).otherwise(math.inf),
        seed,
        *keys,
    )
    return _take_first_by(
        lists, sort_keys, F.expr(f"least({size}, size(filter(scores, x -> x > 0)))")
    )


def top_n_with_jitter(
    lists: DataFrame, keys: Sequence[str], size: int, seed: Seed
) -> DataFrame:
    """Keep the top ``size`` entries per list by score plus uniform jitter below 1, so close scores vary in order."""
    return _take_first_by(
        lists, transform_with_uniforms("scores", lambda x, u: -x - u, seed, *keys), size
    )


def draw(
    df: DataFrame, keys: Sequence[str], item: str, size: int, seed: Seed
) -> DataFrame:
    """Sample ``size`` rows per key uniformly without replacement, ranked in sampling order. Groups can be any size."""
    return top_n(df, keys, [random_sort_key(seed, *keys, item), item], size)


def sample_by_quota(
    df: DataFrame, key: str, item: str, quotas: Mapping[str, int], seed: Seed
) -> DataFrame:
    """Like ``draw``, but with a sample size per value of ``key``. Values without a quota are dropped."""
    sampled = draw(
        df.filter(F.col(key).isin(*quotas)), [key], item, max(quotas.values()), seed
    )
    return sampled.filter(F.col("rank") <= lookup(quotas, key))


def take_head_and_safe_tail(
    df: DataFrame, key: str, safe_condition: str, head_size: int, tail_size: int
) -> DataFrame:
    """Keep each exploded list's first ``head_size`` rows, plus the next ``tail_size`` that meet ``safe_condition``."""
    return top_n(
        df.filter(f"rank <= {head_size} OR ({safe_condition})"),
        [key],
        ["rank"],
        head_size + tail_size,
    )


def reweight(
    df: DataFrame, members: DataFrame, factor: float, score_col: str = "score"
) -> DataFrame:
    """Multiply the score by ``factor`` for rows matching ``members`` on all its columns. Duplicate matches count once."""
    joined = df.join(
        members.distinct().withColumn("_factor", F.lit(float(factor))),
        members.columns,
        "left",
    )
    return joined.withColumn(
        score_col, F.expr(f"{score_col} * coalesce(_factor, 1D)")
    ).drop("_factor")
