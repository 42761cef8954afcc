"""Column expressions for small arrays and maps."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]


def interleave(items: Column | str, fillers: Column | str, interval: int) -> Column:
    """Insert one element of ``fillers`` after every ``interval`` items, until the fillers are exhausted."""

    def insert_fillers(filler_array: Column) -> Column:
        def append_filler(item: Column, index: Column) -> Column:
            filler_count = F.when(index % interval == interval - 1, 1).otherwise(0)
            return F.array_prepend(
                F.slice(filler_array, (index / interval + 1).cast("int"), filler_count),
                item,
            )

        return F.flatten(F.transform(items, append_filler))

    return once(fillers, insert_fillers)


def size_or_zero(items: str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.expr(f"coalesce(array_size({items}), 0)")


def collect_sorted_list(item: str, *order_by: str) -> Column:
    """Aggregate a group's ``item`` values into an array, sorted ascending by ``order_by`` and then by value."""
    sort_keys = "".join(
        f"{key} AS key_{position}, " for position, key in enumerate(order_by)
    )
    return F.expr(f"sort_array(collect_list(struct({sort_keys}{item} AS item))).item")


def lookup(mapping: Mapping, key: str) -> Column:
    """Look up the ``key`` column in a small dictionary, returning null for missing keys."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(key)
    ]
