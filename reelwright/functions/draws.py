"""Deterministic random sampling based on hashes of a seed and row keys.

Unlike ``rand()``, a hash does not depend on partitioning or row order: a retried task generates the same
numbers, and a rerun with the same seed serves the same lists. ``seed`` is an integer or a string; use
different seeds, such as ``f"{seed}/portal"``, for samples that must be independent of each other.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.arrays import once

Seed = int | str

# Rows are limited to 2 GB, so any index into an array of ids fits in this many bits.
_POSITION_BITS = 28


def random_sort_key(seed: Seed, *keys: Column | str) -> Column:
    """Return a 64-bit hash that sorts rows into uniformly random order."""
    return F.xxhash64(F.lit(str(seed)), *keys)


def _bits_to_uniform(bits: Column) -> Column:
    return (F.shiftrightunsigned(bits, 12) + 0.5) * 2.0**-52


def uniform(seed: Seed, *keys: Column | str) -> Column:
    """Return a uniform random number in the open interval (0, 1)."""
    return _bits_to_uniform(random_sort_key(seed, *keys))


def transform_with_uniforms(
    values: str,
    func: Callable[[Column, Column], Column],
    seed: Seed,
    *keys: Column | str
) -> Column:
    """Apply ``func`` to each array element and an independent uniform random number."""

    def transform_elements(row_hash: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: func(
                value, _bits_to_uniform(F.xxhash64(row_hash, index))
            ),
        )

    return once(random_sort_key(seed, *keys), transform_elements)


def sample_array(
    items: Column | str, size: int, seed: Seed, *keys: Column | str
) -> Column:
    """Sample ``size`` array elements without replacement, or all of them if the array is shorter.

    Each element's index is packed into the low bits of its random sort key, so only primitive values are sorted.
    """

    def sample_elements(array: Column, row_hash: Column) -> Column:
        sort_keys = F.transform(
            array,
            lambda _, index: F.shiftleft(F.xxhash64(row_hash, index), _POSITION_BITS)
            + index,
        )
        sampled_keys = F.slice(F.sort_array(sort_keys), 1, size)
        return F.transform(
            sampled_keys,
            lambda sort_key: array[sort_key.bitwiseAND(2**_POSITION_BITS - 1)],
        )

    return once(
        items,
        lambda array: once(
            random_sort_key(seed, *keys),
            lambda row_hash: sample_elements(array, row_hash),
        ),
    )


def shuffle_array(items: Column | str, seed: Seed, *keys: Column | str) -> Column:
    """Return the array's elements in random order."""
    return sample_array(items, 2**_POSITION_BITS, seed, *keys)


def sample_positions(
    count_col: str, size: int, seed: Seed, *keys: Column | str
) -> Column:
    """Sample ``size`` distinct integers from 1 to the positive ``count_col``, at a cost that depends only on ``size``.

    Small ranges are shuffled in full. Large ranges are sampled with replacement and deduplicated, with
    enough oversampling that the probability of getting too few distinct values is below 1e-100.
    """
    num_draws = 4 * size + 100
    shuffled_range = shuffle_array(
        F.sequence(F.lit(1).cast("long"), count_col), seed, *keys
    )
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(num_draws)),
        lambda index: F.pmod(random_sort_key(seed, *keys, index), count_col) + 1,
    )
    return F.slice(
        F.when(F.col(count_col) <= num_draws, shuffled_range).otherwise(
            F.array_distinct(draws)
        ),
        1,
        size,
    )
