"""Spark array expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_BLOCK_SIZE = 32


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_blocks(count: Column) -> Column:
    """Split the zero-based indices of a non-empty array into blocks of size max(`MIN_BLOCK_SIZE`, sqrt(`count`)).

    `aggregate` copies its accumulator at each step, so a fold with a growing accumulator takes quadratic time.
    Aggregating within each block and then across blocks avoids that.
    """
    block_size = F.greatest(F.lit(MIN_BLOCK_SIZE), F.sqrt(count).cast("int"))
    starts = F.sequence(F.lit(0), count - 1, block_size)
    return F.transform(
        starts, lambda start: F.sequence(start, F.least(start + block_size, count) - 1)
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers."""
    empty = F.array().cast("array<int>")

    def last_or_zero(acc: Column) -> Column:
        return F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0))

    def add_block(acc: Column, block: Column) -> Column:
        return F.concat(
            acc, F.transform(block, lambda value: combine(last_or_zero(acc), value))
        )

    def scan(values: Column) -> Column:
        def add_value(acc: Column, index: Column) -> Column:
            return F.concat(acc, F.array(combine(last_or_zero(acc), values[index])))

        blocks = F.transform(
            index_blocks(F.size(values)),
            lambda block: F.aggregate(block, empty, add_value),
        )
        return F.aggregate(blocks, empty, add_block)

    return bind(numbers, scan)
