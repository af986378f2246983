"""Column expressions for operators that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SUMS_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind the result for all references in ``body``.

    Spark re-evaluates expressions inside a higher-order function for every array element, which would make
    processing a text's words quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... up to but excluding ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an array, computed in blocks to keep array copies small."""

    def scan(numbers: Column, initial: Column) -> Column:
        sums = F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, F.size(numbers))

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    def split_into_blocks(numbers: Column) -> Column:
        offsets = index_range(F.size(numbers), _SUMS_PER_BLOCK)
        return F.transform(
            offsets, lambda offset: F.slice(numbers, offset + 1, _SUMS_PER_BLOCK)
        )

    return let(let(values, split_into_blocks), scan_blocks)
