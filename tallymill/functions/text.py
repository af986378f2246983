"""Parse manually entered text: missing values, quantities with units, comma-separated lists and codes."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKERS = ("", "null")


def matches_exactly(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike a ``$`` anchor, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def equals_ignore_case(text: Column | str, value: str) -> Column:
    return F.lower(text) == value.lower()


def is_missing(text: Column) -> Column:
    """Check for null, an empty string or the string 'null' (case-insensitive). Never returns null."""
    return text.isNull() | F.lower(text).isin(*NULL_MARKERS)


def normalize_missing(text: Column, fill_value: str | None = None) -> Column:
    """Replace nulls and null markers with ``fill_value``, leaving other values unchanged."""
    return F.when(is_missing(text), F.lit(fill_value)).otherwise(text)


def parse_quantity(
    text: Column, units: Sequence[str], integer_digits: int = 6, decimals: int = 0
) -> Column:
    """Parse an unsigned number with an optional suffix from ``units``. Return null for any other input.

    Matching is case-insensitive and ignores spaces around the number and unit. Returns a decimal, or a
    bigint if ``decimals`` is 0.
    """
    fraction_pattern = rf"(?:\.[0-9]{{1,{decimals}}})?" if decimals else ""
    unit_pattern = "|".join(re.escape(unit) for unit in units)
    number = F.regexp_extract(
        text,
        rf"(?iu)\A *+([0-9]{{1,{integer_digits}}}{fraction_pattern}) *+(?:{unit_pattern})? *+\z",
        1,
    )
    return F.nullif(number, F.lit("")).cast(
        f"decimal({integer_digits + decimals},{decimals})" if decimals else "bigint"
    )


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated string into trimmed, non-empty tokens, preserving order and duplicates."""
    tokens = F.split(F.trim(normalize_missing(text, "")), " *+, *+")
    return F.array_remove(tokens, "")


def parse_distinct_codes(text: Column | str) -> Column:
    """Parse comma-separated codes, removing all spaces and duplicates. Return an empty array for null input."""
    without_spaces = F.replace(F.coalesce(text, F.lit("")), F.lit(" "))
    return F.array_distinct(F.array_remove(F.split(without_spaces, ","), ""))


def concat_in_order(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Aggregate function: join non-null values with ', ', sorted by ``order_by``, or return null if there are none.

    Rows are deduplicated by value and sort key, so the number of distinct pairs bounds the aggregation buffer.
    """
    sorted_entries = F.sort_array(
        F.collect_set(
            F.when(value.isNotNull(), F.struct(*order_by, value.alias("_word")))
        )
    )
    return F.when(
        F.size(sorted_entries) > 0, F.array_join(sorted_entries["_word"], ", ")
    )


def decode(code: Column, labels: Mapping[Any, Any], default: Any = None) -> Column:
    """Map codes to labels, returning ``default`` for null or unmapped codes."""
    return F.coalesce(
        *[F.when(code == value, F.lit(label)) for value, label in labels.items()],
        F.lit(default),
    )
