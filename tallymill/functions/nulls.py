"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, [F.col(column).isNotNull() for column in columns])
