"""Percentages of a total, for tables that are already aggregated to one row per category."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import percent


def share(measure: str, within: Sequence[str] = (), digits: int = 2) -> Column:
    """Return each row's percentage of its group total, or of the grand total if ``within`` is empty."""
    return percent(
        F.col(measure), F.sum(measure).over(Window.partitionBy(*within)), digits
    )


def cumulative_share(measure: str, order_by: Column) -> Column:
    """Return each row's cumulative percentage of the grand total, sorted by ``order_by``."""
    cumulative_window = Window.orderBy(order_by)
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return percent(
        F.sum(measure).over(cumulative_window), F.sum(measure).over(total_window)
    )


def share_where(condition: Column, measure: str) -> Column:
    """Return an aggregate expression for the matching rows' percentage of the group total; null if none match."""
    return percent(F.sum(F.when(condition, F.col(measure))), F.sum(measure))
