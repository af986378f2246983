"""Loyalty members, their join dates and signup counts."""

from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import WeekMode, week_number
from tallymill.functions.nulls import not_null


def members(registrations: DataFrame) -> DataFrame:
    """Return one row per member with their earliest ``join_date``, so joins to sales cannot fan out."""
    member_registrations = registrations.filter(not_null("customer_id", "join_date"))
    return member_registrations.groupBy("customer_id").agg(
        F.min("join_date").alias("join_date")
    )


def weekly_signups(members: DataFrame) -> DataFrame:
    """Count new members per week for each week numbering mode."""
    join_date = F.col("join_date")
    week_modes = list(get_args(WeekMode))
    daily_signups = members.groupBy(join_date).agg(F.count("*").alias("signups"))
    return (
        daily_signups.withColumns(
            {
                "calendar_year": F.year(join_date),
                **{mode: week_number(join_date, mode) for mode in week_modes},
            }
        )
        .unpivot(["calendar_year", "signups"], week_modes, "variant", "week_number")
        .groupBy("variant", "calendar_year", "week_number")
        .agg(F.sum("signups").alias("signups"))
    )
