"""Track a given day of the year across snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, dayofmonth, inline, struct, when

from nightledger.schemas import SNAPSHOT_KEYS


def with_file_date(summary: DataFrame) -> DataFrame:
    """Add ``calendar_file_date``, the earliest date in each snapshot's summary.

    It approximates the day on which the calendar was captured.
    """
    return summary.withColumn(
        "calendar_file_date", F.min("date").over(Window.partitionBy(*SNAPSHOT_KEYS))
    )


def filter_by_month_day(df: DataFrame, month: int, day: int) -> DataFrame:
    """Return the rows dated on the given month and day of any year. An invalid day matches nothing."""
    return df.where(_matches_month_day(month, day))


def day_history(summary: DataFrame, month: int, day: int) -> DataFrame:
    """Return the summary rows for a month and day, with their snapshot's ``calendar_file_date``."""
    # The day occurs once a year per snapshot. All other rows reduce to a min date before the shuffle.
    matching_rows = collect_list(
        when(_matches_month_day(month, day), struct(*summary.columns))
    )
    return (
        summary.groupBy(*SNAPSHOT_KEYS)
        .agg(matching_rows.alias("chosen"), F.min("date").alias("calendar_file_date"))
        .select(inline("chosen"), "calendar_file_date")
    )


def _matches_month_day(month: int, day: int) -> Column:
    return (F.month("date") == month) & (dayofmonth("date") == day)
