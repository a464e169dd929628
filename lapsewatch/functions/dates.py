"""Date arithmetic for tenures, horizons and time splits."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.domain import TRAIN_END, VAL_END

HORIZON_MONTHS = 3


def quarter_diff(start: Column, end: Column) -> Column:
    """Count the calendar-quarter boundaries between two dates, e.g. 1 from 30 September to 1 October."""
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def month_diff(start: Column, end: Column) -> Column:
    """Count the calendar-month boundaries between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def horizon_end(as_of: Column | str) -> Column:
    """Return the last day of the prediction horizon for a score dated `as_of`."""
    return F.last_day(F.add_months(as_of, HORIZON_MONTHS))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour.

    `date_trunc` would convert through the session time zone and shift hours that fall in a DST gap.
    """
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )


def time_split(
    as_of: Column,
    train_end: date | Column = TRAIN_END,
    val_end: date | Column = VAL_END,
) -> Column:
    """Assign 'train' through `train_end`, 'val' through `val_end`, and 'test' to later or null dates."""
    return (
        F.when(as_of <= train_end, "train")
        .when(as_of <= val_end, "val")
        .otherwise("test")
    )
