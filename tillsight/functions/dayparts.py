"""Day part and bill time segment from a local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of
from tillsight.settings import (
    DAY,
    DAY_SEGMENT,
    DAY_START_HOUR,
    NIGHT,
    NIGHT_END_HOUR,
    NIGHT_SEGMENT,
    NIGHT_START_HOUR,
    OTHER,
)


def _is_day(hour: Column) -> Column:
    return (hour >= DAY_START_HOUR) & (hour < NIGHT_START_HOUR)


def _is_night(hour: Column) -> Column:
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def day_part_of_hour(hour: Column | str) -> Column:
    h = col_of(hour)
    return F.when(_is_day(h), F.lit(DAY)).when(_is_night(h), F.lit(NIGHT)).otherwise(F.lit(OTHER))


def day_part(local_time: Column | str) -> Column:
    """DAY for hours 9-18, NIGHT for 19-23 and 0-5, OTHER for 6-8 or no time."""
    return day_part_of_hour(F.hour(col_of(local_time)))


def time_segment(local_time: Column | str) -> Column:
    """Bill segment: '09AM-07PM', '07PM-06AM', or NULL for 6-8 and no time."""
    h = F.hour(col_of(local_time))
    return F.when(_is_day(h), F.lit(DAY_SEGMENT)).when(_is_night(h), F.lit(NIGHT_SEGMENT))


def hour_start(local_time: Column | str) -> Column:
    """The local time truncated to its hour, still as TIMESTAMP_NTZ."""
    t = col_of(local_time)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
