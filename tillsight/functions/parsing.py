"""Parsing of till text into numbers and times.

All parsers return NULL for text they do not accept instead of failing, and
none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of

MONEY = "decimal(18,4)"

# Plain decimal text: optional minus, digits, optional fraction.
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Sale time: date, 'T' or a space, time, then optionally 'Z' or an offset.
_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?\z"


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text as decimal(18,4); anything else, including '1,299', is NULL."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast(MONEY)).cast(MONEY)


def _utc_wall(c: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of a sale time text, or NULL.

    Once the text matches the pattern its parts sit at fixed positions: date
    1-10, separator 11, time 12-19, then '', 'Z' or '+hh:mm'. The offset is
    applied as whole minutes, so no time-zone name is parsed per row.
    """
    valid = c.rlike(_TIME)
    wall = F.when(valid, F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)).try_cast("timestamp_ntz"))
    sign = F.when(F.substring(c, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        valid & (F.length(c) == 25),
        sign * (F.substring(c, 21, 2).try_cast("int") * 60 + F.substring(c, 24, 2).try_cast("int")),
    ).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -minutes, wall)


def sale_local_time(c: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in ``zone`` (a zone name or a column of names) of a sale
    time text; the text is UTC unless it carries an offset."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _utc_wall(col_of(c)))


def sale_instant(c: Column | str) -> Column:
    """The instant (TIMESTAMP) a sale time text denotes; UTC unless it has an offset."""
    return utc_to_instant(_utc_wall(col_of(c)))


_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def utc_to_instant(utc_wall: Column) -> Column:
    """TIMESTAMP for a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), utc_wall)
    )


def instant_to_local(instant: Column | str, zone: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ in ``zone`` of an instant, independent of the session zone."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(col_of(instant)), F.expr(_EPOCH_NTZ))
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, utc_wall)
