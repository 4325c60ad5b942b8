"""Scalar column functions: dates, epochs, codes and snapshot names.

All of them are time-zone independent: they work on epoch arithmetic and on the
wall-clock fields of ``TIMESTAMP_NTZ`` values, so the session zone never shifts
a date or a file name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31, the DATE range.
FIRST_UNIX_DAY = -719162
LAST_UNIX_DAY = 2932896

SNAPSHOT_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def epoch_to_date(seconds: Column) -> Column:
    """Epoch seconds to the UTC calendar date: floor(seconds / 86400) days after 1970-01-01.

    Negative epochs fall on the earlier day. Values outside the DATE range give NULL.
    """
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    days = days.cast("long")
    return F.when(days.between(FIRST_UNIX_DAY, LAST_UNIX_DAY), F.date_from_unix_date(days.cast("int")))


def release_year(release_date: Column) -> Column:
    """Calendar year of a date, as a 64-bit integer."""
    return F.year(release_date).cast("long")


def date_to_epoch(day: Column) -> Column:
    """Epoch seconds at UTC midnight of a date, as a 64-bit integer."""
    return F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY)


def zero_pad_code(code: Column) -> Column:
    """Country code padded with zeros to at least three digits, never cut; NULL stays NULL."""
    return F.when(code.isNotNull(), F.format_string("%03d", code))


def parse_time_text(text: Column) -> Column:
    """ISO 8601 text without offset, with or without a fraction, as TIMESTAMP_NTZ."""
    return text.try_cast("timestamp_ntz")


def _micros_of_second(t: Column) -> Column:
    return (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)


def stamp_text(t: Column) -> Column:
    """Wall-clock time as YYYY-MM-DD_HH-MM-SS, truncated to the second."""
    return F.format_string(
        "%04d-%02d-%02d_%02d-%02d-%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.floor(F.date_part(F.lit("SECOND"), t)).cast("int"),
    )


def iso_text(t: Column) -> Column:
    """Wall-clock time as YYYY-MM-DDTHH:MM:SS.ffffff, always six fraction digits."""
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.floor(F.date_part(F.lit("SECOND"), t)).cast("int"), _micros_of_second(t),
    )


def snapshot_file_name(entity: Column, t: Column, folder: str = "landing") -> Column:
    """Canonical envelope name ``{folder}/{entity}_raw_{stamp}.json``."""
    return F.concat(F.lit(f"{folder}/"), entity, F.lit("_raw_"), stamp_text(t), F.lit(".json"))


def stamp_to_time(stamp: Column) -> Column:
    """Parse a YYYY-MM-DD_HH-MM-SS stamp as TIMESTAMP_NTZ; NULL when it is not a real time."""
    iso = F.regexp_replace(stamp, r"^(\d{4}-\d{2}-\d{2})_(\d{2})-(\d{2})-(\d{2})$", "$1 $2:$3:$4")
    return iso.try_cast("timestamp_ntz")


def micros_since_epoch(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, read without a time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, t.cast("timestamp_ntz"))
