"""Date and time helpers that do not depend on the session time zone."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_REFERENCE_MONDAY = dt.date(1970, 1, 5)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def make_zoned_timestamp(day: Column | str, time: dt.time, zone: str) -> Column:
    """Build a timestamp from a date and a local `time` in `zone`."""
    time_parts = map(F.lit, (time.hour, time.minute, time.second, zone))
    return F.make_timestamp(F.year(day), F.month(day), F.day(day), *time_parts)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def to_local_date(timestamp: dt.datetime, zone: str) -> dt.date:
    """Return the date of a timestamp in a named time zone, or at an offset such as '+03:00' or 'UTC+3'."""
    if offset_match := re.fullmatch(r"(?:UTC|GMT)?([+-])(\d\d?):?(\d\d)?", zone):
        offset = dt.timedelta(
            hours=int(offset_match[2]), minutes=int(offset_match[3] or 0)
        )
        return timestamp.astimezone(
            dt.timezone(offset if offset_match[1] == "+" else -offset)
        ).date()
    return timestamp.astimezone(ZoneInfo(zone)).date()


def message_day() -> Column:
    """Derive the partition date for all of a message's records from `message_ts` alone.

    Chat message IDs start with the Unix time of the post. IDs in any other format are hashed to 64 dates in 1970.
    """
    epoch_day_sql = "try_cast(regexp_extract(message_ts, '^([0-9]{1,10})([.]|$)', 1) AS bigint) DIV 86400"
    return F.expr(
        f"date_from_unix_date(int(coalesce({epoch_day_sql}, pmod(xxhash64(message_ts), 64))))"
    )


def to_workday_number(day: Column | str) -> Column:
    """Convert a date to a consecutive workday number (Monday to Friday). Weekends map to the next Monday."""
    return F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7) * 5 + F.least(
        F.weekday(day), F.lit(5)
    )


def from_workday_number(workday_number: Column) -> Column:
    """Convert a number from `to_workday_number` back to the date of that workday."""
    return F.date_add(
        F.lit(_REFERENCE_MONDAY),
        (F.floor(workday_number / 5) * 7 + F.pmod(workday_number, 5)).cast("int"),
    )


def build_menu_date_filter(days: list[dt.date] | None) -> Column:
    """Build a `menu_date` filter that matches the given days, or all rows if `days` is None."""
    return F.lit(True) if days is None else F.col("menu_date").isin(days)
