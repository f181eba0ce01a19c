"""Time expressions on epoch seconds.

Calendar parts are computed from the epoch value with integer arithmetic, so
they are exact, stay inside whole-stage codegen and never depend on the
session time zone. Local-time parts go through ``from_utc_timestamp``, which
converts between two named zones and is likewise session-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Latest whole second that a timestamp holds, in the year 294247.
MAX_EPOCH_SECONDS = 9223372036854

# English weekday names, Monday first (ISO weekday 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds from a text column, or null when it is not a plain number.

    White space around the value is ignored; what remains must be ASCII digits
    only. Values such as ``1.42e+09``, ``n/a``, ``''`` or ``1422079027.0`` give
    null, as do numbers beyond what a timestamp holds.
    """
    digits = F.regexp_extract(_col(text), r"^\s*([0-9]+)\s*$", 1)
    value = F.when(digits != "", digits.try_cast("long"))
    return F.when(value <= MAX_EPOCH_SECONDS, value)


def to_timestamp(epoch: Column | str) -> Column:
    return F.timestamp_seconds(_col(epoch))


def unix_day(epoch: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) as an int."""
    return F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int")


def utc_date(epoch: Column | str) -> Column:
    return F.date_from_unix_date(unix_day(epoch))


def utc_hour(epoch: Column | str) -> Column:
    return F.floor(F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_minute(epoch: Column | str) -> Column:
    return F.floor(F.pmod(_col(epoch), F.lit(3600)) / 60).cast("int")


def utc_second(epoch: Column | str) -> Column:
    return F.pmod(_col(epoch), F.lit(60)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.unix_date(_col(day)) + 3, F.lit(7)) + 1).cast("int")


def weekday_name(weekday: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(weekday))


def weekday_hour_label(weekday: Column | str, hour: Column | str) -> Column:
    """Label such as ``Monday Hour: 0``."""
    return F.concat(weekday_name(weekday), F.lit(" Hour: "), _col(hour).cast("string"))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def utc_time_text(epoch: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    e = _col(epoch)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date(e).cast("string"),
        F.lit(" "),
        two(utc_hour(e)),
        F.lit(":"),
        two(utc_minute(e)),
        F.lit(":"),
        two(utc_second(e)),
    )


def local_epoch_seconds(epoch: Column | str, tz: str) -> Column:
    """Wall-clock seconds in zone ``tz`` (daylight saving applied), as an epoch-like long.

    Feeding the result to ``utc_date``/``utc_hour`` gives the local date and hour.
    """
    shifted = F.from_utc_timestamp(to_timestamp(epoch), tz)
    return F.floor(F.unix_micros(shifted) / 1_000_000)


def calendar_parts(epoch: Column | str) -> dict[str, Column]:
    """Named UTC calendar parts of an epoch-seconds column."""
    e = _col(epoch)
    day = utc_date(e)
    return {
        "created_at": to_timestamp(e),
        "day": day,
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "hour": utc_hour(e),
        "weekday": iso_weekday(day),
        "weekday_name": weekday_name(iso_weekday(day)),
    }
