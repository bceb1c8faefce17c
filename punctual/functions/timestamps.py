"""Clock expressions on ``TIMESTAMP_NTZ`` wall-clock values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Jobs run with a UTC session (see ``punctual.session``), which
makes the minute and microsecond differences below plain wall-clock arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Central European rules: UTC+1, and UTC+2 in summer time.
LOCAL_ZONE = "Europe/Budapest"

def epoch() -> Column:
    """``TIMESTAMP_NTZ '1970-01-01 00:00:00'``, the origin of minute and hour counts."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_HALF_HOUR = 1_800_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(s: Column) -> tuple[Column, Column, Column]:
    """Split an ISO string into (offset suffix, wall-clock part, offset minutes)."""
    suffix = F.regexp_extract(s, _OFFSET_SUFFIX, 1)
    wall = F.regexp_replace(s, _OFFSET_SUFFIX, "").try_cast("timestamp_ntz")
    sign = F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(suffix == "Z", F.lit(0)).otherwise(
        sign
        * (
            F.substring(suffix, 2, 2).try_cast("int") * 60
            + F.substring(suffix, 5, 2).try_cast("int")
        )
    )
    return suffix, wall, offset_minutes


def localize(raw: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Parse an ISO time string into local wall-clock time of ``zone``.

    A trailing ``Z`` or ``+hh:mm`` / ``-hh:mm`` marks an instant, which is
    shifted to UTC and then to the zone's wall clock.  A string without an
    offset is already wall-clock time and is taken as written.  Fractional
    seconds are kept; NULL or unparsable input gives NULL.
    """
    s = _col(raw)
    suffix, wall, offset_minutes = _parts(s)
    as_utc = F.timestamp_add("MINUTE", -offset_minutes, wall)
    shifted = F.convert_timezone(F.lit("UTC"), F.lit(zone), as_utc)
    return F.when(suffix == "", wall).otherwise(shifted)


def utc_epoch_seconds(raw: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Whole Unix seconds (truncated) of an ISO time string.

    Strings with an offset are instants; strings without one are ``zone``
    wall-clock time.  NULL when the string does not parse.
    """
    s = _col(raw)
    suffix, wall, offset_minutes = _parts(s)
    as_utc = F.when(suffix == "", F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)).otherwise(
        F.timestamp_add("MINUTE", -offset_minutes, wall)
    )
    micros = F.timestamp_diff("MICROSECOND", epoch(), as_utc)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def parse_yyyymmdd(raw: Column | str) -> Column:
    """A ``YYYYMMDD`` string of exactly eight characters that is a real date, else NULL."""
    s = _col(raw)
    return F.when(F.length(s) == 8, F.try_to_date(s, "yyyyMMdd"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00."""
    return F.timestamp_diff("MICROSECOND", epoch(), _col(ts))


def floor_minute(ts: Column | str) -> Column:
    """Wall-clock time floored to the whole minute."""
    micros = epoch_micros(ts)
    minutes = F.floor(micros / F.lit(60_000_000))
    return F.timestamp_add("MINUTE", minutes, epoch())


def round_hour_half_even(ts: Column | str) -> Column:
    """Wall-clock time rounded to the nearest hour; exact halves go to the even hour count.

    10:30:00 gives 10:00, 10:30:00.000001 gives 11:00, 11:30:00 gives 12:00.
    Integer arithmetic on microseconds keeps the half test exact.
    """
    micros = epoch_micros(ts)
    hours = F.floor(micros / F.lit(_MICROS_PER_HOUR))
    rest = micros - hours * F.lit(_MICROS_PER_HOUR)
    up = (rest > _MICROS_PER_HALF_HOUR) | ((rest == _MICROS_PER_HALF_HOUR) & (F.pmod(hours, F.lit(2)) == 1))
    rounded = hours + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.timestamp_add("HOUR", rounded, epoch())


# H:MM:SS or HH:MM:SS past service-day midnight; hours may exceed 23.
GTFS_CLOCK = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def gtfs_clock_seconds(raw: Column | str) -> Column:
    """Seconds past service-day midnight of a GTFS clock string; NULL when blank or malformed."""
    s = _col(raw)
    parts = F.split(s, ":")
    h, m, sec = (F.get(parts, i).cast("int") for i in range(3))
    return F.when(s.rlike(GTFS_CLOCK), h * 3600 + m * 60 + sec)


def scheduled_instant(service_date: Column | str, clock: Column | str) -> Column:
    """Service-date midnight plus a GTFS clock; hours of 24 and more roll into later days."""
    return instant_after_midnight(service_date, gtfs_clock_seconds(clock))


def instant_after_midnight(service_date: Column | str, seconds: Column | str) -> Column:
    """Service-date midnight plus a number of seconds."""
    midnight = _col(service_date).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), midnight)


def delay_seconds(actual: Column | str, scheduled: Column | str) -> Column:
    """Observation minus schedule in whole seconds (rounded); positive is late."""
    micros = F.timestamp_diff("MICROSECOND", _col(scheduled), _col(actual))
    return F.round(micros / F.lit(1_000_000.0)).cast("int")
