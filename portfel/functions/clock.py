"""Wall-clock times of the Warsaw exchange and their UTC instants.

All helpers are independent of the session time zone: instants are built with
an explicit zone and compared through epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WARSAW = "Europe/Warsaw"
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000

# day.month.year hour:minute:second, as broker exports print order times.
_LOCAL_TIME_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
_TIME_PARTS = ["day", "month", "year", "hour", "minute", "second"]


def local_time_fields(text: Column) -> Column:
    """The six numbers of 'dd.MM.yyyy HH:mm:ss' text as a struct; all null for other text."""
    ok = F.coalesce(text.rlike(_LOCAL_TIME_TEXT), F.lit(False))
    parts = F.split(text, "[. :]")
    return F.struct(*[F.when(ok, parts[i].cast("int")).alias(name)
                      for i, name in enumerate(_TIME_PARTS)])


def local_time_instants(p: Column) -> Column:
    """Wall-clock time, Warsaw instant and wall clock as UTC micros of a parts struct."""
    args = [p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"]]
    named_time = p["second"] < F.lit(60)
    return F.struct(
        F.when(named_time, F.try_make_timestamp_ntz(*args)).alias("local_time"),
        F.when(named_time, F.try_make_timestamp(*args, F.lit(WARSAW))).alias("instant"),
        F.unix_micros(F.when(named_time, F.try_make_timestamp(*args, F.lit("UTC")))).alias("wall"))


def dst_reason(t: Column) -> Column:
    """'format', 'gap' or 'overlap' for an instants struct, null for a valid time.

    Converting the instant back to Warsaw wall clock gives another time when the
    wall time was skipped by the spring change; the instant one hour away giving
    the same wall time means it occurs twice in autumn.
    """
    def wall_of(ts: Column) -> Column:
        return F.unix_micros(F.from_utc_timestamp(ts, WARSAW))

    hour = F.expr("INTERVAL '1' HOUR")
    instant = t["instant"]
    gap = wall_of(instant) != t["wall"]
    overlap = (wall_of(instant + hour) == t["wall"]) | (wall_of(instant - hour) == t["wall"])
    return (F.when(t["local_time"].isNull(), F.lit("format"))
            .when(gap, F.lit("gap"))
            .when(overlap, F.lit("overlap")))


def warsaw_time_parts(text: Column) -> dict[str, Column]:
    """Parse 'dd.MM.yyyy HH:mm:ss' Warsaw wall-clock text.

    Returns ``local_time`` (timestamp_ntz), ``submission_time`` (the UTC
    instant) and ``reason``: 'format' for text that names no calendar time,
    'gap' for a time skipped by the spring change, 'overlap' for a time that
    occurs twice in autumn, else null. ``submission_time`` is null whenever
    ``reason`` is set. Use the staged functions above inside array lambdas.
    """
    t = local_time_instants(local_time_fields(text))
    reason = dst_reason(t)
    return {
        "local_time": t["local_time"],
        "submission_time": F.when(reason.isNull(), t["instant"]),
        "reason": reason,
    }


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as timestamp_ntz, whatever the session's zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def warsaw_wall_clock(ts: Column) -> Column:
    """The Europe/Warsaw wall clock of an instant, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(WARSAW), utc_wall_clock(ts))


def warsaw_day(ts: Column) -> Column:
    """Calendar day of an instant in the Europe/Warsaw zone."""
    return F.to_date(warsaw_wall_clock(ts))


def warsaw_year(ts: Column) -> Column:
    """Calendar year of an instant in the Europe/Warsaw zone."""
    return F.year(warsaw_wall_clock(ts))


def warsaw_month(ts: Column) -> Column:
    """First day of the calendar month of an instant in the Europe/Warsaw zone."""
    return F.trunc(warsaw_day(ts), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated."""
    diff = micros_between(start, end)
    return F.when(diff.isNotNull(),
                  (diff - F.pmod(diff, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("bigint")


def utc_text(ts: Column, between: str = " ", after: str = "") -> Column:
    """An instant as UTC text to the second: date, ``between``, time, ``after``."""
    text = utc_wall_clock(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit(between), F.substring(text, 12, 8), F.lit(after))
