"""Date and time functions in UTC.

Spark's built-in truncation, parsing and formatting use the session time zone. These functions
work on epoch microseconds instead, so results do not depend on that setting.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    next_day,
    pmod,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    timestamp_micros,
    transform,
    translate,
    trunc,
    unix_micros,
    weekofyear,
    when,
)

from orderflow.functions.columns import as_column, int_div
from orderflow.schema import TIMESTAMP

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The common ISO-8601 format, and the general one: a calendar, week or ordinal date, then time, fraction and offset.
_FULL_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ISO_PARTS_PATTERN = (
    r"^(\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3}))"
    r"(?:[T ](\d\d(?::\d\d){0,2}|\d{4}|\d{6})(?:(?<=\d{6}|:\d\d:\d\d)[.,](\d+))?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def today() -> date:
    return datetime.now(timezone.utc).date()


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def _floor_micros(instant: Column | str, period_micros: int) -> Column:
    micros = unix_micros(as_column(instant))
    return micros - pmod(micros, lit(period_micros))


def period_start(instant: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its period of ``period_micros`` microseconds."""
    return timestamp_micros(_floor_micros(instant, period_micros))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds from the epoch to ``instant``."""
    return int_div(_floor_micros(instant, period_micros), period_micros)


def utc_hour(instant: Column | str) -> Column:
    return period_start(instant, HOUR)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(as_column(end)) - unix_micros(as_column(start))


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC unless it has an offset; null for invalid input.

    The format is validated first because a plain cast also accepts ``2025`` and ``10:15`` as timestamps.
    """
    text = as_column(text)

    def normalize_parts(parts: Column) -> Column:
        time_part = regexp_replace(
            rpad(replace(parts[1], lit(":")), 6, "0"), "(..)(..)(..)", "T$1:$2:$3."
        )
        offset = when(parts[3] == "", "Z").otherwise(parts[3])
        return concat(
            _parse_iso_date(replace(parts[0], lit("-"))),
            time_part,
            parts[2],
            lit("0"),
            offset,
        )

    parts = split(regexp_replace(text, _ISO_PARTS_PATTERN, "$1/$2/$3/$4"), "/")
    normalized = when(
        text.rlike(_ISO_PARTS_PATTERN), transform(array(parts), normalize_parts)[0]
    )
    return (
        when(text.rlike(_FULL_ISO_PATTERN), text)
        .otherwise(normalized)
        .try_cast(TIMESTAMP)
    )


def _parse_iso_date(basic_date: Column) -> Column:
    """Normalize ``20250701``, ``2025W272`` or ``2025182`` to ``2025-07-01``; null for an invalid week or day of year."""
    year, suffix = (
        substring(basic_date, start, length).try_cast("int")
        for start, length in ((1, 4), (-3, 3))
    )
    year_start = make_date(year, lit(1), lit(1))
    ordinal_date = date_add(year_start, suffix - 1)
    week = int_div(suffix, 10).cast("int")
    first_monday = next_day(date_sub(year_start, 4), "Monday")
    week_date = date_add(first_monday, 7 * (week - 1) + suffix % 10 - 1)
    return (
        when(
            basic_date.contains("W"),
            when(weekofyear(week_date) == week, week_date).cast("string"),
        )
        .when(
            F.length(basic_date) == 7,
            when(F.year(ordinal_date) == year, ordinal_date).cast("string"),
        )
        .otherwise(regexp_replace(basic_date, "(....)(..)(..)", "$1-$2-$3"))
    )


def format_iso(instant: Column | str) -> Column:
    """Format a timestamp like ``2025-07-15T08:05:09.250000+00:00``, omitting the fraction for whole seconds."""
    micros_of_day = pmod(unix_micros(as_column(instant)), lit(DAY))
    fraction = micros_of_day % SECOND
    wall_clock = utc_day(instant).cast("timestamp_ntz") + make_dt_interval(
        secs=int_div(micros_of_day, SECOND)
    )
    return concat(
        translate(wall_clock.cast("string"), " ", "T"),
        when(fraction == 0, "").otherwise(
            concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
        ),
        lit("+00:00"),
    )
