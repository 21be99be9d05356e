"""Column expressions used across the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF. Parsers return NULL on text they do
not recognise instead of failing the query (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the races feed's date and start time once joined by one blank.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# A lap or session time: minutes, two-digit seconds and three-digit millis.
LAP_TIME_REGEX = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
# A pit duration in seconds with three-digit millis.
SECONDS_REGEX = r"^([0-9]+)\.([0-9]{3})$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Date plus ``HH:mm:ss`` start time as a UTC instant; NULL if either is bad.

    The text is parsed strictly with an explicit UTC offset, so a missing
    time, the missing-value marker, an empty or blank-padded text, a time
    without seconds or an out-of-range clock all give NULL, whatever the
    session time zone.
    """
    text = F.concat(F.date_format(_c(date), "yyyy-MM-dd"), F.lit(" "), _c(time), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_PATTERN + " Z"))


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """``forename surname`` byte for byte; NULL when either part is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def name_part(name: str | Column, index: int) -> Column:
    """The 0-based word of a name split on each single blank; NULL if absent."""
    return F.get(F.split(_c(name), " "), index)


def lap_time_ms(text: str | Column) -> Column:
    """``m:ss.fff`` text as milliseconds (BIGINT); NULL for any other form."""
    t = _c(text)
    ms = (
        F.regexp_extract(t, LAP_TIME_REGEX, 1).cast("bigint") * 60000
        + F.regexp_extract(t, LAP_TIME_REGEX, 2).cast("bigint") * 1000
        + F.regexp_extract(t, LAP_TIME_REGEX, 3).cast("bigint")
    )
    return F.when(t.rlike(LAP_TIME_REGEX), ms)


def duration_ms(text: str | Column) -> Column:
    """Pit duration ``s.fff`` or ``m:ss.fff``, outer blanks ignored, as ms."""
    t = F.trim(_c(text))
    seconds = (
        F.regexp_extract(t, SECONDS_REGEX, 1).cast("bigint") * 1000
        + F.regexp_extract(t, SECONDS_REGEX, 2).cast("bigint")
    )
    return F.when(t.rlike(SECONDS_REGEX), seconds).otherwise(lap_time_ms(t))


def date_text(date: str | Column) -> Column:
    """A date as ``dd-MM-yyyy`` text."""
    return F.date_format(_c(date), "dd-MM-yyyy")
