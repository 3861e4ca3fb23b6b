"""Column expressions that parse and normalise landed text.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation, and none of them depends on the session time zone: calendar
days are taken from epoch seconds, which are the same in every zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def detection_day(acq_date) -> Column:
    """Day of a detection: trimmed text, '/' read as '-', first ten characters as yyyy-MM-dd.

    Text that does not give a real calendar date yields NULL.
    """
    head = F.substring(F.regexp_replace(F.trim(_col(acq_date)), "/", "-"), 1, 10)
    # After the format check a plain cast parses the text; impossible days give NULL.
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def strict_detection_day(acq_date) -> Column:
    """As :func:`detection_day`, but only an optional trailing ' 00:00:00' may follow the date."""
    text = F.regexp_replace(F.trim(_col(acq_date)), "/", "-")
    rest = F.substring(text, 11, 1 << 20)
    return F.when(rest.isin("", " 00:00:00"), detection_day(acq_date))


def acquisition_time(acq_time) -> Column:
    """Acquisition time as HHmm text: 1 to 4 trimmed digits, zero-padded, hour 0-23, minute 0-59.

    Anything else yields NULL.
    """
    text = F.trim(_col(acq_time))
    padded = F.lpad(text, 4, "0")
    hour = F.substring(padded, 1, 2).try_cast("int")
    minute = F.substring(padded, 3, 2).try_cast("int")
    valid = text.rlike(r"^[0-9]{1,4}$") & (hour <= 23) & (minute <= 59)
    return F.when(valid, padded)


def acquisition_timestamp(day, hhmm) -> Column:
    """UTC instant of a detection from its day and HHmm text."""
    hhmm = _col(hhmm)
    seconds = (
        F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY
        + F.substring(hhmm, 1, 2).cast("long") * 3600
        + F.substring(hhmm, 3, 2).cast("long") * 60
    )
    return F.timestamp_seconds(seconds)


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def utc_midnight_seconds(day) -> Column:
    """Epoch seconds of UTC midnight of a DATE."""
    return F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY


def title_word(text) -> Column:
    """Trimmed text with its first letter upper case and the rest lower case."""
    t = F.trim(_col(text))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 20)))


def upper_trim(text) -> Column:
    return F.upper(F.trim(_col(text)))


def is_modis(instrument) -> Column:
    """1 when the instrument, trimmed and ignoring case, is MODIS; else 0 (NULL included)."""
    return F.when(upper_trim(instrument) == "MODIS", 1).otherwise(0)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
