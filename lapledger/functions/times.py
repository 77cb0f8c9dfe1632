"""Expressions for times of day and lap times, which the warehouse stores as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for missing values in the external source.
SOURCE_NULL_MARKER = r"\N"

# HH:MM:SS on a 24-hour clock.
CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# minutes:SS.fff or hours:MM:SS.fff.
LAP_TIME_PATTERN = r"\A[0-9]{1,2}(:[0-5][0-9]){1,2}\.[0-9]{3}\z"


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null, blank or the source's null marker."""
    return F.coalesce(F.trim(text), F.lit("")).isin("", SOURCE_NULL_MARKER)


def parse_lap_time_ms(text: Column | str) -> Column:
    """Parse a lap time to milliseconds, or null if invalid. Surrounding spaces are ignored."""
    trimmed = F.trim(text)
    # Left-pad to HH:MM:SS.fff so that every field is at a fixed offset.
    padded = F.lpad(trimmed, 12, "00:0")
    hours, minutes, seconds, millis = (
        F.substring(padded, start, length).try_cast("int")
        for start, length in ((1, 2), (4, 2), (7, 2), (10, 3))
    )
    duration_ms = ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis
    return F.when(trimmed.rlike(LAP_TIME_PATTERN), duration_ms)


def decade(year: str) -> Column:
    """Round a year down to the start of its decade."""
    return F.expr(f"{year} - pmod({year}, 10)")
