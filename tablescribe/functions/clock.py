"""Parse and format clock strings: offsets into a recording, written as ``SS``, ``MM:SS`` or ``HH:MM:SS``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, lpad, substring_index, when

from tablescribe.functions.expressions import integer_divide

_CLOCK_PATTERN = "[0-9]{1,9}(:[0-9]{1,9}){0,2}"


def clock_to_seconds(clock: Column) -> Column:
    """Convert a clock string to seconds, or null if malformed. Ranges are not validated: ``0:75`` is 75."""
    padded = concat(lit("0:0:"), clock)
    hours, minutes, seconds = (
        substring_index(substring_index(padded, ":", index), ":", 1).try_cast("bigint")
        for index in (-3, -2, -1)
    )
    return when(
        clock.rlike(rf"^{_CLOCK_PATTERN}\z"), hours * 3600 + minutes * 60 + seconds
    )


def parse_clock_setting(clock: str) -> Column:
    """Convert a configured clock string to seconds. Raise ValueError if malformed, so a typo cannot become null."""
    if not re.fullmatch(_CLOCK_PATTERN, clock):
        raise ValueError(f"{clock!r} is not a clock; write SS, MM:SS or HH:MM:SS.")
    return clock_to_seconds(lit(clock))


def seconds_to_clock(seconds: Column) -> Column:
    """Format non-negative seconds as ``HH:MM:SS``, truncating fractions. Hours can exceed two digits and never wrap."""
    whole_seconds = floor(seconds)
    hours = integer_divide(whole_seconds, 3600)
    return concat(
        when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        lit(":"),
        _pad_two_digits(integer_divide(whole_seconds, 60) % 60),
        lit(":"),
        _pad_two_digits(whole_seconds % 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
