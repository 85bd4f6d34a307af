"""Departure clock and the preferred departure window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schema import WINDOW_END_HOUR, WINDOW_START_HOUR

CLOCK_PATTERN = "[0-9]{1,2}:[0-9]{2}"


def depart_clock(c: Column) -> Column:
    """First ``H:MM``/``HH:MM`` in the text, zero-padded to ``HH:MM``; NULL if none.

    No range check: ``25:99`` stays, ``115:30`` yields ``15:30`` (the first
    match), ``9:5`` has no match.
    """
    return F.lpad(F.regexp_substr(c, F.lit(CLOCK_PATTERN)), 5, "0")


def in_window(clock: Column, start_hour: int = WINDOW_START_HOUR, end_hour: int = WINDOW_END_HOUR) -> Column:
    """True when the clock's hour is in ``[start_hour, end_hour)``; false for NULL."""
    hours = [f"{h:02d}" for h in range(start_hour, end_hour)]
    return F.coalesce(F.substring(clock, 1, 2).isin(hours), F.lit(False))
