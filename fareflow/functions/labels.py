"""Cleaning of the texts cut from result-page items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.text import ascii_digits, ws_tokens
from fareflow.schema import DEFAULT_HUB


def flight_number(label: Column) -> Column:
    """First whitespace-separated token of the flight label ('' when blank)."""
    return F.coalesce(F.get(ws_tokens(label), 0), F.lit(""))


def aircraft_type(label: Column) -> Column:
    """The label's remaining tokens joined by one space ('' when none)."""
    return F.array_join(F.filter(ws_tokens(label), lambda x, i: i > 0), " ")


def arrival_clock(text: Column) -> Column:
    """First whitespace-separated token of the arrival text ('' when none).

    ``00:25+1`` keeps its suffix because there is no whitespace to split on.
    """
    return F.coalesce(F.get(ws_tokens(text), 0), F.lit(""))


def arrival_next_day(text: Column) -> Column:
    """True when the arrival text holds ``+1``, ``次日`` or ``day`` in any case."""
    t = F.coalesce(text, F.lit(""))
    return t.contains("+1") | t.contains("次日") | F.lower(t).contains("day")


def listing_price(text: Column) -> Column:
    """Listed price: ASCII commas and spaces removed, then the first digit run; 0 if none.

    ``¥2,460起`` and ``¥2,460.50`` give 2460, ``2人 ¥900`` gives 2, ``售罄`` gives 0.
    """
    return F.coalesce(_listed_digits(text).try_cast("bigint"), F.lit(0)).cast("bigint")


def stored_price(text: Column) -> Column:
    """Price of a text read back from a file: as listed, but NULL for no text and for numbers beyond 64 bits."""
    digits = _listed_digits(text)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def _listed_digits(text: Column) -> Column:
    cleaned = ascii_digits(F.translate(text, ", ", ""))
    return F.regexp_extract(cleaned, "([0-9]+)", 1)


def transit_city(text: Column, hub: str = DEFAULT_HUB) -> Column:
    """Connection city of a transfer text.

    The hub when the text mentions it; otherwise the run of CJK characters
    (U+4E00..U+9FA5) right after the first 转 that is followed by one; else ''.
    NULL text (no transfer element) gives ''.
    """
    after = F.regexp_extract(text, "转([\\x{4E00}-\\x{9FA5}]+)", 1)
    return F.when(text.isNull(), F.lit("")).when(text.contains(hub), F.lit(hub)).otherwise(after)
