"""Itinerary type, the three ranking keys and the de-duplication key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.clock import in_window
from fareflow.functions.text import blank, strip_ws
from fareflow.schema import (
    DEFAULT_HUB,
    DIRECT,
    PRICE_SENTINEL,
    VIA_OTHER,
    WINDOW_END_HOUR,
    WINDOW_START_HOUR,
    via_hub_label,
)


def flight_type(transit: Column, arrival: Column, hub: str = DEFAULT_HUB) -> Column:
    """直飞, ``<hub>中转`` or 其他中转.

    Direct when the transit is blank or mentions 直飞, or when the trip ends at
    the hub (destination equal to the hub after trimming); via the hub when the
    transit contains the hub as a substring (so 上海浦东 counts); else another city.
    """
    direct = blank(transit) | transit.contains(DIRECT) | (F.coalesce(strip_ws(arrival) == hub, F.lit(False)))
    return (
        F.when(direct, F.lit(DIRECT))
        .when(F.coalesce(transit.contains(hub), F.lit(False)), F.lit(via_hub_label(hub)))
        .otherwise(F.lit(VIA_OTHER))
    )


def type_priority(ftype: Column, hub: str = DEFAULT_HUB) -> Column:
    """0 for direct, 1 for via the hub, 2 otherwise."""
    return F.when(ftype == DIRECT, 0).when(ftype == via_hub_label(hub), 1).otherwise(2).cast("int")


def time_priority(clock: Column, start_hour: int = WINDOW_START_HOUR, end_hour: int = WINDOW_END_HOUR) -> Column:
    """0 when the clock is in the departure window, else 1 (NULL clock gives 1)."""
    return F.when(in_window(clock, start_hour, end_hour), 0).otherwise(1).cast("int")


def price_key(price: Column, sentinel: int = PRICE_SENTINEL, zero_is_missing: bool = False) -> Column:
    """Stored price, or ``sentinel`` when NULL.

    0 stays 0 and so sorts first, unless ``zero_is_missing``.
    """
    known = known_price(price) if zero_is_missing else price
    return F.coalesce(known.cast("bigint"), F.lit(sentinel).cast("bigint"))


def known_price(price: Column) -> Column:
    """``price``, or NULL where it is 0: the listing showed none."""
    return F.nullif(price, F.lit(0))


def itinerary_key_text(*cols: Column) -> Column:
    """Key columns rendered as text and joined with ``-``; NULL is written ``nan``."""
    return F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit("nan")) for c in cols])
