"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from fareflow.functions.clock import depart_clock, in_window
from fareflow.functions.itinerary import (
    flight_type,
    itinerary_key_text,
    known_price,
    price_key,
    time_priority,
    type_priority,
)
from fareflow.functions.labels import (
    arrival_clock,
    arrival_next_day,
    flight_number,
    aircraft_type,
    listing_price,
    stored_price,
    transit_city,
)
from fareflow.functions.price import rank_price
from fareflow.functions.text import blank, strip_ws

__all__ = [
    "aircraft_type",
    "arrival_clock",
    "arrival_next_day",
    "blank",
    "depart_clock",
    "flight_number",
    "flight_type",
    "in_window",
    "itinerary_key_text",
    "known_price",
    "listing_price",
    "price_key",
    "rank_price",
    "stored_price",
    "strip_ws",
    "time_priority",
    "transit_city",
    "type_priority",
]
