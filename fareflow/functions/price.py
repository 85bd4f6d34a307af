"""Price keys used for ranking loaded snapshot prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.text import ascii_digits
from fareflow.schema import PRICE_SENTINEL

PLAIN_NUMBER = "^[+-]?[0-9]+([.][0-9]+)?$"


def rank_price(text: Column, sentinel: int = PRICE_SENTINEL) -> Column:
    """Ranking integer of a price read back from a snapshot as text.

    A plain decimal number is truncated toward zero; any other text yields all
    of its digits (full-width digits included) concatenated; NULL, no digits or
    a value beyond 64 bits gives ``sentinel``.  So ``¥2,460`` is 2460,
    ``2460.0`` is 2460 but ``¥2,460.50`` is 246050.
    """
    plain = F.when(
        text.rlike(PLAIN_NUMBER),
        F.regexp_extract(text, "^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )
    digits = F.regexp_replace(ascii_digits(text), "[^0-9]", "").try_cast("bigint")
    return F.when(text.rlike(PLAIN_NUMBER), F.coalesce(plain, F.lit(sentinel))).otherwise(
        F.coalesce(digits, F.lit(sentinel))
    ).cast("bigint")
