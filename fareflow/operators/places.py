"""Place names that carry more than the place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import strip_ws
from fareflow.operators.sizing import broadcast_if_small


def repair_transit_city(offers: DataFrame, cities: DataFrame) -> DataFrame:
    """``offers`` with each transit text replaced by the longest of ``cities`` (city) that it begins with.

    Each distinct text is looked up once, by an equijoin of its beginnings
    with the names.  Texts that begin with no known city stay as they are.
    The texts found are few beside the offers and sent to them: most offers have
    one of a few texts or none, and a shuffle would bring all of these to one task.
    """
    names = cities.where("city != ''").select("city").distinct()
    longest = names.agg(F.max(F.length("city"))).first()[0] or 0
    text = strip_ws(F.col("transit_city"))
    beginnings = F.transform(F.sequence(F.lit(1), F.lit(max(1, longest))), lambda n: F.substring(text, F.lit(1), n))
    texts = offers.select("transit_city").where("transit_city != ''").distinct()
    found = (
        texts.select("transit_city", F.explode(F.array_distinct(beginnings)).alias("city"))
        .join(names, "city")
        .groupBy("transit_city")
        .agg(F.max_by("city", F.length("city")).alias("_city"))
    )
    repaired = F.coalesce("_city", "transit_city").alias("transit_city")
    return offers.join(broadcast_if_small(found), "transit_city", "left").select(*[repaired if c == "transit_city" else c for c in offers.columns])
