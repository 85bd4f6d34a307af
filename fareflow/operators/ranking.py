"""Classification, ranking, de-duplication and top-k of offers.

The ranking order is: itinerary type (direct, via the hub, via another city),
then departure window (in window first), then price key, then ``offer_id`` so
that ties are settled the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import (
    depart_clock,
    flight_type,
    in_window,
    known_price,
    price_key,
    time_priority,
    type_priority,
)
from fareflow.operators.numbering import number_rows
from fareflow.schema import (
    DEFAULT_HUB,
    ITINERARY_KEY,
    OFFERS_PER_SEARCH,
    REPORT_FIELDS,
    REPORT_SIZE,
    ROUTE_KEY,
    SEARCH_FETCH_KEY,
    WINDOW_END_HOUR,
    WINDOW_START_HOUR,
)

RANK_ORDER = ["type_priority", "time_priority", "price_priority", "offer_id"]

# The preferred departure window: first hour in it, first hour after it.
WINDOW = (WINDOW_START_HOUR, WINDOW_END_HOUR)
# Departure windows of a whole day, three hours each.
DAY_WINDOWS = [(hour, hour + 3) for hour in range(0, 24, 3)]


def with_flight_type(offers: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Add ``flight_type`` (直飞 / 上海中转 / 其他中转 for the default hub)."""
    return offers.withColumn("flight_type", flight_type(F.col("transit_city"), F.col("arrival_city"), hub))


def with_clock(offers: DataFrame, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Add ``depart_clock`` and ``in_window`` from the raw departure time."""
    return offers.withColumn("depart_clock", depart_clock(F.col("departure_time"))).withColumn(
        "in_window", in_window(F.col("depart_clock"), *window)
    )


def with_rank_keys(
    offers: DataFrame, hub: str = DEFAULT_HUB, price: Column | None = None, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """Add the type, window and price priorities used by the ranking.

    ``price`` is the price-key expression; by default the stored price with
    NULL mapped to the sentinel.  ``window`` is the preferred departure window.
    """
    price = price if price is not None else price_key(F.col("price"))
    return (
        with_clock(with_flight_type(offers, hub), window)
        .withColumn("type_priority", type_priority(F.col("flight_type"), hub))
        .withColumn("time_priority", time_priority(F.col("depart_clock"), *window))
        .withColumn("price_priority", price)
    )


def dedup_best(
    ranked: DataFrame,
    keys: Sequence[str] = ITINERARY_KEY,
    order: Sequence[str] = RANK_ORDER,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row of each key in ``order`` (the best ranked, not the cheapest).

    An aggregate of ``min(struct(order..., carry...))`` per key: partial
    aggregation before the shuffle sends at most one row per key from every
    map task, so a key holding a third of the rows cannot swamp a reducer.
    NULL key values form one group.  ``carry`` names the other columns to
    keep (all of them by default).
    """
    order = list(order)
    if carry is None:
        carry = [c for c in ranked.columns if c not in order and c not in keys]
    best = ranked.groupBy(*keys).agg(F.min(F.struct(*order, *carry)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in [*order, *carry]])


def top_k(df: DataFrame, k: int, order: Sequence = RANK_ORDER, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject`` (a per-partition
    top-k and a merge), never a global sort; the numbering then runs over at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence = RANK_ORDER, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k (partial limit before the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def rank_all(df: DataFrame, order: Sequence = RANK_ORDER, name: str = "rank") -> DataFrame:
    """Position of every row in ``order`` over the whole table, without a single-task window."""
    return number_rows(df, order, name=name)


def report(df: DataFrame) -> DataFrame:
    """Project ranked rows to ``rank`` and the fifteen report fields."""
    return df.select("rank", *REPORT_FIELDS)


def recommend(
    offers: DataFrame,
    hub: str = DEFAULT_HUB,
    k: int = REPORT_SIZE,
    keys: Sequence[str] = ITINERARY_KEY,
    price: Column | None = None,
    unique_id: bool = True,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Best offer per itinerary key, top ``k`` overall, numbered by ``rank``.

    De-duplicating before the top-k gives the same rows as ranking everything
    and de-duplicating afterwards, because both steps use one total order.
    With a unique ``offer_id`` only the key and order columns are shuffled;
    the ``k`` winners are then joined back to their rows through a broadcast
    of at most ``k`` ids.
    """
    ranked = with_rank_keys(offers, hub, price, window)
    if not unique_id:
        return top_k(dedup_best(ranked, keys), k)
    narrow = dedup_best(ranked.select(*keys, *RANK_ORDER), keys, carry=[])
    winners = top_k(narrow, k).select("offer_id", "rank")
    return ranked.join(F.broadcast(winners), "offer_id")


def recommended_rows(
    offers: DataFrame, hub: str = DEFAULT_HUB, k: int = REPORT_SIZE, keys: Sequence[str] = ITINERARY_KEY
) -> DataFrame:
    """``recommend`` in two steps, for jobs that write the result anyway.

    The ranking runs first and gives at most ``k`` ids.  As a filter they reach
    the scan, which then skips all blocks that can't hold them, so the other
    report columns aren't read for the whole table.
    """
    ranked = with_rank_keys(offers, hub)
    narrow = dedup_best(ranked.select(*keys, *RANK_ORDER), keys, carry=[])
    places = {row["offer_id"]: row["rank"] for row in top_k(narrow, k).select("offer_id", "rank").collect()}
    place = F.create_map(*[F.lit(v) for pair in places.items() for v in pair])[F.col("offer_id")] if places else F.lit(None)
    return ranked.where(F.col("offer_id").isin(list(places))).withColumn("rank", place.cast("int"))


def recommend_per_route(
    offers: DataFrame, hub: str = DEFAULT_HUB, k: int = REPORT_SIZE, keys: Sequence[str] = ITINERARY_KEY
) -> DataFrame:
    """``recommend`` applied to every (origin, destination) route separately."""
    ranked = with_rank_keys(offers, hub).select(*keys, *RANK_ORDER, "flight_type", "price")
    best = dedup_best(ranked, keys)
    return top_k_per_group(best, ROUTE_KEY, k)


def recommend_per_window(
    offers: DataFrame,
    windows: Sequence[tuple[int, int]] = DAY_WINDOWS,
    hub: str = DEFAULT_HUB,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """The top ``k`` for each preferred departure window, offers of unknown price behind priced ones.

    All offers of an itinerary leave at one clock, so its best offer is the same
    for every window, and of the offers that leave in one hour only the first
    ``k`` can reach any list.  The table is therefore ranked once; the windows
    see at most ``k`` rows of each hour.
    """
    order = ["type_priority", "no_price", "known", "offer_id"]
    known = known_price(F.col("price"))
    typed = with_flight_type(offers, hub).select(
        *ITINERARY_KEY,
        type_priority(F.col("flight_type"), hub).alias("type_priority"),
        known.isNull().alias("no_price"),
        known.alias("known"),
        "offer_id",
        "flight_type",
        "flight_no",
        "transit_city",
        "price",
    )
    best = dedup_best(typed, order=order).withColumn(
        "hour", F.substring(depart_clock(F.col("departure_time")), 1, 2).cast("int")
    )
    first = top_k_per_group(best, ["hour"], k, order, name="_place").drop("_place")
    asked = F.array(*[F.struct(F.lit(a).alias("window_from"), F.lit(b).alias("window_to")) for a, b in windows])
    lists = first.select("*", F.inline(asked)).withColumn(
        "in_window", F.coalesce((F.col("hour") >= F.col("window_from")) & (F.col("hour") < F.col("window_to")), F.lit(False))
    )
    order = ["type_priority", F.col("in_window").desc(), *order[1:]]
    return top_k_per_group(lists, ["window_from", "window_to"], k, order)


def cheapest_per_route_day(offers: DataFrame) -> DataFrame:
    """Cheapest offer per route and flight date (price key, then ``offer_id``).

    An aggregate of ``min(struct(price_key, offer_id))`` combines map-side, so
    a route holding a third of the rows still shuffles one row per map task.
    """
    keyed = offers.withColumn("price_key", price_key(F.col("price")))
    best = keyed.groupBy(*ROUTE_KEY, "flight_date").agg(F.min(F.struct("price_key", "offer_id")).alias("_b"))
    return best.select(*ROUTE_KEY, "flight_date", "_b.offer_id", "_b.price_key")


def filter_hub(offers: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Offers whose transit city contains the hub (NULL never matches).

    A bare ``contains`` predicate (a filter drops NULL) reaches the Parquet
    scan as a pushed filter.
    """
    return offers.filter(F.col("transit_city").contains(hub))


def filter_hub_window(offers: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Hub connections departing inside the window, as the documentation describes the filter."""
    return with_clock(filter_hub(offers, hub)).filter(F.col("in_window"))


def documented_shortlist(offers: DataFrame, hub: str = DEFAULT_HUB, k: int = REPORT_SIZE) -> DataFrame:
    """Hub connections in the window, cheapest per route and day, then the ``k`` cheapest."""
    kept = with_flight_type(filter_hub_window(offers, hub), hub).withColumn("price_key", price_key(F.col("price")))
    w = Window.partitionBy(*ROUTE_KEY, "flight_date").orderBy("price_key", "offer_id")
    per_day = kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return top_k(per_day, k, order=["price_key", "offer_id"])


def hub_tier(transit: Column, hub: str = DEFAULT_HUB) -> Column:
    """0 for exactly the hub, 1 for text containing it, 2 for anything else."""
    return F.when(transit == hub, 0).when(F.coalesce(transit.contains(hub), F.lit(False)), 1).otherwise(2).cast("int")


def filter_hub_tiered(offers: DataFrame, hub: str = DEFAULT_HUB, group: Sequence[str] = SEARCH_FETCH_KEY) -> DataFrame:
    """Per search fetch keep the rows of the lowest hub tier present.

    The lowest tier per fetch is a map-side combined aggregate joined back on
    the fetch key; adaptive skew-join splitting handles a hot fetch.
    """
    tiered = offers.withColumn("tier", hub_tier(F.col("transit_city"), hub))
    best = tiered.groupBy(*group).agg(F.min("tier").alias("_min_tier"))
    cond = [tiered[g].eqNullSafe(best[g]) for g in group] + [tiered["tier"] == best["_min_tier"]]
    return tiered.join(best, cond, "left_semi")


def top_n_per_search(
    offers: DataFrame, n: int = OFFERS_PER_SEARCH, group: Sequence[str] = SEARCH_FETCH_KEY, name: str = "pos"
) -> DataFrame:
    """First ``n`` offers of each search fetch in page order (``item_pos``, then ``offer_id``)."""
    return top_k_per_group(offers, group, n, order=["item_pos", "offer_id"], name=name)


def cheapest_per_search(
    offers: DataFrame,
    hub: str = DEFAULT_HUB,
    n: int = OFFERS_PER_SEARCH,
    group: Sequence[str] = SEARCH_FETCH_KEY,
    id_col: str = "offer_id",
    name: str = "pos",
) -> DataFrame:
    """The ``n`` cheapest offers of each search fetch, via the hub if any of them is.

    Unknown prices (0 or NULL) go last, then page order counts.  Hub connections
    lead the order, so one partial group limit before the shuffle finds the
    ``n`` rows, and the others behind a hub connection are dropped after it.
    """
    known = known_price(F.col("price"))
    keyed = offers.withColumns(
        {"_off_hub": F.coalesce(F.col("transit_city") != hub, F.lit(True)), "_no_price": known.isNull(), "_known": known}
    )
    first = top_k_per_group(keyed, group, n, ["_off_hub", "_no_price", "_known", "item_pos", id_col], name)
    any_hub = ~F.min("_off_hub").over(Window.partitionBy(*group))
    kept = first.withColumn("_any_hub", any_hub).filter(~(F.col("_any_hub") & F.col("_off_hub")))
    return kept.drop("_off_hub", "_no_price", "_known", "_any_hub")


def sort_by_price(offers: DataFrame, group: Sequence[str] = SEARCH_FETCH_KEY, name: str = "price_pos") -> DataFrame:
    """Number each fetch's offers cheapest first; 0 and NULL prices count as unknown and go last."""
    keyed = offers.withColumn("_known_price", known_price(F.col("price")))
    numbered = number_rows(
        keyed,
        [F.col("_known_price").asc_nulls_last(), F.col("item_pos").asc_nulls_last(), F.col("offer_id")],
        group=group,
        name=name,
    )
    return numbered.drop("_known_price").withColumn(name, F.col(name).cast("int"))
