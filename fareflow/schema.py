"""Column names, schemas and fixed values shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The default hub city that connections are preferred through.
DEFAULT_HUB = "上海"

# Labels of the three itinerary types: direct, via the hub, via another city.
DIRECT = "直飞"
VIA_OTHER = "其他中转"


def via_hub_label(hub: str) -> str:
    """Label of connections through ``hub`` (``上海中转`` for the default hub)."""
    return f"{hub}中转"


# Departure window preferred by the ranking: hours 15, 16 and 17.
WINDOW_START_HOUR = 15
WINDOW_END_HOUR = 18

# Price key of offers whose price is missing or unreadable.
PRICE_SENTINEL = 999999

# Number of offers kept per search and size of the report.
OFFERS_PER_SEARCH = 5
REPORT_SIZE = 10

# A search: one route on one flight date, fetched on one day.
SEARCH_KEY = ["departure_city", "arrival_city", "flight_date", "fetch_date"]
# One fetch of a search: all rows of a fetch share data_get_time.
SEARCH_FETCH_KEY = SEARCH_KEY + ["data_get_time"]
# Offers that share these values are one itinerary for de-duplication.
ITINERARY_KEY = ["departure_city", "arrival_city", "flight_date", "departure_time"]
ROUTE_KEY = ["departure_city", "arrival_city"]

# The 17 offer fields in snapshot order with their CSV headers.
SNAPSHOT_HEADERS = [
    ("flight_no", "航班号"),
    ("airline_name", "航空公司"),
    ("aircraft_type", "机型"),
    ("departure_city", "出发城市"),
    ("departure_airport", "出发机场"),
    ("departure_terminal", "出发航站楼"),
    ("departure_time", "出发时间"),
    ("arrival_city", "到达城市"),
    ("arrival_airport", "到达机场"),
    ("arrival_terminal", "到达航站楼"),
    ("arrival_time", "到达时间"),
    ("arrival_next_day", "次日到达"),
    ("duration", "飞行时长"),
    ("price", "价格"),
    ("transit_city", "中转城市"),
    ("flight_date", "航班日期"),
    ("data_get_time", "数据获取时间"),
]
OFFER_FIELDS = [name for name, _ in SNAPSHOT_HEADERS]
HEADER_TO_FIELD = {header: name for name, header in SNAPSHOT_HEADERS}

OFFER_SCHEMA = T.StructType(
    [T.StructField("offer_id", T.LongType())]
    + [
        T.StructField(
            name,
            {
                "arrival_next_day": T.BooleanType(),
                "price": T.LongType(),
                "flight_date": T.DateType(),
                "data_get_time": T.TimestampNTZType(),
            }.get(name, T.StringType()),
        )
        for name in OFFER_FIELDS
    ]
    + [T.StructField("fetch_date", T.DateType()), T.StructField("item_pos", T.IntegerType())]
)

# Fields of the ranked report, in report order.
REPORT_FIELDS = [
    "flight_date",
    "departure_city",
    "departure_airport",
    "departure_time",
    "arrival_city",
    "arrival_airport",
    "arrival_time",
    "arrival_next_day",
    "transit_city",
    "flight_type",
    "airline_name",
    "flight_no",
    "aircraft_type",
    "duration",
    "price",
]

# Rows loaded from snapshot CSV files: lineage, then the 17 fields as text.
LOADED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("folder_date", T.StringType()),
        T.StructField("fetch_folder", T.StringType()),
        T.StructField("encoding", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in OFFER_FIELDS]
)

FILE_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
