"""Projections to the snapshot and report layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.ranking import with_flight_type
from fareflow.schema import DEFAULT_HUB, HEADER_TO_FIELD, OFFER_FIELDS, REPORT_FIELDS, SNAPSHOT_HEADERS


def project_snapshot(offers: DataFrame, keep: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """``keep`` columns, then the 17 offer fields in snapshot order, values unchanged."""
    present = [c for c in OFFER_FIELDS if c in offers.columns]
    return offers.select(*keep, *present)


def to_snapshot_headers(df: DataFrame) -> DataFrame:
    """Rename the offer fields to their Chinese CSV headers, in header order."""
    cols = [F.col(name).alias(header) for name, header in SNAPSHOT_HEADERS if name in df.columns]
    others = [c for c in df.columns if c not in OFFER_FIELDS]
    return df.select(*others, *cols)


def from_snapshot_headers(df: DataFrame) -> DataFrame:
    """Inverse of ``to_snapshot_headers``."""
    return df.select(*[F.col(c).alias(HEADER_TO_FIELD.get(c, c)) for c in df.columns])


def project_report(offers: DataFrame, hub: str = DEFAULT_HUB, keep: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """``keep`` columns and the fifteen report fields with the itinerary type, in report order."""
    typed = offers if "flight_type" in offers.columns else with_flight_type(offers, hub)
    return typed.select(*keep, *REPORT_FIELDS)
