"""Declared schemas of the three raw sources.

Only the columns the monitor reads are declared; other crawler columns are
pruned at the scan. Ids and counts are bigint, prices and areas double, the rest
text (dates stay text: they are compared as text and parsed only for age).
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(longs, doubles, strings, order):
    types = {**{c: LongType() for c in longs}, **{c: DoubleType() for c in doubles},
             **{c: StringType() for c in strings}}
    return StructType([StructField(c, types[c], True) for c in order])


OBSERVATION_COLUMNS = [
    "run_id", "snapshot_week_id", "snapshot_date", "listing_id", "listing_type",
    "price_value", "price_per_area_value", "agent_id", "agency_id", "agent_license",
    "scraped_at",
]
OBSERVATION_SCHEMA = _schema(
    longs=["listing_id", "agent_id", "agency_id"],
    doubles=["price_value", "price_per_area_value"],
    strings=["run_id", "snapshot_week_id", "snapshot_date", "listing_type",
             "agent_license", "scraped_at"],
    order=OBSERVATION_COLUMNS,
)

IDENTITY_COLUMNS = [
    "listing_id", "first_seen_at", "last_seen_at", "latest_property_type_code",
    "latest_property_type_text", "project_uid", "title", "full_address",
    "district_code", "district_text", "region_code", "region_text", "postal_code",
    "bedrooms", "bathrooms", "floor_area_sqft",
]
IDENTITY_SCHEMA = _schema(
    longs=["listing_id", "bedrooms", "bathrooms"],
    doubles=["floor_area_sqft"],
    strings=["first_seen_at", "last_seen_at", "latest_property_type_code",
             "latest_property_type_text", "project_uid", "title", "full_address",
             "district_code", "district_text", "region_code", "region_text",
             "postal_code"],
    order=IDENTITY_COLUMNS,
)

PROJECT_COLUMNS = ["project_uid", "project_uid_type", "project_name", "source_project_id"]
PROJECT_SCHEMA = _schema(
    longs=["source_project_id"],
    doubles=[],
    strings=["project_uid", "project_uid_type", "project_name"],
    order=PROJECT_COLUMNS,
)

CRAWL_RUN_COLUMNS = ["report_id", "run_id", "snapshot_week_id", "shard", "started_at", "finished_at", "rows_stored"]
CRAWL_RUN_SCHEMA = _schema(
    longs=["report_id", "rows_stored"],
    doubles=[],
    strings=["run_id", "snapshot_week_id", "shard", "started_at", "finished_at"],
    order=CRAWL_RUN_COLUMNS,
)

# Source name -> (declared schema, required?)
SOURCES = {
    "search_snapshot": (OBSERVATION_SCHEMA, True),
    "listing_identity": (IDENTITY_SCHEMA, True),
    "detail_project": (PROJECT_SCHEMA, False),
}
