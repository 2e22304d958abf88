"""Small hand-built inputs for unit tests.

All listings, prices, agents and addresses built here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingpulse.sources.readers import Sources
from listingpulse.sources.schemas import IDENTITY_SCHEMA, OBSERVATION_SCHEMA, PROJECT_SCHEMA


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def obs(week, date, listing, price, ltype="SALE", psf=None, agent=None, agency=None, licence=None,
        scraped=None, run=None) -> dict:
    return {"snapshot_week_id": week, "snapshot_date": date, "listing_id": listing, "price_value": price,
            "listing_type": ltype, "price_per_area_value": psf, "agent_id": agent, "agency_id": agency,
            "agent_license": licence, "scraped_at": scraped, "run_id": run}


def ident(listing, first="2026-01-01 00:00:00", last="2026-04-01 00:00:00", uid=None, title=None,
          district_code=None, district_text=None, region_text=None, postal=None, beds=2, baths=1,
          area=800.0, code="CONDO") -> dict:
    return {"listing_id": listing, "first_seen_at": first, "last_seen_at": last, "project_uid": uid,
            "title": title, "district_code": district_code, "district_text": district_text,
            "region_text": region_text, "postal_code": postal, "bedrooms": beds, "bathrooms": baths,
            "floor_area_sqft": area, "latest_property_type_code": code}


def project(uid, name, kind="project_id", source_id=None) -> dict:
    return {"project_uid": uid, "project_name": name, "project_uid_type": kind, "source_project_id": source_id}


def sources(spark: SparkSession, observations: list[dict], identities: list[dict],
            projects: list[dict] | None = None) -> Sources:
    return Sources(
        frame(spark, OBSERVATION_SCHEMA, observations),
        frame(spark, IDENTITY_SCHEMA, identities),
        None if projects is None else frame(spark, PROJECT_SCHEMA, projects),
    )


def write_sources(src: Sources, folder: str) -> str:
    """Writes the sources as Parquet files laid out like a source folder."""
    src.observations.write.parquet(f"{folder}/search_snapshot.parquet")
    src.identities.write.parquet(f"{folder}/listing_identity.parquet")
    if src.projects is not None:
        src.projects.write.parquet(f"{folder}/detail_project.parquet")
    return folder
