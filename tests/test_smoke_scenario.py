"""A small weekly crawl from end to end: two rental flats in one building and two condo units.

The expected figures are worked out by hand. All listings are made up for the test.
"""

from __future__ import annotations

import pytest

from builders import ident, obs, project, sources
from listingpulse.plans.tables import DerivedTables

FIRST, SECOND = "sg-week-2025-10-04", "sg-week-2025-10-11"


@pytest.fixture(scope="module")
def tables(spark):
    seen = [
        (FIRST, 71, "RENT", 2400.0, 3.01), (FIRST, 72, "RENT", 2600.0, 3.02),
        (FIRST, 73, "SALE", 820_000.0, 1025.0), (FIRST, 74, "SALE", 640_000.0, 800.0),
        (SECOND, 71, "RENT", 2400.0, 3.01), (SECOND, 73, "SALE", 779_000.0, 973.75),
    ]
    observations = [obs(w, w[-10:], n, price, kind, psf, agent=n + 500, scraped=w[-10:]) for w, n, kind, price, psf in seen]
    identities = [
        ident(n, "2025-09-04", uid=uid, title=title, district_code="D12", district_text="D12 Toa Payoh",
              region_text="RCR", postal=postal)
        for n, uid, title, postal in (
            (71, "heur-a", "Bright corner flat", "310045"), (72, "heur-b", "Near the park", "310045"),
            (73, "prj-9", "Cedar Court", "329001"), (74, "prj-9", "Cedar Court", "329001"))
    ]
    known = [project("heur-a", "Bright corner flat", "heuristic"), project("heur-b", "Near the park", "heuristic"), project("prj-9", "Cedar Court")]
    return DerivedTables(sources(spark, observations, identities, known))


def test_every_observation_counts_once(tables):
    assert tables.panel.count() == 6
    assert sorted(r.listing_id for r in tables.disappeared.select("listing_id").collect()) == [72, 74]


def test_flats_without_a_project_share_their_building(tables):
    rows = tables.projects.where("project_uid = 'postal:310045'").collect()
    assert {r.snapshot_week_id: r.active_listings for r in rows} == {FIRST: 2, SECOND: 1}


def test_one_price_cut_of_five_percent(tables):
    cut, = tables.price_cuts.collect()
    assert (cut.listing_id, cut.quality_flag) == (73, "ok")
    assert cut.price_change_pct == pytest.approx(-0.05)


def test_ages_count_from_the_first_sighting(tables):
    assert {r.age_days for r in tables.panel.where(f"snapshot_week_id = '{FIRST}'").collect()} == {30}


def test_mean_price_tie_rounds_up(tables):
    # (3.01 + 3.02) / 2 = 3.015 exactly: half away from zero.
    row, = tables.markets.where(f"snapshot_week_id = '{FIRST}' and listing_type = 'RENT'").collect()
    assert row.avg_psf == pytest.approx(3.02, abs=1e-9)
