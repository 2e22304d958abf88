"""Chains of relistings over several weeks, on rows made up for the test."""

from __future__ import annotations

from listingpulse.operators.lifetimes import relisted_units

PANEL = ("listing_id long, listing_type string, property_segment string, project_uid string, bedrooms long, "
         "floor_area_sqft double, snapshot_week_id string, snapshot_date string, first_seen_at string, price_value double, age_days long")


def test_chains_end_at_the_first_listing_of_the_unit(spark):
    weeks = {f"2025-W{n:02d}": f"2025-01-{n:02d}" for n in range(1, 10)}
    lives = {  # listing: weeks, bedrooms
        1: ((1, 2), 2), 2: ((3, 3), 2), 3: ((4, 4), 2), 4: ((4, 6), 2),  # 3 and 4 both follow 2
        5: ((7, 8), 2), 6: ((6, 6), 2),  # 5 follows 6, which ended with 4 and has the greater number
        7: ((9, 9), 3), 8: ((9, 9), None), 9: ((1, 1), None),  # other units
    }
    rows = [(i, "SALE", "HDB", "p", rooms, 900.0, f"2025-W{n:02d}", f"2025-01-{n:02d}", None, 100.0 * i + n, n - a)
            for i, ((a, z), rooms) in lives.items() for n in range(a, z + 1)]
    panel = spark.createDataFrame(rows, PANEL)
    scraped = panel.selectExpr("snapshot_week_id", "listing_id", "snapshot_date AS scraped_at")
    calendar = spark.createDataFrame([(w, n) for n, w in enumerate(weeks, 1)], "snapshot_week_id string, week_index int")
    found = {r.listing_id: tuple(r)[2:] for r in relisted_units(panel, scraped, calendar).collect()}
    assert found == {
        2: ("2025-W03", 1, 1, 1, 102.0, 203.0, 0, 2),
        3: ("2025-W04", 2, 1, 2, 203.0, 304.0, 0, 3),
        4: ("2025-W04", 2, 1, 2, 203.0, 404.0, 2, 5),
        6: ("2025-W06", 3, 1, 3, 304.0, 606.0, 0, 5),
        5: ("2025-W07", 6, 1, 4, 606.0, 507.0, 1, 7),
    }
