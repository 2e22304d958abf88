"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete statement over views named ``search_snapshot``,
``listing_identity`` and ``detail_project``: the shared derived-table
definitions of ``derived_tables.sql`` followed by the query's own SELECT. The
test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files

DERIVED_TABLES_SQL = (files("listingpulse.operators") / "derived_tables.sql").read_text()


def _with(select: str) -> str:
    return f"{DERIVED_TABLES_SQL}\n{select}"


PROJECT_GRAIN = ("snapshot_week_id, listing_type, property_segment, project_uid, project_name, "
                 "project_group_type, district_code, district_text, region_text")

ELIGIBLE_WEEKS_SQL = _with("SELECT snapshot_week_id FROM eligible_weeks")
LATEST_OBSERVATION_SQL = _with(
    "SELECT snapshot_week_id, snapshot_date, listing_id, listing_type, run_id, scraped_at, price_value, "
    "price_per_area_value, agent_id, agency_id, agent_license FROM latest_observation")
LATEST_IDENTITY_SQL = _with("SELECT * FROM latest_identity")
PROJECT_LOOKUP_SQL = _with("SELECT * FROM project_lookup")
OBSERVATIONS_WITH_IDENTITY_SQL = _with(
    "SELECT snapshot_week_id, snapshot_date, listing_id, listing_type, project_uid, postal_code, title, "
    "lk_type AS project_uid_type, lk_name AS project_name FROM joined")
PROPERTY_SEGMENT_SQL = _with(
    "SELECT listing_id, latest_property_type_code AS property_type_code, "
    "CASE WHEN latest_property_type_code = 'HDB' THEN 'HDB' "
    "WHEN latest_property_type_code IN ('CONDO', 'APT', 'EXCON', 'WALK') THEN 'PRIVATE_NON_LANDED' "
    "WHEN latest_property_type_code IN ('SEMI', 'TERRA', 'DETAC', 'CORN', 'LBUNG', 'BUNG', 'LCLUS', 'CLUS', "
    "'CON', 'SHOPH', 'TOWN', 'RLAND') THEN 'PRIVATE_LANDED' ELSE 'OTHER' END AS property_segment "
    "FROM latest_identity")
LISTING_WEEK_PANEL_SQL = _with("SELECT * EXCLUDE (quality_flag) FROM listing_week_panel")
RESOLVED_PROJECT_SQL = _with(
    "SELECT snapshot_week_id, listing_id, project_uid, project_name, project_group_type FROM listing_week_panel")
NORMALISED_LABELS_SQL = _with(
    "SELECT snapshot_week_id, listing_id, postal_code, district_code, district_text, region_code, region_text "
    "FROM listing_week_panel")
LISTING_AGE_SQL = _with(
    "SELECT snapshot_week_id, listing_id, age_days, is_stale_60d, is_stale_90d FROM listing_week_panel")
PRICE_CHANGES_SQL = _with(
    "SELECT snapshot_week_id, listing_id, listing_type, prior_price_value, prior_price_per_area_value, "
    "price_change_abs, price_change_pct, is_price_cut FROM listing_week_panel")
CLEAN_PRICE_CUTS_SQL = _with(
    "SELECT snapshot_week_id, listing_id, is_price_cut, is_clean_price_cut FROM listing_week_panel")
NEW_LISTING_FLAGS_SQL = _with("SELECT snapshot_week_id, listing_id, is_new_this_week FROM listing_week_panel")
WEEK_CALENDAR_SQL = _with("SELECT * FROM week_calendar")
DISAPPEARED_LISTINGS_SQL = _with("SELECT * FROM disappeared_listings")
PRICE_CUT_EVENTS_SQL = _with("SELECT * FROM price_cut_events")
DUPLICATE_CLUSTERS_SQL = _with("SELECT * FROM duplicate_clusters")
PROJECT_TOP_AGENT_SHARE_SQL = _with("SELECT * FROM project_top_agent_share")
PROJECT_PSF_VARIANCE_SQL = _with("SELECT * FROM project_psf_variance")
PROJECT_WEEK_METRICS_SQL = _with("SELECT * FROM project_week_metrics")
DISTRICT_WEEK_METRICS_SQL = _with("SELECT * FROM district_week_metrics")
REGION_WEEK_METRICS_SQL = _with("SELECT * FROM region_week_metrics")
MARKET_WEEK_METRICS_SQL = _with("SELECT * FROM market_week_metrics")
AGENT_PROJECT_WEEK_METRICS_SQL = _with("SELECT * FROM agent_project_week_metrics")

TOP_PROJECTS_SQL = _with(f"""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY snapshot_week_id, listing_type, property_segment
        ORDER BY active_listings DESC, pressure_score DESC, {', '.join(c.strip() + ' ASC NULLS FIRST' for c in PROJECT_GRAIN.split(','))}
    ) AS INTEGER) AS rn
    FROM project_week_metrics WHERE project_uid IS NOT NULL) WHERE rn <= 300""")

TOP_PROJECT_TRENDS_SQL = _with(f"""
SELECT * FROM project_week_metrics WHERE project_uid IN (
    SELECT project_uid FROM (
        SELECT project_uid, row_number() OVER (
            PARTITION BY snapshot_week_id, listing_type, property_segment
            ORDER BY active_listings DESC, pressure_score DESC, {', '.join(c.strip() + ' ASC NULLS FIRST' for c in PROJECT_GRAIN.split(','))}
        ) AS rn FROM project_week_metrics WHERE project_uid IS NOT NULL) WHERE rn <= 300)""")

TOP_PRICE_CUTS_SQL = _with("""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY snapshot_week_id, listing_type, property_segment
        ORDER BY price_change_pct ASC NULLS FIRST, listing_id ASC NULLS FIRST) AS INTEGER) AS rn
    FROM price_cut_events WHERE quality_flag = 'ok') WHERE rn <= 150""")

TOP_DUPLICATE_CLUSTERS_SQL = _with("""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY snapshot_week_id, listing_type, property_segment
        ORDER BY candidate_listing_count DESC, project_name ASC NULLS FIRST,
                 snapshot_week_id ASC NULLS FIRST, listing_type ASC NULLS FIRST, property_segment ASC NULLS FIRST,
                 project_uid ASC NULLS FIRST, bedrooms ASC NULLS FIRST, area_bucket_sqft ASC NULLS FIRST,
                 price_bucket ASC NULLS FIRST, agent_id ASC NULLS FIRST) AS INTEGER) AS rn
    FROM duplicate_clusters) WHERE rn <= 150""")

TOP_AGENTS_SQL = _with("""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY snapshot_week_id, listing_type, property_segment
        ORDER BY active_listings DESC, price_cut_listings DESC,
                 snapshot_week_id ASC NULLS FIRST, listing_type ASC NULLS FIRST, property_segment ASC NULLS FIRST,
                 project_uid ASC NULLS FIRST, project_name ASC NULLS FIRST, project_group_type ASC NULLS FIRST,
                 postal_code ASC NULLS FIRST, district_text ASC NULLS FIRST, agent_id ASC NULLS FIRST,
                 agent_license ASC NULLS FIRST, agency_id ASC NULLS FIRST) AS INTEGER) AS rn
    FROM agent_project_week_metrics WHERE active_listings >= 3) WHERE rn <= 200""")

AVAILABLE_WEEKS_SQL = _with("""
SELECT snapshot_week_id, snapshot_week_id = (SELECT max(snapshot_week_id) FROM week_calendar) AS is_latest
FROM week_calendar ORDER BY snapshot_week_id DESC""")

MARKET_TREND_SQL = _with("""
SELECT snapshot_week_id, snapshot_date, listing_type, property_segment, active_listings,
    CASE WHEN snapshot_week_id <> f THEN new_listings END AS new_listings,
    CASE WHEN snapshot_week_id <> f THEN disappeared_listings END AS disappeared_listings,
    CASE WHEN snapshot_week_id <> f THEN price_cut_listings END AS price_cut_listings,
    CASE WHEN snapshot_week_id <> f THEN price_cut_rate END AS price_cut_rate,
    stale_60d_share, stale_90d_share, avg_price, avg_psf, distinct_projects, distinct_districts,
    distinct_agents, distinct_agencies, duplicate_cluster_count, duplicate_candidate_listings
FROM market_week_metrics, (SELECT min(snapshot_week_id) AS f FROM market_week_metrics)
ORDER BY snapshot_week_id, listing_type NULLS FIRST, property_segment""")

_LATEST = "(SELECT max(snapshot_week_id) FROM {t})"

PROJECT_REPORT_SQL = _with(f"""
SELECT listing_type, property_segment, project_uid, project_name, project_group_type, postal_code,
    district_code, district_text, region_text, pressure_score, active_listings,
    round(CAST(price_cut_rate AS DECIMAL(10,4)) * 100, 1) AS price_cut_rate_pct, round(CAST(stale_60d_share AS DECIMAL(10,4)) * 100, 1) AS stale_60d_pct,
    round(CAST(top_agent_share AS DECIMAL(10,4)) * 100, 1) AS top_agent_pct, duplicate_candidate_listings, price_cut_listings,
    avg_price, avg_psf, distinct_agents, distinct_agencies, duplicate_cluster_count
FROM project_week_metrics
WHERE snapshot_week_id = {_LATEST.format(t='project_week_metrics')} AND active_listings >= 5
ORDER BY active_listings DESC, pressure_score DESC, price_cut_listings DESC,
    {', '.join(c.strip() + ' ASC NULLS FIRST' for c in PROJECT_GRAIN.split(','))}
LIMIT 250""")

DISTRICT_REPORT_SQL = _with(f"""
SELECT listing_type, property_segment, district_code, district_text, region_text, pressure_score,
    active_listings, round(CAST(price_cut_rate AS DECIMAL(10,4)) * 100, 1) AS price_cut_rate_pct,
    round(CAST(stale_60d_share AS DECIMAL(10,4)) * 100, 1) AS stale_60d_pct, duplicate_candidate_listings, price_cut_listings,
    avg_price, avg_psf, distinct_projects, distinct_agents
FROM district_week_metrics WHERE snapshot_week_id = {_LATEST.format(t='district_week_metrics')}
ORDER BY pressure_score DESC, active_listings DESC, listing_type NULLS FIRST, property_segment NULLS FIRST,
    district_code NULLS FIRST, district_text NULLS FIRST""")

_CENTS = "CAST(round({c} * 100) AS HUGEINT)"
_PCT2 = ("CASE WHEN prior_price_value > 0 THEN sign(" + _CENTS.format(c="price_value") + " - "
         + _CENTS.format(c="prior_price_value") + ") * ((2 * abs(" + _CENTS.format(c="price_value") + " - "
         + _CENTS.format(c="prior_price_value") + ") * 10000 + " + _CENTS.format(c="prior_price_value")
         + ") // (2 * " + _CENTS.format(c="prior_price_value") + ")) / 100.0 END")

PRICE_CUT_REPORT_SQL = _with(f"""
SELECT listing_id, listing_type, property_segment, project_name, district_text, bedrooms, floor_area_sqft,
    prior_price_value, price_value, price_change_abs, {_PCT2} AS price_change_pct, price_per_area_value,
    prior_price_per_area_value, age_days, quality_flag
FROM price_cut_events
WHERE snapshot_week_id = {_LATEST.format(t='price_cut_events')} AND quality_flag = 'ok'
ORDER BY {_PCT2} ASC NULLS FIRST, listing_type NULLS FIRST, listing_id NULLS FIRST
LIMIT 100""")

PROJECT_OPTIONS_SQL = _with(f"""
SELECT listing_type, property_segment, project_uid, project_name, project_group_type, district_code,
    district_text, region_text, active_listings, pressure_score
FROM project_week_metrics
WHERE snapshot_week_id = {_LATEST.format(t='project_week_metrics')} AND project_uid IS NOT NULL
  AND active_listings >= 5
ORDER BY active_listings DESC, pressure_score DESC, project_name NULLS FIRST,
    {', '.join(c.strip() + ' ASC NULLS FIRST' for c in PROJECT_GRAIN.split(','))}
LIMIT 500""")

DUPLICATE_REPORT_SQL = _with(f"""
SELECT listing_type, property_segment, project_uid, project_name, district_text, bedrooms, area_bucket_sqft,
    price_bucket, agent_id, candidate_listing_count, min_price_value, max_price_value, avg_psf, listing_ids
FROM duplicate_clusters WHERE snapshot_week_id = {_LATEST.format(t='duplicate_clusters')}
ORDER BY candidate_listing_count DESC, project_name NULLS FIRST, snapshot_week_id NULLS FIRST,
    listing_type NULLS FIRST, property_segment NULLS FIRST, project_uid NULLS FIRST, bedrooms NULLS FIRST,
    area_bucket_sqft NULLS FIRST, price_bucket NULLS FIRST, agent_id NULLS FIRST
LIMIT 150""")

AGENT_REPORT_SQL = _with(f"""
SELECT listing_type, property_segment, project_uid, project_name, project_group_type, postal_code,
    district_text, agent_id, agent_license, agency_id, active_listings, price_cut_listings, avg_psf,
    round(CAST(stale_60d_share AS DECIMAL(10,4)) * 100, 1) AS stale_60d_pct
FROM agent_project_week_metrics
WHERE snapshot_week_id = {_LATEST.format(t='agent_project_week_metrics')} AND active_listings >= 5
ORDER BY active_listings DESC, price_cut_listings DESC, snapshot_week_id NULLS FIRST, listing_type NULLS FIRST,
    property_segment NULLS FIRST, project_uid NULLS FIRST, project_name NULLS FIRST,
    project_group_type NULLS FIRST, postal_code NULLS FIRST, district_text NULLS FIRST, agent_id NULLS FIRST,
    agent_license NULLS FIRST, agency_id NULLS FIRST
LIMIT 200""")

HEADLINE_TOTALS_SQL = _with("""
SELECT snapshot_week_id, CAST(sum(active_listings) AS BIGINT) AS active_listings,
    CASE WHEN snapshot_week_id <> f THEN CAST(sum(new_listings) AS BIGINT) END AS new_listings,
    CASE WHEN snapshot_week_id <> f THEN CAST(sum(disappeared_listings) AS BIGINT) END AS disappeared_listings,
    CASE WHEN snapshot_week_id <> f THEN CAST(sum(price_cut_listings) AS BIGINT) END AS price_cut_listings,
    ((2 * CAST(sum(CAST(pressure_score AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100.0
        AS avg_district_pressure
FROM district_week_metrics, (SELECT min(snapshot_week_id) AS f FROM district_week_metrics)
GROUP BY snapshot_week_id, f ORDER BY snapshot_week_id""")

LATEST_DISTRICT_PRESSURE_SQL = _with(f"""
SELECT snapshot_week_id, listing_type, property_segment, district_code, district_text, region_text,
    active_listings, price_cut_rate, stale_60d_share, duplicate_candidate_listings, pressure_score,
    CAST(row_number() OVER (PARTITION BY listing_type, property_segment
        ORDER BY pressure_score DESC, active_listings DESC, district_code NULLS FIRST, district_text NULLS FIRST)
        AS INTEGER) AS rank
FROM district_week_metrics WHERE snapshot_week_id = {_LATEST.format(t='district_week_metrics')}""")

PRICE_CUT_QUALITY_SUMMARY_SQL = _with("""
SELECT snapshot_week_id, listing_type, property_segment, quality_flag, cut_events, listings,
    ((2 * cut_events * 10000 + slice_cuts) // (2 * slice_cuts)) / 10000.0 AS share_of_week_cuts
FROM (
    SELECT *, sum(cut_events) OVER (PARTITION BY snapshot_week_id, listing_type, property_segment) AS slice_cuts
    FROM (SELECT snapshot_week_id, listing_type, property_segment, quality_flag, count(*) AS cut_events,
                 count(DISTINCT listing_id) AS listings
          FROM price_cut_events GROUP BY ALL))""")

DASHBOARD_SLICE_SQL = _with(f"""
SELECT * FROM district_week_metrics
WHERE snapshot_week_id = {_LATEST.format(t='district_week_metrics')}
  AND (listing_type IS NULL OR listing_type = '' OR listing_type = 'SALE')
  AND (property_segment IS NULL OR property_segment = '' OR property_segment = 'PRIVATE_NON_LANDED')""")

LISTING_HISTORY_SQL = _with("""
SELECT p.listing_id, p.listing_type, min(snapshot_week_id) AS first_week, max(snapshot_week_id) AS last_week,
    count(*) AS weeks_observed,
    coalesce(max(g.n), 0) AS disappearances,
    CAST(sum(is_price_cut) AS BIGINT) AS raw_cuts, CAST(sum(is_clean_price_cut) AS BIGINT) AS clean_cuts,
    arg_min(price_value, snapshot_week_id) AS first_price, arg_max(price_value, snapshot_week_id) AS last_price
FROM listing_week_panel p
LEFT JOIN (SELECT listing_id, listing_type, count(*) AS n FROM disappeared_listings GROUP BY ALL) g
    ON g.listing_id = p.listing_id AND g.listing_type IS NOT DISTINCT FROM p.listing_type
GROUP BY p.listing_id, p.listing_type""")


def _signal_ctes(prefix: str, source: str, key: str, grain: list[str], confidence: str) -> str:
    """CTEs ``{prefix}_signals``: rank, percentile and movement of one rollup level."""
    g = ", ".join(f"{c} ASC NULLS FIRST" for c in grain)
    sl = "snapshot_week_id, listing_type, property_segment"
    return f""",
{prefix}_in AS (SELECT *, {key} AS k FROM {source}),
{prefix}_pos AS (
    SELECT *,
        row_number() OVER (PARTITION BY {sl} ORDER BY coalesce(pressure_score, 0) DESC,
                           coalesce(active_listings, 0) DESC, {g}) AS pos,
        row_number() OVER (PARTITION BY {sl} ORDER BY coalesce(pressure_score, 0) ASC,
                           coalesce(active_listings, 0) DESC, {g}) - 1 AS apos,
        count(*) OVER (PARTITION BY {sl}) AS n
    FROM {prefix}_in WHERE k IS NOT NULL AND k <> ''),
{prefix}_ranked AS (
    SELECT *, CAST(max(pos) OVER (PARTITION BY {sl}, k) AS INTEGER) AS pressure_rank,
        max(apos) OVER (PARTITION BY {sl}, k) / greatest(1, n - 1) AS pressure_percentile
    FROM {prefix}_pos),
{prefix}_last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {sl}, k ORDER BY pos DESC) AS lr
                   FROM {prefix}_ranked) WHERE lr = 1),
{prefix}_prev_week AS (
    SELECT a.snapshot_week_id, a.listing_type, a.property_segment, a.k, max(b.snapshot_week_id) AS pw
    FROM {prefix}_last a LEFT JOIN {prefix}_last b
      ON b.listing_type = a.listing_type AND b.property_segment = a.property_segment AND b.k = a.k
     AND b.snapshot_week_id < a.snapshot_week_id
    GROUP BY ALL),
{prefix}_signals AS (
    SELECT r.*, p.pressure_rank AS prev_pressure_rank,
        CAST(p.pressure_rank - r.pressure_rank AS INTEGER) AS rank_move,
        CASE WHEN p.k IS NOT NULL THEN coalesce(r.pressure_score, 0) - coalesce(p.pressure_score, 0) END AS pressure_delta,
        CASE WHEN p.k IS NOT NULL THEN coalesce(r.active_listings, 0) - coalesce(p.active_listings, 0) END AS active_delta,
        CASE WHEN p.k IS NOT NULL THEN coalesce(r.price_cut_rate, 0) - coalesce(p.price_cut_rate, 0) END AS cut_rate_delta,
        CASE WHEN p.k IS NOT NULL THEN coalesce(r.stale_60d_share, 0) - coalesce(p.stale_60d_share, 0) END AS stale_delta,
        CASE WHEN p.k IS NOT NULL THEN coalesce(r.duplicate_candidate_listings, 0)
                                       - coalesce(p.duplicate_candidate_listings, 0) END AS duplicate_delta,
        {confidence} AS confidence
    FROM {prefix}_ranked r
    JOIN {prefix}_prev_week w USING (snapshot_week_id, listing_type, property_segment, k)
    LEFT JOIN {prefix}_last p ON p.listing_type = r.listing_type AND p.property_segment = r.property_segment
                             AND p.k = r.k AND p.snapshot_week_id = w.pw)"""


_SIGNAL_OUT = ("active_listings, pressure_score, pressure_rank, pressure_percentile, prev_pressure_rank, rank_move, "
               "pressure_delta, active_delta, cut_rate_delta, stale_delta, duplicate_delta, confidence, "
               "CASE WHEN pressure_delta IS NULL THEN 'new' WHEN pressure_delta > 0 THEN 'up' "
               "WHEN pressure_delta < 0 THEN 'down' ELSE 'flat' END AS direction")

_REGION_GRAIN = ["snapshot_week_id", "listing_type", "property_segment", "region_text"]
_DISTRICT_GRAIN = ["snapshot_week_id", "listing_type", "property_segment", "district_code", "district_text"]
_PROJECT_GRAIN = [c.strip() for c in PROJECT_GRAIN.split(",")]
_AREA_CONF = ("CASE WHEN coalesce(active_listings, 0) >= {h} THEN 'High' "
              "WHEN coalesce(active_listings, 0) >= {m} THEN 'Medium' ELSE 'Low' END")
_PROJECT_CONF = ("CASE WHEN project_group_type = 'actual_project' AND coalesce(active_listings, 0) >= 12 THEN 'High' "
                 "WHEN coalesce(project_group_type, '') <> 'listing_title' AND coalesce(active_listings, 0) >= 6 "
                 "THEN 'Medium' ELSE 'Low' END")
_DISTRICT_KEY = "CASE WHEN district_code IS NULL OR district_code = '' THEN district_text ELSE district_code END"

_REGION_SIGNALS = _signal_ctes("rg", "region_week_metrics", "region_text", _REGION_GRAIN,
                               _AREA_CONF.format(h=200, m=75).replace("active_listings", "r.active_listings"))
_DISTRICT_SIGNALS = _signal_ctes("ds", "district_week_metrics", _DISTRICT_KEY, _DISTRICT_GRAIN,
                                 _AREA_CONF.format(h=40, m=15).replace("active_listings", "r.active_listings"))
_PROJECT_SIGNALS = _signal_ctes(
    "pj", "project_week_metrics", "project_uid", _PROJECT_GRAIN,
    _PROJECT_CONF.replace("active_listings", "r.active_listings").replace("project_group_type", "r.project_group_type"))

REGION_SIGNALS_SQL = _with(_REGION_SIGNALS + f"\nSELECT {', '.join(_REGION_GRAIN)}, {_SIGNAL_OUT} FROM rg_signals")
DISTRICT_SIGNALS_SQL = _with(_DISTRICT_SIGNALS + f"\nSELECT {', '.join(_DISTRICT_GRAIN)}, {_SIGNAL_OUT} FROM ds_signals")
PROJECT_SIGNALS_SQL = _with(_PROJECT_SIGNALS + f"\nSELECT {', '.join(_PROJECT_GRAIN)}, {_SIGNAL_OUT} FROM pj_signals")

PROJECT_DISTRICT_GAP_SQL = _with(_PROJECT_SIGNALS + f"""
, gap_candidates AS (
    SELECT p.snapshot_week_id, p.listing_type, p.property_segment, p.project_uid, p.project_name,
        p.project_group_type, p.district_code, p.district_text, p.region_text,
        p.pressure_score AS ps, d.pressure_score AS dscore,
        row_number() OVER (PARTITION BY {', '.join('p.' + c for c in _PROJECT_GRAIN)}
            ORDER BY d.pressure_score DESC, d.active_listings DESC, d.district_code ASC NULLS FIRST,
                     d.district_text ASC NULLS FIRST) AS r
    FROM pj_signals p JOIN district_week_metrics d
      ON d.snapshot_week_id = p.snapshot_week_id AND d.listing_type = p.listing_type
     AND d.property_segment = p.property_segment
     AND (d.district_code IS NOT DISTINCT FROM p.district_code OR d.district_text = p.district_text))
SELECT {', '.join('p.' + c for c in _PROJECT_GRAIN)}, coalesce(p.pressure_score, 0) - g.dscore AS district_gap
FROM pj_signals p LEFT JOIN gap_candidates g
  ON g.r = 1 AND {' AND '.join(f'g.{c} IS NOT DISTINCT FROM p.{c}' for c in _PROJECT_GRAIN)}""")

MARKET_PULSE_SQL = _with(_DISTRICT_SIGNALS + """
SELECT m.snapshot_week_id, m.listing_type, m.property_segment, m.active_listings, m.price_cut_rate,
    m.stale_60d_share,
    m.active_listings - lag(m.active_listings) OVER w AS active_delta,
    m.price_cut_rate - lag(m.price_cut_rate) OVER w AS cut_rate_delta,
    m.stale_60d_share - lag(m.stale_60d_share) OVER w AS stale_delta,
    coalesce(c.rising, 0) AS rising_districts, coalesce(c.high, 0) AS high_pressure_districts
FROM market_week_metrics m
LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment,
                  count(*) FILTER (WHERE pressure_delta >= 5) AS rising,
                  count(*) FILTER (WHERE pressure_percentile >= 0.9) AS high
           FROM ds_signals GROUP BY ALL) c
  ON c.snapshot_week_id = m.snapshot_week_id AND c.listing_type IS NOT DISTINCT FROM m.listing_type
 AND c.property_segment = m.property_segment
WINDOW w AS (PARTITION BY m.listing_type, m.property_segment ORDER BY m.snapshot_week_id)""")

_TIE = "pressure_rank ASC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _DISTRICT_GRAIN)
DISTRICT_MOVERS_SQL = _with(_DISTRICT_SIGNALS + f"""
SELECT * FROM (
    SELECT snapshot_week_id, listing_type, property_segment, 'deteriorating' AS list,
        CAST(row_number() OVER (PARTITION BY snapshot_week_id, listing_type, property_segment
                                ORDER BY pressure_delta DESC, {_TIE}) AS INTEGER) AS position,
        district_code, district_text, pressure_score, pressure_delta
    FROM ds_signals WHERE pressure_delta IS NOT NULL
    UNION ALL
    SELECT snapshot_week_id, listing_type, property_segment, 'top_pressure',
        CAST(row_number() OVER (PARTITION BY snapshot_week_id, listing_type, property_segment ORDER BY {_TIE}) AS INTEGER),
        district_code, district_text, pressure_score, pressure_delta
    FROM ds_signals
    UNION ALL
    SELECT snapshot_week_id, listing_type, property_segment, 'easing',
        CAST(row_number() OVER (PARTITION BY snapshot_week_id, listing_type, property_segment
                                ORDER BY pressure_delta ASC, {_TIE}) AS INTEGER),
        district_code, district_text, pressure_score, pressure_delta
    FROM ds_signals WHERE pressure_delta IS NOT NULL)
WHERE (list = 'top_pressure' AND position <= 10) OR (list <> 'top_pressure' AND position <= 5)""")

_WATCH_POP = _signal_ctes(
    "wt", "(" + TOP_PROJECTS_SQL.split(DERIVED_TABLES_SQL, 1)[1].strip() + ")", "project_uid", _PROJECT_GRAIN,
    _PROJECT_CONF.replace("active_listings", "r.active_listings").replace("project_group_type", "r.project_group_type"))
_WATCH_TIE = "pressure_rank ASC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _PROJECT_GRAIN)
_WATCH_COLS = ("snapshot_week_id, listing_type, property_segment, position, project_uid, project_name, district_text, "
               "active_listings, pressure_score, pressure_rank, pressure_percentile, prev_pressure_rank, rank_move, "
               "pressure_delta, confidence")


def _watch_sql(qualifies: str, order: str) -> str:
    return _with(_WATCH_POP + f"""
SELECT {_WATCH_COLS} FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_week_id, listing_type, property_segment
                                      ORDER BY {order}, {_WATCH_TIE}) AS INTEGER) AS position
    FROM (SELECT *, count(*) FILTER (WHERE active_listings >= 3)
                        OVER (PARTITION BY snapshot_week_id, listing_type, property_segment) AS cands
          FROM wt_signals)
    WHERE active_listings >= 3 AND ({qualifies}))
WHERE position <= 15""")


WATCH_NEW_STRESS_SQL = _watch_sql(
    "pressure_percentile >= 0.85 AND (prev_pressure_rank IS NULL OR rank_move >= 10 OR pressure_delta >= 8)",
    "coalesce(pressure_delta, 0) DESC")
WATCH_PERSISTENT_SQL = _watch_sql(
    "pressure_percentile >= 0.9 AND prev_pressure_rank IS NOT NULL AND prev_pressure_rank <= greatest(10, 0.1 * cands)",
    "coalesce(pressure_score, 0) DESC")
WATCH_DETERIORATION_SQL = _watch_sql("pressure_delta IS NOT NULL", "coalesce(pressure_delta, 0) DESC")
WATCH_EASING_SQL = _watch_sql("pressure_delta IS NOT NULL", "coalesce(pressure_delta, 0) ASC")
WATCH_LOW_CONFIDENCE_SQL = _watch_sql(
    "confidence = 'Low' AND (pressure_percentile >= 0.9 OR pressure_delta >= 8)", "coalesce(pressure_score, 0) DESC")

OBSERVATION_DROP_AUDIT_SQL = _with("""
, audit_rows AS (
    SELECT o.*, o.snapshot_week_id IN (SELECT snapshot_week_id FROM eligible_weeks) AS eligible,
        row_number() OVER (
            PARTITION BY o.snapshot_week_id, o.listing_id,
                         (o.snapshot_week_id IN (SELECT snapshot_week_id FROM eligible_weeks) AND o.price_value IS NOT NULL)
            ORDER BY coalesce(scraped_at, snapshot_date) DESC NULLS LAST, run_id DESC NULLS LAST,
                     scraped_at DESC NULLS LAST, price_value DESC NULLS LAST,
                     price_per_area_value DESC NULLS LAST, listing_type DESC NULLS LAST,
                     agent_id DESC NULLS LAST, agency_id DESC NULLS LAST,
                     agent_license DESC NULLS LAST, snapshot_date DESC NULLS LAST) AS rn
    FROM obs o)
SELECT run_id, snapshot_week_id, snapshot_date, listing_id, listing_type, price_value, scraped_at, drop_reason
FROM (
    SELECT *, CASE WHEN NOT coalesce(eligible, false) THEN 'ineligible_week'
                   WHEN price_value IS NULL THEN 'null_price'
                   WHEN rn > 1 THEN 'superseded_scrape'
                   WHEN listing_id IS NULL OR listing_id NOT IN (
                        SELECT listing_id FROM listing_identity WHERE listing_id IS NOT NULL) THEN 'no_identity'
              END AS drop_reason
    FROM audit_rows)
WHERE drop_reason IS NOT NULL""")

STREAM_WEEK_LISTING_COUNTS_SQL = """
SELECT snapshot_week_id, listing_type, count(*) AS scrapes,
    count(DISTINCT CASE WHEN price_value IS NOT NULL THEN listing_id END) AS priced_listings,
    count(*) FILTER (WHERE price_value IS NULL) AS null_price_rows
FROM search_snapshot
WHERE regexp_full_match(snapshot_week_id, 'sg-week-[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY ALL"""

WEEKLY_PANEL_UPSERT_SQL = LISTING_WEEK_PANEL_SQL
STREAM_SNAPSHOT_INGEST_SQL = _with("""
SELECT snapshot_week_id, snapshot_date, listing_id, listing_type, run_id, scraped_at, price_value,
    price_per_area_value, agent_id, agency_id, agent_license
FROM (SELECT *, row_number() OVER (
            PARTITION BY snapshot_week_id, listing_id
            ORDER BY coalesce(scraped_at, snapshot_date) DESC NULLS LAST, run_id DESC NULLS LAST,
                     scraped_at DESC NULLS LAST, price_value DESC NULLS LAST,
                     price_per_area_value DESC NULLS LAST, listing_type DESC NULLS LAST,
                     agent_id DESC NULLS LAST, agency_id DESC NULLS LAST,
                     agent_license DESC NULLS LAST, snapshot_date DESC NULLS LAST) AS rn
      FROM obs
      WHERE regexp_full_match(snapshot_week_id, 'sg-week-[0-9]{4}-[0-9]{2}-[0-9]{2}') AND price_value IS NOT NULL)
WHERE rn = 1""")

# Parameterised jobs with their default parameters: the latest week, market SALE /
# PRIVATE_NON_LANDED, and the market's biggest project in the latest week.
_DEFAULT_MARKET = "listing_type = 'SALE' AND property_segment = 'PRIVATE_NON_LANDED'"
_FEATURED = f"""
, featured AS (
    SELECT project_uid FROM project_week_metrics
    WHERE snapshot_week_id = (SELECT max(snapshot_week_id) FROM project_week_metrics) AND {_DEFAULT_MARKET}
    ORDER BY active_listings DESC, pressure_score DESC, project_uid ASC NULLS FIRST LIMIT 1)"""

PROJECT_TREND_SQL = _with(_FEATURED + """
SELECT * FROM project_week_metrics WHERE project_uid = (SELECT project_uid FROM featured)""")

PROJECT_CUT_HISTORY_SQL = _with(_FEATURED + f"""
SELECT snapshot_week_id, listing_id, listing_type, property_segment, bedrooms, floor_area_sqft,
    prior_price_value, price_value, {_PCT2} AS price_change_pct, age_days, quality_flag
FROM price_cut_events
WHERE project_uid = (SELECT project_uid FROM featured) AND quality_flag = 'ok'
ORDER BY snapshot_week_id DESC, {_PCT2} ASC NULLS FIRST, listing_id ASC NULLS FIRST
LIMIT 100""")

REGION_TREND_GRID_SQL = _with(f"""
, chosen AS (
    SELECT region_text FROM region_week_metrics
    WHERE snapshot_week_id = (SELECT max(snapshot_week_id) FROM region_week_metrics) AND {_DEFAULT_MARKET}
    ORDER BY active_listings DESC, region_text ASC NULLS FIRST LIMIT 10),
grid AS (SELECT c.snapshot_week_id, r.region_text FROM week_calendar c CROSS JOIN chosen r)
SELECT g.snapshot_week_id, g.region_text,
    CASE WHEN m.region_text IS NOT NULL THEN coalesce(m.active_listings, 0) END AS active_listings,
    CASE WHEN m.region_text IS NOT NULL THEN coalesce(m.avg_psf, 0) END AS avg_psf,
    CASE WHEN m.region_text IS NOT NULL AND g.snapshot_week_id <> (SELECT min(snapshot_week_id) FROM week_calendar)
         THEN round(CAST(coalesce(m.price_cut_rate, 0) AS DECIMAL(10,4)) * 100, 2) END AS cut_pct,
    CASE WHEN m.region_text IS NOT NULL
         THEN round(CAST(coalesce(m.stale_60d_share, 0) AS DECIMAL(10,4)) * 100, 2) END AS stale_pct
FROM grid g LEFT JOIN region_week_metrics m
  ON m.snapshot_week_id = g.snapshot_week_id AND m.region_text = g.region_text AND m.{_DEFAULT_MARKET.replace(' AND ', ' AND m.')}""")

SEARCH_PROJECTS_SQL = _with(_PROJECT_SIGNALS + f"""
SELECT project_uid, project_name, postal_code, district_text, region_text, pressure_score, pressure_rank
FROM pj_signals
WHERE snapshot_week_id = (SELECT max(snapshot_week_id) FROM project_week_metrics) AND {_DEFAULT_MARKET}""")

AGENCY_WEEK_METRICS_SQL = _with("""
, whole AS (SELECT snapshot_week_id, listing_type, property_segment, count(*) AS n FROM listing_week_panel GROUP BY ALL)
, gone AS (SELECT snapshot_week_id, listing_type, property_segment, agency_id, count(*) AS n
           FROM disappeared_listings GROUP BY ALL)
, g AS (
  SELECT snapshot_week_id, min(snapshot_date) AS snapshot_date, listing_type, property_segment, agency_id,
    count(*) AS n, sum(is_new_this_week) AS fresh, sum(is_clean_price_cut) AS cuts, sum(is_stale_60d) AS stale,
    CAST(sum(CAST(price_per_area_value AS DECIMAL(26,2))) * 100 AS HUGEINT) AS psf, count(price_per_area_value) AS psf_n,
    count(DISTINCT agent_id) AS agents, count(DISTINCT project_uid) AS projects
  FROM listing_week_panel WHERE agent_id IS NOT NULL AND agency_id IS NOT NULL
  GROUP BY snapshot_week_id, listing_type, property_segment, agency_id)
SELECT g.snapshot_week_id, g.snapshot_date, g.listing_type, g.property_segment, g.agency_id, g.n, g.fresh,
  coalesce(gone.n, 0), g.cuts, (2 * g.cuts * 10000 + g.n) // (2 * g.n) / 10000.0,
  (2 * g.stale * 10000 + g.n) // (2 * g.n) / 10000.0,
  CASE WHEN psf_n > 0 THEN (2 * psf + psf_n) // (2 * psf_n) / 100.0 END, agents, projects,
  (2 * g.n * 10000 + whole.n) // (2 * whole.n) / 10000.0
FROM g JOIN whole ON g.snapshot_week_id = whole.snapshot_week_id AND g.property_segment = whole.property_segment
  AND g.listing_type IS NOT DISTINCT FROM whole.listing_type
LEFT JOIN gone ON g.snapshot_week_id = gone.snapshot_week_id AND g.property_segment = gone.property_segment
  AND g.listing_type = gone.listing_type AND g.agency_id = gone.agency_id""")

LISTING_TYPE_SWITCHES_SQL = _with("""
, typed AS (SELECT * FROM listing_week_panel WHERE listing_type IS NOT NULL)
SELECT b.listing_id, a.snapshot_week_id, b.snapshot_week_id, a.listing_type, b.listing_type, a.price_value,
  b.price_value, lower(trim(a.listing_type)) = lower(trim(b.listing_type)),
  (SELECT min(snapshot_week_id) FROM listing_week_panel WHERE snapshot_week_id > a.snapshot_week_id),
  b.is_new_this_week = 1
FROM typed b JOIN typed a ON a.listing_id = b.listing_id AND a.listing_type <> b.listing_type
  AND a.snapshot_week_id = (SELECT max(snapshot_week_id) FROM typed p
                            WHERE p.listing_id = b.listing_id AND p.snapshot_week_id < b.snapshot_week_id)""")

RELISTED_UNITS_SQL = _with("""
, spans AS (
  SELECT listing_id, listing_type, property_segment, project_uid, bedrooms, floor_area_sqft,
    min(snapshot_week_id) AS a, max(snapshot_week_id) AS z
  FROM listing_week_panel
  WHERE listing_type IS NOT NULL AND bedrooms IS NOT NULL AND floor_area_sqft > 0 GROUP BY ALL)
, links AS (
  SELECT s.listing_id, s.listing_type, s.a, s.z, p.listing_id AS earlier, p.z AS earlier_z
  FROM spans s JOIN spans p USING (listing_type, property_segment, project_uid, bedrooms, floor_area_sqft)
  WHERE p.z < s.a
  QUALIFY row_number() OVER (PARTITION BY s.listing_id, s.listing_type ORDER BY p.z DESC, p.listing_id DESC) = 1)
, chains AS (
  WITH RECURSIVE steps AS (
    SELECT listing_id, listing_type, earlier AS node, 1 AS n FROM links
    UNION ALL
    SELECT s.listing_id, s.listing_type, l.earlier, n + 1
    FROM steps s JOIN links l ON l.listing_id = s.node AND l.listing_type = s.listing_type)
  SELECT listing_id, listing_type, arg_max(node, n) AS original, max(n) AS relistings FROM steps GROUP BY ALL)
SELECT l.listing_id, l.listing_type, l.a, l.earlier, c.original, c.relistings, e.price_value, f.price_value,
  z.age_days, CAST(trunc((z.end_s - o.start_s) / 86400) AS BIGINT)
FROM links l JOIN chains c USING (listing_id, listing_type)
JOIN spans s ON s.listing_id = c.original AND s.listing_type = l.listing_type
JOIN rules e ON e.listing_id = l.earlier AND e.snapshot_week_id = l.earlier_z
JOIN rules f ON f.listing_id = l.listing_id AND f.snapshot_week_id = l.a
JOIN rules z ON z.listing_id = l.listing_id AND z.snapshot_week_id = l.z
JOIN rules o ON o.listing_id = c.original AND o.snapshot_week_id = s.a""")

TIME_ON_MARKET_SQL = _with("""
, lives AS (
  SELECT p.listing_type, p.property_segment, min(week_index) AS a, max(week_index) AS z
  FROM listing_week_panel p JOIN week_calendar USING (snapshot_week_id)
  WHERE p.listing_type IS NOT NULL GROUP BY listing_id, p.listing_type, p.property_segment HAVING min(week_index) > 1)
, spans AS (SELECT listing_type, property_segment, z - a + 1 AS weeks,
                   z < (SELECT max(week_index) FROM week_calendar) AS departed FROM lives)
, days AS (SELECT listing_type, property_segment, unnest(range(1, most + 1)) AS d
         FROM (SELECT listing_type, property_segment, max(weeks) AS most FROM spans GROUP BY ALL))
, risk AS (
  SELECT d.listing_type, d.property_segment, d, count(*) AS at_risk,
    count(*) FILTER (weeks = d AND departed) AS departed, count(*) FILTER (weeks = d AND NOT departed) AS censored
  FROM days d JOIN spans s ON d.listing_type = s.listing_type AND d.property_segment = s.property_segment AND weeks >= d
  GROUP BY d.listing_type, d.property_segment, d)
SELECT listing_type, property_segment, d, at_risk, departed, censored,
  product(1 - departed / at_risk) OVER (PARTITION BY listing_type, property_segment ORDER BY d) FROM risk""")

MATCHED_PRICE_INDEX_SQL = _with("""
, markets AS (SELECT DISTINCT listing_type, property_segment FROM listing_week_panel WHERE listing_type IS NOT NULL)
, matched AS (
  SELECT snapshot_week_id, listing_type, property_segment, count(*) AS pairs,
    count(*) FILTER (price_value < prior_price_value) AS cuts, count(*) FILTER (price_value > prior_price_value) AS rises,
    exp(avg(ln(price_value / prior_price_value))) - 1 AS change
  FROM listing_week_panel
  WHERE price_value > 0 AND prior_price_value > 0 AND price_value < 8.5 * prior_price_value
    AND prior_price_value < 8.5 * price_value AND listing_type IS NOT NULL GROUP BY ALL)
SELECT w.snapshot_week_id, k.listing_type, k.property_segment, coalesce(pairs, 0), coalesce(cuts, 0), coalesce(rises, 0),
  change, 100 * product(1 + coalesce(change, 0)) OVER (
    PARTITION BY k.listing_type, k.property_segment ORDER BY w.snapshot_week_id)
FROM week_calendar w CROSS JOIN markets k LEFT JOIN matched m ON m.snapshot_week_id = w.snapshot_week_id
  AND m.listing_type = k.listing_type AND m.property_segment = k.property_segment""")

# Also reads view crawl_run. Unreadable times become NULL and never count as outside a run.
_SECONDS = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9:]{{8}}|T[0-9:]{{8}}Z)?') "
            "THEN try_cast(replace(replace({0}, 'T', ' '), 'Z', '') AS TIMESTAMP) END")
CRAWL_RUN_COVERAGE_SQL = f"""
WITH runs AS (
  SELECT run_id, count(*) AS reports, count(*) FILTER (finished_at IS NULL) AS unfinished, min(shard) AS shard,
    min(snapshot_week_id) AS week, min(started_at) AS started_at, max(finished_at) AS finished_at, sum(rows_stored) AS stored
  FROM (SELECT DISTINCT * FROM crawl_run) GROUP BY run_id)
, ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM search_snapshot)
, found AS (
  SELECT s.run_id, count(*) AS n,
    count(*) FILTER (r.week IS NOT NULL AND s.snapshot_week_id IS DISTINCT FROM r.week) AS other,
    count(*) FILTER ({_SECONDS.format('s.scraped_at')} < {_SECONDS.format('r.started_at')}
                     OR {_SECONDS.format('s.scraped_at')} > {_SECONDS.format('r.finished_at')}) AS outside
  FROM search_snapshot s LEFT JOIN runs r ON s.run_id IS NOT DISTINCT FROM r.run_id GROUP BY s.run_id)
SELECT i.run_id, shard, week, started_at, finished_at, coalesce(reports, 0), coalesce(unfinished, 0), stored,
  coalesce(n, 0), stored - coalesce(n, 0), coalesce(other, 0), coalesce(outside, 0)
FROM ids i LEFT JOIN runs r ON i.run_id IS NOT DISTINCT FROM r.run_id
LEFT JOIN found f ON i.run_id IS NOT DISTINCT FROM f.run_id"""
