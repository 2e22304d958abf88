-- Reference definition of the derived tables in DuckDB SQL, over views named
-- search_snapshot, listing_identity and detail_project. Used by the tests as an
-- independent statement of what the Spark operators compute. Every rate, mean
-- and score is computed in exact integer arithmetic and rounded half away from
-- zero; every ordering spells out its NULL placement.
WITH
obs AS (
    SELECT run_id, snapshot_week_id, snapshot_date, listing_id, listing_type, price_value,
           price_per_area_value, agent_id, agency_id, agent_license, scraped_at
    FROM search_snapshot
),
week_labels AS (
    SELECT DISTINCT snapshot_week_id AS w,
           regexp_full_match(snapshot_week_id, 'sg-week-[0-9]{4}-[0-9]{2}-[0-9]{2}') AS regular
    FROM obs WHERE snapshot_week_id IS NOT NULL
),
eligible_weeks AS (
    SELECT w AS snapshot_week_id FROM week_labels
    WHERE regular OR NOT coalesce((SELECT bool_or(regular) FROM week_labels), false)
),
kept AS (
    SELECT * FROM obs
    WHERE snapshot_week_id IN (SELECT snapshot_week_id FROM eligible_weeks) AND price_value IS NOT NULL
),
latest_observation AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY snapshot_week_id, listing_id
            ORDER BY coalesce(scraped_at, snapshot_date) DESC NULLS LAST, run_id DESC NULLS LAST,
                     scraped_at DESC NULLS LAST, price_value DESC NULLS LAST,
                     price_per_area_value DESC NULLS LAST, listing_type DESC NULLS LAST,
                     agent_id DESC NULLS LAST, agency_id DESC NULLS LAST,
                     agent_license DESC NULLS LAST, snapshot_date DESC NULLS LAST) AS rn
        FROM kept) WHERE rn = 1
),
ident AS (
    SELECT listing_id, first_seen_at, last_seen_at, latest_property_type_code,
           latest_property_type_text, project_uid, title, full_address, district_code,
           district_text, region_code, region_text, postal_code, bedrooms, bathrooms, floor_area_sqft
    FROM listing_identity
),
latest_identity AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY listing_id
            ORDER BY coalesce(last_seen_at, first_seen_at) DESC NULLS LAST,
                     first_seen_at NULLS FIRST, last_seen_at NULLS FIRST,
                     latest_property_type_code NULLS FIRST, latest_property_type_text NULLS FIRST,
                     project_uid NULLS FIRST, title NULLS FIRST, full_address NULLS FIRST,
                     district_code NULLS FIRST, district_text NULLS FIRST, region_code NULLS FIRST,
                     region_text NULLS FIRST, postal_code NULLS FIRST, bedrooms NULLS FIRST,
                     bathrooms NULLS FIRST, floor_area_sqft NULLS FIRST) AS rn
        FROM ident) WHERE rn = 1
),
project_lookup AS (
    SELECT project_uid, project_uid_type, project_name, source_project_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project_uid
            ORDER BY CASE WHEN project_uid_type = 'project_id' AND trim(project_name, ' ') <> '' THEN 0 ELSE 1 END,
                     project_name ASC NULLS LAST, project_uid_type ASC NULLS LAST,
                     source_project_id ASC NULLS LAST) AS rn
        FROM detail_project WHERE project_uid IS NOT NULL) WHERE rn = 1
),
joined AS (
    SELECT o.*, i.* EXCLUDE (listing_id), l.project_uid_type AS lk_type, l.project_name AS lk_name
    FROM latest_observation o
    JOIN latest_identity i ON o.listing_id = i.listing_id
    LEFT JOIN project_lookup l ON i.project_uid = l.project_uid
),
history AS (
    SELECT *,
        lag(price_value) OVER w AS prior_price_value,
        lag(price_per_area_value) OVER w AS prior_price_per_area_value,
        min(snapshot_week_id) OVER (PARTITION BY listing_id, listing_type) AS first_week,
        CASE WHEN regexp_full_match(coalesce(first_seen_at, scraped_at),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?')
             THEN epoch(try_strptime(replace(replace(coalesce(first_seen_at, scraped_at), 'T', ' '), 'Z', ''),
                                     ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) END AS start_s,
        CASE WHEN regexp_full_match(coalesce(snapshot_date, scraped_at),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?')
             THEN epoch(try_strptime(replace(replace(coalesce(snapshot_date, scraped_at), 'T', ' '), 'Z', ''),
                                     ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) END AS end_s
    FROM joined
    WINDOW w AS (PARTITION BY listing_id, listing_type ORDER BY snapshot_week_id)
),
changes AS (
    SELECT *,
        CAST(trunc((end_s - start_s) / 86400) AS BIGINT) AS age_days,
        price_value - prior_price_value AS price_change_abs,
        CASE WHEN prior_price_value > 0 THEN (price_value - prior_price_value) / prior_price_value END AS price_change_pct,
        CASE WHEN prior_price_value IS NOT NULL AND price_value < prior_price_value THEN 1 ELSE 0 END AS is_price_cut
    FROM history
),
rules AS (
    SELECT *,
        (price_change_pct <= -0.75 AND prior_price_value > 0 AND price_value > 0
         AND prior_price_value / nullif(price_value, 0) BETWEEN 8.5 AND 11.5) AS rule_a,
        (price_change_pct <= -0.75 AND prior_price_per_area_value > 0 AND price_per_area_value > 0
         AND prior_price_per_area_value / nullif(price_per_area_value, 0) BETWEEN 8.5 AND 11.5) AS rule_b,
        (listing_type = 'RENT' AND prior_price_value >= 30000 AND price_value < 30000) AS rule_c,
        (listing_type = 'RENT' AND (bedrooms = 0 OR bedrooms IS NULL)
         AND (floor_area_sqft <= 350 OR floor_area_sqft IS NULL) AND price_change_pct <= -0.35) AS rule_d
    FROM changes
),
listing_week_panel AS (
    SELECT snapshot_week_id, snapshot_date, listing_id, listing_type,
        latest_property_type_code AS property_type_code,
        latest_property_type_text AS property_type_text,
        CASE WHEN latest_property_type_code = 'HDB' THEN 'HDB'
             WHEN latest_property_type_code IN ('CONDO', 'APT', 'EXCON', 'WALK') THEN 'PRIVATE_NON_LANDED'
             WHEN latest_property_type_code IN ('SEMI', 'TERRA', 'DETAC', 'CORN', 'LBUNG', 'BUNG', 'LCLUS',
                                                'CLUS', 'CON', 'SHOPH', 'TOWN', 'RLAND') THEN 'PRIVATE_LANDED'
             ELSE 'OTHER' END AS property_segment,
        CASE WHEN lk_type = 'project_id' AND trim(lk_name, ' ') <> '' THEN project_uid
             WHEN trim(postal_code, ' ') <> '' THEN 'postal:' || trim(postal_code, ' ')
             ELSE 'listing:' || CAST(listing_id AS VARCHAR) END AS project_uid,
        CASE WHEN lk_type = 'project_id' AND trim(lk_name, ' ') <> '' THEN trim(lk_name, ' ')
             WHEN trim(postal_code, ' ') <> '' THEN 'Postal ' || trim(postal_code, ' ')
             ELSE coalesce(nullif(trim(title, ' '), ''), 'Unknown listing title') END AS project_name,
        CASE WHEN lk_type = 'project_id' AND trim(lk_name, ' ') <> '' THEN 'actual_project'
             WHEN trim(postal_code, ' ') <> '' THEN 'postal_code'
             ELSE 'listing_title' END AS project_group_type,
        nullif(trim(postal_code, ' '), '') AS postal_code,
        full_address, district_code,
        coalesce(nullif(trim(district_text, ' '), ''), 'Unknown district') AS district_text,
        region_code,
        coalesce(nullif(trim(region_text, ' '), ''), 'Unknown region') AS region_text,
        bedrooms, bathrooms, floor_area_sqft, price_value, price_per_area_value, agent_id, agency_id,
        agent_license, first_seen_at, last_seen_at, age_days, prior_price_value,
        prior_price_per_area_value, price_change_abs, price_change_pct,
        CAST(is_price_cut AS INTEGER) AS is_price_cut,
        CAST(CASE WHEN is_price_cut = 1 AND NOT (rule_a OR rule_b OR rule_c OR rule_d) THEN 1 ELSE 0 END AS INTEGER)
            AS is_clean_price_cut,
        CAST(CASE WHEN snapshot_week_id = first_week THEN 1 ELSE 0 END AS INTEGER) AS is_new_this_week,
        CAST(CASE WHEN age_days >= 60 THEN 1 ELSE 0 END AS INTEGER) AS is_stale_60d,
        CAST(CASE WHEN age_days >= 90 THEN 1 ELSE 0 END AS INTEGER) AS is_stale_90d,
        CASE WHEN rule_a OR rule_b THEN 'likely_extra_digit_or_parser_correction'
             WHEN rule_c THEN 'likely_parser_outlier_correction'
             WHEN rule_d THEN 'possible_room_rent_basis_change'
             ELSE 'ok' END AS quality_flag
    FROM rules
),
week_calendar AS (
    SELECT snapshot_week_id, snapshot_date,
           CAST(row_number() OVER (ORDER BY snapshot_week_id) AS INTEGER) AS week_index,
           lead(snapshot_week_id) OVER (ORDER BY snapshot_week_id) AS next_snapshot_week_id
    FROM (SELECT snapshot_week_id, min(snapshot_date) AS snapshot_date FROM listing_week_panel GROUP BY 1)
),
disappeared_listings AS (
    SELECT c.next_snapshot_week_id AS snapshot_week_id, n.snapshot_date, p.listing_id, p.listing_type,
           p.property_segment, p.project_uid, p.project_name, p.project_group_type, p.postal_code,
           p.district_code, p.district_text, p.region_text, p.bedrooms, p.floor_area_sqft,
           p.price_value AS last_price_value, p.price_per_area_value AS last_price_per_area_value,
           p.agent_id, p.agency_id, p.age_days AS last_observed_age_days
    FROM listing_week_panel p
    JOIN week_calendar c ON p.snapshot_week_id = c.snapshot_week_id
    JOIN week_calendar n ON n.snapshot_week_id = c.next_snapshot_week_id
    WHERE NOT EXISTS (
        SELECT 1 FROM listing_week_panel q
        WHERE q.snapshot_week_id = c.next_snapshot_week_id AND q.listing_id = p.listing_id
          AND q.listing_type = p.listing_type)
),
price_cut_events AS (
    SELECT snapshot_week_id, snapshot_date, listing_id, listing_type, property_segment, project_uid,
           project_name, project_group_type, postal_code, district_text, region_text, bedrooms,
           floor_area_sqft, prior_price_value, price_value, price_change_abs, price_change_pct,
           price_per_area_value, prior_price_per_area_value, age_days, agent_id, agency_id, quality_flag
    FROM listing_week_panel WHERE is_price_cut = 1
),
cluster_members AS (
    SELECT *, row_number() OVER (
            PARTITION BY snapshot_week_id, listing_type, property_segment, project_uid, bedrooms,
                         area_bucket_sqft, price_bucket, agent_id ORDER BY listing_id) AS member_rank
    FROM (SELECT *, CAST(round(floor_area_sqft / 50.0) * 50 AS BIGINT) AS area_bucket_sqft,
                    CAST(round(price_value / 50000.0) * 50000 AS BIGINT) AS price_bucket
          FROM listing_week_panel
          WHERE project_uid IS NOT NULL AND bedrooms IS NOT NULL AND floor_area_sqft IS NOT NULL
            AND price_value IS NOT NULL)
),
duplicate_clusters AS (
    SELECT snapshot_week_id,
        max(CASE WHEN member_rank = 1 THEN snapshot_date END) AS snapshot_date,
        listing_type, property_segment, project_uid,
        max(CASE WHEN member_rank = 1 THEN project_name END) AS project_name,
        max(CASE WHEN member_rank = 1 THEN project_group_type END) AS project_group_type,
        max(CASE WHEN member_rank = 1 THEN postal_code END) AS postal_code,
        max(CASE WHEN member_rank = 1 THEN district_text END) AS district_text,
        max(CASE WHEN member_rank = 1 THEN region_text END) AS region_text,
        bedrooms, area_bucket_sqft, price_bucket, agent_id,
        max(CASE WHEN member_rank = 1 THEN agency_id END) AS agency_id,
        count(*) AS candidate_listing_count,
        min(price_value) AS min_price_value, max(price_value) AS max_price_value,
        CASE WHEN count(price_per_area_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT)
              + count(price_per_area_value)) // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
        string_agg(CAST(listing_id AS VARCHAR), ',' ORDER BY listing_id) AS listing_ids
    FROM cluster_members
    GROUP BY snapshot_week_id, listing_type, property_segment, project_uid, bedrooms,
             area_bucket_sqft, price_bucket, agent_id
    HAVING count(*) >= 2
),
-- Shared inventory figures: r4 / s60 / s90 are rates in units of 1e-4, exact.
project_base AS (
    SELECT snapshot_week_id, listing_type, property_segment, project_uid, project_name,
        project_group_type, district_code, district_text, region_text,
        min(snapshot_date) AS snapshot_date, count(*) AS active_listings,
        CAST(sum(is_new_this_week) AS BIGINT) AS new_listings,
        CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings,
        (2 * sum(is_clean_price_cut) * 10000 + count(*)) // (2 * count(*)) AS r4,
        (2 * sum(is_stale_60d) * 10000 + count(*)) // (2 * count(*)) AS s60,
        (2 * sum(is_stale_90d) * 10000 + count(*)) // (2 * count(*)) AS s90,
        CASE WHEN count(price_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_value))
             // (2 * count(price_value))) / 100.0 END AS avg_price,
        CASE WHEN count(price_per_area_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_per_area_value))
             // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
        CASE WHEN min(postal_code) IS NULL THEN NULL
             WHEN min(postal_code) = max(postal_code) THEN min(postal_code) ELSE 'multiple' END AS postal_code,
        count(price_per_area_value) AS psf_n,
        CAST(sum(CAST(round(price_per_area_value * 100) AS HUGEINT)) AS HUGEINT) AS psf_s,
        CAST(sum(CAST(round(price_per_area_value * 100) AS HUGEINT) * CAST(round(price_per_area_value * 100) AS HUGEINT)) AS HUGEINT) AS psf_q,
        count(DISTINCT agent_id) AS distinct_agents,
        count(DISTINCT agency_id) AS distinct_agencies
    FROM listing_week_panel WHERE listing_type IS NOT NULL
    GROUP BY snapshot_week_id, listing_type, property_segment, project_uid, project_name,
             project_group_type, district_code, district_text, region_text
),
project_agent_counts AS (
    SELECT snapshot_week_id, listing_type, property_segment, project_uid, project_name,
        project_group_type, district_code, district_text, region_text,
        max(CASE WHEN agent_id IS NOT NULL THEN n END) AS top_n, sum(n) AS total_n
    FROM (SELECT snapshot_week_id, listing_type, property_segment, project_uid, project_name,
                 project_group_type, district_code, district_text, region_text, agent_id, count(*) AS n
          FROM listing_week_panel
          GROUP BY ALL)
    GROUP BY ALL
),
project_top_agent_share AS (
    SELECT * EXCLUDE (top_n, total_n),
        ((2 * coalesce(top_n, 0) * 10000 + total_n) // (2 * total_n)) / 10000.0 AS top_agent_share
    FROM project_agent_counts
),
project_psf_variance AS (
    SELECT snapshot_week_id, listing_type, property_segment, project_uid, project_name,
        project_group_type, district_code, district_text, region_text,
        CASE WHEN count(price_per_area_value) > 1 THEN
            ((2 * (count(price_per_area_value) * sum(CAST(round(price_per_area_value * 100) AS HUGEINT) * CAST(round(price_per_area_value * 100) AS HUGEINT))
                   - sum(CAST(round(price_per_area_value * 100) AS HUGEINT)) * sum(CAST(round(price_per_area_value * 100) AS HUGEINT)))
              + CAST(count(price_per_area_value) AS HUGEINT) * count(price_per_area_value) * 100)
             // (2 * CAST(count(price_per_area_value) AS HUGEINT) * count(price_per_area_value) * 100)) / 100.0 END AS psf_variance
    FROM listing_week_panel
    GROUP BY ALL
),
project_events AS (
    SELECT b.*, s.top_agent_share, v.psf_variance,
        coalesce(g.n, 0) AS disappeared_listings,
        coalesce(d.clusters, 0) AS duplicate_cluster_count,
        coalesce(d.members, 0) AS duplicate_candidate_listings,
        CAST(round(s.top_agent_share * 10000) AS BIGINT) AS t4
    FROM project_base b
    JOIN project_top_agent_share s USING (snapshot_week_id, listing_type, property_segment, project_uid,
                                          project_name, project_group_type, district_text, region_text)
    JOIN project_psf_variance v USING (snapshot_week_id, listing_type, property_segment, project_uid,
                                       project_name, project_group_type, district_text, region_text)
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, project_uid, project_name,
                      district_code, district_text, region_text, count(*) AS n
               FROM disappeared_listings GROUP BY ALL) g
        ON g.snapshot_week_id = b.snapshot_week_id AND g.listing_type = b.listing_type
       AND g.property_segment = b.property_segment AND g.project_uid = b.project_uid
       AND g.project_name = b.project_name AND g.district_code IS NOT DISTINCT FROM b.district_code
       AND g.district_text = b.district_text AND g.region_text = b.region_text
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, project_uid,
                      count(*) AS clusters, sum(candidate_listing_count) AS members
               FROM duplicate_clusters GROUP BY ALL) d
        ON d.snapshot_week_id = b.snapshot_week_id AND d.listing_type = b.listing_type
       AND d.property_segment = b.property_segment AND d.project_uid = b.project_uid
    WHERE s.district_code IS NOT DISTINCT FROM b.district_code
      AND v.district_code IS NOT DISTINCT FROM b.district_code
),
project_scored AS (
    SELECT *,
        max(active_listings) OVER sl AS ma, max(r4) OVER sl AS mr, max(duplicate_candidate_listings) OVER sl AS md
    FROM project_events WINDOW sl AS (PARTITION BY snapshot_week_id, listing_type, property_segment)
),
project_week_metrics AS (
    SELECT snapshot_week_id, snapshot_date, listing_type, property_segment, project_uid, project_name,
        project_group_type, district_code, district_text, region_text, postal_code, active_listings,
        new_listings, disappeared_listings, price_cut_listings, r4 / 10000.0 AS price_cut_rate,
        s60 / 10000.0 AS stale_60d_share, s90 / 10000.0 AS stale_90d_share, avg_price, avg_psf,
        psf_variance, distinct_agents, distinct_agencies, top_agent_share, duplicate_cluster_count,
        duplicate_candidate_listings,
        -- score · 100 = N / L over the common denominator L = A·R·D·100
        ((2 * (CAST(1000 AS HUGEINT) * active_listings * greatest(mr, 1) * greatest(md, 1) * 100 * (ma > 0)::INT
               + CAST(3500 AS HUGEINT) * r4 * greatest(ma, 1) * greatest(md, 1) * 100 * (mr > 0)::INT
               + CAST(30 AS HUGEINT) * s60 * greatest(ma, 1) * greatest(mr, 1) * greatest(md, 1)
               + CAST(10 AS HUGEINT) * t4 * greatest(ma, 1) * greatest(mr, 1) * greatest(md, 1)
               + CAST(1500 AS HUGEINT) * duplicate_candidate_listings * greatest(ma, 1) * greatest(mr, 1) * 100 * (md > 0)::INT)
          + CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)
         // (2 * CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)) / 100.0 AS pressure_score
    FROM project_scored
),
district_base AS (
    SELECT snapshot_week_id, listing_type, property_segment, district_code, district_text,
        min(snapshot_date) AS snapshot_date,
        coalesce(max(CASE WHEN region_text <> 'Unknown region' THEN region_text END), 'Unknown region') AS region_text,
        count(*) AS active_listings,
        CAST(sum(is_new_this_week) AS BIGINT) AS new_listings,
        CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings,
        (2 * sum(is_clean_price_cut) * 10000 + count(*)) // (2 * count(*)) AS r4,
        (2 * sum(is_stale_60d) * 10000 + count(*)) // (2 * count(*)) AS s60,
        (2 * sum(is_stale_90d) * 10000 + count(*)) // (2 * count(*)) AS s90,
        CASE WHEN count(price_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_value))
             // (2 * count(price_value))) / 100.0 END AS avg_price,
        CASE WHEN count(price_per_area_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_per_area_value))
             // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
        count(DISTINCT project_uid) AS distinct_projects,
        count(DISTINCT agent_id) AS distinct_agents,
        count(DISTINCT agency_id) AS distinct_agencies
    FROM listing_week_panel WHERE listing_type IS NOT NULL
    GROUP BY snapshot_week_id, listing_type, property_segment, district_code, district_text
),
district_events AS (
    SELECT b.*, coalesce(g.n, 0) AS disappeared_listings, coalesce(d.members, 0) AS duplicate_candidate_listings
    FROM district_base b
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, district_code, count(*) AS n
               FROM disappeared_listings GROUP BY ALL) g
        ON g.snapshot_week_id = b.snapshot_week_id AND g.listing_type = b.listing_type
       AND g.property_segment = b.property_segment AND g.district_code IS NOT DISTINCT FROM b.district_code
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, district_text,
                      sum(candidate_listing_count) AS members
               FROM duplicate_clusters GROUP BY ALL) d
        ON d.snapshot_week_id = b.snapshot_week_id AND d.listing_type = b.listing_type
       AND d.property_segment = b.property_segment AND d.district_text = b.district_text
),
district_scored AS (
    SELECT *,
        max(active_listings) OVER sl AS ma, max(r4) OVER sl AS mr, max(duplicate_candidate_listings) OVER sl AS md
    FROM district_events WINDOW sl AS (PARTITION BY snapshot_week_id, listing_type, property_segment)
),
district_week_metrics AS (
    SELECT snapshot_week_id, snapshot_date, listing_type, property_segment, district_code, district_text,
        region_text, active_listings, new_listings, disappeared_listings, price_cut_listings,
        r4 / 10000.0 AS price_cut_rate, s60 / 10000.0 AS stale_60d_share, s90 / 10000.0 AS stale_90d_share,
        avg_price, avg_psf, distinct_projects, distinct_agents, distinct_agencies,
        duplicate_candidate_listings,
        ((2 * (CAST(1000 AS HUGEINT) * active_listings * greatest(mr, 1) * greatest(md, 1) * 100 * (ma > 0)::INT
               + CAST(3500 AS HUGEINT) * r4 * greatest(ma, 1) * greatest(md, 1) * 100 * (mr > 0)::INT
               + CAST(30 AS HUGEINT) * s60 * greatest(ma, 1) * greatest(mr, 1) * greatest(md, 1)
               + CAST(2500 AS HUGEINT) * duplicate_candidate_listings * greatest(ma, 1) * greatest(mr, 1) * 100 * (md > 0)::INT)
          + CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)
         // (2 * CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)) / 100.0 AS pressure_score
    FROM district_scored
),
region_base AS (
    SELECT snapshot_week_id, listing_type, property_segment, region_text,
        min(snapshot_date) AS snapshot_date, count(*) AS active_listings,
        CAST(sum(is_new_this_week) AS BIGINT) AS new_listings,
        CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings,
        (2 * sum(is_clean_price_cut) * 10000 + count(*)) // (2 * count(*)) AS r4,
        (2 * sum(is_stale_60d) * 10000 + count(*)) // (2 * count(*)) AS s60,
        (2 * sum(is_stale_90d) * 10000 + count(*)) // (2 * count(*)) AS s90,
        CASE WHEN count(price_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_value))
             // (2 * count(price_value))) / 100.0 END AS avg_price,
        CASE WHEN count(price_per_area_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_per_area_value))
             // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
        count(DISTINCT district_text) AS distinct_districts,
        count(DISTINCT project_uid) AS distinct_projects,
        count(DISTINCT agent_id) AS distinct_agents,
        count(DISTINCT agency_id) AS distinct_agencies
    FROM listing_week_panel WHERE listing_type IS NOT NULL
    GROUP BY snapshot_week_id, listing_type, property_segment, region_text
),
region_events AS (
    SELECT b.*, coalesce(g.n, 0) AS disappeared_listings, coalesce(d.members, 0) AS duplicate_candidate_listings
    FROM region_base b
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, region_text, count(*) AS n
               FROM disappeared_listings GROUP BY ALL) g
        ON g.snapshot_week_id = b.snapshot_week_id AND g.listing_type = b.listing_type
       AND g.property_segment = b.property_segment AND g.region_text = b.region_text
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, region_text,
                      sum(candidate_listing_count) AS members
               FROM duplicate_clusters GROUP BY ALL) d
        ON d.snapshot_week_id = b.snapshot_week_id AND d.listing_type = b.listing_type
       AND d.property_segment = b.property_segment AND d.region_text = b.region_text
),
region_scored AS (
    SELECT *,
        max(active_listings) OVER sl AS ma, max(r4) OVER sl AS mr, max(duplicate_candidate_listings) OVER sl AS md
    FROM region_events WINDOW sl AS (PARTITION BY snapshot_week_id, listing_type, property_segment)
),
region_week_metrics AS (
    SELECT snapshot_week_id, snapshot_date, listing_type, property_segment, region_text, active_listings,
        new_listings, disappeared_listings, price_cut_listings, r4 / 10000.0 AS price_cut_rate,
        s60 / 10000.0 AS stale_60d_share, s90 / 10000.0 AS stale_90d_share, avg_price, avg_psf,
        distinct_districts, distinct_projects, distinct_agents, distinct_agencies, duplicate_candidate_listings,
        ((2 * (CAST(1000 AS HUGEINT) * active_listings * greatest(mr, 1) * greatest(md, 1) * 100 * (ma > 0)::INT
               + CAST(3500 AS HUGEINT) * r4 * greatest(ma, 1) * greatest(md, 1) * 100 * (mr > 0)::INT
               + CAST(30 AS HUGEINT) * s60 * greatest(ma, 1) * greatest(mr, 1) * greatest(md, 1)
               + CAST(2500 AS HUGEINT) * duplicate_candidate_listings * greatest(ma, 1) * greatest(mr, 1) * 100 * (md > 0)::INT)
          + CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)
         // (2 * CAST(greatest(ma, 1) AS HUGEINT) * greatest(mr, 1) * greatest(md, 1) * 100)) / 100.0 AS pressure_score
    FROM region_scored
),
market_week_metrics AS (
    SELECT b.snapshot_week_id, b.snapshot_date, b.listing_type, b.property_segment, b.active_listings,
        b.new_listings, coalesce(g.n, 0) AS disappeared_listings, b.price_cut_listings,
        b.price_cut_rate, b.stale_60d_share, b.stale_90d_share, b.avg_price, b.avg_psf,
        b.distinct_projects, b.distinct_districts, b.distinct_agents, b.distinct_agencies,
        coalesce(d.clusters, 0) AS duplicate_cluster_count, coalesce(d.members, 0) AS duplicate_candidate_listings
    FROM (
        SELECT snapshot_week_id, listing_type, property_segment,
            min(snapshot_date) AS snapshot_date, count(*) AS active_listings,
            CAST(sum(is_new_this_week) AS BIGINT) AS new_listings,
            CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings,
            ((2 * sum(is_clean_price_cut) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS price_cut_rate,
            ((2 * sum(is_stale_60d) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS stale_60d_share,
            ((2 * sum(is_stale_90d) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS stale_90d_share,
            CASE WHEN count(price_value) > 0 THEN
                ((2 * CAST(sum(CAST(price_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_value))
                 // (2 * count(price_value))) / 100.0 END AS avg_price,
            CASE WHEN count(price_per_area_value) > 0 THEN
                ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_per_area_value))
                 // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
            count(DISTINCT project_uid) AS distinct_projects,
            count(DISTINCT district_text) AS distinct_districts,
            count(DISTINCT agent_id) AS distinct_agents,
            count(DISTINCT agency_id) AS distinct_agencies
        FROM listing_week_panel GROUP BY snapshot_week_id, listing_type, property_segment) b
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, count(*) AS n
               FROM disappeared_listings GROUP BY ALL) g
        ON g.snapshot_week_id = b.snapshot_week_id AND g.listing_type = b.listing_type
       AND g.property_segment = b.property_segment
    LEFT JOIN (SELECT snapshot_week_id, listing_type, property_segment, count(*) AS clusters,
                      sum(candidate_listing_count) AS members
               FROM duplicate_clusters GROUP BY ALL) d
        ON d.snapshot_week_id = b.snapshot_week_id AND d.listing_type = b.listing_type
       AND d.property_segment = b.property_segment
),
agent_project_week_metrics AS (
    SELECT snapshot_week_id, min(snapshot_date) AS snapshot_date, listing_type, property_segment,
        project_uid, project_name, project_group_type, postal_code, district_text, agent_id,
        agent_license, agency_id, count(*) AS active_listings,
        CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings,
        CASE WHEN count(price_per_area_value) > 0 THEN
            ((2 * CAST(sum(CAST(price_per_area_value AS DECIMAL(18, 2))) * 100 AS HUGEINT) + count(price_per_area_value))
             // (2 * count(price_per_area_value))) / 100.0 END AS avg_psf,
        ((2 * sum(is_stale_60d) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS stale_60d_share
    FROM listing_week_panel WHERE agent_id IS NOT NULL
    GROUP BY snapshot_week_id, listing_type, property_segment, project_uid, project_name,
             project_group_type, postal_code, district_text, agent_id, agent_license, agency_id
)
