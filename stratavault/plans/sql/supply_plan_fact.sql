-- supply_plan_fact: reference result in DuckDB SQL over the landing tables
WITH sat_supply AS (
  WITH s AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(site_name, '-1'), ' ')) AS bk_site,
      lower(trim(coalesce(material_name, '-1'), ' ')) AS bk_material,
      lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' ')) AS bk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' '))) AS hk_site,
      sha1('default' || '|' || lower(trim(coalesce(material_name, '-1'), ' '))) AS hk_material,
      sha1('default' || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' ')) || '|' || lower(trim(coalesce(material_name, '-1'), ' ')) || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_link_supply,
      sha1(concat_ws('|', coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(daily_plan AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_supply,
      unit,
      actual_volume,
      daily_plan
    FROM supply_feed
    WHERE loadts IS NOT NULL
  ),
  d AS (
    SELECT DISTINCT ON (hk_link_supply, loadts, hdiff_supply) hk_link_supply, loadts, recsource, hdiff_supply, unit, actual_volume, daily_plan
    FROM s
    ORDER BY hk_link_supply, loadts, hdiff_supply, recsource NULLS FIRST, unit NULLS FIRST, actual_volume NULLS FIRST, daily_plan NULLS FIRST
  ),
  w AS (
    SELECT *, lag(hdiff_supply) OVER (PARTITION BY hk_link_supply ORDER BY loadts, hdiff_supply) AS prev_hdiff
    FROM d
  )
  SELECT hk_link_supply, loadts, recsource, hdiff_supply, unit, actual_volume, daily_plan
  FROM w
  WHERE prev_hdiff IS NULL OR prev_hdiff <> hdiff_supply
),
link_supply AS (
  WITH s AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(site_name, '-1'), ' ')) AS bk_site,
      lower(trim(coalesce(material_name, '-1'), ' ')) AS bk_material,
      lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' ')) AS bk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' '))) AS hk_site,
      sha1('default' || '|' || lower(trim(coalesce(material_name, '-1'), ' '))) AS hk_material,
      sha1('default' || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' ')) || '|' || lower(trim(coalesce(material_name, '-1'), ' ')) || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_link_supply,
      sha1(concat_ws('|', coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(daily_plan AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_supply,
      unit,
      actual_volume,
      daily_plan
    FROM supply_feed
    WHERE loadts IS NOT NULL
  )
  SELECT hk_link_supply, 'default' AS hkcode, recsource, loadts, hk_date, hk_material, hk_site
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_link_supply ORDER BY loadts, recsource NULLS LAST) AS rn
    FROM s
  ) t
  WHERE rn = 1
),
hub_site AS (
  WITH s0 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(site_name, '-1'), ' ')) AS bk_site,
      lower(trim(coalesce(material_name, '-1'), ' ')) AS bk_material,
      lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' ')) AS bk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' '))) AS hk_site,
      sha1('default' || '|' || lower(trim(coalesce(material_name, '-1'), ' '))) AS hk_material,
      sha1('default' || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' ')) || '|' || lower(trim(coalesce(material_name, '-1'), ' ')) || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_link_supply,
      sha1(concat_ws('|', coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(daily_plan AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_supply,
      unit,
      actual_volume,
      daily_plan
    FROM supply_feed
    WHERE loadts IS NOT NULL
  ),
  u AS (
    SELECT hk_site, bk_site, loadts, recsource FROM s0
  )
  SELECT hk_site, 'default' AS hkcode, recsource, loadts, bk_site
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_site ORDER BY loadts, recsource NULLS LAST, bk_site) AS rn
    FROM u
  ) t
  WHERE rn = 1
),
hub_material AS (
  WITH s0 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(site_name, '-1'), ' ')) AS bk_site,
      lower(trim(coalesce(material_name, '-1'), ' ')) AS bk_material,
      lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' ')) AS bk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' '))) AS hk_site,
      sha1('default' || '|' || lower(trim(coalesce(material_name, '-1'), ' '))) AS hk_material,
      sha1('default' || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' ')) || '|' || lower(trim(coalesce(material_name, '-1'), ' ')) || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_link_supply,
      sha1(concat_ws('|', coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(daily_plan AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_supply,
      unit,
      actual_volume,
      daily_plan
    FROM supply_feed
    WHERE loadts IS NOT NULL
  ),
  u AS (
    SELECT hk_material, bk_material, loadts, recsource FROM s0
  )
  SELECT hk_material, 'default' AS hkcode, recsource, loadts, bk_material
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_material ORDER BY loadts, recsource NULLS LAST, bk_material) AS rn
    FROM u
  ) t
  WHERE rn = 1
),
hub_date AS (
  WITH s0 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(site_name, '-1'), ' ')) AS bk_site,
      lower(trim(coalesce(material_name, '-1'), ' ')) AS bk_material,
      lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' ')) AS bk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' '))) AS hk_site,
      sha1('default' || '|' || lower(trim(coalesce(material_name, '-1'), ' '))) AS hk_material,
      sha1('default' || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_date,
      sha1('default' || '|' || lower(trim(coalesce(site_name, '-1'), ' ')) || '|' || lower(trim(coalesce(material_name, '-1'), ' ')) || '|' || lower(trim(coalesce(CAST(supply_date AS VARCHAR), '-1'), ' '))) AS hk_link_supply,
      sha1(concat_ws('|', coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(daily_plan AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_supply,
      unit,
      actual_volume,
      daily_plan
    FROM supply_feed
    WHERE loadts IS NOT NULL
  ),
  u AS (
    SELECT hk_date, bk_date, loadts, recsource FROM s0
  )
  SELECT hk_date, 'default' AS hkcode, recsource, loadts, bk_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_date ORDER BY loadts, recsource NULLS LAST, bk_date) AS rn
    FROM u
  ) t
  WHERE rn = 1
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_link_supply ORDER BY loadts DESC, hdiff_supply DESC) AS rn FROM sat_supply
  ) t WHERE rn = 1
)
SELECT hs.bk_site, hm.bk_material, hd.bk_date, c.unit, c.actual_volume, c.daily_plan,
       CAST(c.actual_volume AS DOUBLE) / nullif(CAST(c.daily_plan AS DOUBLE), 0) * 100 AS fulfilment_pct,
       c.loadts AS loaded_at
FROM cur c JOIN link_supply l ON l.hk_link_supply = c.hk_link_supply
JOIN hub_site hs ON hs.hk_site = l.hk_site JOIN hub_material hm ON hm.hk_material = l.hk_material
JOIN hub_date hd ON hd.hk_date = l.hk_date
