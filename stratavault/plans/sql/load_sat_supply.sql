-- load_sat_supply: rows of the initial load of sat_supply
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
