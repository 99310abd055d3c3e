-- load_hub_date: rows of the initial load of hub_date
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
