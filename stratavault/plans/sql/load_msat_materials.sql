-- load_msat_materials: rows of the initial load of msat_materials
WITH s AS (
  SELECT
    recsource,
    loadts,
    'default' AS hkcode,
    lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
    sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
    sha1(concat_ws('|', coalesce(trim(CAST(line_number AS VARCHAR), ' '), 'N\A'), coalesce(trim(note, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(material_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(unit, ' '), 'N\A'), coalesce(trim(resource_id, ' '), 'N\A'), coalesce(trim(resource_code, ' '), 'N\A'), coalesce(trim(resource_name, ' '), 'N\A'))) AS hdiff_materials,
    line_number,
    note,
    material_volume,
    unit,
    resource_id,
    resource_code,
    resource_name
  FROM material_feed
  WHERE loadts IS NOT NULL
),
b AS (
  SELECT hk_work, loadts, string_agg(hdiff_materials, ',' ORDER BY hdiff_materials) AS sig
  FROM s GROUP BY hk_work, loadts
),
k AS (
  SELECT hk_work, loadts FROM (
    SELECT *, lag(sig) OVER (PARTITION BY hk_work ORDER BY loadts) AS prev_sig FROM b
  ) t
  WHERE prev_sig IS NULL OR prev_sig <> sig
)
SELECT hk_work, loadts,
  CAST(row_number() OVER (PARTITION BY hk_work, loadts ORDER BY hdiff_materials, recsource NULLS FIRST, line_number NULLS FIRST, note NULLS FIRST, material_volume NULLS FIRST, unit NULLS FIRST, resource_id NULLS FIRST, resource_code NULLS FIRST, resource_name NULLS FIRST) AS BIGINT) AS sub_seq,
  recsource, hdiff_materials, line_number, note, material_volume, unit, resource_id, resource_code, resource_name
FROM s SEMI JOIN k USING (hk_work, loadts)
