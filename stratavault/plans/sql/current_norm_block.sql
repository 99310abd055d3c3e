-- current_norm_block: reference result in DuckDB SQL over the landing tables
WITH msat_norm AS (
  WITH s AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
      sha1(concat_ws('|', coalesce(trim((CAST(timezone('UTC', period) AS VARCHAR) || '+00'), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(calculated_volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(norm_hours AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(actual_hours AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(CAST(is_hired AS VARCHAR), ' '), 'N\A'), coalesce(trim(key_resource_id, ' '), 'N\A'), coalesce(trim(key_resource_code, ' '), 'N\A'), coalesce(trim(key_resource_name, ' '), 'N\A'), coalesce(trim(CAST(has_multiple_keys AS VARCHAR), ' '), 'N\A'), coalesce(trim(journal_id, ' '), 'N\A'), coalesce(trim(document_resource_id, ' '), 'N\A'), coalesce(trim(structure_id, ' '), 'N\A'), coalesce(trim(structure_code, ' '), 'N\A'), coalesce(trim(structure_name, ' '), 'N\A'), coalesce(trim(resource_id, ' '), 'N\A'), coalesce(trim(resource_code, ' '), 'N\A'), coalesce(trim(resource_name, ' '), 'N\A'), coalesce(trim(equipment_id, ' '), 'N\A'), coalesce(trim(equipment_code, ' '), 'N\A'), coalesce(trim(equipment_name, ' '), 'N\A'))) AS hdiff_norm,
      period,
      calculated_volume,
      norm_hours,
      actual_hours,
      is_hired,
      key_resource_id,
      key_resource_code,
      key_resource_name,
      has_multiple_keys,
      journal_id,
      document_resource_id,
      structure_id,
      structure_code,
      structure_name,
      resource_id,
      resource_code,
      resource_name,
      equipment_id,
      equipment_code,
      equipment_name
    FROM norm_feed
    WHERE loadts IS NOT NULL
  ),
  b AS (
    SELECT hk_work, loadts, string_agg(hdiff_norm, ',' ORDER BY hdiff_norm) AS sig
    FROM s GROUP BY hk_work, loadts
  ),
  k AS (
    SELECT hk_work, loadts FROM (
      SELECT *, lag(sig) OVER (PARTITION BY hk_work ORDER BY loadts) AS prev_sig FROM b
    ) t
    WHERE prev_sig IS NULL OR prev_sig <> sig
  )
  SELECT hk_work, loadts,
    CAST(row_number() OVER (PARTITION BY hk_work, loadts ORDER BY hdiff_norm, recsource NULLS FIRST, period NULLS FIRST, calculated_volume NULLS FIRST, norm_hours NULLS FIRST, actual_hours NULLS FIRST, is_hired NULLS FIRST, key_resource_id NULLS FIRST, key_resource_code NULLS FIRST, key_resource_name NULLS FIRST, has_multiple_keys NULLS FIRST, journal_id NULLS FIRST, document_resource_id NULLS FIRST, structure_id NULLS FIRST, structure_code NULLS FIRST, structure_name NULLS FIRST, resource_id NULLS FIRST, resource_code NULLS FIRST, resource_name NULLS FIRST, equipment_id NULLS FIRST, equipment_code NULLS FIRST, equipment_name NULLS FIRST) AS BIGINT) AS sub_seq,
    recsource, hdiff_norm, period, calculated_volume, norm_hours, actual_hours, is_hired, key_resource_id, key_resource_code, key_resource_name, has_multiple_keys, journal_id, document_resource_id, structure_id, structure_code, structure_name, resource_id, resource_code, resource_name, equipment_id, equipment_code, equipment_name
  FROM s SEMI JOIN k USING (hk_work, loadts)
),
nb AS (
  SELECT m.* FROM msat_norm m
  JOIN (SELECT hk_work, max(loadts) AS mx FROM msat_norm GROUP BY hk_work) x ON x.hk_work = m.hk_work AND m.loadts = x.mx
)
SELECT * FROM nb
