-- stage_norm: staged landing rows with business keys, hash keys and hashdiffs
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
