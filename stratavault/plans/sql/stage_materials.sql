-- stage_materials: staged landing rows with business keys, hash keys and hashdiffs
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
