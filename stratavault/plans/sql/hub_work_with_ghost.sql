-- hub_work_with_ghost: the work hub plus one placeholder row with the all-zero key
WITH hub AS (
  WITH s0 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(journal_id, '-1'), ' ')) AS bk_journal,
      lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
      sha1('default' || '|' || lower(trim(coalesce(journal_id, '-1'), ' '))) AS hk_journal,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
      sha1('default' || '|' || lower(trim(coalesce(journal_id, '-1'), ' ')) || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_link_journal_work,
      sha1(concat_ws('|', coalesce(trim(identifier, ' '), 'N\A'), coalesce(trim(unique_code, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(note, ' '), 'N\A'), coalesce(trim(kv_number, ' '), 'N\A'), coalesce(trim(CAST(is_deleted AS VARCHAR), ' '), 'N\A'), coalesce(trim(operation_type, ' '), 'N\A'), coalesce(trim(structure_id, ' '), 'N\A'), coalesce(trim(structure_code, ' '), 'N\A'), coalesce(trim(structure_name, ' '), 'N\A'), coalesce(trim(work_type_id, ' '), 'N\A'), coalesce(trim(work_type_code, ' '), 'N\A'), coalesce(trim(work_type_name, ' '), 'N\A'))) AS hdiff_work,
      identifier,
      unique_code,
      volume,
      note,
      kv_number,
      is_deleted,
      operation_type,
      structure_id,
      structure_code,
      structure_name,
      work_type_id,
      work_type_code,
      work_type_name
    FROM work_feed
    WHERE loadts IS NOT NULL
  ),
  s1 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
      lower(trim(coalesce(equipment_id, '-1'), ' ')) AS bk_equipment,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
      sha1('default' || '|' || lower(trim(coalesce(equipment_id, '-1'), ' '))) AS hk_equipment,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' ')) || '|' || lower(trim(coalesce(equipment_id, '-1'), ' '))) AS hk_link_work_equipment,
      sha1(concat_ws('|', coalesce(trim(note, ' '), 'N\A'), coalesce(trim(unlisted_plate, ' '), 'N\A'), coalesce(trim(CAST(quantity AS VARCHAR), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(hours AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(resource_id, ' '), 'N\A'), coalesce(trim(resource_code, ' '), 'N\A'), coalesce(trim(resource_name, ' '), 'N\A'), coalesce(trim(equipment_code, ' '), 'N\A'), coalesce(trim(equipment_name, ' '), 'N\A'), coalesce(trim(plate, ' '), 'N\A'), coalesce(trim(garage_number, ' '), 'N\A'), coalesce(trim(contractor_id, ' '), 'N\A'), coalesce(trim(contractor_code, ' '), 'N\A'), coalesce(trim(contractor_name, ' '), 'N\A'))) AS hdiff_equipment,
      note,
      unlisted_plate,
      quantity,
      hours,
      resource_id,
      resource_code,
      resource_name,
      equipment_code,
      equipment_name,
      plate,
      garage_number,
      contractor_id,
      contractor_code,
      contractor_name
    FROM equipment_feed
    WHERE loadts IS NOT NULL
  ),
  s2 AS (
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
  s3 AS (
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
  s4 AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
      sha1(concat_ws('|', coalesce(trim(row_id, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(station_from AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(station_to AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(offset_from AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(offset_to AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(station_kind_id, ' '), 'N\A'), coalesce(trim(station_kind_code, ' '), 'N\A'), coalesce(trim(station_kind_name, ' '), 'N\A'), coalesce(trim(station_type_id, ' '), 'N\A'), coalesce(trim(station_type_code, ' '), 'N\A'), coalesce(trim(station_type_name, ' '), 'N\A'), coalesce(trim(station_group_id, ' '), 'N\A'), coalesce(trim(station_group_code, ' '), 'N\A'), coalesce(trim(station_group_name, ' '), 'N\A'))) AS hdiff_chainage,
      row_id,
      station_from,
      station_to,
      offset_from,
      offset_to,
      volume,
      station_kind_id,
      station_kind_code,
      station_kind_name,
      station_type_id,
      station_type_code,
      station_type_name,
      station_group_id,
      station_group_code,
      station_group_name
    FROM chainage_feed
    WHERE loadts IS NOT NULL
  ),
  u AS (
    SELECT hk_work, bk_work, loadts, recsource FROM s0
    UNION ALL
    SELECT hk_work, bk_work, loadts, recsource FROM s1
    UNION ALL
    SELECT hk_work, bk_work, loadts, recsource FROM s2
    UNION ALL
    SELECT hk_work, bk_work, loadts, recsource FROM s3
    UNION ALL
    SELECT hk_work, bk_work, loadts, recsource FROM s4
  )
  SELECT hk_work, 'default' AS hkcode, recsource, loadts, bk_work
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_work ORDER BY loadts, recsource NULLS LAST, bk_work) AS rn
    FROM u
  ) t
  WHERE rn = 1
)
SELECT * FROM hub
UNION ALL
SELECT repeat('0', 40), 'default', 'GHOST', TIMESTAMPTZ '1900-01-01 00:00:00+00', 'GHOST'
