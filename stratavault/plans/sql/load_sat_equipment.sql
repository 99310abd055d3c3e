-- load_sat_equipment: rows of the initial load of sat_equipment
WITH s AS (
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
d AS (
  SELECT DISTINCT ON (hk_link_work_equipment, loadts, hdiff_equipment) hk_link_work_equipment, loadts, recsource, hdiff_equipment, note, unlisted_plate, quantity, hours, resource_id, resource_code, resource_name, equipment_code, equipment_name, plate, garage_number, contractor_id, contractor_code, contractor_name
  FROM s
  ORDER BY hk_link_work_equipment, loadts, hdiff_equipment, recsource NULLS FIRST, note NULLS FIRST, unlisted_plate NULLS FIRST, quantity NULLS FIRST, hours NULLS FIRST, resource_id NULLS FIRST, resource_code NULLS FIRST, resource_name NULLS FIRST, equipment_code NULLS FIRST, equipment_name NULLS FIRST, plate NULLS FIRST, garage_number NULLS FIRST, contractor_id NULLS FIRST, contractor_code NULLS FIRST, contractor_name NULLS FIRST
),
w AS (
  SELECT *, lag(hdiff_equipment) OVER (PARTITION BY hk_link_work_equipment ORDER BY loadts, hdiff_equipment) AS prev_hdiff
  FROM d
)
SELECT hk_link_work_equipment, loadts, recsource, hdiff_equipment, note, unlisted_plate, quantity, hours, resource_id, resource_code, resource_name, equipment_code, equipment_name, plate, garage_number, contractor_id, contractor_code, contractor_name
FROM w
WHERE prev_hdiff IS NULL OR prev_hdiff <> hdiff_equipment
