-- load_esat_work_equipment: rows of the initial load of esat_work_equipment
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
m AS (SELECT DISTINCT hk_work, hk_equipment, hk_link_work_equipment, loadts FROM s),
sn AS (
  SELECT hk_work, loadts, string_agg(hk_equipment, ',' ORDER BY hk_equipment) AS sig
  FROM m GROUP BY hk_work, loadts
),
sv AS (
  SELECT hk_work, loadts FROM (
    SELECT *, lag(sig) OVER (PARTITION BY hk_work ORDER BY loadts) AS prev_sig FROM sn
  ) t
  WHERE prev_sig IS NULL OR prev_sig <> sig
),
se AS (
  SELECT hk_work, loadts, lead(loadts) OVER (PARTITION BY hk_work ORDER BY loadts) AS end_date FROM sv
)
SELECT m.hk_link_work_equipment, m.hk_work, m.hk_equipment, m.loadts, m.loadts AS start_date, se.end_date
FROM m JOIN se USING (hk_work, loadts)
