-- active_equipment: reference result in DuckDB SQL over the landing tables
WITH esat_work_equipment AS (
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
),
sat_equipment AS (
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
),
hub_equipment AS (
  WITH s0 AS (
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
  u AS (
    SELECT hk_equipment, bk_equipment, loadts, recsource FROM s0
  )
  SELECT hk_equipment, 'default' AS hkcode, recsource, loadts, bk_equipment
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_equipment ORDER BY loadts, recsource NULLS LAST, bk_equipment) AS rn
    FROM u
  ) t
  WHERE rn = 1
),
act AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_link_work_equipment
                                 ORDER BY loadts DESC, (end_date IS NOT NULL) DESC, end_date DESC) AS rn
    FROM esat_work_equipment
  ) t WHERE rn = 1 AND end_date IS NULL
),
cse AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_link_work_equipment ORDER BY loadts DESC, hdiff_equipment DESC) AS rn
    FROM sat_equipment
  ) t WHERE rn = 1
),
ae AS (
  SELECT a.hk_link_work_equipment, a.hk_work, a.hk_equipment, h.bk_equipment, c.unlisted_plate, c.quantity, c.hours,
         c.resource_name, c.resource_code, c.equipment_name, c.contractor_name, c.loadts
  FROM act a JOIN cse c ON c.hk_link_work_equipment = a.hk_link_work_equipment
  JOIN hub_equipment h ON h.hk_equipment = a.hk_equipment
)
SELECT * FROM ae
