-- mart_downtime: reference result in DuckDB SQL over the landing tables
WITH sat_journal AS (
  WITH s AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(journal_id, '-1'), ' ')) AS bk_journal,
      sha1('default' || '|' || lower(trim(coalesce(journal_id, '-1'), ' '))) AS hk_journal,
      sha1(concat_ws('|', coalesce(trim(CAST(is_posted AS VARCHAR), ' '), 'N\A'), coalesce(trim(journal_id, ' '), 'N\A'), coalesce(trim(CAST(is_deleted AS VARCHAR), ' '), 'N\A'), coalesce(trim((CAST(timezone('UTC', doc_ts) AS VARCHAR) || '+00'), ' '), 'N\A'), coalesce(trim(doc_number, ' '), 'N\A'), coalesce(trim(territory_id, ' '), 'N\A'), coalesce(trim(territory_code, ' '), 'N\A'), coalesce(trim(territory_name, ' '), 'N\A'), coalesce(trim(department_id, ' '), 'N\A'), coalesce(trim(department_code, ' '), 'N\A'), coalesce(trim(department_name, ' '), 'N\A'), coalesce(trim(shift_id, ' '), 'N\A'), coalesce(trim(shift_code, ' '), 'N\A'), coalesce(trim(shift_name, ' '), 'N\A'), coalesce(trim(foreman_id, ' '), 'N\A'), coalesce(trim(foreman_code, ' '), 'N\A'), coalesce(trim(foreman_name, ' '), 'N\A'), coalesce(trim(comment, ' '), 'N\A'), coalesce(trim(responsible_id, ' '), 'N\A'), coalesce(trim(responsible_code, ' '), 'N\A'), coalesce(trim(responsible_name, ' '), 'N\A'), coalesce(trim(form_version_id, ' '), 'N\A'), coalesce(trim(form_version_code, ' '), 'N\A'), coalesce(trim(form_version_name, ' '), 'N\A'), coalesce(trim(activity_id, ' '), 'N\A'), coalesce(trim(activity_code, ' '), 'N\A'), coalesce(trim(activity_name, ' '), 'N\A'))) AS hdiff_journal,
      is_posted,
      journal_id,
      is_deleted,
      doc_ts,
      doc_number,
      territory_id,
      territory_code,
      territory_name,
      department_id,
      department_code,
      department_name,
      shift_id,
      shift_code,
      shift_name,
      foreman_id,
      foreman_code,
      foreman_name,
      comment,
      responsible_id,
      responsible_code,
      responsible_name,
      form_version_id,
      form_version_code,
      form_version_name,
      activity_id,
      activity_code,
      activity_name
    FROM journal_feed
    WHERE loadts IS NOT NULL
  ),
  d AS (
    SELECT DISTINCT ON (hk_journal, loadts, hdiff_journal) hk_journal, loadts, recsource, hdiff_journal, is_posted, journal_id, is_deleted, doc_ts, doc_number, territory_id, territory_code, territory_name, department_id, department_code, department_name, shift_id, shift_code, shift_name, foreman_id, foreman_code, foreman_name, comment, responsible_id, responsible_code, responsible_name, form_version_id, form_version_code, form_version_name, activity_id, activity_code, activity_name
    FROM s
    ORDER BY hk_journal, loadts, hdiff_journal, recsource NULLS FIRST, is_posted NULLS FIRST, journal_id NULLS FIRST, is_deleted NULLS FIRST, doc_ts NULLS FIRST, doc_number NULLS FIRST, territory_id NULLS FIRST, territory_code NULLS FIRST, territory_name NULLS FIRST, department_id NULLS FIRST, department_code NULLS FIRST, department_name NULLS FIRST, shift_id NULLS FIRST, shift_code NULLS FIRST, shift_name NULLS FIRST, foreman_id NULLS FIRST, foreman_code NULLS FIRST, foreman_name NULLS FIRST, comment NULLS FIRST, responsible_id NULLS FIRST, responsible_code NULLS FIRST, responsible_name NULLS FIRST, form_version_id NULLS FIRST, form_version_code NULLS FIRST, form_version_name NULLS FIRST, activity_id NULLS FIRST, activity_code NULLS FIRST, activity_name NULLS FIRST
  ),
  w AS (
    SELECT *, lag(hdiff_journal) OVER (PARTITION BY hk_journal ORDER BY loadts, hdiff_journal) AS prev_hdiff
    FROM d
  )
  SELECT hk_journal, loadts, recsource, hdiff_journal, is_posted, journal_id, is_deleted, doc_ts, doc_number, territory_id, territory_code, territory_name, department_id, department_code, department_name, shift_id, shift_code, shift_name, foreman_id, foreman_code, foreman_name, comment, responsible_id, responsible_code, responsible_name, form_version_id, form_version_code, form_version_name, activity_id, activity_code, activity_name
  FROM w
  WHERE prev_hdiff IS NULL OR prev_hdiff <> hdiff_journal
),
sat_work AS (
  WITH s AS (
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
  d AS (
    SELECT DISTINCT ON (hk_work, loadts, hdiff_work) hk_work, loadts, recsource, hdiff_work, identifier, unique_code, volume, note, kv_number, is_deleted, operation_type, structure_id, structure_code, structure_name, work_type_id, work_type_code, work_type_name
    FROM s
    ORDER BY hk_work, loadts, hdiff_work, recsource NULLS FIRST, identifier NULLS FIRST, unique_code NULLS FIRST, volume NULLS FIRST, note NULLS FIRST, kv_number NULLS FIRST, is_deleted NULLS FIRST, operation_type NULLS FIRST, structure_id NULLS FIRST, structure_code NULLS FIRST, structure_name NULLS FIRST, work_type_id NULLS FIRST, work_type_code NULLS FIRST, work_type_name NULLS FIRST
  ),
  w AS (
    SELECT *, lag(hdiff_work) OVER (PARTITION BY hk_work ORDER BY loadts, hdiff_work) AS prev_hdiff
    FROM d
  )
  SELECT hk_work, loadts, recsource, hdiff_work, identifier, unique_code, volume, note, kv_number, is_deleted, operation_type, structure_id, structure_code, structure_name, work_type_id, work_type_code, work_type_name
  FROM w
  WHERE prev_hdiff IS NULL OR prev_hdiff <> hdiff_work
),
link_journal_work AS (
  WITH s AS (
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
  )
  SELECT hk_link_journal_work, 'default' AS hkcode, recsource, loadts, hk_journal, hk_work
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_link_journal_work ORDER BY loadts, recsource NULLS LAST) AS rn
    FROM s
  ) t
  WHERE rn = 1
),
esat_work_equipment AS (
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
msat_norm AS (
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
cvj AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_journal ORDER BY loadts DESC, hdiff_journal DESC) AS rn
    FROM sat_journal WHERE is_posted IS TRUE AND is_deleted IS FALSE
  ) t WHERE rn = 1
),
cvw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_work ORDER BY loadts DESC, hdiff_work DESC) AS rn
    FROM sat_work WHERE is_deleted IS FALSE
  ) t WHERE rn = 1
),
aw AS (
  SELECT l.hk_journal, l.hk_work, j.form_version_name, j.doc_ts, j.territory_name, j.department_name, j.shift_name,
         j.responsible_name, j.activity_name, w.identifier, w.kv_number, w.operation_type, w.structure_name,
         w.work_type_name, w.volume, w.unique_code, greatest(j.loadts, w.loadts) AS loaded_at
  FROM link_journal_work l JOIN cvj j ON j.hk_journal = l.hk_journal JOIN cvw w ON w.hk_work = l.hk_work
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
),
act_sites AS (SELECT site_id, code AS site_code, name AS site_name, alias FROM sites WHERE is_active IS TRUE),
p AS (
  SELECT e.*, aw.doc_ts, aw.shift_name, aw.unique_code, aw.loaded_at, s.site_id, s.site_name,
         CAST(timezone('UTC', aw.doc_ts) AS DATE) AS day,
         CASE WHEN starts_with(aw.shift_name, 'Дневная') THEN 1 WHEN starts_with(aw.shift_name, 'Ночная') THEN 2 END AS shift
  FROM ae e JOIN aw ON aw.hk_work = e.hk_work JOIN act_sites s ON s.alias = aw.activity_name
  WHERE e.bk_equipment NOT IN ('-1', '75e64749-49da-11ef-a071-0bb9bda0b88e', 'ef9fc693-c5ef-11ef-a071-0bb9bda0b88e')
),
u AS (
  SELECT bk_equipment, day, shift, sum(hours) AS unit_hours,
         CASE WHEN sum(hours) IS NULL THEN 0 ELSE greatest(0, 10 - sum(hours)) END AS idle_hours
  FROM p GROUP BY bk_equipment, day, shift
),
nb AS (
  SELECT m.* FROM msat_norm m
  JOIN (SELECT hk_work, max(loadts) AS mx FROM msat_norm GROUP BY hk_work) x ON x.hk_work = m.hk_work AND m.loadts = x.mx
),
pn AS (
  SELECT p.*, (SELECT sum(nb.norm_hours) FROM nb WHERE nb.hk_work = p.hk_work AND nb.resource_code = p.resource_code) AS norm,
         row_number() OVER (PARTITION BY p.site_id, p.bk_equipment, p.day, p.shift
                            ORDER BY p.unique_code ASC NULLS LAST, p.hk_work, p.hk_link_work_equipment) AS rn
  FROM p
)
SELECT pn.site_id, pn.site_name, pn.resource_name, pn.resource_code, pn.day, pn.shift,
       CAST(sum(pn.hours) AS DECIMAL(30,6)) AS worked_hours,
       CAST(sum(CASE WHEN pn.rn = 1 THEN u.idle_hours ELSE 0 END) AS DECIMAL(30,6)) AS idle_hours,
       CAST(sum(pn.norm) AS DECIMAL(30,6)) AS norm_hours,
       max(greatest(pn.loadts, pn.loaded_at)) AS loaded_at
FROM pn JOIN u ON u.bk_equipment = pn.bk_equipment AND u.day IS NOT DISTINCT FROM pn.day AND u.shift IS NOT DISTINCT FROM pn.shift
GROUP BY pn.site_id, pn.site_name, pn.resource_name, pn.resource_code, pn.day, pn.shift
