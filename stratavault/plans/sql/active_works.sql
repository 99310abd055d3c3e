-- active_works: reference result in DuckDB SQL over the landing tables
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
)
SELECT hk_journal, hk_work, form_version_name, doc_ts, territory_name, department_name, shift_name, responsible_name, activity_name, identifier, kv_number, operation_type, structure_name, work_type_name, volume, loaded_at FROM aw
