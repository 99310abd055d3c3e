-- load_sat_journal: rows of the initial load of sat_journal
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
