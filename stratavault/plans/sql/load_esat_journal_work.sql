-- load_esat_journal_work: rows of the initial load of esat_journal_work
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
m AS (SELECT DISTINCT hk_journal, hk_work, hk_link_journal_work, loadts FROM s),
sn AS (
  SELECT hk_journal, loadts, string_agg(hk_work, ',' ORDER BY hk_work) AS sig
  FROM m GROUP BY hk_journal, loadts
),
sv AS (
  SELECT hk_journal, loadts FROM (
    SELECT *, lag(sig) OVER (PARTITION BY hk_journal ORDER BY loadts) AS prev_sig FROM sn
  ) t
  WHERE prev_sig IS NULL OR prev_sig <> sig
),
se AS (
  SELECT hk_journal, loadts, lead(loadts) OVER (PARTITION BY hk_journal ORDER BY loadts) AS end_date FROM sv
)
SELECT m.hk_link_journal_work, m.hk_journal, m.hk_work, m.loadts, m.loadts AS start_date, se.end_date
FROM m JOIN se USING (hk_journal, loadts)
