-- current_work: reference result in DuckDB SQL over the landing tables
WITH sat_work AS (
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
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hk_work ORDER BY loadts DESC, hdiff_work DESC) AS rn FROM sat_work
) t WHERE rn = 1
