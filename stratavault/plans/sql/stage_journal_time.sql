-- stage_journal_time: staged landing rows with business keys, hash keys and hashdiffs
SELECT
  recsource,
  loadts,
  'default' AS hkcode,
  lower(trim(coalesce(journal_id, '-1'), ' ')) AS bk_journal,
  sha1('default' || '|' || lower(trim(coalesce(journal_id, '-1'), ' '))) AS hk_journal,
  sha1(concat_ws('|', coalesce(trim((CAST(timezone('UTC', period) AS VARCHAR) || '+00'), ' '), 'N\A'), coalesce(trim(entry_id, ' '), 'N\A'), coalesce(trim(user_id, ' '), 'N\A'), coalesce(trim(user_name, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(seconds AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'))) AS hdiff_journal_time,
  period,
  entry_id,
  user_id,
  user_name,
  seconds
FROM journal_time_feed
WHERE loadts IS NOT NULL
