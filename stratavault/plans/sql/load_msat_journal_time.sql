-- load_msat_journal_time: rows of the initial load of msat_journal_time
WITH s AS (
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
),
b AS (
  SELECT hk_journal, loadts, string_agg(hdiff_journal_time, ',' ORDER BY hdiff_journal_time) AS sig
  FROM s GROUP BY hk_journal, loadts
),
k AS (
  SELECT hk_journal, loadts FROM (
    SELECT *, lag(sig) OVER (PARTITION BY hk_journal ORDER BY loadts) AS prev_sig FROM b
  ) t
  WHERE prev_sig IS NULL OR prev_sig <> sig
)
SELECT hk_journal, loadts,
  CAST(row_number() OVER (PARTITION BY hk_journal, loadts ORDER BY hdiff_journal_time, recsource NULLS FIRST, period NULLS FIRST, entry_id NULLS FIRST, user_id NULLS FIRST, user_name NULLS FIRST, seconds NULLS FIRST) AS BIGINT) AS sub_seq,
  recsource, hdiff_journal_time, period, entry_id, user_id, user_name, seconds
FROM s SEMI JOIN k USING (hk_journal, loadts)
