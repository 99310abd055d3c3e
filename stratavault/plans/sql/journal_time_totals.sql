-- journal_time_totals: reference result in DuckDB SQL over the landing tables
WITH msat_journal_time AS (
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
),
hub_journal AS (
  WITH s0 AS (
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
  s1 AS (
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
  u AS (
    SELECT hk_journal, bk_journal, loadts, recsource FROM s0
    UNION ALL
    SELECT hk_journal, bk_journal, loadts, recsource FROM s1
  )
  SELECT hk_journal, 'default' AS hkcode, recsource, loadts, bk_journal
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_journal ORDER BY loadts, recsource NULLS LAST, bk_journal) AS rn
    FROM u
  ) t
  WHERE rn = 1
),
b AS (
  SELECT m.* FROM msat_journal_time m
  JOIN (SELECT hk_journal, max(loadts) AS mx FROM msat_journal_time GROUP BY hk_journal) x
    ON x.hk_journal = m.hk_journal AND m.loadts = x.mx
)
SELECT b.hk_journal, any_value(h.bk_journal) AS bk_journal, b.user_id, count(*) AS entries,
       CAST(sum(b.seconds) AS DECIMAL(30,6)) AS total_seconds, min(b.period) AS first_period, max(b.period) AS last_period
FROM b LEFT JOIN hub_journal h ON h.hk_journal = b.hk_journal
GROUP BY b.hk_journal, b.user_id
