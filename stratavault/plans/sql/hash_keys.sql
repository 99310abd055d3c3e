-- hash_keys: every journal id spelling with its business key and hash key
WITH r AS (SELECT journal_id AS raw_id FROM journal_feed UNION SELECT journal_id FROM journal_time_feed)
SELECT raw_id, lower(trim(coalesce(raw_id, '-1'), ' ')) AS bk_journal, sha1('default' || '|' || lower(trim(coalesce(raw_id, '-1'), ' '))) AS hk_journal
FROM r
