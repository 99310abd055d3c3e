-- chainage_coverage: reference result in DuckDB SQL over the landing tables
WITH msat_chainage AS (
  WITH s AS (
    SELECT
      recsource,
      loadts,
      'default' AS hkcode,
      lower(trim(coalesce(work_id, '-1'), ' ')) AS bk_work,
      sha1('default' || '|' || lower(trim(coalesce(work_id, '-1'), ' '))) AS hk_work,
      sha1(concat_ws('|', coalesce(trim(row_id, ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(station_from AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(station_to AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(offset_from AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(offset_to AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(volume AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(station_kind_id, ' '), 'N\A'), coalesce(trim(station_kind_code, ' '), 'N\A'), coalesce(trim(station_kind_name, ' '), 'N\A'), coalesce(trim(station_type_id, ' '), 'N\A'), coalesce(trim(station_type_code, ' '), 'N\A'), coalesce(trim(station_type_name, ' '), 'N\A'), coalesce(trim(station_group_id, ' '), 'N\A'), coalesce(trim(station_group_code, ' '), 'N\A'), coalesce(trim(station_group_name, ' '), 'N\A'))) AS hdiff_chainage,
      row_id,
      station_from,
      station_to,
      offset_from,
      offset_to,
      volume,
      station_kind_id,
      station_kind_code,
      station_kind_name,
      station_type_id,
      station_type_code,
      station_type_name,
      station_group_id,
      station_group_code,
      station_group_name
    FROM chainage_feed
    WHERE loadts IS NOT NULL
  ),
  b AS (
    SELECT hk_work, loadts, string_agg(hdiff_chainage, ',' ORDER BY hdiff_chainage) AS sig
    FROM s GROUP BY hk_work, loadts
  ),
  k AS (
    SELECT hk_work, loadts FROM (
      SELECT *, lag(sig) OVER (PARTITION BY hk_work ORDER BY loadts) AS prev_sig FROM b
    ) t
    WHERE prev_sig IS NULL OR prev_sig <> sig
  )
  SELECT hk_work, loadts,
    CAST(row_number() OVER (PARTITION BY hk_work, loadts ORDER BY hdiff_chainage, recsource NULLS FIRST, row_id NULLS FIRST, station_from NULLS FIRST, station_to NULLS FIRST, offset_from NULLS FIRST, offset_to NULLS FIRST, volume NULLS FIRST, station_kind_id NULLS FIRST, station_kind_code NULLS FIRST, station_kind_name NULLS FIRST, station_type_id NULLS FIRST, station_type_code NULLS FIRST, station_type_name NULLS FIRST, station_group_id NULLS FIRST, station_group_code NULLS FIRST, station_group_name NULLS FIRST) AS BIGINT) AS sub_seq,
    recsource, hdiff_chainage, row_id, station_from, station_to, offset_from, offset_to, volume, station_kind_id, station_kind_code, station_kind_name, station_type_id, station_type_code, station_type_name, station_group_id, station_group_code, station_group_name
  FROM s SEMI JOIN k USING (hk_work, loadts)
),
b AS (
  SELECT m.* FROM msat_chainage m
  JOIN (SELECT hk_work, max(loadts) AS mx FROM msat_chainage GROUP BY hk_work) x ON x.hk_work = m.hk_work AND m.loadts = x.mx
)
SELECT hk_work, count(*) AS sections, count(DISTINCT row_id) AS distinct_rows,
       CAST(sum(station_to - station_from) AS DECIMAL(30,6)) AS length_stations,
       CAST(sum(volume) AS DECIMAL(30,6)) AS total_volume, min(station_from) AS min_station, max(station_to) AS max_station
FROM b GROUP BY hk_work
