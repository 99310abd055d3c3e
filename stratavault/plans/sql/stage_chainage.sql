-- stage_chainage: staged landing rows with business keys, hash keys and hashdiffs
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
