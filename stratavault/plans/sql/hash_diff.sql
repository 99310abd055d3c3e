-- hash_diff: hashdiff of every equipment landing row
SELECT id, sha1(concat_ws('|', coalesce(trim(note, ' '), 'N\A'), coalesce(trim(unlisted_plate, ' '), 'N\A'), coalesce(trim(CAST(quantity AS VARCHAR), ' '), 'N\A'), coalesce(trim(regexp_replace(regexp_replace(CAST(hours AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), ' '), 'N\A'), coalesce(trim(resource_id, ' '), 'N\A'), coalesce(trim(resource_code, ' '), 'N\A'), coalesce(trim(resource_name, ' '), 'N\A'), coalesce(trim(equipment_code, ' '), 'N\A'), coalesce(trim(equipment_name, ' '), 'N\A'), coalesce(trim(plate, ' '), 'N\A'), coalesce(trim(garage_number, ' '), 'N\A'), coalesce(trim(contractor_id, ' '), 'N\A'), coalesce(trim(contractor_code, ' '), 'N\A'), coalesce(trim(contractor_name, ' '), 'N\A'))) AS hdiff
FROM equipment_feed
