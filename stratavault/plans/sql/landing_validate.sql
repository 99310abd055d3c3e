-- landing_validate: reference result in DuckDB SQL over the landing tables
SELECT 'journal_feed' AS feed, id, 'null_loadts' AS reason FROM journal_feed WHERE loadts IS NULL
UNION ALL
SELECT 'work_feed' AS feed, id, 'null_loadts' AS reason FROM work_feed WHERE loadts IS NULL
UNION ALL
SELECT 'equipment_feed' AS feed, id, 'null_loadts' AS reason FROM equipment_feed WHERE loadts IS NULL
UNION ALL
SELECT 'norm_feed' AS feed, id, 'null_loadts' AS reason FROM norm_feed WHERE loadts IS NULL
UNION ALL
SELECT 'material_feed' AS feed, id, 'null_loadts' AS reason FROM material_feed WHERE loadts IS NULL
UNION ALL
SELECT 'chainage_feed' AS feed, id, 'null_loadts' AS reason FROM chainage_feed WHERE loadts IS NULL
UNION ALL
SELECT 'journal_time_feed' AS feed, id, 'null_loadts' AS reason FROM journal_time_feed WHERE loadts IS NULL
UNION ALL
SELECT 'supply_feed' AS feed, id, 'null_loadts' AS reason FROM supply_feed WHERE loadts IS NULL
