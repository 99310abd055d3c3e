-- late_row_report: reference result in DuckDB SQL over the landing tables
WITH rows AS (
  SELECT 'journal_feed' AS feed, id, loadts FROM journal_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'work_feed' AS feed, id, loadts FROM work_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'equipment_feed' AS feed, id, loadts FROM equipment_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'norm_feed' AS feed, id, loadts FROM norm_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'material_feed' AS feed, id, loadts FROM material_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'chainage_feed' AS feed, id, loadts FROM chainage_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'journal_time_feed' AS feed, id, loadts FROM journal_time_feed WHERE loadts IS NOT NULL
  UNION ALL
  SELECT 'supply_feed' AS feed, id, loadts FROM supply_feed WHERE loadts IS NOT NULL
),
m AS (
  SELECT *, max(loadts) OVER (PARTITION BY feed ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM rows
)
SELECT feed, id, loadts, high_mark FROM m WHERE loadts < high_mark
