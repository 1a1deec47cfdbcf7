SELECT process, CASE WHEN process = 'sync_orders' THEN '2026-06-30' ELSE last_processed_date END AS last_processed_date
FROM etl_control
UNION ALL
SELECT 'sync_orders', '2026-06-30' WHERE NOT EXISTS (SELECT 1 FROM etl_control WHERE process = 'sync_orders')
