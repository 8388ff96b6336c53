WITH r AS (
  SELECT *, CASE WHEN status_idx BETWEEN 0 AND 4 THEN status_idx END AS st FROM shipment_records
)
SELECT 'shipments' AS table_name, count(*) > 0 AS present, count(*) AS row_count FROM r
UNION ALL SELECT 'kpis', true, 1
UNION ALL SELECT 'city_metrics', true, count(*) FROM (SELECT DISTINCT destination FROM r)
UNION ALL SELECT 'status_metrics', true, count(*) FROM (SELECT DISTINCT st FROM r)
UNION ALL SELECT 'vehicle_metrics', true, 1
UNION ALL SELECT 'high_priority_metrics', count(*) > 0, count(*) FROM (SELECT DISTINCT destination FROM r WHERE priority = 'High')
UNION ALL SELECT 'windowed_metrics', count(*) > 0, count(*) FROM (
  SELECT DISTINCT time_bucket(INTERVAL 10 SECOND, date_trunc('second', event_time)) AS w, destination
  FROM r WHERE event_time IS NOT NULL)
