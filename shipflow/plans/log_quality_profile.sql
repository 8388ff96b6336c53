WITH s AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE shipment_id IS NULL AND origin IS NULL AND destination IS NULL AND vehicle_id IS NULL
      AND weight IS NULL AND priority IS NULL AND revenue IS NULL AND status IS NULL AND timestamp IS NULL) AS all_null
  FROM shipment_log
), cols AS (
  SELECT 'shipment_id' AS column_name, count(*) FILTER (WHERE shipment_id IS NULL) AS nulls, 0 AS nans, count(DISTINCT shipment_id) AS distinct_values FROM shipment_log
  UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL), 0, count(DISTINCT origin) FROM shipment_log
  UNION ALL SELECT 'destination', count(*) FILTER (WHERE destination IS NULL), 0, count(DISTINCT destination) FROM shipment_log
  UNION ALL SELECT 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL), 0, count(DISTINCT vehicle_id) FROM shipment_log
  UNION ALL SELECT 'weight', count(*) FILTER (WHERE weight IS NULL), count(*) FILTER (WHERE isnan(weight)), count(DISTINCT weight) FROM shipment_log
  UNION ALL SELECT 'priority', count(*) FILTER (WHERE priority IS NULL), 0, count(DISTINCT priority) FROM shipment_log
  UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue IS NULL), count(*) FILTER (WHERE isnan(revenue)), count(DISTINCT revenue) FROM shipment_log
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), 0, count(DISTINCT status) FROM shipment_log
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL), 0, count(DISTINCT timestamp) FROM shipment_log
)
SELECT column_name, s.n AS rows, nulls, nans, distinct_values, s.all_null AS all_null_rows
FROM cols, s
