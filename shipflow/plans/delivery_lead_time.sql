WITH log AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t,
    CASE status WHEN 'Shipment Created' THEN 0 WHEN 'Vehicle Assigned' THEN 1 WHEN 'In Transit' THEN 2
         WHEN 'Out for Delivery' THEN 3 WHEN 'Delivered' THEN 4 END AS pos
  FROM shipment_log
), st AS (
  SELECT shipment_id,
    min(CASE WHEN pos = 0 THEN t END) AS t0, min(CASE WHEN pos = 1 THEN t END) AS t1,
    min(CASE WHEN pos = 2 THEN t END) AS t2, min(CASE WHEN pos = 3 THEN t END) AS t3,
    min(CASE WHEN pos = 4 THEN t END) AS t4
  FROM log WHERE shipment_id IS NOT NULL GROUP BY shipment_id
), tr AS (
  SELECT shipment_id, 0 AS k, (epoch_us(t1) - epoch_us(t0)) / 1e6 AS seconds FROM st WHERE t0 IS NOT NULL AND t1 IS NOT NULL
  UNION ALL SELECT shipment_id, 1, (epoch_us(t2) - epoch_us(t1)) / 1e6 FROM st WHERE t1 IS NOT NULL AND t2 IS NOT NULL
  UNION ALL SELECT shipment_id, 2, (epoch_us(t3) - epoch_us(t2)) / 1e6 FROM st WHERE t2 IS NOT NULL AND t3 IS NOT NULL
  UNION ALL SELECT shipment_id, 3, (epoch_us(t4) - epoch_us(t3)) / 1e6 FROM st WHERE t3 IS NOT NULL AND t4 IS NOT NULL
)
SELECT shipment_id, t0 AS created_time, t4 AS delivered_time, (epoch_us(t4) - epoch_us(t0)) / 3600e6 AS lead_hours
FROM st
WHERE t0 IS NOT NULL AND t4 IS NOT NULL
