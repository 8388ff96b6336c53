WITH created AS (
  SELECT shipment_id, CAST(timestamp AS TIMESTAMP) AS t, origin, destination,
         row_number() OVER (PARTITION BY shipment_id ORDER BY try_cast(timestamp AS TIMESTAMP), origin NULLS LAST, destination NULLS LAST) AS k
  FROM shipment_log
  WHERE status = 'Shipment Created' AND shipment_id IS NOT NULL
    AND regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$')
), delivered AS (
  SELECT shipment_id, min(CAST(timestamp AS TIMESTAMP)) AS t
  FROM shipment_log
  WHERE status = 'Delivered' AND shipment_id IS NOT NULL
    AND regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$')
  GROUP BY shipment_id
), hours AS (
  SELECT c.origin, c.destination, (epoch_us(d.t) - epoch_us(c.t)) / 3600000000.0 AS h
  FROM created c JOIN delivered d ON c.shipment_id = d.shipment_id AND c.k = 1
)
SELECT origin, destination, count(*) AS shipments, avg(h) AS mean_hours, quantile_cont(h, 0.9) AS p90_hours
FROM hours
GROUP BY origin, destination
