WITH stages(k, status) AS (
  VALUES (0, 'Shipment Created'), (1, 'Vehicle Assigned'), (2, 'In Transit'), (3, 'Out for Delivery'), (4, 'Delivered')
), first_events AS (
  SELECT l.shipment_id, s.k, s.status, l.destination, CAST(l.timestamp AS TIMESTAMP) AS t,
         row_number() OVER (PARTITION BY l.shipment_id, s.k
                            ORDER BY try_cast(l.timestamp AS TIMESTAMP), l.destination NULLS LAST) AS place
  FROM shipment_log l JOIN stages s ON l.status = s.status
  WHERE l.shipment_id IS NOT NULL
    AND regexp_matches(l.timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$')
), dwells AS (
  SELECT a.destination, a.status, (epoch_us(b.t) - epoch_us(a.t)) / 3600000000.0 AS h
  FROM first_events a JOIN first_events b ON a.shipment_id = b.shipment_id AND b.k = a.k + 1
  WHERE a.place = 1 AND b.place = 1
)
SELECT destination, status, count(*) AS shipments, avg(h) AS mean_hours, quantile_cont(h, 0.9) AS p90_hours
FROM dwells
GROUP BY destination, status
