WITH log AS (
  SELECT DISTINCT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM shipment_log WHERE shipment_id IS NOT NULL
), counts AS (
  SELECT shipment_id, 'origin' AS field, origin AS text, CAST(NULL AS DOUBLE) AS number, count(*) AS n FROM log GROUP BY ALL
  UNION ALL SELECT shipment_id, 'destination', destination, NULL, count(*) FROM log GROUP BY ALL
  UNION ALL SELECT shipment_id, 'vehicle_id', vehicle_id, NULL, count(*) FROM log GROUP BY ALL
  UNION ALL SELECT shipment_id, 'priority', priority, NULL, count(*) FROM log GROUP BY ALL
  UNION ALL SELECT shipment_id, 'weight', NULL, weight, count(*) FROM log GROUP BY ALL
  UNION ALL SELECT shipment_id, 'revenue', NULL, revenue, count(*) FROM log GROUP BY ALL
), usual AS (
  SELECT * FROM counts WHERE text IS NOT NULL OR (number IS NOT NULL AND NOT isnan(number))
  QUALIFY row_number() OVER (PARTITION BY shipment_id, field ORDER BY n DESC, text, number) = 1
), attributes AS (
  SELECT shipment_id, max(text) FILTER (field = 'origin') AS origin, max(text) FILTER (field = 'destination') AS destination,
    max(text) FILTER (field = 'vehicle_id') AS vehicle_id, max(number) FILTER (field = 'weight') AS weight,
    max(text) FILTER (field = 'priority') AS priority, max(number) FILTER (field = 'revenue') AS revenue
  FROM usual GROUP BY shipment_id
), times AS (
  SELECT shipment_id, min(t) FILTER (status = 'Shipment Created') AS created_time, min(t) FILTER (status = 'Vehicle Assigned') AS assigned_time,
    min(t) FILTER (status = 'In Transit') AS in_transit_time, min(t) FILTER (status = 'Out for Delivery') AS out_for_delivery_time,
    min(t) FILTER (status = 'Delivered') AS delivered_time
  FROM log GROUP BY shipment_id
), facts AS (
  SELECT times.shipment_id, origin, destination, vehicle_id, weight, priority, revenue,
    created_time, assigned_time, in_transit_time, out_for_delivery_time, delivered_time
  FROM times LEFT JOIN attributes USING (shipment_id)
), changes AS (
  SELECT destination, CAST(created_time AS DATE) AS day, 1 AS created, 0 AS delivered FROM facts WHERE created_time IS NOT NULL
  UNION ALL SELECT destination, CAST(delivered_time AS DATE), 0, 1 FROM facts WHERE created_time IS NOT NULL AND delivered_time IS NOT NULL
), days AS (
  SELECT destination, day, sum(created) AS created, sum(delivered) AS delivered FROM changes GROUP BY destination, day
)
SELECT destination, day, CAST(created AS BIGINT) AS created, CAST(delivered AS BIGINT) AS delivered,
  CAST(sum(created - delivered) OVER (PARTITION BY destination ORDER BY day) AS BIGINT) AS open_shipments
FROM days
