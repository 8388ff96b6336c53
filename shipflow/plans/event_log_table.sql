SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, shipment_id ASC NULLS LAST, status ASC NULLS LAST,
           priority ASC NULLS LAST, origin ASC NULLS LAST, destination ASC NULLS LAST, vehicle_id ASC NULLS LAST,
           weight ASC NULLS LAST, revenue ASC NULLS LAST) AS INTEGER) AS position,
         timestamp AS "Timestamp", shipment_id AS "Shipment ID", priority AS "Priority", origin AS "Origin",
         destination AS "Destination", vehicle_id AS "Vehicle ID", weight AS "Weight (kg)", status AS "Status",
         revenue AS "Revenue (₹)"
  FROM shipment_log
) WHERE position <= 15
