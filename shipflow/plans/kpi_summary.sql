WITH k AS (
  SELECT count(shipment_id) AS total_shipments, coalesce(sum(revenue), 0.0) AS total_revenue,
         coalesce(avg(weight), 0.0) AS avg_weight,
         (SELECT count(*) FROM (SELECT DISTINCT vehicle_id FROM shipment_log)) AS unique_vehicles
  FROM shipment_log
)
SELECT * FROM k
