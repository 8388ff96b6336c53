SELECT origin, destination, count(shipment_id) AS events, count(DISTINCT shipment_id) AS shipments,
  sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM shipment_log
GROUP BY origin, destination
