SELECT destination, count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM shipment_log
GROUP BY destination
