SELECT destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
FROM shipment_log
WHERE priority = 'High'
GROUP BY destination
