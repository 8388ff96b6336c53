SELECT record_id, priority, weight, round(weight * CASE WHEN priority = 'High' THEN 15.0 ELSE 10.0 END, 2) AS revenue
FROM shipment_records
