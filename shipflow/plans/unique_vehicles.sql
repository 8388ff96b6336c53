SELECT count(*) AS unique_vehicles
FROM (SELECT DISTINCT vehicle_id FROM shipment_log)
