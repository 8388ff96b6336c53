SELECT *
FROM shipment_log
WHERE priority = 'High'
