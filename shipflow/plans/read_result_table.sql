SELECT * FROM shipment_log
