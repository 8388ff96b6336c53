SELECT 'shipment_messages' AS table_name, true AS present, count(*) AS row_count FROM shipment_messages
UNION ALL SELECT 'shipment_log', true, count(*) FROM shipment_log
UNION ALL SELECT 'shipment_records', true, count(*) FROM shipment_records
UNION ALL SELECT 'stage_catalog', true, count(*) FROM stage_catalog
