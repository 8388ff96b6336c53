SELECT record_id, 'SH-' || CAST(shipment_no AS VARCHAR) AS shipment_id,
  'V-' || CAST(vehicle_no AS VARCHAR) AS vehicle_id,
  strftime(date_trunc('second', event_time), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM shipment_records
