SELECT record_id, 'SH-' || CAST(shipment_no AS VARCHAR) AS shipment_id, origin, destination,
  'V-' || CAST(vehicle_no AS VARCHAR) AS vehicle_id, weight, priority, round(weight * CASE WHEN priority = 'High' THEN 15.0 ELSE 10.0 END, 2) AS revenue,
  CASE WHEN status_idx BETWEEN 0 AND 4
       THEN (['Shipment Created', 'Vehicle Assigned', 'In Transit', 'Out for Delivery', 'Delivered'])[status_idx + 1] END AS status,
  strftime(date_trunc('second', event_time), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM shipment_records
