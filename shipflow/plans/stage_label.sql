SELECT record_id, status_idx,
  CASE WHEN status_idx BETWEEN 0 AND 4
       THEN (['Shipment Created', 'Vehicle Assigned', 'In Transit', 'Out for Delivery', 'Delivered'])[status_idx + 1] END AS status
FROM shipment_records
