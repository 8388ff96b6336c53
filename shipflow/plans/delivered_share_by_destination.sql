SELECT destination,
  count(DISTINCT shipment_id) AS shipments,
  count(DISTINCT CASE WHEN status = 'Delivered' THEN shipment_id END) AS delivered,
  100.0 * count(DISTINCT CASE WHEN status = 'Delivered' THEN shipment_id END) / count(DISTINCT shipment_id) AS delivered_pct
FROM shipment_log
WHERE shipment_id IS NOT NULL
GROUP BY destination
