WITH k AS (
  SELECT count(shipment_id) AS total_shipments, coalesce(sum(revenue), 0.0) AS total_revenue,
         coalesce(avg(weight), 0.0) AS avg_weight,
         (SELECT count(*) FROM (SELECT DISTINCT vehicle_id FROM shipment_log)) AS unique_vehicles
  FROM shipment_log
)
SELECT format('{:,}', total_shipments) AS shipments_text,
  '₹' || CASE WHEN isnan(total_revenue) THEN 'nan' ELSE format('{:,.2f}', total_revenue) END AS revenue_text,
  CASE WHEN isnan(avg_weight) THEN 'nan' ELSE format('{:,.2f}', avg_weight) END || ' kg' AS weight_text,
  CAST(unique_vehicles AS VARCHAR) AS vehicles_text
FROM k
