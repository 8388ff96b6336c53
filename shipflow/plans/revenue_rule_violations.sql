SELECT * FROM (
  SELECT *, round(weight * CASE WHEN priority = 'High' THEN 15.0 ELSE 10.0 END, 2) AS expected_revenue
  FROM shipment_log
  WHERE weight IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(weight) AND NOT isnan(revenue)
)
WHERE abs(revenue - expected_revenue) > 0.005
