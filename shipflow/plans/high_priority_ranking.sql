WITH g AS (
  SELECT destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
  FROM shipment_log WHERE priority = 'High' GROUP BY destination
)
SELECT CAST(row_number() OVER (ORDER BY shipment_count DESC, destination ASC NULLS LAST) AS INTEGER) AS position, *
FROM g
