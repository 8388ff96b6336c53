WITH g AS (
  SELECT destination, count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
  FROM shipment_log GROUP BY destination
)
SELECT CAST(row_number() OVER (ORDER BY shipment_count ASC, destination ASC NULLS LAST) AS INTEGER) AS position, *
FROM g
