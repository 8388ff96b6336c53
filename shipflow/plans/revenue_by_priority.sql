WITH g AS (
  SELECT priority, count(shipment_id) AS event_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
  FROM shipment_log GROUP BY priority
)
SELECT *, 100.0 * revenue / (SELECT sum(revenue) FROM shipment_log) AS revenue_share
FROM g
