WITH per AS (
  SELECT shipment_id,
    count(DISTINCT origin) AS origin, count(DISTINCT destination) AS destination,
    count(DISTINCT vehicle_id) AS vehicle_id, count(DISTINCT weight) AS weight,
    count(DISTINCT priority) AS priority, count(DISTINCT revenue) AS revenue
  FROM shipment_log WHERE shipment_id IS NOT NULL GROUP BY shipment_id
)
SELECT shipment_id, column_name, distinct_values
FROM (UNPIVOT per ON origin, destination, vehicle_id, weight, priority, revenue
      INTO NAME column_name VALUE distinct_values)
WHERE distinct_values > 1
