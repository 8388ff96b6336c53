WITH log AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t,
    CASE status WHEN 'Shipment Created' THEN 0 WHEN 'Vehicle Assigned' THEN 1 WHEN 'In Transit' THEN 2
         WHEN 'Out for Delivery' THEN 3 WHEN 'Delivered' THEN 4 END AS pos
  FROM shipment_log
), daily AS (
  SELECT CAST(t AS DATE) AS day, sum(revenue) AS revenue FROM log WHERE t IS NOT NULL GROUP BY 1
)
SELECT day, revenue, sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM daily
