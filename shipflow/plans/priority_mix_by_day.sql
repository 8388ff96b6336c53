WITH log AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM shipment_log
), per AS (
  SELECT CAST(t AS DATE) AS day, priority, count(DISTINCT shipment_id) AS shipments
  FROM log
  WHERE t IS NOT NULL AND shipment_id IS NOT NULL AND status = 'Shipment Created'
  GROUP BY 1, 2
)
SELECT day, priority, shipments, 100.0 * shipments / sum(shipments) OVER (PARTITION BY day) AS pct_of_day
FROM per
