WITH log AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t,
    CASE status WHEN 'Shipment Created' THEN 0 WHEN 'Vehicle Assigned' THEN 1 WHEN 'In Transit' THEN 2
         WHEN 'Out for Delivery' THEN 3 WHEN 'Delivered' THEN 4 END AS pos
  FROM shipment_log
), w AS (
  SELECT strftime(time_bucket(INTERVAL 10 SECOND, t), '%Y-%m-%d %H:%M:%S') AS window_start,
         strftime(time_bucket(INTERVAL 10 SECOND, t) + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS window_end,
         destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
  FROM log WHERE t IS NOT NULL GROUP BY 1, 2, destination
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY window_end DESC, destination ASC NULLS LAST) AS INTEGER) AS position, * FROM w
) WHERE position <= 10
