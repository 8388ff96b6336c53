WITH log AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t,
    CASE status WHEN 'Shipment Created' THEN 0 WHEN 'Vehicle Assigned' THEN 1 WHEN 'In Transit' THEN 2
         WHEN 'Out for Delivery' THEN 3 WHEN 'Delivered' THEN 4 END AS pos
  FROM shipment_log
), r AS (
  SELECT shipment_id, pos, t FROM log
  WHERE shipment_id IS NOT NULL AND pos IS NOT NULL AND t IS NOT NULL
)
SELECT a.shipment_id, count(*) AS bad_pairs
FROM r a JOIN r b ON a.shipment_id = b.shipment_id AND a.pos < b.pos AND a.t > b.t
GROUP BY a.shipment_id
