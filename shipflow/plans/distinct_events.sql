WITH m AS (
  SELECT message_id, msg_timestamp,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS j
  FROM shipment_messages
), events AS (
  SELECT message_id, msg_timestamp,
    json_extract_string(j, '$.shipment_id') AS shipment_id,
    json_extract_string(j, '$.origin') AS origin,
    json_extract_string(j, '$.destination') AS destination,
    json_extract_string(j, '$.vehicle_id') AS vehicle_id,
    CASE WHEN json_type(j, '$.weight') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.weight') AS DOUBLE) END AS weight,
    json_extract_string(j, '$.priority') AS priority,
    CASE WHEN json_type(j, '$.revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.revenue') AS DOUBLE) END AS revenue,
    json_extract_string(j, '$.status') AS status,
    json_extract_string(j, '$.timestamp') AS timestamp
  FROM m
), ev AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM events
)
SELECT min(message_id) AS first_message_id, shipment_id, origin, destination, vehicle_id, weight, priority, revenue,
  status, timestamp, count(*) AS copies
FROM events
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, timestamp
