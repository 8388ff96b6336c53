WITH m AS (
  SELECT message_id,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS j
  FROM shipment_messages
), ev AS (
  SELECT json_extract_string(j, '$.vehicle_id') AS vehicle_id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?')
         THEN TRY_CAST(replace(replace(json_extract_string(j, '$.timestamp'), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM m
), pts AS (
  SELECT DISTINCT vehicle_id, t FROM ev WHERE vehicle_id IS NOT NULL AND t IS NOT NULL
), gaps AS (
  SELECT vehicle_id, lag(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS gap_start, t AS gap_end FROM pts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY gap_end - gap_start DESC, gap_start ASC) AS r
  FROM gaps WHERE gap_start IS NOT NULL
)
SELECT vehicle_id, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours, gap_start, gap_end
FROM ranked WHERE r = 1
