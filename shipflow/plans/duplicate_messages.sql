SELECT min(message_id) AS first_message_id, max(message_id) AS last_message_id, count(*) AS copies,
  (epoch_us(max(msg_timestamp)) - epoch_us(min(msg_timestamp))) / 1e6 AS span_seconds
FROM shipment_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
