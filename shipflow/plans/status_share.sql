WITH g AS (SELECT status, count(*) AS count FROM shipment_log GROUP BY status)
SELECT status, count, 100.0 * count / (SELECT sum(count) FROM g) AS percent
FROM g
